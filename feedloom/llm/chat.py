"""Chat formatting: link tool calls to their results, then order, validate and serialise messages as canonical JSON.

Uses only native Spark expressions. Each input row is a message with ``conv_id``, ``turn``, ``role`` and ``text``. Two
optional columns are read if they are present with string type:

``tool_calls``    a JSON array of ``{"id", "name", "arguments", "after"}``; ``after`` lists the ids of the calls whose
                  results this one depends on, and ``arguments`` is a JSON value or a JSON-encoded string. The name
                  and arguments may also be nested in a ``function`` object. Other fields are passed through unchanged.
``tool_call_id``  the id of the call that this message is the result of
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.basic import evaluate_once
from feedloom.llm.json_schema import SchemaRegistry, json_type
from feedloom.operators.ranking import with_row_number
from feedloom.operators.skew import salted_join
from feedloom.sources.scratch import materialize

_CALL_JOIN_KEYS = ["conv", "id"]
_JSON_OBJECT_TYPE = "map<string, variant>"
_STRING_OR_NUMBER_PATTERN = r'"(?:[^"\\]++|\\.)*+"|(-?\d[\d.eE+-]*+)'


def format_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return ``conv_id``, sort key ``place``, canonical ``json``, ``n_calls`` and ``errors`` for each message.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Sorting by the ``place`` struct orders messages
    by turn, with tool results directly after the calling message and in call order, wherever they were logged. Calls
    within a message are topologically sorted by their dependencies. Null turns sort first, and ties are broken by a
    content hash. The JSON has sorted keys, no extra whitespace and no null message fields.

    No rows are dropped. Validation failures are listed in ``errors``, as ``<call id>:<error>`` for calls and results:

    - ``malformed_calls``: ``tool_calls`` is not an array of objects; its text is preserved in ``raw_tool_calls``.
    - ``inexact_number``: a number loses precision as a double or 38-digit decimal; ``raw_tool_calls`` is also kept.
    - ``missing_id``, ``duplicate_id``: a call has no id, or reuses that of an earlier call, which keeps the result.
    - ``unknown_tool``, ``malformed_arguments``, or a violated schema keyword with its path, as in ``type:$.limit``.
    - ``unmet_dependency``: ``after`` references an id that is not a call in this or an earlier message.
    - ``cyclic_dependency``: the call is in or depends on a cycle; such calls come last, in their original order.
    - ``missing_result``, ``orphan_result``, ``repeated_result``: the last two stay at their original turns.

    Rows with a null ``conv_id`` form a single conversation. Duplicate input rows produce identical output rows.
    """
    normalized_df = _normalize_messages(messages)
    calls = materialize(
        _explode_ordered_calls(normalized_df, SchemaRegistry(tools)), "calls"
    )
    links = materialize(_links(normalized_df, calls), "links")

    # Only tool calls and tool results need a join. Most messages are neither.
    plain_df = normalized_df.where("id IS NULL AND tool_calls IS NULL")
    linked_df = salted_join(
        normalized_df.where("id IS NOT NULL OR tool_calls IS NOT NULL"),
        links,
        _CALL_JOIN_KEYS,
        F.col("own"),
        "left",
    )
    linked_df = linked_df.join(_validate_calls(calls, links), ["conv", "own"], "left")
    return _serialise_messages(
        linked_df.unionByName(plain_df, allowMissingColumns=True)
    )


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Format messages with ``format_messages``, number them in order and flag each conversation as valid or not.

    Returns ``conv_id``, ``position`` (1-based), the message's ``json``, ``n_calls`` and ``errors``, and the
    conversation's ``n_messages`` and ``valid``, which is true if no message has an error. Only the relative order of
    turns matters, not their values. The output has one row per message, so conversations can be of any length and no
    task has to hold an entire one. Texts are not truncated, rows are deduplicated, and empty input returns no rows.
    """
    formatted_df = materialize(
        format_messages(messages, tools).withColumn("conv", F.struct("conv_id")),
        "messages",
    )
    sort_keys_df = materialize(
        formatted_df.select(
            "conv", "place", (F.size("errors") == 0).alias("sound")
        ).distinct(),
        "places",
    )
    conv_stats_df = sort_keys_df.groupBy("conv").agg(
        F.count("*").alias("n_messages"), F.bool_and("sound").alias("valid")
    )
    numbered_df = with_row_number(sort_keys_df, ["conv"], ["place"], "position")
    with_stats_df = salted_join(
        numbered_df, conv_stats_df, ["conv"], F.col("position"), "inner"
    )
    result_df = formatted_df.join(with_stats_df, ["conv", "place"]).dropDuplicates(
        ["conv", "place"]
    )
    return result_df.select(
        "conv_id", "position", "json", "n_calls", "errors", "n_messages", "valid"
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Project messages to a fixed schema with a null-safe join key ``conv`` and a per-message sort key ``own``."""
    tool_calls, call_id = (
        (
            F.col(name)
            if (name, "string") in messages.dtypes
            else F.lit(None).cast("string")
        )
        for name in ("tool_calls", "tool_call_id")
    )
    content_cols = [F.col("role"), F.col("text"), tool_calls, call_id]
    tiebreaker = F.xxhash64(
        *content_cols, *(column.isNull() for column in content_cols)
    )
    return messages.select(
        F.struct("conv_id").alias("conv"),
        F.struct(
            F.col("turn").cast("long").alias("turn"), tiebreaker.alias("tie")
        ).alias("own"),
        "role",
        F.make_valid_utf8("text").alias("text"),
        tool_calls.alias("tool_calls"),
        call_id.alias("id"),
    )


def _flatten_call(call: Column) -> Column:
    """Hoist ``name`` and ``arguments`` out of a call's ``function`` object, unless already set at the top level."""

    def should_hoist(key: Column) -> Column:
        return key.isin("name", "arguments") & ~F.array_contains(F.map_keys(call), key)

    nested = _get_field(call, "function").try_cast(_JSON_OBJECT_TYPE)
    hoisted = F.map_filter(nested, lambda key, _: should_hoist(key))
    remaining = F.map_filter(nested, lambda key, _: ~should_hoist(key))
    function_entry = F.map_filter(
        F.create_map(F.lit("function"), F.to_variant_object(remaining)),
        lambda _, __: F.size(remaining) > 0,
    )
    flattened = F.map_concat(
        F.map_filter(call, lambda key, _: key != "function"), hoisted, function_entry
    )
    return F.when(F.size(hoisted) > 0, flattened).otherwise(call)


def _parse_call_fields(call: Column) -> Column:
    field_types = {
        "id": "string",
        "name": "string",
        "arguments": "variant",
        "after": "array<string>",
    }
    return F.struct(
        call.alias("fields"),
        *(
            _get_field(call, key).try_cast(dtype).alias(key)
            for key, dtype in field_types.items()
        ),
    )


def _get_field(call: Column, key: str) -> Column:
    return F.try_element_at(call, F.lit(key))


def _has_inexact_number(text: Column) -> Column:
    """Check whether a parse/serialise round trip changes the significant digits of any number in a JSON string."""

    def significant_digits(number: Column) -> Column:
        return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))

    numbers = F.array_remove(
        F.regexp_extract_all(text, F.lit(_STRING_OR_NUMBER_PATTERN), 1), ""
    )
    return F.exists(
        numbers,
        lambda number: ~significant_digits(number).eqNullSafe(
            significant_digits(F.to_json(F.try_parse_json(number)))
        ),
    )


def _topological_order(calls: Column) -> Column:
    """Return the indices of a message's calls in topological order, using Kahn's algorithm one level at a time.

    Calls that are in or depend on a cycle never become ready and are omitted.
    """
    positions = F.sequence(F.lit(0), F.size(calls) - 1)

    def get_dependencies(call: Column) -> Column:
        indices = F.transform(
            F.coalesce(call["after"], F.array()),
            lambda id_: F.array_position(calls["id"], id_) - 1,
        )
        return F.filter(indices.cast("array<int>"), lambda position: position >= 0)

    def add_ready_calls(state: Column, _: Column) -> Column:
        done = state["done"]
        ready = F.filter(
            positions, lambda i: F.size(F.array_except(state["needs"][i], done)) == 0
        )
        next_state = state.withField("done", F.array_union(done, ready))
        return F.when(F.size(done) < F.size(calls), next_state).otherwise(state)

    initial_state = F.struct(
        F.transform(calls, get_dependencies).alias("needs"),
        F.array().cast("array<int>").alias("done"),
    )
    return F.aggregate(
        positions, initial_state, add_ready_calls, lambda state: state["done"]
    )


def _explode_ordered_calls(messages: DataFrame, schemas: SchemaRegistry) -> DataFrame:
    """Return one row per call with its ``step`` in the message, canonical ``json`` and pre-join ``errors``."""
    with_calls_df = (
        messages.where("tool_calls IS NOT NULL")
        .select("conv", "own", "tool_calls")
        .distinct()
    )
    call_objects = F.try_parse_json("tool_calls").try_cast(
        f"array<{_JSON_OBJECT_TYPE}>"
    )
    parsed_df = with_calls_df.withColumn(
        "calls",
        evaluate_once(
            F.transform(F.transform(call_objects, _flatten_call), _parse_call_fields)
        ),
    )
    well_formed_df = parsed_df.where(
        (F.size("calls") > 0)
        & F.forall("calls", lambda call: call["fields"].isNotNull())
    )
    ordered_df = well_formed_df.withColumn(
        "order", evaluate_once(_topological_order(F.col("calls")))
    )
    calls = ordered_df.select(
        "conv", "own", "order", F.posexplode("calls").alias("position", "call")
    )

    raw_arguments = F.coalesce("call.arguments", F.parse_json(F.lit("{}")))
    calls = calls.withColumn(
        "wrapped",
        evaluate_once(
            F.when(json_type(raw_arguments) == "string", raw_arguments.cast("string"))
        ),
    )
    calls = calls.withColumn(
        "arguments",
        evaluate_once(F.nvl2("wrapped", F.try_parse_json("wrapped"), raw_arguments)),
    )
    topo_rank = F.array_position("order", F.col("position"))
    name = F.col("call.name")
    arguments = F.col("arguments")
    errors = _collect_error_names(
        missing_id=F.col("call.id").isNull(),
        cyclic_dependency=topo_rank == 0,
        unknown_tool=~schemas.knows(name),
        malformed_arguments=arguments.isNull(),
    )
    violations = F.when(
        arguments.isNotNull(), schemas.violations(name, arguments)
    ).otherwise(F.array())
    dependencies = F.sort_array(F.array_distinct(F.array_compact("call.after")))
    has_no_dependencies = F.size(dependencies).eqNullSafe(0)
    canonical_fields = F.create_map(
        F.lit("after"), dependencies.cast("variant"), F.lit("arguments"), arguments
    )
    merged_fields = F.map_zip_with(
        canonical_fields,
        "call.fields",
        lambda _, canonical, original: F.coalesce(canonical, original),
    )
    output_fields = F.map_filter(
        merged_fields,
        lambda key, value: (key != "after")
        | (json_type(value) != "null") & ~has_no_dependencies,
    )
    return calls.select(
        "conv",
        "own",
        "call.id",
        dependencies.alias("after"),
        F.when(topo_rank > 0, topo_rank)
        .otherwise(F.size("order") + F.col("position") + 1)
        .alias("step"),
        F.to_json(output_fields).alias("json"),
        F.when(arguments.isNotNull(), _has_inexact_number(F.col("wrapped"))).alias(
            "inexact"
        ),
        F.concat(errors, violations).alias("errors"),
    )


def _links(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Hash-join the first ``call`` and the first result (``answer``) for each call id in a conversation.

    Both sides are first aggregated to one small row per id, so the hash table has no hot keys.
    """
    first_calls = (
        calls.where("id IS NOT NULL")
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(F.min(F.struct("own", "step")).alias("call"))
    )
    first_results = (
        messages.where("id IS NOT NULL")
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(F.min("own").alias("answer"))
    )
    return first_calls.join(first_results.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left")


def _validate_calls(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Check call ids, dependencies and results, then collect each message's call JSON and errors in step order."""
    dependencies_df = calls.select(
        "conv", "own", "step", F.explode("after").alias("id")
    )
    unmet_df = salted_join(
        dependencies_df, links, _CALL_JOIN_KEYS, F.col("own"), "left"
    ).where("call IS NULL OR call.own > own")
    unmet_df = unmet_df.select(
        "conv", "own", "step", F.lit(True).alias("unmet")
    ).distinct()
    linked_df = salted_join(calls, links, _CALL_JOIN_KEYS, F.col("own"), "left").join(
        unmet_df, ["conv", "own", "step"], "left"
    )

    is_first = F.col("call") == F.struct("own", "step")
    link_errors = _collect_error_names(
        duplicate_id=~is_first,
        unmet_dependency=F.col("unmet"),
        missing_result=is_first & F.col("answer").isNull(),
    )
    call = F.struct(
        "step",
        "json",
        _prefix_id_errors(F.concat("errors", link_errors)).alias("errors"),
    )
    sorted_calls = F.sort_array(F.collect_list(call)).alias("calls")
    any_inexact = F.bool_or("inexact").alias("inexact")
    per_message_df = linked_df.groupBy("conv", "own").agg(sorted_calls, any_inexact)
    return per_message_df.selectExpr(
        "conv",
        "own",
        "inexact",
        "calls.json AS calls",
        "flatten(calls.errors) AS call_errors",
    )


def _serialise_messages(messages: DataFrame) -> DataFrame:
    is_first_result = F.col("answer") == F.col("own")
    result_sort_key = F.struct("call.own.turn", "call.own.tie", "call.step")
    sort_key = F.when(is_first_result, result_sort_key).otherwise(
        F.struct("own.turn", "own.tie", F.lit(0).cast("long").alias("step"))
    )
    has_empty_calls = F.col("tool_calls").rlike(r"\A\s*(\[\s*\]|null)?\s*\z")
    is_malformed = F.col("calls").isNull() & ~has_empty_calls
    result_errors = _collect_error_names(
        orphan_result=F.col("id").isNotNull() & F.col("call").isNull(),
        repeated_result=~is_first_result,
    )
    is_inexact = F.col("calls").isNotNull() & (
        F.col("inexact") | _has_inexact_number(F.col("tool_calls"))
    )
    message_errors = _collect_error_names(
        malformed_calls=is_malformed, inexact_number=is_inexact
    )
    errors = F.concat(
        message_errors,
        F.coalesce("call_errors", F.array()),
        _prefix_id_errors(result_errors),
    )
    fields = {
        "content": F.col("text"),
        "raw_tool_calls": F.when(is_malformed | is_inexact, F.col("tool_calls")),
        "role": F.col("role"),
        "tool_call_id": F.col("id"),
        "tool_calls": F.transform("calls", lambda call: F.parse_json(call)),
    }
    return messages.select(
        "conv.conv_id",
        sort_key.alias("place"),
        F.to_json(
            F.struct(*(v.alias(k) for k, v in fields.items())),
            {"ignoreNullFields": "true"},
        ).alias("json"),
        F.size(F.coalesce("calls", F.array())).alias("n_calls"),
        errors.alias("errors"),
    )


def _collect_error_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that evaluate to true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _prefix_id_errors(errors: Column) -> Column:
    return F.transform(errors, lambda error: F.concat_ws(":", "id", error))
