"""Validate JSON values against JSON Schemas using native Spark expressions over variants.

Schemas are compiled to data that maps each value's path to its rule, so one expression handles any number of schemas.
"""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUPPORTED_KEYWORDS = {
    "type",
    "properties",
    "required",
    "additionalProperties",
    "items",
    "enum",
    "minimum",
    "maximum",
}
_SUPPORTED_KEYWORDS |= {"minLength", "maxLength", "pattern"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_RULE_TYPE = (
    "struct<types: array<string>, required: array<string>, closed: boolean, enum: array<string>, minimum: double, "
    "maximum: double, minLength: int, maxLength: int, pattern: string, properties: map<string, int>, items: int>"
)


class SchemaRegistry:
    """Named schemas limited to ``_SUPPORTED_KEYWORDS``. Any other constraint raises an error and is never ignored."""

    def __init__(self, schemas: Mapping[str, Mapping]):
        self._rules: list[dict] = []
        self._depth = 0
        self._roots = {name: self._add(schema, 0) for name, schema in schemas.items()}

    def knows(self, name: Column) -> Column:
        return self._root(name).isNotNull()

    def violations(self, name: Column, value: Column) -> Column:
        """Validate the variant ``value`` against schema ``name``, returning sorted ``<keyword>:<path>`` violations."""
        rules = F.from_json(F.lit(json.dumps(self._rules)), f"array<{_RULE_TYPE}>")

        def validate_level(state: Column, _: Column) -> Column:
            level_violations = F.flatten(
                F.transform(
                    state["nodes"],
                    lambda node: _find_violations(node, F.get(rules, node["rule"])),
                )
            )
            children = F.flatten(
                F.transform(
                    state["nodes"],
                    lambda node: _child_nodes(node, F.get(rules, node["rule"])),
                )
            )
            return _make_validation_state(
                children, F.concat(state["found"], level_violations)
            )

        initial_state = _make_validation_state(
            F.array(_make_node(F.lit("$"), value, self._root(name))),
            F.array().cast("array<string>"),
        )
        levels = F.sequence(F.lit(0), F.lit(self._depth))
        return F.aggregate(
            levels,
            initial_state,
            validate_level,
            lambda state: F.sort_array(state["found"]),
        )

    def _root(self, name: Column) -> Column:
        return F.try_element_at(
            F.from_json(F.lit(json.dumps(self._roots)), "map<string, int>"), name
        )

    def _add(self, schema: Mapping, depth: int) -> int:
        """Register the rules for a schema and its subschemas, and return the index of the schema's own rule."""
        if unsupported := schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
            raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
        if not isinstance(schema.get("additionalProperties", True), bool):
            raise ValueError("additionalProperties must be true or false.")
        self._depth = max(self._depth, depth)
        types = schema.get("type")
        rule = {
            key: schema.get(key)
            for key in ("minimum", "maximum", "minLength", "maxLength", "pattern")
        } | {
            "types": [types] if isinstance(types, str) else types,
            "required": schema.get("required", []),
            "closed": not schema.get("additionalProperties", True),
            "enum": (
                list(_to_canonical_json(schema["enum"])) if "enum" in schema else None
            ),
            "properties": {
                key: self._add(subschema, depth + 1)
                for key, subschema in schema.get("properties", {}).items()
            },
            "items": (
                self._add(schema["items"], depth + 1) if "items" in schema else None
            ),
        }
        self._rules.append(rule)
        return len(self._rules) - 1


def json_type(value: Column) -> Column:
    """Infer ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number`` from the JSON's first character."""
    first_char = F.substring(F.to_json(value), 1, 1)
    type_names = F.lit(
        ["number", "object", "array", "string", "boolean", "boolean", "null"]
    )
    return F.get(type_names, F.position(first_char, F.lit('{["tfn')))


def _to_canonical_json(values: list) -> Iterator[str]:
    for value in values:
        normalized = (
            int(value) if isinstance(value, float) and value.is_integer() else value
        )
        yield json.dumps(
            normalized, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )


def _make_validation_state(nodes: Column, violations: Column) -> Column:
    return F.struct(
        F.filter(nodes, lambda node: node["rule"].isNotNull()).alias("nodes"),
        violations.alias("found"),
    )


def _make_node(path: Column, value: Column, rule: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), rule.alias("rule"))


def _object_members(node: Column) -> Column:
    return F.try_variant_get(node["value"], "$", "map<string, variant>")


def _child_nodes(node: Column, rule: Column) -> Column:
    def make_member_node(entry: Column) -> Column:
        path = F.concat_ws(".", node["path"], entry["key"])
        return _make_node(
            path, entry["value"], F.try_element_at(rule["properties"], entry["key"])
        )

    def make_item_node(value: Column, index: Column) -> Column:
        return _make_node(
            F.format_string("%s[%d]", node["path"], index), value, rule["items"]
        )

    items = F.try_variant_get(node["value"], "$", "array<variant>")
    return F.coalesce(
        F.transform(F.map_entries(_object_members(node)), make_member_node),
        F.transform(items, make_item_node),
        F.array(),
    )


def _find_violations(node: Column, rule: Column) -> Column:
    value, path = node["value"], node["path"]
    value_type = F.coalesce(json_type(value), F.lit("null"))
    number = F.when(value_type == "number", value.try_cast("double"))
    text = F.when(value_type == "string", value.try_cast("string"))
    is_allowed_integer = F.array_contains(rule["types"], "integer") & (
        number % 1
    ).eqNullSafe(0)
    failure_conditions = {
        "type": ~F.array_contains(rule["types"], value_type) & ~is_allowed_integer,
        "enum": ~F.array_contains(
            rule["enum"], F.coalesce(F.to_json(value), F.lit("null"))
        ),
        "minimum": number < rule["minimum"],
        "maximum": number > rule["maximum"],
        "minLength": F.length(text) < rule["minLength"],
        "maxLength": F.length(text) > rule["maxLength"],
        "pattern": ~F.regexp_like(text, rule["pattern"]),
    }
    value_violations = F.array_compact(
        F.array(
            *(
                F.when(failed, F.concat(F.lit(f"{key}:"), path))
                for key, failed in failure_conditions.items()
            )
        )
    )
    keys = F.map_keys(_object_members(node))

    def format_key_violations(keyword: str, names: Column) -> Column:
        return F.coalesce(
            F.transform(
                names, lambda key: F.format_string(f"{keyword}:%s.%s", path, key)
            ),
            F.array(),
        )

    extra_keys = F.when(
        rule["closed"], F.array_except(keys, F.map_keys(rule["properties"]))
    )
    missing_keys = F.array_except(rule["required"], keys)
    return F.concat(
        value_violations,
        format_key_violations("required", missing_keys),
        format_key_violations("additionalProperties", extra_keys),
    )
