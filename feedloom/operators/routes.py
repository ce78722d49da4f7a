"""Resolve route names, modes and agencies. When an id is duplicated within a feed, the first row is kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.ids import with_feed_prefix
from feedloom.functions.modes import label_on_demand, mode_priority, route_mode
from feedloom.functions.text import null_if_empty
from feedloom.operators.ranking import first_per_key
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.schemas import FEED_ID_COL, ROUTE, FeedTables

AGENCY_COLUMNS = ["agency_id", "agency_name", "agency_lang"]
DIRECTORY_COLUMNS = ["route_short_name", "route_long_name", "mode"]


def deduplicate_routes(routes: DataFrame) -> DataFrame:
    return first_per_key(routes.where("route_id IS NOT NULL"), ROUTE, ["row_no"])


def get_route_modes(routes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the ``mode`` of each route."""
    return deduplicate_routes(routes).select(
        *ROUTE, route_mode("route_type", rules).alias("mode")
    )


def _flag_missing_columns(feed_headers: DataFrame) -> DataFrame:
    """Flag, per feed, the missing optional columns whose absence is handled differently from null values."""

    def is_missing_expr(table: str, column: str) -> str:
        return f"bool_or(table_name = '{table}' AND array_contains(column_names, '{column}') IS NOT TRUE)"

    return feed_headers.groupBy(FEED_ID_COL).agg(
        F.expr(f"{is_missing_expr('routes', 'route_long_name')} AS no_long_names"),
        F.expr(f"{is_missing_expr('routes', 'agency_id')} AS no_route_agencies"),
        F.expr(f"{is_missing_expr('agency', 'agency_id')} AS no_agency_ids"),
    )


def _fill_names(routes: DataFrame, rules: Rules) -> DataFrame:
    long_name = F.expr("if(no_long_names, route_short_name, route_long_name)")
    short_name = null_if_empty("route_short_name")
    short_name = (
        short_name if rules.nameless_routes else F.coalesce(short_name, long_name)
    )
    name_cols = {"route_short_name": short_name, "route_long_name": long_name}
    return routes.withColumns({**name_cols, "mode": route_mode("route_type", rules)})


def _with_national_id(agency: DataFrame, missing_flags: DataFrame) -> DataFrame:
    national_id = F.when(F.col("no_agency_ids"), "").otherwise(
        with_feed_prefix("agency_id")
    )
    return agency.join(missing_flags, FEED_ID_COL, "left").select(
        *agency.columns, national_id.alias("national_id")
    )


def with_national_agency_id(agency: DataFrame, feed_headers: DataFrame) -> DataFrame:
    """Add ``national_id``, the agency id used by ``resolve_route_agencies``, to each agency row."""
    return _with_national_id(agency, _flag_missing_columns(feed_headers))


def _attach_agencies(
    routes: DataFrame, agency: DataFrame, missing_flags: DataFrame
) -> DataFrame:
    prefixed_id = with_feed_prefix("agency_id")
    agencies = _with_national_id(agency, missing_flags).withColumn(
        "agency_id", F.col("national_id")
    )
    agency_details = first_per_key(
        agencies, [FEED_ID_COL, "agency_id"], ["row_no"]
    ).select(FEED_ID_COL, *AGENCY_COLUMNS)
    first_agencies = agencies.groupBy(FEED_ID_COL).agg(
        F.expr("struct(min_by(agency_id, row_no) AS id) AS first_agency")
    )
    default_id = F.expr("if(first_agency IS NULL, '', first_agency.id)")
    return (
        routes.join(first_agencies, FEED_ID_COL, "left")
        .withColumn(
            "agency_id",
            F.when(F.col("no_route_agencies"), default_id).otherwise(prefixed_id),
        )
        .join(agency_details, [FEED_ID_COL, "agency_id"], "left")
    )


def route_directory(
    routes: DataFrame, feed_headers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each route's names and mode.

    A missing short name falls back to the long name. If the file has no long name column, short names are used.
    """
    flagged = deduplicate_routes(routes).join(
        _flag_missing_columns(feed_headers), FEED_ID_COL, "left"
    )
    return _fill_names(flagged, rules).select(*ROUTE, *DIRECTORY_COLUMNS)


def resolve_route_agencies(
    routes: DataFrame, agency: DataFrame, feed_headers: DataFrame
) -> DataFrame:
    """Return each route's agency, with a feed-prefixed agency id.

    Single-operator feeds may omit ``agency_id``. Routes without the column default to the feed's first agency.
    Agencies without the column get an empty id, as does the placeholder for a feed with no agency.
    """
    missing_flags = _flag_missing_columns(feed_headers)
    flagged = deduplicate_routes(routes).join(missing_flags, FEED_ID_COL, "left")
    return _attach_agencies(flagged, agency, missing_flags).select(
        *ROUTE, *AGENCY_COLUMNS
    )


def describe_routes(feeds: FeedTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the columns of both ``route_directory`` and ``resolve_route_agencies`` in one pass over the routes."""
    missing_flags = _flag_missing_columns(feeds.feed_headers)
    named_routes = _fill_names(
        deduplicate_routes(feeds.routes).join(missing_flags, FEED_ID_COL, "left"), rules
    )
    return _attach_agencies(named_routes, feeds.agency, missing_flags).select(
        *ROUTE, *DIRECTORY_COLUMNS, *AGENCY_COLUMNS
    )


def get_active_lines(
    route_details: DataFrame, on_demand_flags: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the active named routes, with their mode label as ``route_type`` and that label's ``priority``."""
    named_routes = (
        route_details
        if rules.nameless_routes
        else route_details.where("route_short_name IS NOT NULL")
    )
    return (
        named_routes.join(on_demand_flags, ROUTE)
        .withColumn("route_type", label_on_demand("mode", F.col("ligne_ad")))
        .withColumn("priority", mode_priority("route_type", rules))
    )


def with_mode_rank(
    lines: DataFrame, output_col: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the dense rank of each line's priority, grouped by feed and short name, as ``output_col``.

    ``extra_keys`` lists additional grouping columns, compared null-safely. Each group is reduced to its few distinct
    priorities before the shuffle, which avoids a large window partition when many routes share a name.
    """
    keyed_lines = lines.withColumn(
        "_namesakes", F.struct(FEED_ID_COL, "route_short_name", *extra_keys)
    )
    group_priorities = keyed_lines.groupBy("_namesakes").agg(
        F.expr("sort_array(collect_set(priority)) AS _priorities")
    )
    rank = F.expr("int(array_position(_priorities, priority))")
    return (
        keyed_lines.join(group_priorities, "_namesakes")
        .withColumn(output_col, rank)
        .drop("_namesakes", "_priorities")
    )


def filter_main_mode_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep only the top-priority mode for each line name.

    For example, tram A is kept and its replacement bus A is dropped, even at stops served only by the bus.
    """
    extra_keys = ["agency_id"] if rules.main_mode_per_agency else []
    return (
        with_mode_rank(lines, "mode_rank", extra_keys)
        .where("mode_rank = 1")
        .drop("mode_rank")
    )


def compare_mode_ranks(lines: DataFrame) -> DataFrame:
    """Return each line's mode rank within its feed and within its agency. Either rule keeps only rank 1."""
    ranked_in_feed = with_mode_rank(lines, "rank_in_feed")
    return with_mode_rank(ranked_in_feed, "rank_in_agency", ["agency_id"]).select(
        *ROUTE,
        "route_short_name",
        "agency_id",
        "route_type",
        "priority",
        "rank_in_feed",
        "rank_in_agency",
    )
