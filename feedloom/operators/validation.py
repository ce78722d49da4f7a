"""Validate feeds and report the reason for each failure.

All feeds share one query plan, so an invalid feed must not raise. Errors are detected from the headers and
per-feed counts, and reported as a status.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.schemas import FEED_ID_COL, FeedTables

ACCEPTED = "accepted"
SUCCESS = "success"
FAILED_EXTRACT = "failed extract"
NOT_FOUND = "not found"

# Files and key columns that a feed must have to be saved. Missing files are reported in this order.
REQUIRED_COLUMNS = {
    "stops": ["stop_id"],
    "routes": ["route_id"],
    "trips": ["trip_id", "route_id"],
    "stop_times": ["trip_id", "stop_id"],
}

# Columns needed to resolve a day's active services. Only checked in the calendar files that are present.
CALENDAR_COLUMNS = {
    "calendar": ["service_id", "start_date", "end_date"],
    "calendar_dates": ["service_id", "date", "exception_type"],
}

# Columns needed to build the station-route table.
PROCESSING_COLUMNS = {
    "trips": ["service_id"],
    "stops": ["stop_name", "stop_lat", "stop_lon"],
    "routes": ["route_type"],
}


def build_header_maps(feed_headers: DataFrame) -> DataFrame:
    """Return one row per feed with ``headers``, a map from table name to column names (at most seven entries)."""
    return feed_headers.groupBy(FEED_ID_COL).agg(
        F.expr(
            "map_from_entries(collect_set(struct(table_name, column_names))) AS headers"
        )
    )


def _has_missing_columns(required_columns: Mapping[str, Sequence[str]]) -> Column:
    """Check whether any file in ``headers`` lacks a required column. Missing files are ignored."""
    conditions = [
        F.expr(f"array_position(headers['{table}'], '{column}') <=> 0")
        for table, columns in required_columns.items()
        for column in columns
    ]
    return reduce(or_, conditions)


def schema_result() -> Column:
    """Validate ``headers``, returning ``accepted`` or the rejection reason. Null indicates an unreadable archive."""
    missing_tables = F.array_except(
        F.lit(list(REQUIRED_COLUMNS)), F.map_keys("headers")
    )
    return (
        F.when(F.isnull("headers"), FAILED_EXTRACT)
        .when(
            F.size(missing_tables) > 0,
            F.concat(F.lit("missing "), F.array_join(missing_tables, ",")),
        )
        .when(_has_missing_columns(REQUIRED_COLUMNS), "invalid schema")
        .otherwise(ACCEPTED)
    )


def get_accepted_feeds(feed_headers: DataFrame) -> DataFrame:
    """Return the ``build_header_maps`` rows of feeds that have the required files and columns."""
    return build_header_maps(feed_headers).where(schema_result() == ACCEPTED)


def find_feeds_without_stop_sequence(feed_headers: DataFrame) -> DataFrame:
    """Return feeds whose stop times have no ``stop_sequence`` column. Only their status depends on calls."""
    missing_sequence_filter = "table_name = 'stop_times' AND array_position(column_names, 'stop_sequence') = 0"
    return feed_headers.where(missing_sequence_filter).select(FEED_ID_COL)


def feed_status(
    feeds: FeedTables, services: DataFrame, peak_calls: DataFrame
) -> DataFrame:
    """Return one ``result`` per feed that has headers: the first failed check, or ``success``.

    ``services`` holds the services active on the run date. ``peak_calls`` has rows for feeds with morning peak calls
    on that date, and must cover at least the feeds from ``find_feeds_without_stop_sequence``: without stop
    sequences, peak calls cannot be split by direction.
    """
    feed_flags = (
        feeds.stops.where("stop_id IS NOT NULL")
        .selectExpr(FEED_ID_COL, "'stop' AS seen")
        .unionByName(services.selectExpr(FEED_ID_COL, "'service' AS seen"))
        .unionByName(peak_calls.selectExpr(FEED_ID_COL, "'peak' AS seen"))
        .groupBy(FEED_ID_COL)
        .agg(
            *(
                F.expr(f"bool_or(seen = '{flag}') AS has_{flag}")
                for flag in ["stop", "service", "peak"]
            )
        )
    )
    missing_route_names = _has_missing_columns(
        {"routes": ["route_short_name"]}
    ) & _has_missing_columns({"routes": ["route_long_name"]})
    peak_without_sequence = _has_missing_columns(
        {"stop_times": ["stop_sequence"]}
    ) & F.col("has_peak")
    failure_reason = (
        F.when(F.expr("has_stop IS NOT TRUE"), "no stops")
        .when(_has_missing_columns(CALENDAR_COLUMNS), "processing error")
        .when(F.expr("has_service IS NOT TRUE"), "no services")
        .when(
            _has_missing_columns(PROCESSING_COLUMNS)
            | missing_route_names
            | peak_without_sequence,
            "processing error",
        )
    )
    result = F.coalesce(
        F.nullif(schema_result(), F.lit(ACCEPTED)), failure_reason, F.lit(SUCCESS)
    )
    return (
        build_header_maps(feeds.feed_headers)
        .join(feed_flags, FEED_ID_COL, "left")
        .select(FEED_ID_COL, result.alias("result"))
    )


def add_missing_feeds(status: DataFrame, expected_feeds: DataFrame) -> DataFrame:
    """Add a ``not found`` row for each feed in ``expected_feeds`` that has no status."""
    expected_ids = (
        expected_feeds.where(F.isnotnull(FEED_ID_COL)).select(FEED_ID_COL).distinct()
    )
    return status.join(expected_ids, FEED_ID_COL, "full").fillna({"result": NOT_FOUND})


def get_successful_feeds(status: DataFrame) -> DataFrame:
    return status.where(F.col("result") == SUCCESS).select(FEED_ID_COL)
