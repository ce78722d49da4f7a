"""Data quality checks for invalid and duplicate records in the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import hierarchy, quality
from feedloom.queries.inputs import (
    RUN_DATE,
    get_data_folder,
    load_service_day,
    load_stored_feeds,
    table,
)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report orphaned foreign keys per feed, which cause joins to drop rows silently."""
    return quality.find_orphan_references(load_stored_feeds(spark, tables_dir))


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report null keys, duplicate rows and keys with conflicting rows, per feed and table."""
    return quality.find_key_conflicts(load_stored_feeds(spark, tables_dir))


def stop_coordinate_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stops with invalid or implausible coordinates, with the reason for each."""
    return quality.find_stop_coordinate_issues(table(spark, tables_dir, "stops"))


def station_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each stop's root station at any depth, flagging broken or cyclic parent chains."""
    return hierarchy.resolve_station_roots(table(spark, tables_dir, "stops"))


def trip_time_issues(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find trips on the run date whose stop times decrease or imply an impossible speed."""
    return quality.find_trip_time_issues(
        load_service_day(spark, tables_dir, run_date).hops()
    )
