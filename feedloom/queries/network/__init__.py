"""Queries that treat all feeds as a single network: nearby stations, connections and journeys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from feedloom.operators.service_day import ServiceDay
from feedloom.operators.stops import map_stops_to_stations
from feedloom.operators.timetable import stop_timetable
from feedloom.plans import outputs
from feedloom.plans.publish import export_merged_feed
from feedloom.queries.inputs import (
    RUN_DATE,
    get_data_folder,
    load_catalog,
    load_service_day,
    load_stored_feeds,
)
from feedloom.schemas import ROUTE, STATION_KEY
from feedloom.session import together
from feedloom.sources.scratch import materialize


def merged_feed_export(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Publish a single national feed with deduplicated stations, lines and trips, and return its timetable."""
    feeds = load_stored_feeds(spark, tables_dir)
    catalog = load_catalog(spark, tables_dir, run_date)
    merged_tables = export_merged_feed(
        get_data_folder(spark, data_dir), run_date, feeds, catalog
    )
    return merged_tables["trips"].join(merged_tables["stop_times"], "trip_id")
