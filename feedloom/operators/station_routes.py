"""Build the station-route table. Each feed is processed independently."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.ids import short_id, with_feed_prefix
from feedloom.functions.text import display_name
from feedloom.operators.ranking import first_per_key
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.schemas import FEED_ID_COL, ROUTE, STATION_KEY

SCHEMA = """
    dataset_id string, stop_id string, route_id string, stop_name string, stop_name_red string,
    route_type string, route_short_name string, route_long_name string,
    agency_id string, agency_name string, agency_lang string,
    freq_ppm_max bigint, ligne_ad boolean, ligne_ad_partiel boolean, date_extraction string,
    latitude double, longitude double, stop_id_red string, route_id_red string"""
COLUMNS = [field.split()[0] for field in SCHEMA.split(",")]


def deduplicate_route_variants(
    df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep one route per station and route short name."""
    frequency_order = [F.desc("freq_ppm_max")] if rules.busiest_variant else []
    return first_per_key(
        df, [*STATION_KEY, "route_short_name"], [*frequency_order, "route_id"]
    )


def station_routes(
    peak_frequency: DataFrame,
    active_lines: DataFrame,
    normalized_stops: DataFrame,
    run_date: date | Column,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per station and line name, from ``compute_peak_frequency`` and ``get_active_lines`` output.

    In the result, ``stop_id`` holds the station ID, and IDs are prefixed with their feed ID.
    """
    formatted_lines = active_lines.withColumn(
        "route_long_name", display_name("route_long_name", rules.names)
    )
    deduplicated = deduplicate_route_variants(
        peak_frequency.select(*STATION_KEY, "route_id", "freq_ppm_max").join(
            formatted_lines, ROUTE
        ),
        rules,
    )
    national_columns = {
        "stop_id": with_feed_prefix("station_id"),
        "route_id": with_feed_prefix("route_id"),
        "date_extraction": F.lit(run_date).cast("string"),
    }
    short_ids = {
        "stop_id_red": short_id("stop_id", "stop_name_red"),
        "route_id_red": short_id("route_id", "route_short_name"),
    }
    station_columns = [
        "display_name AS stop_name",
        "stop_name_red",
        "latitude",
        "longitude",
    ]
    stations = normalized_stops.selectExpr(
        FEED_ID_COL, "stop_id AS station_id", *station_columns
    )
    return (
        deduplicated.join(stations, STATION_KEY, "left")
        .withColumns(national_columns)
        .withColumns(short_ids)
        .select(COLUMNS)
    )
