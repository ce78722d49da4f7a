"""Map stops to stations and normalize their names. For duplicate stop IDs within a feed, the first row is kept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.geo import has_valid_coordinates, parse_coordinate
from feedloom.functions.text import display_name, null_if_empty, reduce_name
from feedloom.operators.ranking import first_per_key
from feedloom.rules import DEFAULT_RULES, NameRules
from feedloom.schemas import FEED_ID_COL, STATION_KEY, STOP_KEY


def deduplicate_stops(stops: DataFrame) -> DataFrame:
    """Keep one row per feed and stop ID, filling an empty ``location_type`` with the GTFS default."""
    deduplicated = first_per_key(
        stops.where("stop_id IS NOT NULL"), STOP_KEY, ["row_no"]
    )
    return deduplicated.withColumn(
        "location_type", F.expr("coalesce(nullif(location_type, ''), '0')")
    )


def with_coordinates(stops: DataFrame) -> DataFrame:
    """Add each stop's numeric ``latitude`` and ``longitude``, and a ``located`` flag for valid coordinates."""
    coordinates = {
        "latitude": parse_coordinate("stop_lat"),
        "longitude": parse_coordinate("stop_lon"),
    }
    return stops.withColumns(coordinates).withColumn(
        "located", has_valid_coordinates(F.col("latitude"), F.col("longitude"))
    )


def with_station_id(stops: DataFrame) -> DataFrame:
    """Add ``station_id``: the stop's direct parent (not resolved recursively), falling back to its own ID."""
    return stops.withColumn(
        "station_id", F.coalesce(null_if_empty("parent_station"), "stop_id")
    )


def station_ids(stops: DataFrame) -> DataFrame:
    """Return the stop-to-``station_id`` mapping, the only stop data needed in joins with the large tables."""
    return with_station_id(deduplicate_stops(stops)).select(*STOP_KEY, "station_id")


def map_stops_to_stations(
    df: DataFrame, stops: DataFrame, column: str = "station_id"
) -> DataFrame:
    """Replace each stop ID in ``column`` with its station ID."""
    station_lookup = station_ids(stops).toDF(FEED_ID_COL, column, "_station")
    return (
        df.join(station_lookup, [FEED_ID_COL, column])
        .withColumn(column, F.col("_station"))
        .select(df.columns)
    )


def get_station_details(stops: DataFrame) -> DataFrame:
    """Return the name and coordinates of every stop by ``station_id``, since any stop can be used as a station."""
    return with_coordinates(deduplicate_stops(stops)).selectExpr(
        FEED_ID_COL,
        "stop_id AS station_id",
        "stop_name AS station_name",
        "latitude",
        "longitude",
        "located",
    )


def with_station_details(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the name and coordinates of each row's station. They are null if the station is missing from ``stops``."""
    enriched = df.join(get_station_details(stops), STATION_KEY, "left")
    return enriched.withColumn("located", F.expr("coalesce(located, false)"))


def get_stop_stations(stops: DataFrame) -> DataFrame:
    """Return each stop with the ID, name and coordinates of its station."""
    enriched = with_station_details(station_ids(stops), stops)
    return enriched.select(
        *STOP_KEY, "station_id", "station_name", "latitude", "longitude", "located"
    )


def build_name_lookup(
    stops: DataFrame, rules: NameRules = DEFAULT_RULES.names
) -> DataFrame:
    """Compute the reduced name, display name and row count once per distinct stop name."""
    name_counts = (
        stops.where("stop_name IS NOT NULL")
        .groupBy("stop_name")
        .agg(F.count("*").alias("n_stops"))
    )
    return name_counts.select(
        "stop_name",
        reduce_name("stop_name", rules).alias("stop_name_red"),
        display_name("stop_name", rules).alias("display_name"),
        "n_stops",
    )


def normalize_stop_names(
    stops: DataFrame, rules: NameRules = DEFAULT_RULES.names
) -> DataFrame:
    """Return each stop with its ``station_id``, plus its own coordinates and names from ``build_name_lookup``."""
    stops_with_coordinates = with_coordinates(with_station_id(deduplicate_stops(stops)))
    enriched = stops_with_coordinates.join(
        build_name_lookup(stops, rules), "stop_name", "left"
    )
    return enriched.select(
        *STOP_KEY,
        "station_id",
        "latitude",
        "longitude",
        "stop_name_red",
        "display_name"
    )
