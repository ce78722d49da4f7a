"""Data quality checks that report to publishers the feed errors that silently drop or distort rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.geo import haversine_distance_metres
from feedloom.operators.screening import split_by_bloom_filter
from feedloom.operators.stops import (
    get_station_details,
    deduplicate_stops,
    with_coordinates,
    with_station_id,
)
from feedloom.operators.summary import union_all
from feedloom.schemas import (
    FEED_ID_COL,
    FEED_COLUMNS,
    ROUTE_TRIP_KEY,
    STATION_KEY,
    STOP_KEY,
    FeedTables,
)
from feedloom.sources.scratch import materialize

# Maps each foreign key to the columns it references.
FOREIGN_KEYS = {
    "stop_times.trip_id": ["trips.trip_id"],
    "stop_times.stop_id": ["stops.stop_id"],
    "stops.parent_station": ["stops.stop_id"],
    "trips.route_id": ["routes.route_id"],
    "trips.service_id": ["calendar.service_id", "calendar_dates.service_id"],
    "routes.agency_id": ["agency.agency_id"],
}

PRIMARY_KEYS = {
    "agency": ["agency_id"],
    "stops": ["stop_id"],
    "routes": ["route_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "calendar": ["service_id"],
    "calendar_dates": ["service_id", "date"],
}


def find_orphan_references(feeds: FeedTables) -> DataFrame:
    """Count orphan rows per feed and foreign key, omitting foreign keys that have none.

    Referencing and referenced ids are matched in one aggregation instead of six joins. Each table is scanned once,
    and only counts per distinct id are shuffled.
    """

    def unpivot_key_columns(table: str) -> DataFrame:
        stack_args = [
            f"'{foreign_key}', {column.partition('.')[2]}, {column == foreign_key}"
            for foreign_key, referenced_cols in FOREIGN_KEYS.items()
            for column in [foreign_key, *referenced_cols]
            if column.startswith(f"{table}.")
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (reference, value, is_use)"
        return getattr(feeds, table).selectExpr(FEED_ID_COL, stack_expr)

    return (
        union_all(*map(unpivot_key_columns, FEED_COLUMNS))
        .where("value != ''")
        .groupBy(FEED_ID_COL, "reference", "value")
        .agg(F.expr("count_if(is_use) AS n_uses"), F.expr("bool_and(is_use) AS orphan"))
        .groupBy(FEED_ID_COL, "reference")
        .agg(
            F.expr("sum(n_uses) AS n_checked"),
            F.expr("sum(n_uses) FILTER (WHERE orphan) AS n_orphans"),
            F.expr("count_if(orphan) AS n_values"),
            F.expr("min(value) FILTER (WHERE orphan) AS first_value"),
        )
        .where("n_values > 0")
    )


def find_key_conflicts(feeds: FeedTables) -> DataFrame:
    """Count null primary keys, exact duplicate rows, and keys with conflicting rows, per feed and table.

    Keys that differ only in a numeric last column, such as a trip's stop sequence, are counted with a 64-bit bitmap
    per ``word``. Full rows are compared only for words that have more rows than distinct keys.
    """

    def encode_primary_key(table: str) -> DataFrame:
        *leading_cols, last_col = key_cols = PRIMARY_KEYS[table]
        non_key_cols = [
            column for column in FEED_COLUMNS[table] if column not in key_cols
        ]
        numeric_part = F.when(
            F.col(last_col).rlike(r"\A(?:0|[1-9][0-9]{0,8})\z"),
            F.col(last_col).cast("int"),
        )
        string_parts = F.array(
            *leading_cols, F.when(F.isnull("number"), F.col(last_col))
        )
        word_key = F.struct(
            string_parts.alias("texts"), F.expr("number div 64 AS block")
        )
        return (
            getattr(feeds, table)
            .withColumn("number", numeric_part)
            .select(
                FEED_ID_COL,
                F.lit(table).alias("table_name"),
                F.when(
                    F.expr(
                        " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
                    ),
                    word_key,
                ).alias("word"),
                F.expr("shiftleft(1L, zeroifnull(number) % 64) AS bit"),
                F.array(*non_key_cols).alias("rest"),
            )
        )

    encoded_df = union_all(*map(encode_primary_key, PRIMARY_KEYS))
    group_cols = [FEED_ID_COL, "table_name"]
    word_stats = encoded_df.groupBy(*group_cols, "word").agg(
        F.expr("count(*) AS n_rows"), F.expr("bit_count(bit_or(bit)) AS n_keys")
    )
    word_stats = materialize(word_stats, "key-words")
    table_stats = word_stats.groupBy(group_cols).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(if(word IS NULL, n_rows, 0)) AS n_null_keys"),
        F.expr("sum(if(word IS NULL, 0, n_keys)) AS n_keys"),
    )
    # Bloom filter false positives are harmless: all rows of the word pass together and add nothing to either count.
    possible_dup_df, _ = split_by_bloom_filter(
        encoded_df, word_stats.where("n_rows > n_keys"), F.xxhash64(*group_cols, "word")
    )
    violation_counts = (
        possible_dup_df.where("word IS NOT NULL")
        .groupBy(*group_cols, "word", "bit", "rest")
        .count()
        .groupBy(*group_cols, "word", "bit")
        .agg(F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_versions"))
        .groupBy(group_cols)
        .agg(
            F.expr("sum(n_rows - n_versions) AS n_repeats"),
            F.expr("count_if(n_versions > 1) AS n_conflicts"),
        )
    )
    return table_stats.join(violation_counts, group_cols, "left").fillna(
        0, ["n_repeats", "n_conflicts"]
    )


def find_stop_coordinate_issues(
    stops: DataFrame, max_distance_metres: float = 500.0
) -> DataFrame:
    """Return stops whose own coordinates are missing, invalid, or implausibly far from their station."""
    stations = get_station_details(stops).where("located")
    stations = stations.selectExpr(
        *STATION_KEY, "latitude AS station_lat", "longitude AS station_lon"
    )
    distance = F.when(
        F.col("located"),
        haversine_distance_metres(
            "latitude", "longitude", "station_lat", "station_lon"
        ),
    )
    issue = (
        F.when(
            F.expr("(trim(stop_lat) != '' AND trim(stop_lon) != '') IS NOT TRUE"),
            "missing",
        )
        .when(F.expr("latitude IS NULL OR longitude IS NULL"), "malformed")
        .when(F.expr("latitude = 0 AND longitude = 0"), "zero")
        .when(F.expr("NOT located"), "out of range")
        .when(F.col("metres") > max_distance_metres, "far from station")
    )
    return (
        with_station_id(with_coordinates(deduplicate_stops(stops)))
        .join(stations, STATION_KEY, "left")
        .withColumn("metres", distance)
        .select(*STOP_KEY, issue.alias("issue"), "stop_lat", "stop_lon", "metres")
        .where("issue IS NOT NULL")
    )


def find_trip_time_issues(hops: DataFrame, max_speed_kmh: float = 350.0) -> DataFrame:
    """Return runs with a hop that has a negative duration or exceeds ``max_speed_kmh``.

    Timetables are often rounded to whole minutes, so speeds are computed with a minimum duration of one minute.
    """
    return (
        hops.withColumn(
            "kmh",
            F.expr("if(duration >= 0, 3.6D * metres / greatest(duration, 60), NULL)"),
        )
        .withColumn("too_fast", F.col("kmh") > max_speed_kmh)
        .groupBy(ROUTE_TRIP_KEY)
        .agg(
            F.expr("count(*) AS n_hops"),
            F.expr("count_if(duration IS NULL) AS n_untimed"),
            F.expr("count_if(duration < 0) AS n_backwards"),
            F.expr("count_if(too_fast) AS n_too_fast"),
            F.expr(
                "min(position) FILTER (WHERE duration < 0 OR too_fast) AS first_position"
            ),
            F.expr("max(kmh) AS max_kmh"),
        )
        .where("first_position IS NOT NULL")
    )
