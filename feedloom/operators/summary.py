"""Per-feed summaries computed from the feed files, and totals for a pipeline run."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.ids import resource_dataset_id, resource_of_feed
from feedloom.functions.times import out_of_period
from feedloom.operators.ranking import first_per_key
from feedloom.operators.validation import get_accepted_feeds
from feedloom.schemas import FEED_ID_COL, FEED_TABLES, FeedTables

RUN_COUNT_COLUMNS = [
    "n_station_routes",
    "n_national_rows",
    "n_matched",
    "n_failed_downloads",
]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def network_summary(feeds: FeedTables, run_date: date) -> DataFrame:
    """Summarize the agencies, observed period and size of each feed that has the required files and columns.

    The period spans all dates in both calendar tables, compared as strings. ``hors_periode`` is true if the run date
    is outside it. The five tables are unioned into one aggregation, which shuffles only a few rows per feed.
    """
    combined = union_all(
        feeds.agency.select(FEED_ID_COL, "agency_name"),
        feeds.calendar.select(
            FEED_ID_COL, F.explode(F.array("start_date", "end_date")).alias("date")
        ),
        feeds.calendar_dates.select(FEED_ID_COL, "date"),
        feeds.stops.groupBy(FEED_ID_COL).agg(F.count("*").alias("n_stops")),
        feeds.routes.select(FEED_ID_COL, F.lit(1).alias("n_routes")),
    )
    feed_stats = combined.groupBy(FEED_ID_COL).agg(
        F.expr("sort_array(collect_set(agency_name)) AS names"),
        F.expr("min(date) AS date_min_observed"),
        F.expr("max(date) AS date_max_observed"),
        F.expr("sum(n_stops) AS n_stops"),
        F.expr("sum(n_routes) AS n_routes"),
    )
    period_bounds = [F.col("date_min_observed"), F.col("date_max_observed")]
    return (
        get_accepted_feeds(feeds.feed_headers)
        .join(feed_stats, FEED_ID_COL, "left")
        .select(
            FEED_ID_COL,
            resource_of_feed(F.col(FEED_ID_COL)).alias("resources_id"),
            F.expr(
                "if(array_contains(headers.agency, 'agency_name'), concat_ws(', ', names), NULL) AS agency_name"
            ),
            *period_bounds,
            out_of_period(run_date, *period_bounds).alias("hors_periode"),
            F.expr("zeroifnull(n_stops) AS nb_stops_observed"),
            F.expr("zeroifnull(n_routes) AS nb_routes_observed"),
        )
    )


def key_summary_by_resource(summary: DataFrame) -> DataFrame:
    """Key the summary by catalog resource ID, keeping the lowest feed ID on collisions such as "007" and "7"."""
    return first_per_key(
        summary.where("resources_id IS NOT NULL"), ["resources_id"], [FEED_ID_COL]
    ).drop(FEED_ID_COL)


def count_table_rows(feeds: FeedTables) -> DataFrame:
    """Count rows per feed and table."""
    tagged_tables = [
        getattr(feeds, name).select(FEED_ID_COL, F.lit(name).alias("table_name"))
        for name in FEED_TABLES
    ]
    return (
        union_all(*tagged_tables)
        .groupBy(FEED_ID_COL, "table_name")
        .agg(F.count("*").alias("n_rows"))
    )


def feed_counts(
    status: DataFrame,
    station_routes: DataFrame,
    national: DataFrame,
    matches: DataFrame | None = None,
    downloads: DataFrame | None = None,
) -> DataFrame:
    """Add ``RUN_COUNT_COLUMNS`` to each feed's status: rows produced, rows retained, and two 0/1 flags."""
    counter_inputs = {
        "n_station_routes": station_routes.select(FEED_ID_COL),
        "n_national_rows": national.select(FEED_ID_COL),
    }
    if matches is not None:
        counter_inputs["n_matched"] = (
            matches.where("agregat_resources_id IS NOT NULL")
            .select(resource_dataset_id())
            .distinct()
        )
    if downloads is not None:
        counter_inputs["n_failed_downloads"] = downloads.where("NOT downloaded").select(
            resource_dataset_id()
        )
    tagged_rows = union_all(
        *(df.withColumn("counter", F.lit(name)) for name, df in counter_inputs.items())
    )
    counts = tagged_rows.groupBy(FEED_ID_COL).agg(
        *(
            F.expr(f"count_if(counter = '{name}') AS {name}")
            for name in RUN_COUNT_COLUMNS
        )
    )
    return status.join(counts, FEED_ID_COL, "left").fillna(0, RUN_COUNT_COLUMNS)


def run_summary(counts: DataFrame) -> DataFrame:
    """Aggregate ``feed_counts`` output by result, and append a "total" row covering all feeds."""
    aggregations = [
        F.expr("count(*) AS n_feeds"),
        *(F.expr(f"zeroifnull(sum({name})) AS {name}") for name in RUN_COUNT_COLUMNS),
    ]
    return (
        counts.groupBy("result")
        .agg(*aggregations)
        .unionByName(counts.select(F.lit("total").alias("result"), *aggregations))
    )
