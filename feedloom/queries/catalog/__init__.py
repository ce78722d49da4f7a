"""Queries for the feed catalogue, the network report and regional aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import aggregates, catalog, report, summary
from feedloom.plans.catalog import save_catalog
from feedloom.plans.daily import save_network_summary
from feedloom.plans.publish import split_aggregates
from feedloom.plans.report import (
    read_network_report_csv,
    run_network_report,
    run_wide_report,
)
from feedloom.queries.inputs import (
    RUN_DATE,
    get_data_folder,
    load_catalog,
    load_service_day,
    load_stored_feeds,
    table,
)
from feedloom.schemas import CATALOG_ORDER, FEED_ID_COL
from feedloom.session import together
from feedloom.sources.scratch import materialize

WIDE_INFO_COLUMNS = (
    "resources_id resources_rowid title type licence publisher_type sub_types tags resources_format "
    "resources_schema_name resources_schema_version resources_filesize start_date end_date stops_count "
    "agency_name date_min_observed date_max_observed hors_periode nb_stops_observed nb_routes_observed"
).split()


def catalog_extract(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Flatten the portal's nested catalogue into a table of available timetable resources."""
    return save_catalog(
        get_data_folder(spark, data_dir),
        run_date,
        table(spark, tables_dir, "catalog_docs"),
    )


def duplicate_resources(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find resource IDs that appear more than once in the catalogue."""
    return catalog.duplicate_resources(load_catalog(spark, tables_dir, run_date))


def network_summary(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Summarize each valid feed's agencies, observed date range and size, and flag out-of-date feeds."""
    return save_network_summary(
        get_data_folder(spark, data_dir), run_date, load_stored_feeds(spark, tables_dir)
    )


def network_report(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Report each catalogued feed's declared and observed metadata, validity and regional aggregate."""
    folder = get_data_folder(spark, data_dir)
    together(
        spark,
        lambda: catalog_extract(spark, tables_dir, run_date, folder.root),
        lambda: network_summary(spark, tables_dir, run_date, folder.root),
    )
    return run_network_report(folder, run_date)


def network_report_csv(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Return the network report as read from its CSV export, with arrays and structs serialized as strings."""
    folder = get_data_folder(spark, data_dir)
    network_report(spark, tables_dir, run_date, folder.root)
    return read_network_report_csv(folder, run_date)


def wide_network_info(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Build the legacy report of each resource's licence, schema, size, tags and observed statistics."""
    folder = get_data_folder(spark, data_dir)
    network_summary(spark, tables_dir, run_date, folder.root)
    return run_wide_report(
        folder, run_date, table(spark, tables_dir, "catalog_docs")
    ).select(WIDE_INFO_COLUMNS)


def declared_vs_observed(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each feed's dates and size as declared in the catalogue with those observed in its files."""
    observed = summary.network_summary(load_stored_feeds(spark, tables_dir), run_date)
    return report.compare_declared_to_observed(
        load_catalog(spark, tables_dir, run_date), observed, run_date
    )


def _load_offer_columns(
    spark: SparkSession, tables_dir: str, run_date: date
) -> DataFrame:
    """Load the catalogue columns that link feeds to aggregates, materialized to avoid reparsing on each read."""
    columns = [
        *CATALOG_ORDER,
        "resources_id",
        "is_agregat",
        "categorie_geo",
        "offer_ids",
    ]
    return materialize(
        load_catalog(spark, tables_dir, run_date).select(columns), "offers"
    )


def aggregate_matches(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Match each feed to the regional aggregate that contains it, based on shared transport offers."""
    return aggregates.match_feeds_to_aggregates(
        _load_offer_columns(spark, tables_dir, run_date)
    )


def aggregate_offer_gaps(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report which networks in each aggregate are also published as standalone feeds and which are not."""
    return aggregates.find_offer_gaps(_load_offer_columns(spark, tables_dir, run_date))


def aggregate_content_overlap(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure how much each feed's stations and lines overlap with its matched aggregate."""

    def load_station_routes() -> DataFrame:
        df = load_service_day(spark, tables_dir, run_date).results().station_routes
        return materialize(
            df.select(FEED_ID_COL, "stop_name_red", "route_short_name"), "content"
        )

    return aggregates.compute_content_overlap(
        *together(
            spark,
            lambda: aggregate_matches(spark, tables_dir, run_date),
            load_station_routes,
        )
    )


def preferred_sources(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Select the source for each catalogued feed, either itself or its aggregate, to avoid processing data twice."""
    observed = summary.network_summary(load_stored_feeds(spark, tables_dir), run_date)
    return aggregates.select_preferred_sources(
        aggregate_matches(spark, tables_dir, run_date), observed
    )
