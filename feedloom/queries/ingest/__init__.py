"""Download and ingestion queries. Downloads are served from ``feed_archives``, so no network access is needed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import ingest, raw_tables
from feedloom.plans import download, outputs
from feedloom.plans import ingest as ingest_jobs
from feedloom.plans.backfill import backfill
from feedloom.plans.daily import run_daily
from feedloom.plans.legacy import run_legacy
from feedloom.queries.inputs import (
    RUN_DATE,
    get_data_folder,
    load_catalog,
    load_stored_feeds,
    table,
)
from feedloom.schemas import FEED_ID_COL, FEED_COLUMNS
from feedloom.sources.scratch import materialize
from feedloom.sources.transports import Mirror


def daily_national_run(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
    redownload: bool = False,
) -> DataFrame:
    """Run the main job: build the national table and all auxiliary tables from a date's catalogue and archives."""
    return run_daily(
        get_data_folder(spark, data_dir),
        run_date,
        catalog_docs=table(spark, tables_dir, "catalog_docs"),
        received=table(spark, tables_dir, "feed_archives"),
        redownload=redownload,
    ).national


def legacy_national_run(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Run the main job with the legacy calendar, name and main-mode rules to reproduce historical tables."""
    return run_legacy(
        get_data_folder(spark, data_dir),
        run_date,
        catalog_docs=table(spark, tables_dir, "catalog_docs"),
        received=table(spark, tables_dir, "feed_archives"),
    )


def backfill_snapshots(
    spark: SparkSession, tables_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Backfill the national table for every date that has archives, to track service across runs."""
    snapshots = backfill(
        get_data_folder(spark, data_dir), table(spark, tables_dir, "feed_archives")
    )
    line_cols = ["stop_name_red", "route_short_name", "route_type", "freq_ppm_max"]
    return snapshots.select(
        "date_extraction",
        FEED_ID_COL,
        "stop_id",
        "route_id",
        *line_cols,
        "latitude",
        "longitude"
    )


def download_feeds(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
    redownload: bool = False,
) -> DataFrame:
    """Download each catalogued feed's archive, with a fallback URL, and return one status per resource."""
    catalog = load_catalog(spark, tables_dir, run_date)
    mirror = Mirror.of_date(table(spark, tables_dir, "feed_archives"), run_date)
    return download.download_feeds(
        get_data_folder(spark, data_dir), run_date, catalog, mirror, redownload
    )


def ingest_feeds(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Land, parse and validate a date's archives, save their raw tables and return one status per feed."""
    folder = get_data_folder(spark, data_dir)
    landed = download.land_received(
        folder, run_date, table(spark, tables_dir, "feed_archives"), redownload=True
    )
    return landed.select(FEED_ID_COL, "archive_id").join(
        ingest_jobs.ingest_feeds(folder, run_date), FEED_ID_COL, "right"
    )


def consolidate_feed_tables(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Consolidate the raw tables of all feeds into seven national tables and profile their columns."""
    folder = get_data_folder(spark, data_dir)
    ingest_feeds(spark, tables_dir, run_date, folder.root)
    column_usage = raw_tables.count_column_usage(
        folder.read(outputs.RAW_HEADERS, run_date)
    )
    return raw_tables.profile_columns(
        ingest_jobs.consolidate(folder, run_date), column_usage
    )


def raw_tables_snapshot(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Snapshot the valid stored feeds with national IDs and lineage columns, and return the saved stop times."""
    snapshot = ingest_jobs.snapshot_stored_feeds(
        get_data_folder(spark, data_dir), run_date, load_stored_feeds(spark, tables_dir)
    )
    return snapshot["stop_times"].select(
        *raw_tables.LINEAGE_COLUMNS, *FEED_COLUMNS["stop_times"]
    )


def _build_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.inspect_archives(
        table(spark, tables_dir, "feed_archives").select(
            "archive_id", FEED_ID_COL, "content"
        )
    )


def archive_manifest(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """List the timetable files in each archive, with normalized headers and row counts."""
    inventory = materialize(_build_inventory(spark, tables_dir), "inventory")
    errors = ingest.read_errors(inventory, "archive_id", FEED_ID_COL)
    get_data_folder(spark, data_dir).write(outputs.ARCHIVE_ERRORS, run_date, errors)
    manifest = ingest.build_manifest(inventory, "archive_id", FEED_ID_COL)
    return manifest.select(
        "archive_id", "table_name", FEED_ID_COL, "member_path", "column_names", "n_rows"
    )


def archive_read_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the read errors for archives and their member files."""
    return ingest.read_errors(
        _build_inventory(spark, tables_dir), "archive_id", FEED_ID_COL
    )


def consolidated_stops(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the national raw stops table from all valid archives, regardless of headers, quoting and encoding."""
    archives = table(spark, tables_dir, "feed_archives").where(
        F.col("date_extraction") == run_date
    )
    stops = ingest.read_accepted_table(
        ingest.get_latest_archives(archives).select(FEED_ID_COL, "content"), "stops"
    )
    return raw_tables.pack_extra_stop_columns(raw_tables.to_raw_table(stops, run_date))
