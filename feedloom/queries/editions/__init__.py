"""Change detection and incremental updates across versions of the feeds and the catalogue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import changes
from feedloom.operators.ingest import get_latest_archives, read_accepted_table
from feedloom.plans import editions, outputs
from feedloom.plans.catalog import merge_catalog_history
from feedloom.plans.daily import save_national_table
from feedloom.plans.releases import ReleaseStore
from feedloom.queries.inputs import (
    RUN_DATE,
    get_data_folder,
    load_service_day,
    load_stored_feeds,
    table,
)
from feedloom.schemas import FEED_ID_COL, LINE_NUMBER_COL
from feedloom.sources.scratch import materialize


def catalog_history(
    spark: SparkSession, tables_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Build the version history of each catalogued resource across snapshots, with validity periods."""
    return merge_catalog_history(
        get_data_folder(spark, data_dir), table(spark, tables_dir, "catalog_docs")
    )


def archive_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect whether each download differs from the feed's previous one, so unchanged feeds can be skipped."""
    return changes.detect_archive_changes(table(spark, tables_dir, "feed_archives"))


def stop_changes(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Detect stops added, removed, renamed or moved between a feed's stored edition and its new archive."""
    archives = table(spark, tables_dir, "feed_archives").where(
        F.col("date_extraction") == run_date
    )
    new_stops = read_accepted_table(
        get_latest_archives(archives).select(FEED_ID_COL, "content"), "stops"
    ).withColumnRenamed(LINE_NUMBER_COL, "row_no")
    old_stops = table(spark, tables_dir, "stops")
    return changes.detect_stop_changes(
        old_stops, materialize(new_stops.select(old_stops.columns), "new-stops")
    )


def upsert_feed_tables(
    spark: SparkSession, tables_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Upsert archives into the stored tables by feed, keeping the last valid edition if a download is invalid."""
    store = editions.FeedStore(spark, f"{get_data_folder(spark, data_dir).root}/feeds")
    store.load(load_stored_feeds(spark, tables_dir))
    store.merge(table(spark, tables_dir, "feed_archives"))
    return store.contents()


def refresh_national_stops(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Refresh the national table of the stored feeds from their latest archives and return the changes."""
    folder = get_data_folder(spark, data_dir)
    if not folder.has(outputs.NATIONAL_STOPS, run_date):
        save_national_table(
            folder, run_date, load_service_day(spark, tables_dir, run_date).results()
        )
    return editions.refresh_national_stops(
        folder, run_date, table(spark, tables_dir, "feed_archives")
    )


def snapshot_retention(
    spark: SparkSession, tables_dir: str, keep: int = 2, data_dir: str | None = None
) -> DataFrame:
    """Publish one atomic version of the timetable tables per extraction date and expire all but the latest versions."""
    releases = ReleaseStore(
        spark, f"{get_data_folder(spark, data_dir).root}/{outputs.RELEASES}"
    )
    releases.load(load_stored_feeds(spark, tables_dir))
    releases.publish_all(table(spark, tables_dir, "feed_archives"))
    releases.expire(keep)
    return releases.contents()
