"""Backfill the national tables for multiple dates in one query plan.

Feeds are independent until deduplication, so each daily snapshot of a feed is processed as a separate feed with the
ID ``<date>/<dataset_id>``. This keeps the number of Spark jobs constant regardless of the number of dates.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.ids import resource_dataset_id
from feedloom.operators.ingest import get_latest_archives, unpack
from feedloom.operators.national import national_stops
from feedloom.operators.station_routes import SCHEMA
from feedloom.operators.validation import add_missing_feeds
from feedloom.plans import outputs
from feedloom.plans.progress import process_archives
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.schemas import FEED_ID_COL
from feedloom.session import together
from feedloom.sources.folder import DataFolder
from feedloom.sources.scratch import scratch_scope

_DATE_LENGTH = len("YYYY-MM-DD")


def backfill(
    folder: DataFolder,
    archives: DataFrame,
    dates: Sequence[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the national and status tables for ``dates``, defaulting to all dates in a ``feed_archives`` table.

    Each date uses only its own archives, and its tables are committed atomically. Returns the national rows for all
    dates in the folder after the backfill.
    """
    if dates is None:
        dates = [
            day for (day,) in archives.select("date_extraction").distinct().collect()
        ]  # One row per commit.
    latest_archives = get_latest_archives(
        archives.where(F.col("date_extraction").isin(*dates))
    )
    dated_archives = latest_archives.select(
        _dated_feed_id("date_extraction", FEED_ID_COL), "content"
    )
    with scratch_scope(folder.spark), folder.drafting() as drafts:
        results = process_archives(
            unpack(dated_archives), _extract_date_prefix().cast("date"), rules
        )
        catalog = drafts.read_all(
            outputs.CATALOG, "resources_extract_date string, resources_id bigint", dates
        )
        expected_feeds = catalog.select(
            _dated_feed_id("resources_extract_date", resource_dataset_id())
        )
        status = _restore_original_ids(
            add_missing_feeds(results.status, expected_feeds)
        )
        station_routes = _restore_original_ids(
            results.station_routes, "stop_id", "route_id", "agency_id"
        )
        together(
            folder.spark,
            partial(drafts.save_dates, outputs.FEED_STATUS, dates, status),
            partial(drafts.save_dates, outputs.STATION_ROUTES, dates, station_routes),
        )
        saved_routes = drafts.read_all(
            outputs.STATION_ROUTES, SCHEMA, dates
        ).withColumn("run_date", F.col("date_extraction"))
        drafts.save_dates(
            outputs.NATIONAL_STOPS,
            dates,
            national_stops(saved_routes, rules, within=["run_date"]),
        )
        for day in dates:
            # The backfill overwrites the output of earlier refreshes, so the next refresh must start from scratch.
            drafts.current(day).tables.pop(outputs.REFRESHED_ARCHIVES, None)
    return folder.read_all(outputs.NATIONAL_STOPS, SCHEMA)


def _dated_feed_id(date_column: str, feed_id: Column | str) -> Column:
    return F.concat(F.col(date_column).cast("string"), F.lit("/"), feed_id).alias(
        FEED_ID_COL
    )


def _extract_date_prefix() -> Column:
    return F.left(FEED_ID_COL, F.lit(_DATE_LENGTH))


def _restore_original_ids(df: DataFrame, *prefixed_columns: str) -> DataFrame:
    """Extract the date prefix into ``run_date`` and strip it from the feed ID and ``prefixed_columns``."""
    original_ids = {
        name: F.substr(name, F.lit(_DATE_LENGTH + 2))
        for name in [FEED_ID_COL, *prefixed_columns]
    }
    return df.withColumn("run_date", _extract_date_prefix()).withColumns(original_ids)
