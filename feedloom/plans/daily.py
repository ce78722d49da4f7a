"""Daily pipeline: build the national table and its supporting tables from a run date's catalog and archives."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from feedloom.functions.ids import resource_dataset_id
from feedloom.operators.aggregates import match_feeds_to_aggregates
from feedloom.operators.ingest import Unpacked, unpack
from feedloom.operators.national import build_national_stops_prefiltered
from feedloom.operators.service_day import FeedResults
from feedloom.operators.station_routes import SCHEMA
from feedloom.operators.summary import feed_counts, network_summary, run_summary
from feedloom.operators.validation import add_missing_feeds
from feedloom.plans import ingest, outputs
from feedloom.plans.catalog import save_catalog
from feedloom.plans.download import download_feeds, land_received
from feedloom.plans.progress import (
    DEFAULT_BATCHES,
    ProcessedFeeds,
    process_pending_archives,
)
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.schemas import FeedTables
from feedloom.session import together
from feedloom.sources.folder import DataFolder
from feedloom.sources.scratch import scratch_scope
from feedloom.sources.transports import Transport
from feedloom.sources.versions import DraftVersion, ExpiryResult


@dataclass(frozen=True)
class DailyRunResult:
    """Output of a daily run: the ``national`` table, the processed ``feeds`` and any ``expired`` versions."""

    national: DataFrame
    feeds: ProcessedFeeds
    expired: ExpiryResult | None


def save_national_table(
    folder: DataFolder,
    run_date: date,
    results: FeedResults,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save the feed statuses and station routes, then deduplicate the saved routes into the national table.

    Feeds that are in the run date's saved catalog but have no status are recorded as ``not found``.
    """
    with folder.drafting() as draft_folder:
        draft_folder.save(outputs.STATION_ROUTES, run_date, results.station_routes)
        _save_status_and_national(draft_folder.current(run_date), results.status, rules)
    return folder.read(outputs.NATIONAL_STOPS, run_date, SCHEMA)


def _save_status_and_national(
    draft: DraftVersion, status: DataFrame, rules: Rules
) -> None:
    if draft.has(outputs.CATALOG):
        status = add_missing_feeds(
            status, draft.read(outputs.CATALOG).select(resource_dataset_id())
        )
    # This overwrites the results of earlier refreshes, so the next refresh must start from scratch.
    draft.tables.pop(outputs.REFRESHED_ARCHIVES, None)
    station_routes = draft.read(outputs.STATION_ROUTES)
    together(
        draft.log.spark,
        lambda: draft.save(
            outputs.NATIONAL_STOPS,
            build_national_stops_prefiltered(station_routes, rules),
        ),
        partial(draft.save, outputs.FEED_STATUS, status),
    )


def save_network_summary(
    folder: DataFolder, run_date: date, feeds: FeedTables
) -> DataFrame:
    return folder.write(
        outputs.NETWORK_SUMMARY, run_date, network_summary(feeds, run_date)
    )


def close_run(folder: DataFolder, run_date: date) -> DataFrame:
    """Save per-feed counts and per-status totals computed from the run date's tables, and return the totals."""
    catalog = folder.read_if_saved(outputs.CATALOG, run_date)
    counts = feed_counts(
        folder.read(outputs.FEED_STATUS, run_date),
        folder.read(outputs.STATION_ROUTES, run_date, SCHEMA),
        folder.read(outputs.NATIONAL_STOPS, run_date, SCHEMA),
        matches=None if catalog is None else match_feeds_to_aggregates(catalog),
        downloads=folder.read_if_saved(outputs.DOWNLOAD_STATUS, run_date),
    )
    counts = folder.write(outputs.FEED_COUNTS, run_date, counts)
    return folder.report(outputs.RUN_SUMMARY, run_date, run_summary(counts))


def land_inputs(
    folder: DataFolder,
    run_date: date,
    catalog_docs: DataFrame | None = None,
    transport: Transport | None = None,
    received: DataFrame | None = None,
    redownload: bool = False,
) -> None:
    """Save the catalog, land the ``received`` archives, and download the catalog's archives via ``transport``."""
    jobs = {}
    if catalog_docs is not None:
        jobs["catalog"] = partial(save_catalog, folder, run_date, catalog_docs)
    if received is not None:
        jobs["landed"] = partial(land_received, folder, run_date, received, redownload)
    job_results = dict(zip(jobs, together(folder.spark, *jobs.values())))
    if transport is not None and "catalog" in job_results:
        download_feeds(folder, run_date, job_results["catalog"], transport, redownload)


def _publish(
    folder: DataFolder, run_date: date, feeds: ProcessedFeeds, rules: Rules
) -> None:
    """Publish all of the run's tables atomically as one version. Only cross-feed tables are written here."""
    unpacked = feeds.unpacked()
    with scratch_scope(folder.spark), folder.drafting() as draft_folder:
        draft = draft_folder.current(run_date)
        draft.let_go()
        ingest.publish(draft, [outputs.STATION_ROUTES])

        def save_results() -> None:
            _save_status_and_national(draft, feeds.results().status, rules)
            close_run(draft_folder, run_date)

        together(
            folder.spark,
            save_results,
            lambda: save_network_summary(draft_folder, run_date, unpacked.feeds()),
            lambda: ingest.publish_consolidated(draft, unpacked.headers()),
            partial(ingest.publish_raw_tables, draft),
        )


def run_daily(
    folder: DataFolder,
    run_date: date,
    *,
    catalog_docs: DataFrame | None = None,
    transport: Transport | None = None,
    received: DataFrame | None = None,
    redownload: bool = False,
    rules: Rules = DEFAULT_RULES,
    batches: int = DEFAULT_BATCHES,
    open_archives: Callable[[DataFrame], Unpacked] = unpack,
    keep_versions: int | None = None,
) -> DailyRunResult:
    """Run the pipeline end to end for one date. A rerun overwrites only that date and skips completed feeds.

    Every archive in the date's folder after ``land_inputs`` is processed, so the catalog is optional and manually
    added archives are included. An invalid feed gets a status and does not fail the run. Per-feed processing is
    committed in ``batches``, so an interrupted run loses at most one batch. The date's tables are then published
    atomically. If ``keep_versions`` is set, only that many of the date's versions are retained at the end.
    """
    with scratch_scope(folder.spark), folder.drafting() as draft_folder:
        land_inputs(
            draft_folder, run_date, catalog_docs, transport, received, redownload
        )
        draft_folder.current(run_date).hold_back()
    feeds = process_pending_archives(folder, run_date, rules, batches, open_archives)
    _publish(folder, run_date, feeds, rules)
    expired = (
        None
        if keep_versions is None
        else folder.versions(run_date).expire(keep_versions)
    )
    return DailyRunResult(
        folder.read(outputs.NATIONAL_STOPS, run_date, SCHEMA), feeds, expired
    )
