"""Per-feed processing for the daily pipeline, checkpointed in batches so that an interrupted run can resume.

Spark already recovers from executor failures. These checkpoints cover application failures in runs that are too
long to restart, and reruns in which only a few feeds have changed.

Each batch has two separately committed steps: its archives are parsed into the raw and consolidated tables, then the
consolidated tables are processed into results. The steps are pipelined (one batch is parsed while the previous one is
processed), so stragglers in either step do not leave cores idle. Batch output is later published without being rewritten.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.ingest import Unpacked, unpack
from feedloom.operators.raw_tables import build_national_schema, unprefix_ids
from feedloom.operators.service_day import FeedResults, ServiceDay
from feedloom.plans import ingest, outputs
from feedloom.plans.ingest import CONSOLIDATED_TABLES, in_progress
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.schemas import FEED_ID_COL, FEED_COLUMNS
from feedloom.session import together
from feedloom.sources.folder import DataFolder
from feedloom.sources.scratch import scratch_scope
from feedloom.sources.versions import Version, VersionLog, get_part_name

# Minimum number of batches. Large runs use more, based on ``ingest.BATCH_BYTES``.
DEFAULT_BATCHES = 2

_RESULT_TABLES = [outputs.FEED_STATUS, outputs.STATION_ROUTES]
# Version metadata keys: the processed batches, and a hash of the rules used to process them.
_PROCESSED, _RULES = "processed", "rules"


def process_archives(
    unpacked: Unpacked, run_date: date | Column, rules: Rules = DEFAULT_RULES
) -> FeedResults:
    """Return a status for every unpacked archive, and the station routes of those processed successfully."""
    results = ServiceDay(unpacked.feeds(), run_date, rules).results()
    return FeedResults(
        results.status.unionByName(unpacked.rejected()), results.station_routes
    )


@dataclass(frozen=True)
class ProcessedFeeds:
    """The ``saved`` version holding the output for all landed feeds, and the batches ``reused`` from earlier attempts."""

    saved: Version
    reused: list[str]

    def inventory(self) -> DataFrame:
        return self.saved.read(in_progress(outputs.INVENTORY))

    def unpacked(self) -> Unpacked:
        """Return the feed tables as parsed from their archives."""
        return _read_parsed_feeds(self.saved)

    def results(self) -> FeedResults:
        return FeedResults(
            *(self.saved.read(in_progress(table)) for table in _RESULT_TABLES)
        )

    def state(self) -> DataFrame:
        """Return each feed's ``result``, saved ``n_stop_times`` and ``n_station_routes`` counts, and ``reused`` flag."""
        results = self.results()
        stop_time_counts = ingest.read_raw_row_counts(
            self.saved, "stop_times"
        ).withColumnRenamed("n_rows", "n_stop_times")
        route_counts = results.station_routes.groupBy(FEED_ID_COL).agg(
            F.count("*").alias("n_station_routes")
        )
        state = (
            results.status.join(stop_time_counts, FEED_ID_COL)
            .join(route_counts, FEED_ID_COL, "left")
            .fillna(0, ["n_stop_times", "n_station_routes"])
        )
        return state.withColumn("reused", F.col("part").isin(self.reused)).drop("part")


def process_pending_archives(
    folder: DataFolder,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    batches: int = DEFAULT_BATCHES,
    open_archives: Callable[[DataFrame], Unpacked] = unpack,
) -> ProcessedFeeds:
    """Process the landed archives that no earlier attempt completed, committing them in ``batches`` or more batches.

    Feeds whose file has changed are reprocessed, and feeds whose file was deleted are removed. If the ``rules``
    have changed, all feeds are reprocessed without unpacking their archives again.
    """
    if batches < 1:
        raise ValueError("A run has at least one batch.")
    version_log = folder.versions(run_date)
    reused = _reconcile_processed_batches(version_log, rules)

    def process_parsed_batches(version: Version) -> None:
        for part in ingest.list_parsed_parts(version):
            if part not in version.notes.get(_PROCESSED, ()):
                _process_batch(version_log, part, run_date, rules)

    ingest.consolidate_parsed(folder, run_date)
    with scratch_scope(folder.spark):
        for archives in ingest.plan_pending_batches(folder, run_date, batches):
            parse_next_batch = partial(
                ingest.parse_batch,
                folder,
                run_date,
                archives,
                open_archives,
                consolidated=True,
            )
            together(
                folder.spark,
                partial(process_parsed_batches, version_log.version()),
                parse_next_batch,
            )
    process_parsed_batches(version_log.version())
    return ProcessedFeeds(version_log.version(), reused)


def _hash_rules(rules: Rules) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()


def _reconcile_processed_batches(version_log: VersionLog, rules: Rules) -> list[str]:
    """Return the batches already processed with these rules, invalidating any results computed with different rules."""
    with version_log.drafting() as draft:
        if draft.notes.get(_PROCESSED) and draft.notes[_RULES] != _hash_rules(rules):
            del draft.notes[_PROCESSED]
            for table in _RESULT_TABLES:
                draft.tables.pop(in_progress(table), None)
    return draft.notes.get(_PROCESSED, [])


def _process_batch(
    version_log: VersionLog, part: str, run_date: date, rules: Rules
) -> None:
    with scratch_scope(version_log.spark), version_log.drafting() as draft:
        results = process_archives(_read_parsed_feeds(draft, part), run_date, rules)
        result_tables = zip(_RESULT_TABLES, [results.status, results.station_routes])
        together(
            version_log.spark,
            *(
                partial(draft.save, in_progress(name), df, append=True)
                for name, df in result_tables
            )
        )
        draft.notes.update(
            {
                _PROCESSED: [*draft.notes.get(_PROCESSED, ()), part],
                _RULES: _hash_rules(rules),
            }
        )


def _read_parsed_feeds(version: Version, part: str | None = None) -> Unpacked:
    """Read one batch, or all batches, from the consolidated tables, with the feed prefix removed from IDs."""
    inventory, parsed_parts = version.read(
        in_progress(outputs.INVENTORY)
    ), ingest.list_parsed_parts(version)
    inventory = inventory if part is None else inventory.where(F.col("part") == part)

    def read_table(name: str) -> DataFrame:
        table = in_progress(CONSOLIDATED_TABLES[name])
        paths_by_part = {
            get_part_name(path): path
            for path in (version.paths(table) if version.has(table) else ())
        }
        read_parquet = version.log.spark.read.schema(
            build_national_schema(name, FEED_COLUMNS[name])
        ).parquet
        if part is None or part in paths_by_part:
            return read_parquet(
                *(paths_by_part.values() if part is None else [paths_by_part[part]])
            )
        # The batch has no dedicated part, e.g. because its part was rewritten to remove feeds that had changed.
        return read_parquet(
            *(
                path
                for part_name, path in paths_by_part.items()
                if part_name not in parsed_parts
            )
        ).join(inventory, FEED_ID_COL, "left_semi")

    return Unpacked(
        inventory,
        {name: unprefix_ids(read_table(name)) for name in CONSOLIDATED_TABLES},
    )
