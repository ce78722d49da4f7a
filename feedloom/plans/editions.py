"""Maintain the latest valid edition of each feed and keep the national table in sync with it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.ingest import Unpacked, member_row_count, unpack
from feedloom.operators.national import (
    national_changes,
    build_national_stops_prefiltered,
)
from feedloom.operators.ranking import first_per_key
from feedloom.operators.station_routes import SCHEMA
from feedloom.operators.summary import count_table_rows
from feedloom.operators.validation import ACCEPTED
from feedloom.plans import outputs
from feedloom.plans.progress import process_archives
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.schemas import FEED_ID_COL, STORED_SCHEMAS, FeedTables
from feedloom.session import together
from feedloom.sources.batch_log import BatchLog
from feedloom.sources.folder import DataFolder
from feedloom.sources.scratch import materialize, materialize_with_count, scratch_scope

# Order archives by extraction date, then by arrival, so late-arriving data never supersedes a more recent date.
RECENCY_COLUMNS = ["date_extraction", "archive_id"]

VALIDATION_SCHEMA = """dataset_id string, date_extraction date, archive_id bigint, result string, error string,
                    n_stops bigint, n_stop_times bigint"""
_SCHEMAS = {
    **STORED_SCHEMAS,
    "checked": VALIDATION_SCHEMA,
    "editions": "dataset_id string, archive_id bigint, action string",
    "status": """dataset_id string, n_archives bigint, n_rejected bigint, latest_archive_id bigint,
                 latest_result string, served_archive_id bigint, n_stops bigint, n_stop_times bigint""",
}


def _unpack_new_archives(
    archives: DataFrame, prior_validations: DataFrame
) -> tuple[Unpacked, DataFrame]:
    """Unpack and validate the archives that are not in ``prior_validations``, decompressing each only once.

    Each validation record holds the archive's ``result``, its read ``error`` if any, and its row counts.
    """
    new_archives = archives.select(FEED_ID_COL, *RECENCY_COLUMNS, "content").join(
        prior_validations, "archive_id", "left_anti"
    )
    unpacked = unpack(new_archives, also=["archive_id"])
    row_counts = [
        member_row_count(table).alias(f"n_{table}") for table in ["stops", "stop_times"]
    ]
    return unpacked, unpacked.inventory.select(
        FEED_ID_COL, *RECENCY_COLUMNS, "result", "error", *row_counts
    )


def _filter_archives(unpacked: Unpacked, selected_archives: DataFrame) -> Unpacked:
    return unpacked.narrowed(
        lambda df: df.join(selected_archives, "archive_id", "left_semi")
    )


def get_latest_accepted(validations: DataFrame) -> DataFrame:
    """Return the latest archive that passed validation for each feed."""
    return first_per_key(
        validations.where(F.col("result") == ACCEPTED),
        [FEED_ID_COL],
        [F.desc(name) for name in RECENCY_COLUMNS],
    )


def load_new_editions(
    archives: DataFrame, prior_validations: DataFrame
) -> tuple[Unpacked, DataFrame, DataFrame]:
    """Unpack the archives not in ``prior_validations`` and select those that are their feed's latest valid one.

    Returns the selected archives' content, their feed IDs with ``archive_id``, and all new validation records.
    """
    unpacked, new_validations = _unpack_new_archives(archives, prior_validations)
    latest = get_latest_accepted(prior_validations.unionByName(new_validations)).select(
        FEED_ID_COL, "archive_id"
    )
    updates = materialize(
        latest.join(new_validations, "archive_id", "left_semi"), "updates"
    )
    return _filter_archives(unpacked, updates), updates, new_validations


def summarize_archive_status(validations: DataFrame) -> DataFrame:
    """Return each feed's total and rejected archive counts, latest archive and latest accepted archive."""
    archive = F.struct(*RECENCY_COLUMNS, "result", "n_stops", "n_stop_times")
    is_accepted = F.col("result") == ACCEPTED
    return (
        validations.groupBy(FEED_ID_COL)
        .agg(
            F.count("*").alias("n_archives"),
            F.count_if(~is_accepted).alias("n_rejected"),
            F.max(archive).alias("latest"),
            F.max(F.when(is_accepted, archive)).alias("served"),
        )
        .selectExpr(
            FEED_ID_COL,
            "n_archives",
            "n_rejected",
            "latest.archive_id AS latest_archive_id",
            "latest.result AS latest_result",
            "served.archive_id AS served_archive_id",
            "served.n_stops",
            "served.n_stop_times",
        )
    )


class FeedStore:
    """Store for the timetable tables of all feeds. Each feed is replaced atomically across its tables.

    New editions are appended and supersede older ones on read, so a merge writes only the feeds that changed.
    """

    #: Compaction runs automatically above this batch count, which limits the number of directories a reader opens.
    most_batches = 30

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(spark, root)

    def load(self, feeds: FeedTables) -> None:
        """Seed the store with existing tables, which any valid archive supersedes. No-op unless the store is empty."""
        if not self.log.batches():
            editions = feeds.feed_headers.selectExpr(
                FEED_ID_COL, "bigint(NULL) AS archive_id", "'kept' AS action"
            )
            empty_tables = {
                name: self._rows(name).drop("batch") for name in ["checked", "status"]
            }
            self.log.stage_all(
                {**feeds.by_name(), "editions": editions.distinct(), **empty_tables}, 0
            )
            self.log.commit(0)

    def merge(self, archives: DataFrame) -> None:
        """Validate new archives and upsert those that are their feed's latest valid one."""
        with scratch_scope(self.log.spark):
            self._merge(archives)
        if len(self.log.batches()) > self.most_batches:
            self.compact()

    def _merge(self, archives: DataFrame) -> None:
        prior_validations = self._rows("checked").drop("batch")
        unpacked, new_validations = _unpack_new_archives(archives, prior_validations)
        new_validations, n_new = materialize_with_count(new_validations, "checked")
        if not n_new:
            return
        history = prior_validations.join(
            new_validations.select(FEED_ID_COL).distinct(), FEED_ID_COL, "left_semi"
        ).unionByName(new_validations)
        batch = self.log.next_batch()
        status = self.log.stage("status", summarize_archive_status(history), batch)

        updates = status.selectExpr(
            FEED_ID_COL, "served_archive_id AS archive_id"
        ).join(new_validations, "archive_id", "left_semi")
        existing_feeds = (
            self._rows("editions")
            .selectExpr(FEED_ID_COL, "'replaced' AS action")
            .distinct()
        )
        editions = updates.join(existing_feeds, FEED_ID_COL, "left").fillna(
            {"action": "inserted"}
        )
        updated_feeds = _filter_archives(unpacked, updates).feeds()
        self.log.stage_all(
            {
                **updated_feeds.by_name(),
                "editions": editions,
                "checked": new_validations,
            },
            batch,
        )
        self.log.commit(batch)

    def compact(self) -> None:
        """Rewrite the current state as a single batch, so that readers no longer scan superseded editions."""
        batch = self.log.next_batch()
        validations = self._rows("checked").drop("batch")
        metadata_tables = {
            "editions": self._editions(),
            "checked": validations,
            "status": self.status(),
        }
        self.log.stage_all({**self.feeds().by_name(), **metadata_tables}, batch)
        self.log.commit(batch, restates=True)

    def feeds(self) -> FeedTables:
        """Return the current edition of every feed."""
        replaced = (
            self._rows("editions")
            .where("batch > 0")
            .groupBy(F.col(FEED_ID_COL).alias("replaced_feed"))
        )
        replaced = replaced.agg(F.max("batch").alias("served_batch"))
        is_superseded = F.expr(
            f"{FEED_ID_COL} = replaced_feed AND batch < served_batch"
        )
        return FeedTables.build(
            lambda name: self._rows(name)
            .join(replaced, is_superseded, "left_anti")
            .drop("batch")
        )

    def status(self) -> DataFrame:
        """Return the ``summarize_archive_status`` row of every feed that has received an archive."""
        return self.log.latest("status", [FEED_ID_COL], _SCHEMAS["status"])

    def rejected(self) -> DataFrame:
        """Return the archives that failed validation, with the reason."""
        return (
            self._rows("checked")
            .where(F.col("result") != ACCEPTED)
            .select(FEED_ID_COL, *RECENCY_COLUMNS, "result", "error")
        )

    def contents(self) -> DataFrame:
        """Return the current row count per feed and table, with the source archive and its merge action."""
        row_counts = (
            count_table_rows(self.feeds())
            .join(self._editions(), FEED_ID_COL, "left")
            .fillna({"action": "kept"})
        )
        return row_counts.select(
            FEED_ID_COL, "table_name", "action", "archive_id", "n_rows"
        )

    def _editions(self) -> DataFrame:
        return self.log.latest("editions", [FEED_ID_COL], _SCHEMAS["editions"])

    def _rows(self, table: str) -> DataFrame:
        return self.log.rows(table, _SCHEMAS[table])


def refresh_national_stops(
    folder: DataFolder,
    run_date: date,
    archives: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update a run date's national table from the latest valid archives, and return the changes.

    Archives seen by an earlier refresh are skipped, and only the updated feeds are processed.
    Deduplication is rerun over the saved rows of all feeds, because a row previously dropped as a duplicate of an
    updated feed's row may reappear. Tables are replaced atomically at the end, so a failed refresh changes nothing.
    """
    prior_validations = folder.read_if_saved(outputs.REFRESHED_ARCHIVES, run_date)
    prior_validations = (
        folder.spark.read.schema(VALIDATION_SCHEMA).parquet()
        if prior_validations is None
        else prior_validations
    )
    with scratch_scope(folder.spark), folder.drafting() as draft_folder:
        unpacked, updates, new_validations = load_new_editions(
            archives, prior_validations
        )
        new_results = process_archives(unpacked, run_date, rules)

        def replace_feeds(table: str, new_rows: DataFrame) -> DataFrame:
            unchanged_rows = folder.read(table, run_date, new_rows.schema).join(
                updates, FEED_ID_COL, "left_anti"
            )
            return draft_folder.write(
                table, run_date, unchanged_rows.unionByName(new_rows)
            )

        station_routes, _ = together(
            folder.spark,
            lambda: replace_feeds(outputs.STATION_ROUTES, new_results.station_routes),
            lambda: replace_feeds(outputs.FEED_STATUS, new_results.status),
        )
        new_national = draft_folder.write(
            outputs.NATIONAL_STOPS,
            run_date,
            build_national_stops_prefiltered(station_routes, rules),
        )
        changes = national_changes(
            folder.read(outputs.NATIONAL_STOPS, run_date, SCHEMA), new_national
        )
        draft_folder.save(outputs.NATIONAL_CHANGES, run_date, changes)
        draft_folder.save(
            outputs.REFRESHED_ARCHIVES,
            run_date,
            prior_validations.unionByName(new_validations),
        )
    return folder.read(outputs.NATIONAL_CHANGES, run_date, changes.schema)
