"""Publish the national timetable tables as atomic, numbered versions, one per archive extraction date."""

from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.summary import count_table_rows, union_all
from feedloom.plans.editions import VALIDATION_SCHEMA, load_new_editions
from feedloom.schemas import FEED_ID_COL, FEED_TABLES, FeedTables
from feedloom.session import together
from feedloom.sources.scratch import scratch_scope
from feedloom.sources.versions import ExpiryResult, VersionLog

# The table of archives already validated as of a version, and the metadata key for the version's extraction date.
_CHECKED = "checked_archives"
_DATE = "date_extraction"


class ReleaseStore:
    """Versioned timetable tables. Version 0 is the initial load; each later version applies one day of archives.

    All tables in a version are committed atomically. Updates are copy-on-write: a version reuses the previous version's
    parts in which no feed was replaced, so frequently updated feeds end up in small, separate parts. Parts contain no
    obsolete rows, so expiry frees exactly the data that no retained version references.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = VersionLog(spark, root)

    def load(self, feeds: FeedTables) -> None:
        """Publish the stored tables as version 0 if no version exists yet."""
        if not self.log.numbers():
            tables = feeds.by_name() | {
                _CHECKED: self.log.spark.read.schema(VALIDATION_SCHEMA).parquet()
            }
            with self.log.drafting() as txn:
                together(
                    self.log.spark,
                    *(partial(txn.save, name, df) for name, df in tables.items()),
                )

    def publish(self, archives: DataFrame, extraction_date: date) -> None:
        """Publish the next version, replacing each feed with its latest valid archive as of ``extraction_date``.

        A version is created even if no feed changes. A date on or before the current version's date is a no-op,
        so the call is idempotent and safe to retry when its outcome is unknown.
        """
        if self.log.version().notes.get(_DATE, "") >= extraction_date.isoformat():
            return
        with scratch_scope(self.log.spark), self.log.drafting() as txn:
            already_checked = txn.read(_CHECKED)
            unpacked, updates, newly_checked = load_new_editions(
                archives.where(F.col("date_extraction") <= extraction_date),
                already_checked,
            )

            def replace_feeds(name: str, df: DataFrame) -> None:
                txn.remove_rows(name, updates.select(FEED_ID_COL))
                txn.save(name, df, append=True)

            together(
                self.log.spark,
                *(
                    partial(replace_feeds, name, df)
                    for name, df in unpacked.feeds().by_name().items()
                ),
                partial(txn.save, _CHECKED, newly_checked, append=True),
            )
            txn.notes[_DATE] = extraction_date.isoformat()

    def publish_all(self, archives: DataFrame) -> None:
        """Call ``publish`` for each extraction date in a ``feed_archives`` table, in chronological order."""
        for (extraction_date,) in sorted(
            archives.select("date_extraction").distinct().collect()
        ):  # One row per version.
            self.publish(archives, extraction_date)

    def feeds(self, version: int | None = None) -> FeedTables:
        """Return the tables of an unexpired version, defaulting to the current one."""
        return FeedTables.build(self.log.version(version).read)

    def expire(self, keep: int) -> ExpiryResult:
        return self.log.expire(keep)

    def contents(self) -> DataFrame:
        """Return one row per version and table with its date, ``state``, and row and feed counts (null if expired)."""
        live_versions = self.log.numbers()
        states = (
            ["expired"] * live_versions.start
            + ["retained"] * (len(live_versions) - 1)
            + ["current"]
        )
        dates = pa.array(
            [
                self.log.notes(version).get(_DATE)
                for version in range(live_versions.stop)
            ],
            pa.string(),
        )
        history = pa.table(
            {
                "version": pa.array(range(live_versions.stop), pa.int32()),
                _DATE: dates,
                "state": states,
            }
        )
        version_tables = self.log.spark.createDataFrame(history).withColumn(
            "table_name", F.explode(F.lit(FEED_TABLES))
        )
        table_counts = (
            union_all(
                *(
                    count_table_rows(self.feeds(version)).withColumn(
                        "version", F.lit(version)
                    )
                    for version in live_versions
                )
            )
            .groupBy("version", "table_name")
            .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_feeds"))
        )
        count_exprs = [
            f"if(state = 'expired', NULL, zeroifnull({name})) AS {name}"
            for name in ["n_rows", "n_feeds"]
        ]
        joined_df = version_tables.join(table_counts, ["version", "table_name"], "left")
        return joined_df.selectExpr(
            "version", "table_name", _DATE, "state", *count_exprs
        )
