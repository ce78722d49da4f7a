"""Versioned storage for job inputs and outputs, partitioned by run date.

::

    <root>/<date>/<dataset_id>/gtfs.zip                        landed archives
    <root>/<table>/run_date=<date>/part=<id>/                  output data, Parquet or CSV
    <root>/raw/<table>/run_date=<date>/part=<id>/feed=<id>/    raw data, partitioned by feed
    <root>/_versions/run_date=<date>/<n>.json                  manifest of each table's parts in version n of the date
"""

import logging
import threading
from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.functions.basic import lookup
from feedloom.sources import filesystem
from feedloom.sources.csv_files import export_csv, flatten_nested, read_csv
from feedloom.sources.versions import DraftVersion, Version, VersionLog, get_part_name

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 20


class DataFolder:
    """Date-partitioned tables under one root. A write overwrites only the target date partition.

    Each date has its own version log (see ``versions``), and writes are committed atomically as new versions. If
    ``section`` is set, tables are stored in that subfolder while archives remain shared.
    """

    def __init__(self, spark: SparkSession, root: str, section: str | None = None):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, str(root))
        self.section = section
        self._tables_root = f"{self.root}/{section}" if section else self.root
        self._logs: dict[date, VersionLog] = {}

    def versions(self, run_date: date) -> VersionLog:
        """Return the version log for a date, used to read or expire earlier versions."""
        if run_date not in self._logs:
            self._logs[run_date] = VersionLog(
                self.spark, self._tables_root, f"run_date={run_date}"
            )
        return self._logs[run_date]

    def current(self, run_date: date) -> Version:
        """Return the latest snapshot of a date's tables. Reads from it are isolated from later commits."""
        return self.versions(run_date).version()

    def path(self, name: str, run_date: date) -> str:
        """Return a date's folder for a table (holding the parts of all versions) or for one kind of download."""
        return self.versions(run_date).folder(name)

    def has(self, table: str, run_date: date) -> bool:
        return self.current(run_date).has(table)

    def dates(self, table: str | None = None) -> list[date]:
        """List the dates saved for ``table``, or for any table if it is None, in ascending order."""
        partitions = [
            name.partition("=")
            for name in filesystem.list_child_names(
                self.spark, f"{self._tables_root}/_versions"
            )
        ]
        run_dates = [
            date.fromisoformat(value)
            for key, _, value in partitions
            if key == "run_date"
        ]
        return sorted(day for day in run_dates if table is None or self.has(table, day))

    @contextmanager
    def drafting(self) -> Iterator["Drafts"]:
        """Yield a transactional view whose writes are committed as one version per date if the block succeeds."""
        with ExitStack() as commit_stack:
            yield Drafts(self, commit_stack)

    def save(
        self,
        table: str,
        run_date: date,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Save one date partition of a table as Parquet."""
        with self.drafting() as drafts:
            drafts.current(run_date).save(table, rows, partition_by)

    def save_dates(self, table: str, dates: Collection[date], rows: DataFrame) -> None:
        """Save several date partitions in one job. Each row's ``run_date`` must be one of ``dates``, as a string."""
        schema = rows.drop("run_date").schema
        with self.drafting() as drafts:
            paths = {day: drafts.current(day).new_part(table) for day in set(dates)}
            part_col = lookup(
                {str(day): get_part_name(path) for day, path in paths.items()},
                F.col("run_date"),
            ).cast("string")
            writer = (
                rows.withColumn("part", part_col)
                .write.options(**filesystem.WRITE_OPTIONS)
                .mode("append")
            )
            writer.partitionBy("run_date", "part").parquet(
                f"{self._tables_root}/{table}"
            )
            for day, path in paths.items():
                drafts.current(day).assign(
                    table, schema, [path] if filesystem.exists(self.spark, path) else []
                )

    def write(self, table: str, run_date: date, rows: DataFrame) -> DataFrame:
        """Save a table and return a DataFrame that reads it back."""
        self.save(table, run_date, rows)
        return self.read(table, run_date)

    def report(self, table: str, run_date: date, rows: DataFrame) -> DataFrame:
        """Like ``write``, but also log the first rows for whoever runs the job."""
        saved_df = self.write(table, run_date, rows)
        if log.isEnabledFor(logging.INFO):
            for row in saved_df.take(MAX_LOGGED_ROWS):
                log.info("%s: %s", table, row.asDict())
        return saved_df

    def write_csv(self, table: str, run_date: date, rows: DataFrame) -> DataFrame:
        """Save one date partition as CSV, serializing nested columns to strings, and read it back."""
        with self.drafting() as drafts:
            drafts.current(run_date).put(
                table, flatten_nested(rows).schema, lambda path: export_csv(rows, path)
            )
        return self.read_csv(table, run_date)

    def read(
        self, table: str, run_date: date, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read one date partition of a table. An interrupted write is treated as missing, not as empty."""
        return self.current(run_date).read(table, schema)

    def read_csv(
        self, table: str, run_date: date, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read one date partition saved by ``write_csv``, restoring the types of its scalar columns."""
        snapshot = self.current(run_date)
        return read_csv(
            self.spark, snapshot.paths(table), schema or snapshot.tables[table].schema
        )

    def read_if_saved(self, table: str, run_date: date) -> DataFrame | None:
        snapshot = self.current(run_date)
        return snapshot.read(table) if snapshot.has(table) else None

    def read_all(
        self,
        table: str,
        schema: StructType | str,
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Read all saved date partitions of a table, optionally restricted to ``dates``."""
        snapshots = map(self.current, self.dates() if dates is None else set(dates))
        paths = (
            path
            for snapshot in snapshots
            if snapshot.has(table)
            for path in snapshot.paths(table)
        )
        return self.spark.read.schema(schema).parquet(*paths)


class Drafts(DataFolder):
    """Transactional view of a data folder. Each date resolves to an uncommitted draft, so it reads its own writes."""

    def __init__(self, folder: DataFolder, commit_stack: ExitStack):
        vars(self).update(vars(folder))
        self._commits = commit_stack
        self._drafts: dict[date, DraftVersion] = {}
        self._lock = threading.Lock()

    def current(self, run_date: date) -> DraftVersion:
        with self._lock:
            if run_date not in self._drafts:
                self._drafts[run_date] = self._commits.enter_context(
                    self.versions(run_date).drafting()
                )
            return self._drafts[run_date]

    @contextmanager
    def drafting(self) -> Iterator["Drafts"]:
        yield self
