"""Versioned tables with atomic multi-table commits.

::

    <root>/<table>/<scope>/part=<n>-<id>/   immutable data files, written in place by Spark
    <root>/_versions/<scope>/<n>.json       manifest of version n: the schema and parts of every table
    <root>/_versions/<scope>/<n>.expired    marks all versions up to and including n as expired

A version is committed by atomically creating one small manifest. Nothing is moved or overwritten, so a failure at any
point leaves the existing tables readable, and a reader that holds a version sees a consistent snapshot. Versions share
unchanged parts. Threads may commit concurrently, but only one application should write to a scope.
"""

import json
import logging
import re
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.sources import filesystem, small_files

log = logging.getLogger(__name__)

# Parquet allocates new buffers for every file, about 2 MB by default, and a partitioned table may have many files.
_SMALL_BUFFER_OPTIONS = {"parquet.page.size": 128 << 10, "io.file.buffer.size": 4 << 10}
_HELD_MARKER = "@held"

_commit_lock = threading.Lock()
# Uniquely named parts created by this run. No other directory is ever deleted.
_made: set[str] = set()
# The subset of those parts that a draft is still writing.
_open: set[str] = set()


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer commits a table that a draft is also modifying."""


@dataclass(frozen=True)
class Table:
    """A table's schema and its part directories, relative to the root. A part may be missing some columns."""

    schema: StructType
    parts: tuple[str, ...] = ()


@dataclass(frozen=True)
class ExpiryResult:
    """Directories that no readable version references: ``removed`` were deleted, ``left`` belong to other runs."""

    removed: list[str]
    left: list[str]


def get_part_name(part: str) -> str:
    return part.rpartition("part=")[2]


@dataclass
class Version:
    """A snapshot of all tables, plus the JSON metadata that jobs store with it in ``notes``."""

    log: "VersionLog"
    number: int
    tables: dict[str, Table]
    notes: dict
    #: Names of all tables in this or any earlier version, which determine the directories that may contain parts.
    history: tuple[str, ...] = ()

    def has(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return a table's part directories, for use with any Parquet or CSV reader."""
        if not self.has(name):
            raise FileNotFoundError(
                f"There is no complete table at {self.log.folder(name)}."
            )
        return [f"{self.log.root}/{part}" for part in self.tables[name].parts]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet table, by default with its stored schema to avoid a schema inference job."""
        paths = self.paths(name)
        return self.log.spark.read.schema(schema or self.tables[name].schema).parquet(
            *paths
        )


class DraftVersion(Version):
    """An uncommitted version. It reads its own writes, which are invisible to other readers until it is committed."""

    def __init__(self, base: Version):
        super().__init__(base.log, base.number + 1, dict(base.tables), dict(base.notes))
        #: The name of the first part that the draft writes to each directory.
        self.name = f"{self.number}-{uuid.uuid4().hex}"
        self.base = base
        self.written: list[str] = []
        self._n_parts = Counter()

    def new_part(self, name: str) -> str:
        """Allocate and return the path for a new part of a table."""
        table_dir = self.log.folder(name)
        path = f"{table_dir}/part={self.name}{f'-{n}' if (n := self._n_parts[table_dir]) else ''}"
        self._n_parts[table_dir] += 1
        self.written.append(path)
        _made.add(path)
        _open.add(path)
        return path

    def assign(self, name: str, schema: StructType, paths: Sequence[str]) -> None:
        """Point a table at existing parts, written either for it or for a table that shares its directory."""
        self.tables[name] = Table(
            schema, tuple(path.removeprefix(f"{self.log.root}/") for path in paths)
        )

    def put(
        self,
        name: str,
        schema: StructType,
        write_fn: Callable[[str], object],
        append: bool = False,
    ) -> str:
        """Write a new part with ``write_fn``, overwriting or appending to the table, and return its path."""
        write_fn(path := self.new_part(name))
        self.assign(
            name,
            schema,
            [*(self.paths(name) if append and self.has(name) else ()), path],
        )
        return path

    def save(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        append: bool = False,
    ) -> str:
        """Write ``rows`` as a new Parquet part using ``put``."""
        options = filesystem.WRITE_OPTIONS | (
            _SMALL_BUFFER_OPTIONS if partition_by else {}
        )
        writer = rows.write.options(**options).partitionBy(*partition_by)
        return self.put(name, rows.schema, writer.parquet, append)

    def append_folders(self, name: str, rows: DataFrame, key: str, order: str) -> str:
        """Append a part partitioned by ``key``, a high-cardinality string column that must not be empty or null."""
        if not self.log.root.startswith("file:"):
            return self.save(
                name,
                rows.sortWithinPartitions(key, order),
                partition_by=[key],
                append=True,
            )
        return self.put(
            name,
            rows.schema,
            lambda path: small_files.write_partitioned(rows, path, key, order),
            append=True,
        )

    def hold_back(self) -> None:
        """Stage the table changes made so far: they are committed, but take effect only when a draft calls ``let_go``."""
        staged = {
            name + _HELD_MARKER: table
            for name, table in self.tables.items()
            if table != self.base.tables.get(name)
        }
        self.tables = self.base.tables | staged

    def let_go(self) -> None:
        for name in [name for name in self.tables if name.endswith(_HELD_MARKER)]:
            self.tables[name.removesuffix(_HELD_MARKER)] = self.tables.pop(name)

    def remove_rows(self, name: str, keys: DataFrame) -> None:
        """Delete the rows that match a row of ``keys``, rewriting only the parts that contain a match."""
        existing_df = self.read(name).select(
            *keys.columns, F.col("_metadata.file_path").alias("file")
        )
        matched_df = existing_df.join(keys, keys.columns, "left_semi").select(
            F.regexp_extract("file", ".*/part=([^/]+)/", 1)
        )
        affected_parts = {
            part_name for (part_name,) in matched_df.distinct().collect()
        }  # At most one row per part.
        if affected_parts:
            table = self.tables[name]
            paths = [
                path
                for path in self.paths(name)
                if get_part_name(path) in affected_parts
            ]
            remaining_df = (
                self.log.spark.read.schema(table.schema)
                .parquet(*paths)
                .join(keys, keys.columns, "left_anti")
            )
            self.tables[name] = Table(
                table.schema,
                tuple(p for p in table.parts if get_part_name(p) not in affected_parts),
            )
            self.save(name, remaining_df.select(table.schema.names), append=True)


class VersionLog:
    """The commit log for the tables under ``root``, or for their subdirectories named ``scope``."""

    def __init__(self, spark: SparkSession, root: str, scope: str = ""):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, str(root))
        self._scope = scope
        self._records = self.folder("_versions")
        self._last = Version(self, -1, {}, {})

    def folder(self, table: str) -> str:
        """Return a table's directory. Tables whose names differ only after an "@" share one, so they can share parts."""
        return "/".join(filter(None, [self.root, table.partition("@")[0], self._scope]))

    def numbers(self) -> range:
        """Return the range of readable version numbers. All earlier versions have expired."""
        latest = {"json": -1, "expired": -1}
        for number, _, suffix in (
            name.partition(".")
            for name in filesystem.list_child_names(self.spark, self._records)
        ):
            if number.isdigit() and suffix in latest:
                latest[suffix] = max(latest[suffix], int(number))
        return range(latest["expired"] + 1, latest["json"] + 1)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or by default the current one. An empty log has version -1, with no tables."""
        readable = self.numbers()
        if number is not None and number not in readable:
            reason = "has expired" if 0 <= number < readable.start else "does not exist"
            raise FileNotFoundError(f"Version {number} in {self._records} {reason}.")
        return self._load(readable.stop - 1 if number is None else number)

    def notes(self, number: int) -> dict:
        """Return a version's metadata, which remains available after the version expires."""
        return self._load(number).notes

    @contextmanager
    def drafting(self) -> Iterator[DraftVersion]:
        """Yield a draft, and commit it if the block succeeds and has made changes."""
        draft = DraftVersion(self.version())
        try:
            yield draft
        except BaseException:
            self._remove(draft.written)
            raise
        else:
            # A failed commit may still have taken effect, so its parts are kept until ``expire`` checks them.
            self._commit(draft)
        finally:
            _open.difference_update(draft.written)

    def expire(self, keep: int) -> ExpiryResult:
        """Expire all but the latest ``keep`` versions and find the parts that are no longer referenced.

        These come from expired versions and interrupted commits. Parts written by this run are deleted. The rest are
        only reported, for their owner to delete. This operation is idempotent.
        """
        if keep < 1:
            raise ValueError("At least the current version is kept.")
        with _commit_lock:
            readable = self.numbers()
            if len(readable) > keep:
                filesystem.touch(
                    self.spark, f"{self._records}/{readable[-keep - 1]}.expired"
                )
            unreferenced = self._unneeded_by(readable[-keep:]) - _open
        result = ExpiryResult(
            sorted(unreferenced & _made), sorted(unreferenced - _made)
        )
        self._remove(result.removed)
        return result

    def _unneeded_by(self, numbers: range) -> set[str]:
        referenced, table_dirs = set(), set()
        for version in map(self._load, numbers):
            table_dirs.update(map(self.folder, version.history))
            referenced.update(
                path for name in version.tables for path in version.paths(name)
            )
        candidates = (
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in filesystem.list_child_names(self.spark, table_dir)
        )
        # A part numbered above the current version may belong to an in-progress commit.
        return {
            path
            for path in candidates
            if _parse_part_version(path) in range(numbers.stop)
        } - referenced

    def _load(self, number: int) -> Version:
        if (version := self._last).number != number:
            text = (
                filesystem.read_text(self.spark, f"{self._records}/{number}.json")
                if number >= 0
                else "{}"
            )
            manifest = json.loads(text)
            tables = {
                name: Table(StructType.fromJson(table["schema"]), tuple(table["parts"]))
                for name, table in manifest.get("tables", {}).items()
            }
            version = self._last = Version(
                self,
                number,
                tables,
                manifest.get("notes", {}),
                (*manifest.get("history", ()),),
            )
        return version

    def _commit(self, draft: DraftVersion) -> None:
        if (draft.tables, draft.notes) == (draft.base.tables, draft.base.notes):
            return
        with _commit_lock:
            current = self.version()
            tables = _rebase_changes(draft.base.tables, draft.tables, current.tables)
            manifest = {
                "tables": {
                    name: {"parts": t.parts, "schema": t.schema.jsonValue()}
                    for name, t in tables.items()
                },
                "notes": _rebase_changes(draft.base.notes, draft.notes, current.notes),
                "history": sorted({*current.history, *tables}),
            }
            filesystem.create_text(
                self.spark,
                f"{self._records}/{current.number + 1}.json",
                json.dumps(manifest),
            )
        log.info("Published version %d in %s", current.number + 1, self._records)

    def _remove(self, paths: Sequence[str]) -> None:
        for path in _made.intersection(paths):
            filesystem.remove(self.spark, path)
            _made.discard(path)


def _parse_part_version(path: str) -> int | None:
    """Return the version number that a part was created for, or None if the path is not a part directory."""
    match = re.search(r"/part=(\d+)-[0-9a-f]{32}(-\d+)?\Z", path)
    return int(match[1]) if match else None


def _rebase_changes(base: dict, changed: dict, current: dict) -> dict:
    """Apply the diff between ``base`` and ``changed`` to ``current``, raising on conflicts."""
    changed_keys = {key for key in base | changed if base.get(key) != changed.get(key)}
    if conflicts := sorted(
        key for key in changed_keys if current.get(key) != base.get(key)
    ):
        raise ConcurrentModificationError(
            f"Another writer has changed {', '.join(conflicts)}."
        )
    merged = current | {key: changed.get(key) for key in changed_keys}
    return {key: merged[key] for key in sorted(merged) if merged[key] is not None}
