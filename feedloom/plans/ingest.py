"""Jobs that ingest feeds into raw tables (per feed) and consolidated tables (national).

An archive is decompressed only once unless its file changes. Each batch of archives appends one part to every
table. Until a job publishes them, the parts are only registered under the tables' ``in_progress`` names.
"""

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.ingest import (
    Unpacked,
    get_accepted_headers,
    ingest_status,
    read_errors,
    unpack,
)
from feedloom.operators.raw_tables import (
    NationalColumns,
    build_national_schema,
    to_raw_table,
)
from feedloom.operators.validation import get_accepted_feeds
from feedloom.plans import outputs
from feedloom.schemas import (
    EXTRA_FIELDS_COL,
    FEED_ID_COL,
    FEED_COLUMNS,
    FEED_TABLES,
    LINE_NUMBER_COL,
    FeedTables,
)
from feedloom.session import repartition_across_cluster, together
from feedloom.sources.folder import DataFolder
from feedloom.sources.landing import discover_archives, escape_name
from feedloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from feedloom.sources.small_files import with_row_counts
from feedloom.sources.versions import DraftVersion, Version, get_part_name

# Target maximum size of one batch of archives. This bounds the work lost in each step if the application fails.
BATCH_BYTES = 256 << 30

RAW_TABLES = {name: f"{outputs.RAW}/{name}" for name in FEED_TABLES}
CONSOLIDATED_TABLES = {name: f"{outputs.CONSOLIDATED}/{name}" for name in FEED_TABLES}

PROGRESS = "@progress"
# Version metadata key listing the batches that are parsed but not yet consolidated.
_PENDING_CONSOLIDATION = "only_raw"
# Change detection key: a landed file counts as already parsed if these columns match the inventory.
_FILE_VERSION_KEY = [FEED_ID_COL, "n_bytes", "modified_ns"]


def in_progress(table: str) -> str:
    """Return the name under which a table's committed batches are registered, whether published or not."""
    return table + PROGRESS


def plan_pending_batches(
    folder: DataFolder, run_date: date, min_batches: int = 1
) -> list[DataFrame]:
    """Split the landed archives that still need parsing into batches of similar size.

    Also invalidates the in-progress data of feeds whose file was modified or deleted. Published tables are unaffected.
    """
    metric_exprs = {
        "n_archives": F.count("*"),
        "n_bytes": F.zeroifnull(F.sum("n_bytes")),
    }
    pending, metrics = materialize_with_metrics(
        discover_archives(folder, run_date), "landed", **metric_exprs
    )
    parsed = folder.read_if_saved(in_progress(outputs.INVENTORY), run_date)
    if parsed is not None:
        stale, n_stale = materialize_with_count(
            parsed.join(pending, _FILE_VERSION_KEY, "left_anti").select(
                FEED_ID_COL, "part"
            ),
            "stale",
        )
        pending, metrics = materialize_with_metrics(
            pending.join(parsed, _FILE_VERSION_KEY, "left_anti"),
            "pending",
            **metric_exprs,
        )
        if n_stale:
            with folder.versions(run_date).drafting() as draft:
                _invalidate_feeds(draft, stale)
    # Every run date gets at least one batch, even without archives, so that all its tables are created.
    max_batches = max(
        metrics["n_archives"], 0 if list_parsed_parts(folder.current(run_date)) else 1
    )
    n_batches = min(
        max(min_batches, -(-metrics["n_bytes"] // BATCH_BYTES)), max_batches
    )
    return [
        pending.where(F.pmod(F.xxhash64(FEED_ID_COL), F.lit(n_batches)) == bucket)
        for bucket in range(n_batches)
    ]


def _invalidate_feeds(draft: DraftVersion, stale: DataFrame) -> None:
    """Remove feeds from the in-progress tables. Their raw partitions are tombstoned, so raw parts are not rewritten."""
    raw_tables = list(map(in_progress, RAW_TABLES.values()))
    superseded_table = in_progress(outputs.RAW_SUPERSEDED)
    other_tables = [
        name
        for name in draft.tables
        if name.endswith(PROGRESS) and name not in (*raw_tables, superseded_table)
    ]
    together(
        draft.log.spark,
        *(
            partial(draft.remove_rows, name, stale.select(FEED_ID_COL))
            for name in other_tables
        ),
    )
    active_parts = [
        part
        for (part,) in draft.read(in_progress(outputs.INVENTORY))
        .select("part")
        .distinct()
        .collect()
    ]
    for name in raw_tables:
        draft.assign(
            name,
            draft.tables[name].schema,
            [path for path in draft.paths(name) if get_part_name(path) in active_parts],
        )
    superseded = (
        stale.union(draft.read(superseded_table))
        if draft.has(superseded_table)
        else stale
    )
    draft.save(superseded_table, superseded.where(F.col("part").isin(active_parts)))


def parse_batch(
    folder: DataFolder,
    run_date: date,
    archives: DataFrame,
    open_archives: Callable[[DataFrame], Unpacked] = unpack,
    consolidated: bool = False,
) -> None:
    """Parse a batch of archives, then commit its inventory and its accepted rows as a new part of each raw table.

    Parts are partitioned by feed. Each feed's rows are still colocated after unpacking, so no shuffle is needed.
    With ``consolidated``, the same records are appended to the consolidated tables, which avoids rereading a file per feed.
    """
    with scratch_scope(folder.spark), folder.versions(run_date).drafting() as draft:
        unpacked = open_archives(archives)
        raw_dfs = {
            name: to_raw_table(df, run_date) for name, df in unpacked.tables.items()
        }

        def save_raw(name: str) -> None:
            df = raw_dfs[name].withColumn("feed", escape_name(FEED_ID_COL))
            draft.append_folders(
                in_progress(RAW_TABLES[name]), df, "feed", LINE_NUMBER_COL
            )

        inventory = unpacked.inventory.withColumn("part", F.lit(draft.name))
        writes = [
            partial(draft.save, in_progress(outputs.INVENTORY), inventory, append=True)
        ]
        if consolidated:
            writes.append(
                lambda: _append_consolidated(draft, raw_dfs.get, unpacked.headers())
            )
        else:
            draft.notes[_PENDING_CONSOLIDATION] = [
                *draft.notes.get(_PENDING_CONSOLIDATION, ()),
                draft.name,
            ]
        together(
            folder.spark, *writes, *(partial(save_raw, name) for name in FEED_TABLES)
        )


def consolidate_parsed(folder: DataFolder, run_date: date) -> None:
    """Append the batches that exist only in the raw tables to the in-progress consolidated tables."""
    with folder.versions(run_date).drafting() as draft:
        if parts := draft.notes.pop(_PENDING_CONSOLIDATION, None):
            headers = get_accepted_headers(
                draft.read(in_progress(outputs.INVENTORY)).where(
                    F.col("part").isin(parts)
                )
            )
            _append_consolidated(
                draft, lambda name: read_raw_rows(draft, name, PROGRESS, parts), headers
            )


def _append_consolidated(
    draft: DraftVersion,
    get_raw_table: Callable[[str], DataFrame],
    feed_headers: DataFrame,
) -> None:
    """Append parts containing only their own feeds' columns. Missing columns are read from Parquet as null."""
    columns = NationalColumns(feed_headers)

    def append_table(name: str) -> None:
        table = in_progress(CONSOLIDATED_TABLES[name])
        existing_columns = draft.tables[table].schema.names if draft.has(table) else []
        draft.save(table, columns.widen(get_raw_table(name), name), append=True)
        draft.assign(
            table,
            build_national_schema(name, {*existing_columns, *columns.names[name]}),
            draft.paths(table),
        )

    together(draft.log.spark, *(partial(append_table, name) for name in columns.names))


def list_parsed_parts(version: Version) -> list[str]:
    """Return the part names of the parsed batches, oldest first."""
    table = version.tables.get(in_progress(RAW_TABLES["stops"]))
    return [get_part_name(part) for part in table.parts] if table else []


def publish(draft: DraftVersion, tables: Iterable[str]) -> None:
    """Promote in-progress tables to their published names. This is a metadata-only operation."""
    draft.tables.update(
        {
            name: draft.tables[in_progress(name)]
            for name in tables
            if draft.has(in_progress(name))
        }
    )


def publish_raw_tables(draft: DraftVersion) -> None:
    """Publish the parsed raw tables, along with the accepted feeds' headers, every feed's status and all read errors."""
    publish(draft, [*RAW_TABLES.values(), outputs.RAW_SUPERSEDED])
    inventory = draft.read(in_progress(outputs.INVENTORY))
    together(
        draft.log.spark,
        partial(draft.save, outputs.INGEST_STATUS, ingest_status(inventory)),
        partial(draft.save, outputs.READ_ERRORS, read_errors(inventory, FEED_ID_COL)),
        partial(draft.save, outputs.RAW_HEADERS, get_accepted_headers(inventory)),
    )


def ingest_feeds(folder: DataFolder, run_date: date) -> DataFrame:
    """Sync a run date's raw tables with its landed archives, and return one status row per feed.

    Only new and modified archives are unpacked and written. All tables are published atomically at the end.
    """
    with scratch_scope(folder.spark):
        for archives in plan_pending_batches(folder, run_date):
            parse_batch(folder, run_date, archives)
    with folder.versions(run_date).drafting() as draft:
        publish_raw_tables(draft)
    return draft.read(outputs.INGEST_STATUS)


def read_raw_rows(
    version: Version, name: str, suffix: str = "", parts: Collection[str] | None = None
) -> DataFrame:
    """Read a raw table with its ``feed`` partition column, optionally limited to the given ``parts``.

    Reads the published table by default, or the in-progress table if ``suffix`` is ``PROGRESS``.
    """
    table = RAW_TABLES[name] + suffix
    superseded_table = outputs.RAW_SUPERSEDED + suffix
    string_fields = ", ".join(
        f"{column} string"
        for column in [
            FEED_ID_COL,
            *FEED_COLUMNS[name],
            "date_extraction",
            "part",
            "feed",
        ]
    )
    reader = version.log.spark.read.schema(
        f"{string_fields}, {LINE_NUMBER_COL} bigint, {EXTRA_FIELDS_COL} map<string, string>"
    )
    paths = [
        path
        for path in version.paths(table)
        if parts is None or get_part_name(path) in parts
    ]
    df = (
        reader.option("basePath", version.log.folder(table)).parquet(*paths)
        if paths
        else reader.parquet()
    )
    return (
        df.join(version.read(superseded_table), [FEED_ID_COL, "part"], "left_anti")
        if version.has(superseded_table)
        else df
    ).drop("part")


def read_raw_row_counts(version: Version, name: str) -> DataFrame:
    """Return each parsed feed with its ``part`` and its row count (``n_rows``) in that part of a raw table."""
    feeds = repartition_across_cluster(
        version.read(in_progress(outputs.INVENTORY)).select(FEED_ID_COL, "part"),
        FEED_ID_COL,
    )
    path = F.concat(F.lit(f"{version.log.folder(RAW_TABLES[name])}/part="), "part")
    return with_row_counts(
        feeds.withColumns({"path": path, "feed": escape_name(FEED_ID_COL)}), "feed"
    )


def read_raw_table(
    folder: DataFolder, run_date: date, name: str, feed_id: str | None = None
) -> DataFrame:
    """Read a published raw table. If ``feed_id`` is given, partition pruning limits the scan to that feed."""
    df = read_raw_rows(folder.current(run_date), name)
    return (
        df
        if feed_id is None
        else df.where(F.col("feed") == escape_name(F.lit(feed_id)))
    ).drop("feed")


def publish_consolidated(draft: DraftVersion, feed_headers: DataFrame) -> None:
    """Publish the consolidated batches with the feeds' current columns.

    A table that no feed provides is skipped, or emptied if it was published before.
    """
    columns = NationalColumns(feed_headers).names
    for name, table in CONSOLIDATED_TABLES.items():
        if name in columns:
            draft.assign(
                table,
                build_national_schema(name, columns[name]),
                draft.paths(in_progress(table)),
            )
        elif draft.has(table):
            draft.assign(table, build_national_schema(name, ()), [])


def consolidate(folder: DataFolder, run_date: date) -> dict[str, DataFrame]:
    """Merge the published raw tables into national tables with the union of all feeds' columns; return them by name.

    A table that no feed provides is skipped, or emptied if an earlier run for the same date saved it.
    """
    with folder.versions(run_date).drafting() as draft:
        columns = NationalColumns(draft.read(outputs.RAW_HEADERS))
        target_tables = {
            name: table
            for name, table in CONSOLIDATED_TABLES.items()
            if name in columns.names or draft.has(table)
        }

        def save_table(name: str) -> None:
            draft.save(
                target_tables[name], columns.widen(read_raw_rows(draft, name), name)
            )

        together(folder.spark, *(partial(save_table, name) for name in target_tables))
    return {name: draft.read(table) for name, table in target_tables.items()}


def snapshot_stored_feeds(
    folder: DataFolder, run_date: date, feeds: FeedTables
) -> dict[str, DataFrame]:
    """Snapshot the stored feeds that pass validation as dated raw tables, and return the tables by name.

    Each file is sorted by feed, so single-feed queries can use Parquet statistics for data skipping.
    """
    valid_feeds = feeds.only(
        materialize(
            get_accepted_feeds(feeds.feed_headers).select(FEED_ID_COL), "accepted"
        )
    )

    def save_table(draft_folder: DataFolder, name: str) -> DataFrame:
        df = to_raw_table(getattr(valid_feeds, name), run_date).sortWithinPartitions(
            FEED_ID_COL
        )
        return draft_folder.write(f"{outputs.SNAPSHOT}/{name}", run_date, df)

    with folder.drafting() as draft_folder:
        return dict(
            zip(
                FEED_TABLES,
                together(
                    folder.spark,
                    *(partial(save_table, draft_folder, name) for name in FEED_TABLES),
                ),
            )
        )
