"""Ingest feed archives into validated tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.validation import ACCEPTED, schema_result
from feedloom.schemas import (
    FEED_ID_COL,
    FEED_COLUMNS,
    FEED_TABLES,
    LINE_NUMBER_COL,
    ORDERED_TABLES,
    FeedTables,
)
from feedloom.sources.archives import (
    BLOCK_COLUMNS,
    merge_splits,
    parse_records,
    scan_archives,
    split_archives,
)
from feedloom.sources.scratch import materialize, materialize_partitions

_INVENTORY = "inventory"


def get_latest_archives(archives: DataFrame) -> DataFrame:
    """Return the latest archive for each feed and date. Selecting it does not read any archive content."""
    latest_ids = archives.groupBy(FEED_ID_COL, "date_extraction").agg(
        F.max("archive_id").alias("archive_id")
    )
    return archives.join(latest_ids, "archive_id", "left_semi")


def inspect_archives(archives: DataFrame, digests: bool = False) -> DataFrame:
    """Return each archive's inventory (see ``scan_archives``) with its validation ``result``."""
    return (
        scan_archives(archives, digests=digests)
        .drop(*BLOCK_COLUMNS)
        .withColumn("result", schema_result())
    )


def member_row_count(table: str) -> Column:
    """Return the row count of ``table`` in an inventory row, or null if its file is missing or unreadable."""
    return F.expr(
        f"get(filter(members, member -> member.table_name = '{table}' AND member.error IS NULL), 0).n_rows"
    )


def build_manifest(inventory: DataFrame, *keys: str) -> DataFrame:
    """Return one row per readable file in each archive, with ``keys`` identifying the archive."""
    members = inventory.select(*keys, F.inline("members")).where("error IS NULL")
    return members.select(*keys, "table_name", "member_path", "column_names", "n_rows")


def read_errors(inventory: DataFrame, *keys: str) -> DataFrame:
    """Return the read errors of archives and their files. ``member_path`` is null for archive-level errors."""
    members = inventory.select(
        *keys, "error", F.explode_outer("members").alias("member")
    )
    errors = members.selectExpr(
        *keys, "member.member_path", "coalesce(error, member.error) AS error"
    )
    return errors.where("error IS NOT NULL")


def ingest_status(inventory: DataFrame) -> DataFrame:
    """Return each feed's ``result`` with its stored table and row counts, which are zero unless it was accepted."""
    row_counts = {
        f"n_{table}": member_row_count(table)
        for table in ["stops", "routes", "trips", "stop_times"]
    }
    counts = {"n_tables": F.size("headers"), **row_counts}
    is_accepted = F.col("result") == ACCEPTED
    stored_counts = [
        F.when(is_accepted, count).otherwise(0).alias(name)
        for name, count in counts.items()
    ]
    return inventory.select(FEED_ID_COL, "result", *stored_counts)


def get_accepted_headers(inventory: DataFrame) -> DataFrame:
    """Return the ``feed_headers`` table for the accepted feeds."""
    accepted = inventory.where(F.col("result") == ACCEPTED)
    return accepted.select(
        FEED_ID_COL, F.explode("headers").alias("table_name", "column_names")
    )


@dataclass(frozen=True)
class Unpacked:
    """The ``inventory`` of all unpacked archives, and the ``tables`` that ``parse_records`` returns for accepted ones.

    Methods whose output is keyed by feed expect at most one archive per feed.
    """

    inventory: DataFrame
    tables: dict[str, DataFrame]

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Unpacked":
        """Apply ``filter_fn`` to the inventory and every table. It may only use columns common to all of them."""
        return Unpacked(
            filter_fn(self.inventory),
            {name: filter_fn(df) for name, df in self.tables.items()},
        )

    def headers(self) -> DataFrame:
        return get_accepted_headers(self.inventory)

    def rejected(self) -> DataFrame:
        """Return the validation result of each rejected feed."""
        return self.inventory.where(F.col("result") != ACCEPTED).select(
            FEED_ID_COL, "result"
        )

    def feeds(self) -> FeedTables:
        """Return the tables of the accepted feeds, with file order in ``row_no`` for the ordered tables."""

        def get_table(name: str) -> DataFrame:
            if name == "feed_headers":
                return self.headers()
            order_cols = (
                [F.col(LINE_NUMBER_COL).alias("row_no")]
                if name in ORDERED_TABLES
                else []
            )
            return self.tables[name].select(
                *order_cols, FEED_ID_COL, *FEED_COLUMNS[name]
            )

        return FeedTables.build(get_table)


def read_accepted_table(archives: DataFrame, table: str) -> DataFrame:
    """Read a single table from the accepted archives."""
    return unpack(archives, [table]).tables[table]


def unpack(
    archives: DataFrame,
    tables: Sequence[str] = tuple(FEED_TABLES),
    also: Sequence[str] = (),
    retry_unquoted: bool = False,
    result: Callable[[], Column] = schema_result,
) -> Unpacked:
    """Eagerly decompress each archive once into a scratch table of blocks, and validate it with ``result``.

    For archives referenced by ``path``, members are distributed across tasks. A member is not splittable, but the
    table of blocks is, so even a very large feed is parsed in parallel.
    ``also`` lists additional archive or block columns to keep on the parsed rows.
    """
    is_path_based = "content" not in archives.columns
    splits = split_archives(archives) if is_path_based else archives
    scanned = scan_archives(splits, tables, retry_unquoted=retry_unquoted).fillna(
        {"table_name": _INVENTORY}
    )
    staged = materialize_partitions(
        scanned, "unpacked", "table_name", [_INVENTORY, *tables]
    )
    raw_inventory = staged.pop(_INVENTORY).drop(*BLOCK_COLUMNS)
    inventory = (
        materialize(merge_splits(raw_inventory), _INVENTORY)
        if is_path_based
        else raw_inventory
    ).withColumn("result", result())
    valid_readings = F.expr(
        f"if(result = '{ACCEPTED}', filter(members, member -> member.error IS NULL).reading, array())"
    )
    discarded_readings = inventory.select(
        F.explode(F.array_except("readings", valid_readings)).alias("reading")
    )

    def parse_table(name: str) -> DataFrame:
        blocks = staged[name].join(discarded_readings, "reading", "left_anti")
        return parse_records(blocks, FEED_COLUMNS[name], also)

    return Unpacked(inventory, {name: parse_table(name) for name in tables})
