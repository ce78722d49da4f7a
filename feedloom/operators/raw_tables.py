"""Raw and consolidated tables: uncleaned source rows with ids that are unique across feeds."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.functions.ids import with_feed_prefix
from feedloom.functions.text import null_if_empty
from feedloom.schemas import (
    EXTRA_FIELDS_COL,
    FEED_ID_COL,
    FEED_COLUMNS,
    LINE_NUMBER_COL,
)
from feedloom.sources.scratch import materialize

ID_COLUMNS = ("stop_id", "route_id", "trip_id", "service_id", "agency_id")
LINEAGE_COLUMNS = [FEED_ID_COL, "date_extraction"]
# Broadcast threshold, in cells, for the lookup table of national column positions per distinct header.
BROADCAST_CELLS = 1 << 22


def prefix_ids(df: DataFrame, id_columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Prefix each id column present in ``df`` with the feed id. An empty ``parent_station`` is left empty."""
    prefixed = {
        name: with_feed_prefix(name) for name in id_columns if name in df.columns
    }
    if "parent_station" in df.columns:
        prefixed["parent_station"] = F.coalesce(
            with_feed_prefix(null_if_empty("parent_station")), "parent_station"
        )
    return df.withColumns(prefixed)


def unprefix_ids(df: DataFrame) -> DataFrame:
    """Remove the feed prefix added by ``prefix_ids``."""
    id_columns = [
        name for name in (*ID_COLUMNS, "parent_station") if name in df.columns
    ]
    return df.withColumns(
        {
            name: F.expr(f"substring({name}, length({FEED_ID_COL}) + 2)")
            for name in id_columns
        }
    )


def to_raw_table(df: DataFrame, run_date: date) -> DataFrame:
    """Prepare a feed table for writing: prefix its ids and add the run date as ``date_extraction``."""
    return prefix_ids(df).withColumn("date_extraction", F.lit(run_date.isoformat()))


def count_column_usage(feed_headers: DataFrame) -> DataFrame:
    """Count the feeds that have each column of each table, excluding columns overwritten by lineage columns."""
    return (
        feed_headers.select(
            "table_name", F.explode("column_names").alias("column_name")
        )
        .where(~F.col("column_name").isin(LINEAGE_COLUMNS))
        .groupBy("table_name", "column_name")
        .agg(F.count("*").alias("n_feeds"))
    )


def build_national_schema(table: str, columns: Collection[str]) -> StructType:
    """Build a consolidated table's schema from ``columns``: standard columns first, then extra ones, then lineage."""
    standard_cols = [name for name in FEED_COLUMNS[table] if name in columns]
    extra_cols = sorted(
        set(columns) - {*standard_cols, *LINEAGE_COLUMNS, LINE_NUMBER_COL}
    )
    return StructType(
        [
            StructField(name, StringType())
            for name in [*standard_cols, *extra_cols, *LINEAGE_COLUMNS]
        ]
    ).add(LINE_NUMBER_COL, "long")


class NationalColumns:
    """Collect each table's column ``names`` across all feeds and widen raw tables to that merged schema."""

    def __init__(self, feed_headers: DataFrame):
        self._headers = feed_headers
        self._n_groups: dict[tuple[str, str], int] = {}
        self.names: dict[str, set[str]] = {}
        # Safe to collect: there is one row per output column, so the result is no larger than the schema.
        header_columns = feed_headers.select(
            "table_name", "column_names", F.explode("column_names").alias("name")
        )
        for table, name, n_groups in (
            header_columns.groupBy("table_name", "name")
            .agg(F.count_distinct("column_names"))
            .collect()
        ):
            self.names.setdefault(table, set()).add(name)
            self._n_groups[table, name] = n_groups

    def widen(self, raw_df: DataFrame, table: str) -> DataFrame:
        """Conform a raw table to ``build_national_schema``, expanding the map of non-standard fields into columns.

        Feeds with identical headers form a group. The position of each national column is computed once per group,
        so each row needs a single group lookup, however many columns other feeds add. If there are too many groups
        to broadcast, this falls back to per-row map lookups. Neither path shuffles the raw table.
        """
        output_cols = build_national_schema(table, self.names.get(table, ())).names
        extra_cols = [
            name
            for name in output_cols
            if name not in (*FEED_COLUMNS[table], *LINEAGE_COLUMNS, LINE_NUMBER_COL)
        ]
        n_cells = len(extra_cols) * sum(
            self._n_groups[table, name] for name in extra_cols
        )
        if 0 < n_cells <= BROADCAST_CELLS:
            feed_extra_names = F.array_except(
                "column_names", F.lit(FEED_COLUMNS[table])
            )
            header_groups = (
                self._headers.where(F.col("table_name") == table)
                .select(feed_extra_names.alias("_own"))
                .distinct()
            )
            all_extra_names = F.split(F.lit(",".join(extra_cols)), ",")
            positions = F.transform(
                all_extra_names,
                lambda name: F.array_position("_own", name).cast("int") - 1,
            )
            header_groups = F.broadcast(header_groups.withColumn("_places", positions))
            raw_df = raw_df.join(
                header_groups, F.map_keys(EXTRA_FIELDS_COL) == F.col("_own"), "left"
            )
            extra_exprs = {
                name: f"get(map_values({EXTRA_FIELDS_COL}), _places[{index}])"
                for index, name in enumerate(extra_cols)
            }
        else:
            extra_exprs = {
                name: f"try_element_at({EXTRA_FIELDS_COL}, '{name}')"
                for name in extra_cols
            }
        return raw_df.selectExpr(
            *(
                f"{extra_exprs.get(name, f'`{name}`')} AS `{name}`"
                for name in output_cols
            )
        )


def pack_extra_stop_columns(raw_stops: DataFrame) -> DataFrame:
    """Keep the six core stop columns and pack all other values into a sorted array of "name=value" strings."""
    core_cols = [
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
    ]
    standard_pairs = [
        F.concat(F.lit(f"{name}="), name)
        for name in FEED_COLUMNS["stops"]
        if name not in core_cols
    ]
    extra_pairs = F.transform(
        F.map_entries(EXTRA_FIELDS_COL),
        lambda entry: F.concat(entry["key"], F.lit("="), entry["value"]),
    )
    packed = F.sort_array(
        F.array_compact(F.concat(F.array(*standard_pairs), extra_pairs))
    )
    return raw_stops.select(
        FEED_ID_COL,
        F.col(LINE_NUMBER_COL).alias("line_no"),
        "date_extraction",
        *core_cols,
        packed.alias("extra"),
    )


def profile_columns(
    consolidated: dict[str, DataFrame], column_usage: DataFrame
) -> DataFrame:
    """Add the table row count, non-null count, distinct count, min and max to each row of ``count_column_usage``."""

    def unpivot(table_name: str, df: DataFrame) -> DataFrame:
        # Emit one extra entry per row with a null column name, which gives the table's row count.
        columns = [
            column
            for column in df.columns
            if column not in (*LINEAGE_COLUMNS, LINE_NUMBER_COL)
        ]
        stack_args = ", ".join(
            [
                "string(NULL), string(NULL)",
                *(f"'{column}', `{column}`" for column in columns),
            ]
        )
        unpivoted = df.selectExpr(
            f"stack({len(columns) + 1}, {stack_args}) AS (column_name, value)"
        )
        return unpivoted.withColumn("table_name", F.lit(table_name))

    empty_df = column_usage.where("false").selectExpr(
        "column_name", "string(NULL) AS value", "table_name"
    )
    stats = (
        reduce(
            DataFrame.union,
            (unpivot(table_name, df) for table_name, df in consolidated.items()),
            empty_df,
        )
        .groupBy("table_name", "column_name", "value")
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(value IS NULL, 0, count)) AS n_filled"),
            F.expr("count(value) AS n_distinct"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )
    stats = materialize(stats, "column-stats")
    row_counts = stats.where("column_name IS NULL").select("table_name", "n_rows")
    return (
        column_usage.join(row_counts, "table_name", "left")
        .join(stats.drop("n_rows"), ["table_name", "column_name"], "left")
        .fillna(0, ["n_rows", "n_filled", "n_distinct"])
    )
