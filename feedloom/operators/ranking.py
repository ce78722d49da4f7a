"""Skew-resistant helpers for selecting the first row, numbering rows and ranking rows within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.sources.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null keys are treated as equal.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits at most one row
    per key and hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``, without requiring a group to fit in one task.

    Range partitioning splits large groups across consecutive partitions. Rows are numbered within their partition,
    then offset by the group's row count in earlier partitions. Range boundaries come from sampling, so the
    partitioned data is materialized before it is reused.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    partition_counts = partitioned.groupBy(*keys, "_range").count()
    offsets = partition_counts.select(
        *keys, "_range", (running_total - F.col("count")).alias("_start")
    )
    row_number = F.col("_start") + F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns, row_number.cast("int").alias(output_col)
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add the rank within each group as ``output_col``: one plus the number of rows with a higher ``count_col``.

    The window runs over each group's histogram instead of its rows. Counts that sum to n have at most
    about sqrt(2n) distinct values, so the window partition is small even for the largest group.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        df.groupBy(*keys, count_col)
        .agg(F.count("*").alias("n_tied"))
        .select(
            *keys,
            count_col,
            (F.zeroifnull(F.sum("n_tied").over(preceding_window)) + 1)
            .cast("int")
            .alias(output_col)
        )
    )
    return df.join(ranks, [*keys, count_col]).select(*df.columns, output_col)
