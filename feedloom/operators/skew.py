"""Salted joins that spread skewed keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.session import get_shuffle_partitions, repartition_across_cluster

# Keys with more rows than this on either side are split into slices that are joined in separate tasks.
ROWS_PER_SLICE = 500


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column,
    how: str,
) -> DataFrame:
    """Run an inner or left join, salting ``rows`` by a hash of ``spread_by`` to spread each key across tasks.

    Rows of ``lookup_df`` are replicated only for the salts that occur with their key, so rare keys add no overhead.
    ``rows`` is scanned twice, first to get its distinct salted keys.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(4 * get_shuffle_partitions(rows)))
    )
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def grid_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner join on keys with skewed *output*, which Spark's built-in skew handling cannot detect.

    Skewed keys are split into slices on both sides, and each pair of slices becomes a separate join key.
    Both sides are scanned twice, first to count the rows per key.
    """
    keys, sides = list(keys), {"left_slice": left, "right_slice": right}
    tagged_keys = [
        df.select(*keys, F.lit(side).alias("side")) for side, df in sides.items()
    ]
    slice_counts = [
        F.expr(f"ceil(count_if(side = '{side}') / {ROWS_PER_SLICE}) AS n_{side}")
        for side in sides
    ]
    skewed_keys = (
        tagged_keys[0]
        .union(tagged_keys[1])
        .groupBy(keys)
        .agg(*slice_counts)
        .where("n_left_slice + n_right_slice > 2")
    )

    def salt_side(side: str, other_side: str) -> DataFrame:
        salted_df = (
            sides[side]
            .join(skewed_keys, keys, "left")
            .withColumn(
                side,
                F.pmod(
                    F.xxhash64(*sides[side].columns), F.expr(f"greatest(n_{side}, 1)")
                ),
            )
            .withColumn(
                other_side,
                F.expr(f"explode(sequence(0, greatest(n_{other_side}, 1) - 1))"),
            )
        )
        return repartition_across_cluster(
            salted_df.drop(f"n_{side}", f"n_{other_side}"), *keys, *sides
        )

    return (
        salt_side("left_slice", "right_slice")
        .join(salt_side("right_slice", "left_slice"), [*keys, *sides])
        .drop(*sides)
    )
