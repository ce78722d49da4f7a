"""Skew-resistant joins, for data in which one join key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.skew import salted_join
from feedloom.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 16 << 20


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``doc`` struct next to ``columns``, so temporary names cannot collide with the caller's."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(column.alias(name) for name, column in columns.items())
    )


def materialize_and_check_size(df: DataFrame, label: str) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and return it along with whether its measured size is small enough to broadcast."""
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns)))
    materialized, metrics = materialize_with_metrics(
        df, label, n_bytes=F.zeroifnull(F.sum(row_bytes))
    )
    return materialized, metrics["n_bytes"] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within ``BROADCAST_BYTES``."""
    materialized, can_broadcast = materialize_and_check_size(df, label)
    return F.broadcast(materialized) if can_broadcast else materialized


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup_df`` using a broadcast join if its measured size allows, and ``salted_join`` otherwise."""
    materialized, can_broadcast = materialize_and_check_size(lookup_df, "lookup")
    if can_broadcast:
        return rows.join(F.broadcast(materialized), list(keys), how)
    return salted_join(rows, materialized, keys, spread_by, how)
