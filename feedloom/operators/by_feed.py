"""Run steps that process each feed independently, with one shuffle per input instead of one per join.

Every key in such a step starts with the feed ID, so after repartitioning by feed its joins, aggregations and
windows need no further shuffle. This only applies to feeds that fit in one task; larger feeds are shuffled by
each key as usual.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.schemas import FEED_ID_COL
from feedloom.session import tuned_for_now
from feedloom.sources.scratch import materialize_all, materialize_with_count

# Feeds with more rows than this across all inputs are never repartitioned into a single task.
MOST_ROWS_TOGETHER = 1_000_000

# Lets a join reuse inputs partitioned by a subset of its join keys without reshuffling them.
_COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

Step = Callable[..., dict[str, DataFrame]]


def feed_by_feed(
    tables: Mapping[str, DataFrame], step: Step, large_step: Step | None = None
) -> list[DataFrame]:
    """Run ``step(**tables)`` partitioned by feed and materialize each result under its label.

    ``large_step``, if given, must return the same rows, using a plan suited to feeds too large for one task.
    """
    feed_sizes = (
        reduce(DataFrame.union, (df.select(FEED_ID_COL) for df in tables.values()))
        .groupBy(FEED_ID_COL)
        .count()
    )
    large_feeds, n_large = materialize_with_count(
        feed_sizes.where(F.col("count") > MOST_ROWS_TOGETHER), "large-feeds"
    )

    def filter_tables(join_type: str) -> dict[str, DataFrame]:
        large_ids = F.broadcast(large_feeds.select(F.col(FEED_ID_COL).alias("_large")))
        return {
            name: df.join(
                large_ids, F.col(FEED_ID_COL).eqNullSafe(F.col("_large")), join_type
            )
            for name, df in tables.items()
        }

    repartitioned = {
        name: df.repartition(FEED_ID_COL)
        for name, df in (filter_tables("left_anti") if n_large else tables).items()
    }
    with tuned_for_now(large_feeds.sparkSession, _COPARTITION_CONF):
        results = materialize_all(**step(**repartitioned))
    if not n_large:
        return results
    return list(
        map(
            DataFrame.unionByName,
            results,
            materialize_all(**(large_step or step)(**filter_tables("left_semi"))),
        )
    )
