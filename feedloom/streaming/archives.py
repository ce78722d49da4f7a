"""Streaming ingestion of feed archives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedloom.plans.editions import FeedStore


def ingest_archives(store: FeedStore, stream: DataFrame) -> DataStreamWriter:
    """Return a writer that merges a ``feed_archives`` stream into a store, ready for a trigger and ``start()``.

    The merge skips archives that the store has already ingested, so replaying a micro-batch is idempotent.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _batch_id: store.merge(batch_df)
    )
    return writer.option("checkpointLocation", f"{store.log.root}/_checkpoint")
