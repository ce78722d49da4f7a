"""Publish the merged national feed and per-operator extracts of aggregate feeds."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from feedloom.functions.ids import resource_dataset_id
from feedloom.operators.catalog import key_catalog_by_feed
from feedloom.operators.extracts import OPERATOR, split_by_operator
from feedloom.operators.merged_feed import merge_feeds, source_ranks
from feedloom.plans import outputs
from feedloom.schemas import FEED_ID_COL, FeedTables
from feedloom.session import together, tuned_for_now
from feedloom.sources.folder import DataFolder
from feedloom.sources.landing import escape_name
from feedloom.sources.scratch import materialize, scratch_scope

# Every step writes its result to a table. Without this setting, its shuffle files stay on disk until driver GC runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def export_merged_feed(
    folder: DataFolder, run_date: date, feeds: FeedTables, catalog: DataFrame
) -> dict[str, DataFrame]:
    """Write each file of the merged feed as a CSV directory and return the written tables by name.

    Also saves the lineage of every source trip and the rejected stop times.
    """
    feed_metadata = key_catalog_by_feed(
        catalog, "is_agregat", "resources_community_resource_publisher"
    )
    with tuned_for_now(folder.spark, _SHUFFLE_CLEANUP_CONF), scratch_scope(
        folder.spark
    ), folder.drafting() as staging:
        merged = merge_feeds(feeds, source_ranks(feeds.feed_headers, feed_metadata))
        table_paths = {name: f"{outputs.MERGED_FEED}/{name}" for name in merged.files}
        together(
            folder.spark,
            *(
                partial(staging.write_csv, table_paths[name], run_date, df)
                for name, df in merged.files.items()
            ),
            partial(
                staging.save, outputs.MERGED_TRIP_SOURCES, run_date, merged.trip_sources
            ),
            partial(
                staging.save,
                outputs.MERGED_REJECTED_CALLS,
                run_date,
                merged.rejected_calls,
            ),
        )
    return {name: folder.read_csv(path, run_date) for name, path in table_paths.items()}


def split_aggregates(
    folder: DataFolder, run_date: date, feeds: FeedTables, catalog: DataFrame
) -> dict[str, DataFrame]:
    """Split each aggregate feed by operator, save the extracts and return the written tables by name.

    Each extract is stored in the ``feed=<aggregate>/agency=<operator>`` partition of the seven tables.
    """
    partition_cols = {
        "feed": escape_name(FEED_ID_COL),
        "agency": escape_name(f"{OPERATOR}.agency_id"),
    }

    def save_table(staging: DataFolder, name: str, df: DataFrame) -> None:
        rebalanced_df = df.withColumns(partition_cols).hint(
            "rebalance", *partition_cols
        )
        staging.save(
            f"{outputs.OPERATOR_FEEDS}/{name}",
            run_date,
            rebalanced_df,
            partition_by=list(partition_cols),
        )

    def read_table(name: str, df: DataFrame) -> DataFrame:
        return folder.read(
            f"{outputs.OPERATOR_FEEDS}/{name}", run_date, df.schema
        ).select(df.columns)

    with scratch_scope(folder.spark), folder.drafting() as staging:
        aggregate_ids = materialize(
            catalog.where("is_agregat").select(resource_dataset_id()).distinct(),
            "aggregates",
        )
        tables = split_by_operator(feeds.only(aggregate_ids))
        together(
            folder.spark,
            *(partial(save_table, staging, name, df) for name, df in tables.items()),
        )
    # Read the tables concurrently because partition discovery lists one directory per operator.
    return dict(
        zip(
            tables,
            together(
                folder.spark, *(partial(read_table, *item) for item in tables.items())
            ),
        )
    )
