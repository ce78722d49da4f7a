"""Read stored Parquet tables from a folder with one ``<name>.parquet`` file or subfolder per table."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.schemas import STORED_SCHEMAS, FeedTables


def read_stored_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(STORED_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def read_feeds(spark: SparkSession, tables_dir: str) -> FeedTables:
    """Read the seven GTFS tables and ``feed_headers``."""
    return FeedTables.build(lambda name: read_stored_table(spark, tables_dir, name))
