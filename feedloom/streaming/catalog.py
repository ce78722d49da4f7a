"""Streaming table with the current state of each timetable resource."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.catalog import is_available, is_gtfs
from feedloom.schemas import CATALOG_ORDER
from feedloom.sources.catalog import explode_resources
from feedloom.streaming.running_table import RunningTable


class CurrentResources(RunningTable):
    """The latest record for each GTFS resource, available or not, from a ``catalog_docs`` stream.

    Records are ordered by snapshot date rather than arrival time, so a late document never overwrites newer data.
    """

    keys = ["resources_id"]
    schema = """resources_id bigint, doc_no bigint, title string, resources_url string, resources_updated string,
                available boolean, first_seen date, last_seen date"""

    def new_rows(self, stream: DataFrame) -> DataFrame:
        resource_snapshot = F.struct(
            "date_extraction",
            *CATALOG_ORDER,
            "title",
            "resource.url",
            "resource.updated",
            is_available("resource.is_available").alias("available"),
        )
        return (
            explode_resources(stream)
            .where(is_gtfs("resource.format") & F.isnotnull("resource.id"))
            .withColumn("last", resource_snapshot)
            .selectExpr(
                "resource.id AS resources_id", "date_extraction AS first_seen", "last"
            )
        )

    def partials(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.keys).agg(
            F.expr("min(first_seen) AS first_seen"), F.expr("max(last) AS last")
        )

    def merged(self, partials_df: DataFrame) -> DataFrame:
        return self.partials(partials_df)

    def totals(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.selectExpr(
            "resources_id",
            "last.doc_no",
            "last.title",
            "last.url AS resources_url",
            "last.updated AS resources_updated",
            "last.available",
            "first_seen",
            "last.date_extraction AS last_seen",
        )
