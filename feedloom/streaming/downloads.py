"""Hourly download metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.schemas import FEED_ID_COL
from feedloom.streaming.running_table import RunningTable

ZIP_SIGNATURE = b"PK\x03\x04"


class DownloadWindows(RunningTable):
    """Counts of downloads, feeds, bytes and non-zip payloads per hour of fetch time, from a ``feed_archives`` stream.

    Redelivered downloads are deduplicated. The state store holds only a digest of the content.
    """

    keys = ["window_start"]
    schema = "window_start string, n_downloads bigint, n_feeds bigint, n_bytes bigint, n_not_zip bigint"

    def new_rows(self, stream: DataFrame) -> DataFrame:
        downloads = stream.select(
            FEED_ID_COL,
            "fetched_at",
            F.sha2("content", 256).alias("digest"),
            F.octet_length("content").alias("size"),
            F.startswith("content", F.lit(ZIP_SIGNATURE)).alias("is_zip"),
        )
        return downloads.dropDuplicates([FEED_ID_COL, "fetched_at", "digest"])

    def partials(self, df: DataFrame) -> DataFrame:
        # Truncate to the hour as a string, because date_trunc and date_format depend on the session time zone.
        window_start = F.expr(
            "concat(substring_index(string(fetched_at), ':', 1), ':00:00') AS window_start"
        )
        return df.groupBy(window_start, FEED_ID_COL).agg(
            F.expr("count(*) AS n_downloads"),
            F.expr("sum(size) AS n_bytes"),
            F.expr("count_if(NOT is_zip) AS n_not_zip"),
        )

    def merged(self, partials_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ["n_downloads", "n_bytes", "n_not_zip"]
        ]
        return partials_df.groupBy(*self.keys, FEED_ID_COL).agg(*sums)

    def totals(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.groupBy(self.keys).agg(
            F.expr("sum(n_downloads) AS n_downloads"),
            F.count(FEED_ID_COL).alias("n_feeds"),
            F.expr("sum(n_bytes) AS n_bytes"),
            F.expr("sum(n_not_zip) AS n_not_zip"),
        )
