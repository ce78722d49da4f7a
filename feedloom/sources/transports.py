"""Transports that fetch URLs, either from the web or from a table of earlier responses."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import repartition_across_cluster
from feedloom.sources import transfer
from feedloom.sources.scratch import materialize, new_scratch_path
from feedloom.sources.tasks import flat_map_rows


class Transport(Protocol):
    """Two-step download interface, so that fallbacks are resolved on lightweight rows and payloads move only once."""

    def ask(self, requests: DataFrame) -> DataFrame:
        """Add an ``answer`` column that references the response for each ``url``, or is null if the request failed."""

    def payloads(self, responses: DataFrame) -> DataFrame:
        """Replace ``answer`` with the ``content`` or ``path`` column that ``land_files`` expects."""


@dataclass(frozen=True)
class Web:
    """Transport that downloads each distinct URL once, on the executors, into the shared scratch directory.

    Each host's URLs are hashed into a few buckets (*lanes*). A bucket belongs to one task, which downloads
    sequentially, so the load on a host does not grow with the cluster while different hosts are fetched in parallel.
    """

    timeout: float = 15.0
    #: Allowed URL schemes. URLs come from a public catalog, so local files are excluded by default.
    schemes: tuple[str, ...] = ("http", "https", "ftp")
    #: Maximum number of concurrent downloads. Defaults to the cluster's parallelism.
    connections: int | None = None
    #: Maximum number of concurrent downloads per host.
    per_host: int = 4
    #: Maximum number of retries per URL when the host responds with HTTP 429 or 503.
    retries: int = 2

    def __post_init__(self):
        if self.per_host < 1 or self.retries < 0:
            raise ValueError(
                "A host needs at least one connection, and retries start at 0."
            )

    def lanes(self, requests: DataFrame) -> DataFrame:
        """Return the distinct ``url`` values, partitioned by host and bucket for download."""
        host = F.lower(
            F.regexp_extract(
                "url", r"^[^:/?#]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
            )
        )
        bucket = F.pmod(F.xxhash64("url"), F.lit(self.per_host))
        urls = (
            requests.select("url").dropna().withColumns({"host": host, "lane": bucket})
        )
        partitioned_urls = (
            urls.repartition(self.connections, "host", "lane")
            if self.connections
            else repartition_across_cluster(urls, "host", "lane")
        )
        return partitioned_urls.distinct().select("url")

    def ask(self, requests: DataFrame) -> DataFrame:
        spool_dir = new_scratch_path(requests.sparkSession, "spool")
        options = {
            "spool": spool_dir,
            "schemes": self.schemes,
            "timeout": self.timeout,
            "retries": self.retries,
        }
        responses = flat_map_rows(
            self.lanes(requests), transfer.download, "answer string", **options
        )
        return requests.join(materialize(responses, "answers"), "url", "left")

    def payloads(self, responses: DataFrame) -> DataFrame:
        return responses.withColumnRenamed("answer", "path")


@dataclass(frozen=True)
class Mirror:
    """Transport that serves the latest archive for each URL from a table with the ``feed_archives`` schema."""

    archives: DataFrame

    @classmethod
    def of_date(cls, archives: DataFrame, run_date: date) -> "Mirror":
        """Create a mirror that replays the downloads of one run date."""
        return cls(archives.where(F.col("date_extraction") == run_date))

    def ask(self, requests: DataFrame) -> DataFrame:
        responses = self.archives.groupBy("url").agg(
            F.max("archive_id").alias("answer")
        )
        return requests.join(responses, "url", "left")

    def payloads(self, responses: DataFrame) -> DataFrame:
        return (
            self.archives.selectExpr("archive_id AS answer", "content")
            .join(responses, "answer")
            .drop("answer")
        )
