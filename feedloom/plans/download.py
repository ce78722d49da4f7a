"""Jobs that land archives in the data folder."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.catalog import key_catalog_by_feed
from feedloom.operators.ingest import get_latest_archives
from feedloom.plans import outputs
from feedloom.schemas import FEED_ID_COL
from feedloom.sources.folder import DataFolder
from feedloom.sources.landing import (
    archive_file,
    find_archives,
    has_archives,
    land_files,
)
from feedloom.sources.scratch import materialize
from feedloom.sources.transports import Transport


def download_feeds(
    folder: DataFolder,
    run_date: date,
    catalog: DataFrame,
    transport: Transport,
    redownload: bool = False,
) -> DataFrame:
    """Download the archive of every resource in the flattened catalog, and save one status row per resource.

    The portal URL is tried first, with the publisher's URL as a fallback. ``source`` records which one succeeded,
    or "existing" for a previously landed file, which is only downloaded again if ``redownload`` is set.
    """
    resources = key_catalog_by_feed(
        catalog, "resources_id", "slug", "resources_url", "resources_original_url"
    )
    if not redownload and has_archives(folder, run_date):
        resources = resources.join(
            find_archives(folder, run_date, resources).select(FEED_ID_COL, "n_bytes"),
            FEED_ID_COL,
            "left",
        )
    else:
        resources = resources.withColumn("n_bytes", F.lit(None).cast("long"))
    resources = materialize(
        resources.withColumn("destfile", archive_file(run_date)), "wanted"
    )

    def request_archives(pending: DataFrame, source: str) -> DataFrame:
        return transport.ask(
            pending.withColumns(
                {"url": F.col(f"resources_{source}"), "source": F.lit(source)}
            )
        )

    primary = request_archives(resources.where("n_bytes IS NULL"), "url")
    fallback = request_archives(
        primary.where("answer IS NULL").drop("answer"), "original_url"
    )
    responses = (
        primary.unionByName(fallback)
        .where("answer IS NOT NULL")
        .select(FEED_ID_COL, "source", "destfile", "answer")
    )
    downloaded = land_files(transport.payloads(responses), folder.root)
    existing = resources.where("n_bytes IS NOT NULL").selectExpr(
        FEED_ID_COL, "'existing' AS source", "destfile", "n_bytes"
    )

    status = (
        resources.select(FEED_ID_COL, "resources_id", "slug")
        .join(downloaded.unionByName(existing), FEED_ID_COL, "left")
        .selectExpr(
            "resources_id",
            "slug",
            "source IS NOT NULL AS downloaded",
            "source",
            "destfile",
            "n_bytes",
        )
    )
    with folder.drafting() as draft_folder:
        status = draft_folder.write(outputs.DOWNLOAD_STATUS, run_date, status)
        draft_folder.report(
            outputs.FAILED_DOWNLOADS,
            run_date,
            status.where("NOT downloaded").select("resources_id", "slug"),
        )
    return status


def land_received(
    folder: DataFolder, run_date: date, archives: DataFrame, redownload: bool = False
) -> DataFrame:
    """Land each feed's latest archive for the run date from a ``feed_archives`` table, even if not in the catalog.

    Returns the newly landed feeds with their ``archive_id``. Existing files are only overwritten with ``redownload``.
    """
    received = archives.where(F.col("date_extraction") == run_date)
    if not redownload and has_archives(folder, run_date):
        existing = materialize(
            find_archives(folder, run_date, received.select(FEED_ID_COL).distinct()),
            "landed-before",
        )
        received = received.join(existing, FEED_ID_COL, "left_anti")
    files = get_latest_archives(received).select(
        FEED_ID_COL, "archive_id", archive_file(run_date).alias("destfile"), "content"
    )
    return land_files(files, folder.root)
