"""Jobs that fetch the catalog, save it as a flat table and maintain its history."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.catalog import (
    duplicate_resources,
    deduplicate_listings,
    flatten_catalog,
)
from feedloom.operators.changes import TRACKED_COLUMNS, build_resource_versions
from feedloom.plans import outputs
from feedloom.session import together
from feedloom.sources import filesystem
from feedloom.sources.catalog import read_catalog_pages
from feedloom.sources.folder import DataFolder
from feedloom.sources.landing import land_files
from feedloom.sources.scratch import materialize
from feedloom.sources.transports import Transport


def fetch_catalog(
    folder: DataFolder, run_date: date, urls: Sequence[str], transport: Transport
) -> DataFrame | None:
    """Download one catalog page per URL and return the parsed documents, or None if there are no saved pages."""
    pages = [
        (url, f"page-{page_number}.json") for page_number, url in enumerate(urls, 1)
    ]
    requests = folder.spark.createDataFrame(pages, "url string, destfile string")
    path = folder.path(outputs.CATALOG_PAGES, run_date)
    land_files(
        transport.payloads(transport.ask(requests).where("answer IS NOT NULL")), path
    )
    return (
        read_catalog_pages(folder.spark, path, run_date)
        if filesystem.exists(folder.spark, path)
        else None
    )


def save_catalog(
    folder: DataFolder, run_date: date, catalog_docs: DataFrame
) -> DataFrame:
    """Save the flattened catalog for ``run_date``, along with a report of duplicate resource IDs."""
    with folder.drafting() as drafts:
        catalog = drafts.write(
            outputs.CATALOG, run_date, flatten_catalog(catalog_docs, run_date)
        )
        drafts.report(
            outputs.DUPLICATE_RESOURCES, run_date, duplicate_resources(catalog)
        )
    return catalog


def merge_catalog_history(folder: DataFolder, catalog_docs: DataFrame) -> DataFrame:
    """Merge full catalog snapshots into the saved resource history and return the updated history.

    Each snapshot overwrites the saved rows for its date, and versions are rebuilt from all saved snapshots. The merge
    is therefore idempotent and accepts snapshots in any order. The history is saved under the latest snapshot date.
    """
    listings = deduplicate_listings(
        flatten_catalog(catalog_docs), "resources_extract_date"
    )
    snapshots = listings.selectExpr(
        "resources_id",
        "date(resources_extract_date) AS snapshot_date",
        *TRACKED_COLUMNS,
    )
    snapshots, snapshot_dates = together(
        folder.spark,
        partial(materialize, snapshots, "sightings", ["snapshot_date"]),
        catalog_docs.select("date_extraction")
        .distinct()
        .collect,  # One row per snapshot date.
    )
    write_snapshot = partial(folder.write, outputs.CATALOG_SIGHTINGS)
    together(
        folder.spark,
        *(
            partial(write_snapshot, day, snapshots.where(F.col("snapshot_date") == day))
            for (day,) in snapshot_dates
        ),
    )

    saved_dates = folder.dates(outputs.CATALOG_SIGHTINGS)
    if not saved_dates:
        return build_resource_versions(snapshots, saved_dates)
    history = build_resource_versions(
        folder.read_all(outputs.CATALOG_SIGHTINGS, snapshots.schema), saved_dates
    )
    return folder.write(outputs.CATALOG_HISTORY, saved_dates[-1], history)
