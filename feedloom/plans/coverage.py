"""Legacy export, download and audit jobs for regional aggregates. The jobs exchange data through CSV files."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.catalog import aggregate_file_name
from feedloom.operators.catalog import narrow_catalog
from feedloom.operators.coverage import (
    extract_aggregate_regions,
    find_missing_authorities,
    count_missing_by_region,
    filter_aggregates_by_title,
)
from feedloom.plans import outputs
from feedloom.rules import EXCLUDED_SIRENS
from feedloom.schemas import CATALOG_ORDER
from feedloom.session import together
from feedloom.sources.csv_files import read_registry
from feedloom.sources.folder import DataFolder
from feedloom.sources.landing import escape_name, land_files
from feedloom.sources.scratch import materialize
from feedloom.sources.transports import Transport

EXPORT_SCHEMA = """
    dataset_id string, dataset_title string, dataset_type string, publisher string, covered_area string,
    dataset_updated string, resource_id bigint, resource_title string, resource_url string,
    resource_updated string"""

MAX_FILE_NAME_LENGTH = 255


def export_catalogs(
    folder: DataFolder, run_date: date, catalog_docs: DataFrame, registry: DataFrame
) -> DataFrame:
    """Export the narrow catalog (in source order) and the authority registry to CSV, and return the catalog."""
    catalog = materialize(narrow_catalog(catalog_docs, run_date), "narrow-catalog")
    sorted_catalog = catalog.orderBy(CATALOG_ORDER).drop(*CATALOG_ORDER)
    together(
        folder.spark,
        partial(folder.write_csv, outputs.NARROW_CATALOG_CSV, run_date, sorted_catalog),
        partial(folder.write_csv, outputs.REGISTRY_CSV, run_date, registry),
    )
    return catalog


def _read_exported_catalog(folder: DataFolder, run_date: date) -> DataFrame:
    return folder.read_csv(outputs.NARROW_CATALOG_CSV, run_date, EXPORT_SCHEMA)


def download_aggregates(
    folder: DataFolder, run_date: date, transport: Transport
) -> DataFrame:
    """Download the exported catalog's aggregates to files named after their titles, and return one row per file.

    If several resources map to the same file name, the last successful one in export order is kept.
    """
    # Part files are numbered in export order, and each is read sequentially by a single task.
    export_order = F.struct(
        "_metadata.file_name", F.monotonically_increasing_id()
    ).alias("place")
    requests = filter_aggregates_by_title(
        _read_exported_catalog(folder, run_date)
    ).select(
        aggregate_file_name("dataset_title").alias("file_name"),
        export_order,
        "resource_id",
        F.expr("resource_url AS url"),
    )
    files = (
        transport.ask(materialize(requests, "aggregates"))
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS n_resources"),
            F.expr("count_if(answer IS NULL) AS n_failed"),
            F.expr(
                "max_by(struct(resource_id, answer), if(answer IS NULL, NULL, place)) AS kept"
            ),
        )
        .select("file_name", "n_resources", "n_failed", "kept.*")
    )
    files = materialize(files, "aggregate-files")

    escaped_name = escape_name("file_name")
    hashed_name = F.concat(
        F.substring(escaped_name, 1, 40), F.sha2(escaped_name, 256), F.lit(".zip")
    )
    destfile = (
        F.when(F.octet_length(escaped_name) <= MAX_FILE_NAME_LENGTH, escaped_name)
        .otherwise(hashed_name)
        .alias("destfile")
    )
    payloads = transport.payloads(
        files.where("answer IS NOT NULL").select("file_name", destfile, "answer")
    )
    written_files = land_files(payloads, folder.path(outputs.AGGREGATES, run_date))
    return files.drop("answer").join(
        written_files.select("file_name", "n_bytes"), "file_name", "left"
    )


def run_coverage_audit(
    folder: DataFolder,
    run_date: date,
    catalog_docs: DataFrame,
    excluded_sirens: Collection[str] = EXCLUDED_SIRENS,
) -> DataFrame:
    """Audit the exported aggregates against the exported registry, and save the missing authorities and their counts.

    The export does not include legal owners, so they are looked up in ``catalog_docs``.
    """
    dataset_key = F.struct("dataset_id", "dataset_title").alias("dataset")
    regions = (
        extract_aggregate_regions(_read_exported_catalog(folder, run_date))
        .select(dataset_key, "region_code")
        .distinct()
    )
    listings = narrow_catalog(catalog_docs, run_date, "legal_owners").select(
        dataset_key, "dataset_title", "legal_owners"
    )
    registry = read_registry(
        folder.spark, folder.current(run_date).paths(outputs.REGISTRY_CSV)
    )

    missing_authorities = find_missing_authorities(
        listings.join(regions, "dataset"), registry, excluded_sirens
    )
    saved_df = folder.write_csv(
        outputs.MISSING_AUTHORITIES_CSV,
        run_date,
        missing_authorities.withColumnRenamed("region", "région"),
    )
    saved_df = saved_df.withColumnRenamed("région", "region")
    folder.report(
        outputs.MISSING_BY_REGION, run_date, count_missing_by_region(saved_df)
    )
    return saved_df
