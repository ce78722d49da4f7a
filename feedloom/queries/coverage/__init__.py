"""Queries on the transport authority registry: the legacy aggregate coverage audit and per-authority reporting."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import coverage
from feedloom.operators.catalog import narrow_catalog
from feedloom.plans import coverage as coverage_jobs
from feedloom.plans import outputs
from feedloom.queries.inputs import (
    RUN_DATE,
    get_data_folder,
    load_catalog,
    load_service_day,
    table,
)
from feedloom.rules import EXCLUDED_SIRENS
from feedloom.schemas import CATALOG_ORDER
from feedloom.sources.transports import Mirror

# The default exclusions, plus one SIREN specific to the stored registry.
AUDIT_EXCLUSIONS = (*EXCLUDED_SIRENS, "990000003")


def narrow_catalog_export(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Export a ten-column catalogue of all timetable resources, available or not, and the authority registry as CSV."""
    inputs = [
        table(spark, tables_dir, name) for name in ["catalog_docs", "authorities"]
    ]
    return coverage_jobs.export_catalogs(
        get_data_folder(spark, data_dir), run_date, *inputs
    )


def aggregate_regions(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Identify aggregate resources by title and extract the region from each title."""
    regions = coverage.extract_aggregate_regions(
        narrow_catalog(table(spark, tables_dir, "catalog_docs"), run_date)
    )
    return regions.select(
        *CATALOG_ORDER, "resource_id", "dataset_title", "region_text", "region_code"
    )


def download_aggregates(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Download the regional aggregate archives to files named after their titles."""
    folder = get_data_folder(spark, data_dir)
    narrow_catalog_export(spark, tables_dir, run_date, folder.root)
    mirror = Mirror.of_date(table(spark, tables_dir, "feed_archives"), run_date)
    return coverage_jobs.download_aggregates(folder, run_date, mirror)


def coverage_audit(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
    excluded_sirens: Collection[str] = AUDIT_EXCLUSIONS,
) -> DataFrame:
    """Find the transport authorities that are missing from their region's aggregate feed."""
    folder = get_data_folder(spark, data_dir)
    narrow_catalog_export(spark, tables_dir, run_date, folder.root)
    catalog_docs = table(spark, tables_dir, "catalog_docs")
    return coverage_jobs.run_coverage_audit(
        folder, run_date, catalog_docs, excluded_sirens
    )


def missing_authorities_by_region(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    excluded_sirens: Collection[str] = AUDIT_EXCLUSIONS,
) -> DataFrame:
    """Count the authorities missing from the aggregates, per region and overall."""
    catalog = narrow_catalog(
        table(spark, tables_dir, "catalog_docs"), run_date, "legal_owners"
    )
    registry = table(spark, tables_dir, "authorities")
    missing = coverage.find_missing_authorities(
        coverage.extract_aggregate_regions(catalog), registry, excluded_sirens
    )
    return coverage.count_missing_by_region(missing)


def authority_service_report(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Report whether each transport authority publishes usable timetables and how much service they cover."""
    registry = table(spark, tables_dir, "authorities")
    catalog = load_catalog(spark, tables_dir, run_date)
    report = coverage.summarize_authority_service(
        registry, catalog, load_service_day(spark, tables_dir, run_date).results()
    )
    return get_data_folder(spark, data_dir).write(
        outputs.AUTHORITY_REPORT, run_date, report
    )
