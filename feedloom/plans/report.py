"""Downstream job that builds network reports from the summary and catalogue saved by the main job."""

from datetime import date

from pyspark.sql import DataFrame

from feedloom.operators.catalog import build_wide_catalog
from feedloom.operators.report import network_report, wide_network_info
from feedloom.plans import outputs
from feedloom.sources.folder import DataFolder


def _read_network_summary(folder: DataFolder, run_date: date) -> DataFrame:
    if not folder.has(outputs.NETWORK_SUMMARY, run_date):
        path = folder.path(outputs.NETWORK_SUMMARY, run_date)
        raise FileNotFoundError(
            f"There is no network summary at {path}. Run the main job for {run_date} first."
        )
    return folder.read(outputs.NETWORK_SUMMARY, run_date)


def run_network_report(folder: DataFolder, run_date: date) -> DataFrame:
    """Save the network report for the run date as Parquet and CSV, and return the Parquet table."""
    with folder.drafting() as staging:
        report = network_report(
            staging.read_if_saved(outputs.CATALOG, run_date),
            _read_network_summary(staging, run_date),
        )
        report = staging.write(outputs.NETWORK_REPORT, run_date, report)
        staging.write_csv(outputs.NETWORK_REPORT_CSV, run_date, report)
    return report


def read_network_report_csv(folder: DataFolder, run_date: date) -> DataFrame:
    """Read the CSV export of a saved report, restoring the types of its scalar columns."""
    return folder.read_csv(outputs.NETWORK_REPORT_CSV, run_date)


def run_wide_report(
    folder: DataFolder, run_date: date, catalog_docs: DataFrame
) -> DataFrame:
    """Save the legacy report, which has one row per resource and every catalogue column."""
    report = wide_network_info(
        build_wide_catalog(catalog_docs, run_date),
        _read_network_summary(folder, run_date),
    )
    return folder.write(outputs.WIDE_REPORT, run_date, report)
