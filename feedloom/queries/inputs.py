"""Shared input loaders for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.catalog import flatten_catalog
from feedloom.operators.service_day import ServiceDay
from feedloom.schemas import FeedTables
from feedloom.session import apply_default_conf
from feedloom.sources.folder import DataFolder
from feedloom.sources.scratch import new_scratch_path
from feedloom.sources.tables import read_feeds, read_stored_table

# Default run date for queries, fixed so that results are reproducible.
RUN_DATE = date(2026, 6, 1)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_stored_table(apply_default_conf(spark), tables_dir, name)


def load_stored_feeds(spark: SparkSession, tables_dir: str) -> FeedTables:
    return read_feeds(apply_default_conf(spark), tables_dir)


def load_service_day(
    spark: SparkSession, tables_dir: str, run_date: date
) -> ServiceDay:
    return ServiceDay(load_stored_feeds(spark, tables_dir), run_date)


def load_catalog(spark: SparkSession, tables_dir: str, run_date: date) -> DataFrame:
    return flatten_catalog(table(spark, tables_dir, "catalog_docs"), run_date)


def get_data_folder(spark: SparkSession, data_dir: str | None) -> DataFolder:
    return DataFolder(spark, data_dir or new_scratch_path(spark, "data"))
