"""Flattened views of the catalogue's GTFS resources. Catalogue order is (``doc_no``, ``resource_pos``)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import catalog as fields
from feedloom.functions.ids import resource_dataset_id
from feedloom.functions.text import strip
from feedloom.operators.ranking import first_per_key
from feedloom.schemas import CATALOG_ORDER
from feedloom.sources.catalog import explode_resources

# Resource fields copied to the flattened catalogue as ``resources_<field>``.
RESOURCE_FIELDS = (
    "id datagouv_id title type updated url original_url page_url community_resource_publisher features modes"
).split()


def _get_available_gtfs(catalog_docs: DataFrame, run_date: date | None) -> DataFrame:
    is_available_gtfs = fields.is_gtfs("resource.format") & fields.is_available(
        "resource.is_available"
    )
    return explode_resources(catalog_docs, run_date).where(is_available_gtfs)


def _flat_columns() -> list[Column | str]:
    return [
        *CATALOG_ORDER,
        *["id", "datagouv_id", "title", "slug", "page_url"],
        F.expr("publisher.name AS publisher_name"),
        *(F.expr(f"resource.{name} AS resources_{name}") for name in RESOURCE_FIELDS),
        "resource.metadata.*",
        fields.geo_level("covered_area").alias("categorie_geo"),
        fields.coalesce_empty_array("covered_area").alias("covered_area"),
        fields.array_contains_or_false("sub_types", "school").alias("is_scolaire"),
        fields.array_contains_or_false("sub_types", "seasonal").alias("is_saisonnier"),
        fields.array_contains_or_false("tags", "agrégat_region").alias("is_agregat"),
        fields.offer_ids(F.col("offers")).alias("offer_ids"),
        fields.offer_names(F.col("offers")).alias("offer_names"),
        *["legal_owners", "created_at", "updated"],
        F.expr("string(date_extraction) AS resources_extract_date"),
    ]


def flatten_catalog(catalog_docs: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return one row per listing of an available GTFS resource, for ``run_date`` or all dates. Keeps duplicates."""
    return _get_available_gtfs(catalog_docs, run_date).select(_flat_columns())


def build_wide_catalog(
    catalog_docs: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Return the ``flatten_catalog`` columns plus licence, tags, schema, file size and the other omitted fields."""
    return _get_available_gtfs(catalog_docs, run_date).select(
        *_flat_columns(),
        F.expr("resource_pos AS resources_rowid"),
        *["type", "licence", "aom", "community_resources"],
        F.expr("publisher.type AS publisher_type"),
        fields.coalesce_empty_array("sub_types").alias("sub_types"),
        fields.coalesce_empty_array("tags").alias("tags"),
        strip("resource.format").alias("resources_format"),
        F.expr("resource.schema.name AS resources_schema_name"),
        F.expr("resource.schema.version AS resources_schema_version"),
        F.expr("resource.filesize AS resources_filesize"),
        F.expr("resource.metadata AS resources_metadata"),
    )


def narrow_catalog(
    catalog_docs: DataFrame, run_date: date, *extra_cols: str
) -> DataFrame:
    """Select ten core columns for every GTFS resource, available or not, plus the document fields in ``extra_cols``.

    Unlike in ``flatten_catalog``, a format with surrounding whitespace does not count as GTFS.
    """
    return (
        explode_resources(catalog_docs, run_date)
        .where("upper(resource.format) = 'GTFS'")
        .selectExpr(
            *CATALOG_ORDER,
            "id AS dataset_id",
            "title AS dataset_title",
            "type AS dataset_type",
            "publisher.name AS publisher",
            "to_json(covered_area) AS covered_area",
            "updated AS dataset_updated",
            *(
                f"resource.{name} AS resource_{name}"
                for name in ["id", "title", "url", "updated"]
            ),
            *extra_cols,
        )
    )


def deduplicate_listings(catalog: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the first row in catalogue order for each non-null resource ID and combination of ``extra_keys``."""
    return first_per_key(
        catalog.where("resources_id IS NOT NULL"),
        ["resources_id", *extra_keys],
        CATALOG_ORDER,
    )


def key_catalog_by_feed(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from each resource's first listing, keyed by the ``dataset_id`` of its feed."""
    return deduplicate_listings(catalog).select(resource_dataset_id(), *columns)


def duplicate_resources(catalog: DataFrame) -> DataFrame:
    """Return the ``resources_datagouv_id`` values, including null, that appear in more than one row."""
    return (
        catalog.groupBy("resources_datagouv_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT resources_id) AS n_resources"),
            F.expr("min(resources_id) AS min_resources_id"),
            F.expr("max(resources_id) AS max_resources_id"),
        )
        .where("n_rows > 1")
    )
