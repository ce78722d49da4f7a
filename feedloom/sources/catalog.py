"""Read the portal catalog: one JSON document per dataset, each listing its downloadable resources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.basic import evaluate_once
from feedloom.operators.ranking import with_row_number
from feedloom.session import repartition_across_cluster
from feedloom.sources import json_arrays
from feedloom.sources.scratch import materialize
from feedloom.sources.tasks import PAYLOAD_COLUMNS, flat_map_rows

# ``is_available`` is a variant so that a missing flag can be distinguished from an explicit null.
DOCUMENT_SCHEMA = """struct<
    id: string, datagouv_id: string, title: string, slug: string, type: string, licence: string,
    page_url: string, created_at: string, updated: string,
    publisher: struct<name: string, type: string>,
    covered_area: array<struct<type: string, nom: string, insee: string>>,
    legal_owners: array<struct<type: string, siren: string, name: string>>,
    sub_types: array<string>, tags: array<string>,
    offers: array<struct<identifiant_offre: bigint, nom_commercial: string>>,
    aom: string, community_resources: string,
    resources: array<struct<
        id: bigint, datagouv_id: string, format: string, is_available: variant, title: string, type: string,
        updated: string, url: string, original_url: string, page_url: string, filesize: bigint,
        community_resource_publisher: string, features: array<string>, modes: array<string>,
        schema: struct<name: string, version: string>,
        metadata: struct<start_date: string, end_date: string, stops_count: bigint>>>>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_catalog_pages(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read saved portal responses, each a JSON array of documents, in the ``catalog_docs`` layout.

    ``doc_no`` is ordered by page name in natural sort order (page-9 before page-10), then by position within
    the page. This matters because catalog order determines which aggregate a feed belongs to.

    Pages can be any size: each is split while streaming, and its documents are parsed in parallel. A page that
    is truncated or is not a JSON array produces no documents.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path", "length(path) AS length")
    )
    pages_df = repartition_across_cluster(
        with_row_number(files_df, [], ["length", "path"], "page_no").drop("length"),
        "page_no",
    )
    elements_df = flat_map_rows(
        pages_df, json_arrays.split_page, "place bigint, body string", PAYLOAD_COLUMNS
    )
    documents_df = materialize(elements_df, "documents")
    valid_df = documents_df.join(
        documents_df.where("body IS NULL").select("page_no"), "page_no", "left_anti"
    )
    return valid_df.select(
        (F.shiftleft(F.col("page_no").cast("long"), 32) + F.col("place")).alias(
            "doc_no"
        ),
        F.lit(run_date).alias("date_extraction"),
        "body",
    )


def parse_documents(catalog_docs_df: DataFrame) -> DataFrame:
    """Return ``doc_no``, ``date_extraction`` and the parsed fields, dropping bodies that are not JSON objects."""
    # from_json ignores anything after the first value, so wrap the body and append a sentinel field. The sentinel
    # is only parsed if the body is one complete value with no trailing content.
    wrapped_json = F.concat(F.lit('{"document":'), "body", F.lit(',"whole":true}'))
    parsed = F.from_json(
        wrapped_json, f"document {DOCUMENT_SCHEMA}, whole boolean", _STRICT_JSON_OPTIONS
    )
    return (
        catalog_docs_df.select(
            "doc_no", "date_extraction", evaluate_once(parsed).alias("frame")
        )
        .where("frame.whole AND frame.document IS NOT NULL")
        .select("doc_no", "date_extraction", "frame.document.*")
    )


def explode_resources(
    catalog_docs_df: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Return one row per resource of any format, with its document's fields, ``resource_pos`` and ``resource``.

    All dates are included if ``run_date`` is None.
    """
    if run_date is not None:
        catalog_docs_df = catalog_docs_df.where(F.col("date_extraction") == run_date)
    resource = F.posexplode("resources").alias("resource_pos", "resource")
    return parse_documents(catalog_docs_df).select("*", resource).drop("resources")
