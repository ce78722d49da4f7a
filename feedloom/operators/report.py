"""Reports that compare the metadata declared in the catalogue with the values observed in the feeds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import display_date, parse_date_key, parse_iso_date
from feedloom.operators.aggregates import match_feeds_to_aggregates
from feedloom.operators.catalog import deduplicate_listings
from feedloom.operators.summary import key_summary_by_resource
from feedloom.schemas import CATALOG_ORDER, FEED_ID_COL

# Catalogue columns of the network report, in published order. Here ``dataset_id`` is the portal's dataset id;
# the feed is identified by ``resource_transport_id``.
DECLARED_COLUMNS = [
    "datagouv_id AS dataset_id",
    "resources_id AS resource_transport_id",
    "resources_datagouv_id AS resource_datagouv_id",
    "title AS dataset_title",
    "resources_title AS resource_title",
    "page_url",
    "resources_url AS resource_url",
    "resources_original_url AS resource_original_url",
    "resources_page_url AS resource_page_url",
    "publisher_name",
    "resources_community_resource_publisher AS resource_community_resource_publisher",
    "resources_features AS resource_features",
    "resources_modes AS resource_modes",
    "stops_count",
    "categorie_geo",
    "covered_area",
    "is_scolaire",
    "is_saisonnier",
    "is_agregat",
    "offer_ids",
    "offer_names",
    "legal_owners",
    "created_at",
    "updated",
    "resources_extract_date AS resource_extract_date",
]


def _select_observed_columns(summary: DataFrame) -> DataFrame:
    return summary.select(
        "resources_id",
        "agency_name",
        display_date("date_min_observed").alias("start_date"),
        display_date("date_max_observed").alias("end_date"),
        F.expr("NOT hors_periode AS service_dates_valid"),
    )


def network_report(catalog: DataFrame | None, summary: DataFrame) -> DataFrame:
    """Enrich each catalogue row with its feed's observed agencies, service period and containing aggregate feed.

    If ``catalog`` is None, return only the observed columns, one row per feed.
    """
    if catalog is None:
        return _select_observed_columns(summary).withColumnRenamed(
            "resources_id", "resource_transport_id"
        )
    aggregate_matches = match_feeds_to_aggregates(catalog).select(
        *CATALOG_ORDER, "agregat_resources_id"
    )
    observed_cols = [
        "agency_name",
        "start_date",
        "end_date",
        "agregat_resources_id",
        "service_dates_valid",
    ]
    return (
        catalog.drop("start_date", "end_date")
        .join(aggregate_matches, CATALOG_ORDER)
        .join(
            _select_observed_columns(key_summary_by_resource(summary)),
            "resources_id",
            "left",
        )
        .selectExpr(*DECLARED_COLUMNS, *observed_cols)
    )


def wide_network_info(wide_catalog: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row per resource, with all catalogue columns and all feed summary columns."""
    return deduplicate_listings(wide_catalog).join(
        key_summary_by_resource(summary), "resources_id", "left"
    )


def compare_declared_to_observed(
    catalog: DataFrame, summary: DataFrame, run_date: date
) -> DataFrame:
    """Compute observed minus declared start date, end date and stop count for each feed.

    ``falsely_current`` flags feeds that are declared valid on ``run_date`` but are outside their observed period.
    """
    declared_start = parse_iso_date("start_date")
    declared_end = parse_iso_date("end_date")
    falsely_current = F.lit(run_date).between(declared_start, declared_end) & F.col(
        "hors_periode"
    )
    return summary.join(deduplicate_listings(catalog), "resources_id").select(
        FEED_ID_COL,
        "resources_id",
        F.datediff(parse_date_key("date_min_observed"), declared_start).alias(
            "start_gap_days"
        ),
        F.datediff(parse_date_key("date_max_observed"), declared_end).alias(
            "end_gap_days"
        ),
        F.try_subtract("nb_stops_observed", "stops_count").alias("stops_gap"),
        falsely_current.eqNullSafe(True).alias("falsely_current"),
    )
