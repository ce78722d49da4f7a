"""Find transport authorities missing from their region's aggregate feed, and summarize what each one publishes."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.catalog import is_aggregate_title, region_code, region_text
from feedloom.functions.ids import resource_dataset_id
from feedloom.operators.national import best_copy, get_dedup_keys
from feedloom.operators.service_day import FeedResults
from feedloom.operators.validation import SUCCESS
from feedloom.rules import DEFAULT_RULES, EXCLUDED_SIRENS, REGION_CODES, Rules
from feedloom.schemas import FEED_ID_COL
from feedloom.sources.scratch import materialize


def filter_aggregates_by_title(narrow_catalog: DataFrame) -> DataFrame:
    """Return the rows whose dataset title identifies an aggregate feed."""
    return narrow_catalog.where(is_aggregate_title("dataset_title"))


def extract_aggregate_regions(
    narrow_catalog: DataFrame, region_codes: Mapping[str, str] = REGION_CODES
) -> DataFrame:
    """Return aggregate feeds with the ``region_text`` parsed from their title and its ``region_code``, if any."""
    return (
        filter_aggregates_by_title(narrow_catalog)
        .withColumn("region_text", region_text("dataset_title"))
        .withColumn("region_code", region_code("region_text", region_codes))
    )


def find_missing_authorities(
    aggregates: DataFrame,
    registry: DataFrame,
    excluded_sirens: Collection[str] = EXCLUDED_SIRENS,
) -> DataFrame:
    """For each aggregate, return the registry rows with its ``region_code`` that are not in its ``legal_owners``."""
    included_authorities = registry.where(
        ~F.col("siren").isin(*excluded_sirens).eqNullSafe(True)
    )
    return (
        aggregates.join(included_authorities, "region_code")
        .where(
            "exists(legal_owners, owner -> owner.type = 'aom' AND owner.siren = siren) IS NOT TRUE"
        )
        .selectExpr(
            "aom_name AS aom_manquante",
            "siren",
            "region_name AS region",
            "dataset_title AS agregat",
        )
    )


def count_missing_by_region(missing_authorities: DataFrame) -> DataFrame:
    """Count missing authorities per region and overall. The total row is present even if the input is empty."""
    count_exprs = [
        F.expr("count(*) AS n_missing"),
        F.expr("count(DISTINCT siren) AS n_sirens"),
    ]
    region_counts = (
        missing_authorities.where("region IS NOT NULL")
        .groupBy(F.expr("'region' AS scope"), "region")
        .agg(*count_exprs)
    )
    return region_counts.unionByName(
        missing_authorities.select(F.expr("'total' AS scope"), *count_exprs),
        allowMissingColumns=True,
    )


def summarize_authority_service(
    registry: DataFrame,
    catalog: DataFrame,
    results: FeedResults,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize each authority's feeds and aggregates in the flattened ``catalog``, and the service in its own feeds.

    A feed with several owners counts towards each. Service is deduplicated by grid cell across an authority's feeds.
    """
    feed_owners = catalog.select(
        resource_dataset_id(), "is_agregat", F.inline("legal_owners")
    ).where(F.isnotnull(FEED_ID_COL))
    owned_feeds = materialize(
        feed_owners.where("type = 'aom'")
        .select("siren", FEED_ID_COL, "is_agregat")
        .distinct(),
        "owned",
    )
    feed_counts = owned_feeds.join(results.status, FEED_ID_COL, "left").groupBy("siren")
    feed_counts = feed_counts.agg(
        F.expr("count_if(NOT is_agregat) AS n_feeds"),
        F.expr(f"count_if(NOT is_agregat AND result = '{SUCCESS}') AS n_working"),
        F.expr("count_if(is_agregat) AS n_aggregates"),
    )
    station_routes = owned_feeds.where("NOT is_agregat").join(
        results.station_routes.where("latitude IS NOT NULL"), FEED_ID_COL
    )
    service_counts = best_copy(
        station_routes, ["siren", *get_dedup_keys(rules)["same cell"]]
    ).groupBy("siren")
    service_counts = service_counts.agg(
        F.count_distinct(FEED_ID_COL, "stop_id").alias("n_stations"),
        F.count_distinct(FEED_ID_COL, "route_id").alias("n_routes"),
        F.sum("freq_ppm_max").alias("peak_calls"),
    )
    status_expr = """CASE WHEN n_stations > 0 THEN 'served' WHEN n_aggregates > 0 THEN 'in aggregate'
                     WHEN n_feeds > 0 THEN 'unusable' ELSE 'unpublished' END AS status"""
    authorities = (
        registry.where("siren IS NOT NULL")
        .groupBy("siren")
        .agg(F.min("aom_name").alias("aom_name"))
    )
    summary = (
        authorities.join(feed_counts, "siren", "left")
        .join(service_counts, "siren", "left")
        .fillna(0)
    )
    return summary.selectExpr(
        "siren",
        "aom_name",
        status_expr,
        *feed_counts.columns[1:],
        *service_counts.columns[1:],
    )
