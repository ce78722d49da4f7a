"""Match regional aggregates, which republish several networks, to the feeds they contain.

The catalogue links the two through *offers*, the networks that a dataset covers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.catalog import geo_rank
from feedloom.functions.ids import resource_dataset_id
from feedloom.functions.sets import set_fingerprint
from feedloom.operators.catalog import deduplicate_listings
from feedloom.schemas import CATALOG_ORDER, FEED_ID_COL


def match_feeds_to_aggregates(catalog: DataFrame) -> DataFrame:
    """Match each feed to the first aggregate, in catalogue order, with a shared offer and an equal or wider scope.

    Aggregates are first reduced to one per offer and geographic level. This limits join fan-out to six candidates
    per feed and offer, even when many feeds and aggregates list the same offer.
    """
    listing_cols = [*CATALOG_ORDER, "resources_id", "is_agregat", "geo_rank"]
    offers = catalog.withColumn("geo_rank", geo_rank("categorie_geo")).select(
        *listing_cols, F.explode_outer(F.array_distinct("offer_ids")).alias("offer")
    )
    candidates = (
        offers.where("is_agregat")
        .groupBy(
            F.col("offer").alias("covered_offer"),
            F.col("geo_rank").alias("aggregate_rank"),
        )
        .agg(F.min(F.struct(*CATALOG_ORDER, "resources_id")).alias("candidate"))
    )
    join_condition = F.expr(
        "offer = covered_offer AND geo_rank <= aggregate_rank AND NOT is_agregat"
    )
    return (
        offers.join(candidates, join_condition, "left")
        .groupBy(listing_cols)
        .agg(F.expr("min(candidate).resources_id AS agregat_resources_id"))
    )


def find_offer_gaps(catalog: DataFrame) -> DataFrame:
    """Split each aggregate's offers by whether a standalone feed also publishes them, and count its member feeds.

    Members with identical offer sets are grouped before the join, so a widely shared offer does not produce a
    Cartesian product of aggregates and feeds.
    """
    listing_cols = [*CATALOG_ORDER, "resources_id"]
    offer = F.explode_outer(F.array_distinct("offer_ids")).alias("offer")
    aggregates = catalog.where("is_agregat").select(*listing_cols, offer)
    members = catalog.where("NOT is_agregat").select(
        F.col("resources_id").alias("member"), offer
    )
    members = members.join(
        aggregates.select("offer").distinct(), "offer", "left_semi"
    ).distinct()

    member_groups = (
        members.where("member IS NOT NULL")
        .groupBy("member")
        .agg(set_fingerprint("offer").alias("offers"))
        .groupBy("offers")
        .agg(F.expr("min(member) AS member"), F.expr("count(*) AS n_alike"))
    )
    member_counts = (
        aggregates.join(members.join(member_groups, "member"), "offer")
        .select(*CATALOG_ORDER, "member", "n_alike")
        .distinct()
        .groupBy(CATALOG_ORDER)
        .agg(F.expr("sum(n_alike) AS n_members"))
    )
    shared_offers = members.selectExpr("offer", "true AS shared").distinct()
    return (
        aggregates.join(shared_offers, "offer", "left")
        .groupBy(listing_cols)
        .agg(
            F.expr(
                "sort_array(collect_list(if(shared, offer, NULL))) AS shared_offers"
            ),
            F.expr("sort_array(collect_list(if(shared, NULL, offer))) AS sole_offers"),
        )
        .join(member_counts, CATALOG_ORDER, "left")
        .fillna(0, ["n_members"])
    )


def compute_content_overlap(matches: DataFrame, station_routes: DataFrame) -> DataFrame:
    """Compute the fraction of each feed's (station name, route name) pairs found in its matched aggregate."""
    match_key = ["resources_id", "agregat_resources_id"]
    content_key = ["stop_name_red", "route_short_name"]
    content = station_routes.select(FEED_ID_COL, *content_key).dropna().distinct()
    feed_content = (
        matches.select(*match_key, resource_dataset_id())
        .dropna()
        .distinct()
        .join(content, FEED_ID_COL, "left")
    )
    return (
        feed_content.withColumn(
            FEED_ID_COL, resource_dataset_id("agregat_resources_id")
        )
        .join(
            content.withColumn("found", F.lit(True)),
            [FEED_ID_COL, *content_key],
            "left",
        )
        .groupBy(match_key)
        .agg(
            F.expr("count(stop_name_red) AS n_pairs"), F.expr("count(found) AS n_found")
        )
        .withColumn("share", F.try_divide("n_found", "n_pairs"))
    )


def select_preferred_sources(matches: DataFrame, summary: DataFrame) -> DataFrame:
    """Select the source to process for each resource, considering only sources within their validity period.

    Prefer the resource's aggregate, then the resource itself. The source is null if neither is valid.
    """
    valid_resources = (
        summary.where("NOT hors_periode").select("resources_id").distinct()
    )
    own_sources = valid_resources.withColumn("own", F.col("resources_id"))
    aggregate_sources = valid_resources.selectExpr(
        "resources_id AS agregat_resources_id", "resources_id AS wider"
    )
    return (
        deduplicate_listings(matches)
        .join(own_sources, "resources_id", "left")
        .join(aggregate_sources, "agregat_resources_id", "left")
        .selectExpr(
            "resources_id",
            "agregat_resources_id",
            "CASE WHEN wider IS NOT NULL THEN 'aggregate' WHEN own IS NOT NULL THEN 'own' ELSE 'none' END AS choice",
            "coalesce(wider, own) AS source_resources_id",
        )
    )
