"""Predict a route's transport mode from its service characteristics."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.models.training import (
    SEED,
    MISSING_FEATURE_VALUE,
    fit,
    repartition_deterministically,
    is_holdout,
)
from feedloom.rules import UNKNOWN_MODE
from feedloom.schemas import ROUTE
from feedloom.sources.scratch import materialize_with_metrics

# Distances, durations and speeds are bucketed on a log scale, which bounds the aggregation state of their exact
# medians. Medians are used because a single bad coordinate can make a hop thousands of kilometres long.
FEATURES = {
    "hop_length": "median(int(32 * ln(1 + metres)))",
    "hop_time": "median(int(32 * ln(1 + if(duration >= 0, duration, NULL))))",
    "speed": "median(int(32 * ln(1 + metres / if(duration > 0, duration, NULL))))",
    "n_trips": "double(count_if(position = 1))",
    "hops_per_trip": "count(*) / count_if(position = 1)",
    "service_span": "double(max(from_seconds) - min(from_seconds))",
}


def predict_route_mode(hops: DataFrame, modes: DataFrame) -> DataFrame:
    """Return each active route's ``known_mode`` (null if unknown) and the random forest's ``predicted_mode``."""
    features = (
        hops.groupBy(ROUTE)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in FEATURES.items()))
        .fillna(MISSING_FEATURE_VALUE)
        .join(
            modes.select(
                *ROUTE, F.nullif("mode", F.lit(UNKNOWN_MODE)).alias("known_mode")
            ),
            ROUTE,
        )
        .withColumn("held_out", is_holdout())
    )
    target = F.expr("if(held_out, NULL, known_mode)")
    routes, stats = materialize_with_metrics(
        features, "route-features", n=F.count(target), modes=F.collect_set(target)
    )
    output_cols = [*ROUTE, "known_mode", "held_out"]
    labels = F.lit(sorted(stats["modes"])).cast("array<string>")
    if len(stats["modes"]) < 2:
        return routes.select(*output_cols, F.get(labels, 0).alias("predicted_mode"))

    train_df = routes.withColumn("label", F.array_position(labels, target) - 1).where(
        "label IS NOT NULL"
    )
    # A binary random forest holds the SparkSession in its training summary, so it cannot be serialized to executors.
    n_classes = max(len(stats["modes"]), 3)
    train_df = train_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )
    estimator = RandomForestClassifier(seed=SEED, numTrees=20, maxDepth=7, maxBins=64)
    model = fit(
        estimator, repartition_deterministically(train_df, ROUTE, stats["n"]), FEATURES
    )
    return model.transform(routes).select(
        *output_cols, F.get(labels, F.expr("int(prediction)")).alias("predicted_mode")
    )


def held_out_scores(predictions: DataFrame) -> DataFrame:
    """Compute per-mode recall on held-out routes. The rollup row, with a null mode, holds the overall accuracy."""
    return (
        predictions.where("held_out AND known_mode IS NOT NULL")
        .selectExpr("known_mode AS mode", "int(predicted_mode = known_mode) AS right")
        .rollup("mode")
        .agg(F.count("*").alias("n_routes"), F.avg("right").alias("share_right"))
    )
