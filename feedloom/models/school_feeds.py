"""Detect school networks from their timetables, to validate and backfill the catalogue's tag."""

from datetime import date

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.models.training import (
    SEED,
    MISSING_FEATURE_VALUE,
    fit,
    repartition_deterministically,
    is_holdout,
)
from feedloom.operators.horizon import count_daily_trips
from feedloom.operators.service_day import ServiceDay
from feedloom.schemas import FEED_ID_COL
from feedloom.sources.scratch import materialize_with_metrics

# Time-of-day distribution of calls on the run date, computed from counts per route and hour.
DAY_FEATURES = {
    "school_runs": "sum(if(hour IN (6, 7, 8, 16, 17, 18), count, 0)) / sum(count)",
    "school_gates": "sum(if(hour IN (7, 8, 16, 17), count, 0)) / sum(count)",
    "during_lessons": "sum(if(hour IN (9, 10, 11, 14, 15), count, 0)) / sum(count)",
    "evening": "sum(if(hour > 18, count, 0)) / sum(count)",
    "hours_per_route": "count(hour) / count(DISTINCT route_id)",
    "calls_per_route": "sum(count) / count(DISTINCT route_id)",
}

# Weekly and seasonal distribution of the year's trips, computed from counts per date.
YEAR_FEATURES = {
    "weekend": "sum(if(weekday(service_date) > 4, n_trips, 0)) / sum(n_trips)",
    "summer": "sum(if(month(service_date) IN (7, 8), n_trips, 0)) / sum(n_trips)",
}

# Scores are ranked within buckets to avoid a single-partition sort. The bucket count does not affect the result.
_SCORE_BUCKETS = 10_000


def feed_features(day: ServiceDay) -> DataFrame:
    """Return one row of features for each feed that has calls on the run date."""
    hourly_calls = day.calls.groupBy(FEED_ID_COL, "route_id", "hour").count()
    daily_trips = count_daily_trips(day.feeds, date(day.run_date.year, 1, 1), 365)

    def aggregate(counts: DataFrame, features: dict[str, str]) -> DataFrame:
        return counts.groupBy(FEED_ID_COL).agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in features.items())
        )

    return (
        aggregate(hourly_calls, DAY_FEATURES)
        .join(aggregate(daily_trips, YEAR_FEATURES), FEED_ID_COL, "left")
        .fillna(MISSING_FEATURE_VALUE)
    )


def predict_school_feeds(features: DataFrame, tags: DataFrame) -> DataFrame:
    """Predict a ``score`` from 0 to 1 for each feed, training on the ``is_scolaire`` labels in ``tags``."""
    labelled = features.join(tags, FEED_ID_COL, "left").withColumn(
        "held_out", is_holdout()
    )
    labelled = labelled.withColumn(
        "label", F.expr("if(held_out, NULL, int(is_scolaire))")
    )
    feeds, stats = materialize_with_metrics(
        labelled, "feed-features", n=F.count("label"), share=F.avg("label")
    )
    output_cols = [FEED_ID_COL, "is_scolaire", "held_out"]
    if stats["share"] in (None, 0, 1):
        return feeds.select(*output_cols, F.lit(0.5).alias("score"))

    train_df = repartition_deterministically(
        feeds.where("label IS NOT NULL"), [FEED_ID_COL], stats["n"]
    )
    # With 0/1 labels, each regression leaf predicts the fraction of school feeds in it, which serves as the score.
    estimator = RandomForestRegressor(
        seed=SEED, numTrees=80, maxDepth=4, minInstancesPerNode=3
    )
    model = fit(estimator, train_df, features.drop(FEED_ID_COL).columns)
    return model.transform(feeds).select(
        *output_cols, F.col("prediction").alias("score")
    )


def held_out_scores(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC (``auc``) on held-out feeds, with ties counting half.

    Lower-scoring feeds are counted with cumulative sums, which avoids a pairwise cross join.
    """
    histogram = (
        predictions.where("held_out")
        .groupBy(F.floor(F.col("score") * _SCORE_BUCKETS).alias("range"), "score")
        .agg(
            F.expr("count_if(is_scolaire) AS school"),
            F.expr("count_if(NOT is_scolaire) AS other"),
        )
    )
    buckets = histogram.groupBy("range").agg(F.sum("other").alias("n"))
    buckets = buckets.select(
        "range",
        (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias(
            "in_lower_ranges"
        ),
    )
    cum_negatives = F.col("in_lower_ranges") + F.sum("other").over(
        Window.partitionBy("range").orderBy("score")
    )
    ranked = histogram.join(buckets, "range").withColumn("not_above", cum_negatives)
    return ranked.selectExpr(
        "sum(school) AS n_school_feeds",
        "sum(other) AS n_other_feeds",
        "try_divide(sum(school * (not_above - other / 2)), double(sum(school)) * sum(other)) AS auc",
    )
