"""Estimate running times between stations where the timetable value is missing or implausible.

The model predicts the median duration of similar hops, which minimises the absolute error and is robust to
outlier coordinates. It is trained by one aggregation and has a few thousand rows regardless of input size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.models.training import is_holdout
from feedloom.schemas import ROUTE, ROUTE_TRIP_KEY
from feedloom.sources.scratch import materialize

MAX_HOP_SECONDS = 7200
MIN_EXAMPLES = 30

# Hop features. ``band`` is a log-scale distance bucket whose upper bound is about 10% above the previous one.
FEATURES = {
    "band": "int(10 * ln(metres + 50))",
    "mode": "mode",
    "rush_hour": "coalesce(from_seconds div 3600 % 24 IN (7, 8, 16, 17, 18), false)",
}

# Grouping keys in fallback order, from the most specific to a single global group. Selected from seven candidate
# hierarchies by four-fold cross-validation on the training feeds only.
GROUPING_LEVELS = [
    "band, mode, rush_hour",
    "band, mode",
    "band div 5, mode",
    "band div 5",
    "band div 15",
    "'any'",
]


def hop_examples(hops: DataFrame, modes: DataFrame) -> DataFrame:
    """Return hops with a known distance, with their ``FEATURES`` and ``known_seconds`` (null if implausible)."""
    return (
        hops.where("metres IS NOT NULL")
        .join(modes, ROUTE)
        .select(
            *ROUTE_TRIP_KEY,
            "position",
            F.expr(
                f"if(duration BETWEEN 0 AND {MAX_HOP_SECONDS}, duration, NULL) AS known_seconds"
            ),
            is_holdout().alias("held_out"),
            *(F.expr(f"{expr} AS {name}") for name, expr in FEATURES.items()),
        )
    )


def fit(examples: DataFrame) -> DataFrame:
    """Compute ``predicted_seconds`` and ``baseline_seconds`` for each observed combination of ``FEATURES``.

    The prediction is the training median of the most specific group that has enough examples. The baseline is the
    global training median.
    """
    group_keys = F.array(
        *(F.expr(f"concat_ws('|', {level})") for level in GROUPING_LEVELS)
    )
    histogram = (
        examples.groupBy(
            *FEATURES, F.expr("if(held_out, NULL, known_seconds) AS seconds")
        )
        .count()
        .select("*", F.posexplode(group_keys).alias("width", "class"))
    )
    medians = (
        histogram.groupBy("width", "class")
        .agg(
            F.expr("percentile(seconds, 0.5, count) AS median"),
            F.expr("sum(if(seconds >= 0, count, 0)) AS n"),
        )
        .where(f"n >= {MIN_EXAMPLES} OR width = {len(GROUPING_LEVELS) - 1}")
    )
    group_median = F.min_by("median", "width")
    global_median = F.max_by("median", "width")
    return (
        histogram.join(medians, ["width", "class"])
        .groupBy(*FEATURES)
        .agg(
            group_median.alias("predicted_seconds"),
            global_median.alias("baseline_seconds"),
        )
    )


def predict_hop_seconds(hops: DataFrame, modes: DataFrame) -> DataFrame:
    """Return ``predicted_seconds`` and, for comparison, ``baseline_seconds`` for each hop with a known distance."""
    examples = materialize(hop_examples(hops, modes), "hop-examples")
    return examples.join(materialize(fit(examples), "hop-model"), list(FEATURES)).drop(
        *FEATURES
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the global-median baseline on held-out hops."""
    return predictions.where("held_out AND known_seconds IS NOT NULL").selectExpr(
        "count(*) AS n_hops",
        "avg(abs(predicted_seconds - known_seconds)) AS mean_error",
        "avg(abs(baseline_seconds - known_seconds)) AS baseline_mean_error",
    )
