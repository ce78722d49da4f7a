"""Shared model utilities for the holdout split and reproducible training."""

import math
from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.schemas import FEED_ID_COL

SEED = 1
ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 4

# All features are non-negative, so a tree can split this sentinel from real values.
MISSING_FEATURE_VALUE = -1.0


def is_holdout() -> Column:
    """Flag about a quarter of the feeds as held out, hashing the feed id so the split is stable across runs."""
    return F.substring(F.md5(FEED_ID_COL), 1, 1) < "4"


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Hash-partition and sort by ``keys``. MLlib samples per partition, so a seed alone is not reproducible."""
    n_partitions = max(MIN_PARTITIONS, math.ceil(n_rows / ROWS_PER_PARTITION))
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def fit(
    estimator: Estimator, train_df: DataFrame, feature_cols: Iterable[str]
) -> PipelineModel:
    """Train a model to predict ``label`` from the numeric columns in ``feature_cols``."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(train_df)
