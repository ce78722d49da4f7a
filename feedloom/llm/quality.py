"""Score document quality with a conditional random field that labels each line as good or bad."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import map_texts, release_unused_memory
from feedloom.llm.crf import ChainModel, fit_chain_model
from feedloom.llm.joins import pack_rows
from feedloom.llm.line_features import N_FEATURES, Lines
from feedloom.llm.sampling import sample_per_label
from feedloom.sources.scratch import materialize

QUALITY_THRESHOLD = 0.7


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labels: int = 20_000,
    bytes_per_label: int = 2 << 20,
) -> ChainModel:
    """Train on the texts in ``docs_df`` that ``labels_df`` (``doc_id``, ``quality``) labels 1 (good) or 0 (bad).

    Training samples at most ``max_labels`` labelled ids, then at most ``bytes_per_label`` of text per label to
    balance the two classes. Other label values, null ids and ids with conflicting labels are ignored. With no
    training examples, the model gives every line a 0.5 probability of being good.
    """
    mean_labels_df = (
        labels_df.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels_df = mean_labels_df.where(F.col("label").isin(0, 1)).join(
        docs_df.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labels
    )
    examples_df = materialize(
        docs_df.select("doc_id", "text").join(F.broadcast(sampled_labels_df), "doc_id"),
        "examples",
    )
    model = _fit_sample(sample_per_label(examples_df, bytes_per_label).toArrow())
    release_unused_memory()
    return model


def _fit_sample(sample: pa.Table) -> ChainModel:
    if not len(sample):
        return ChainModel(np.zeros(N_FEATURES), bias=0.0, coupling=0.0)
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    lines = Lines(sample["text"].combine_chunks())
    return fit_chain_model(
        np.vstack(list(lines.features())),
        lines.chains,
        lines.sizes,
        sample["label"].to_numpy() == 1,
    )


def line_quality(text: Column | str, model: ChainModel) -> Column:
    """Return a struct of ``line_scores`` (each line's probability of being good) and their length-weighted mean ``score``.

    Lines are split on line feeds. Null and blank texts score 0. Long texts are never truncated and need only a few
    numbers in memory per line.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        sizes = lines.sizes
        chains = lines.chains
        marginals = model.marginals(lines.features(), lines.chains)
        scores = np.where(
            chains.totals(sizes - 1) > 0,
            chains.totals(sizes * marginals) / chains.totals(sizes),
            0,
        )
        line_scores = pa.ListArray.from_arrays(
            np.r_[chains.starts, len(sizes)].astype(np.int32), np.float32(marginals)
        )
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )

    return map_texts(
        text, score_batch, "struct<score: double, line_scores: array<float>>"
    )


def score_quality(
    docs_df: DataFrame, model: ChainModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the ``line_quality`` fields and ``predicted`` (1 is good) for each row.

    Texts are never truncated, duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    scored_df = docs_df.select(
        "doc_id", line_quality("text", model).alias("quality")
    ).select("doc_id", "quality.*")
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs_df: DataFrame, model: ChainModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``, preserving all columns and duplicates, without a shuffle.

    Null and blank texts are dropped, long texts are never truncated, and empty input returns no rows.
    """
    scored_df = pack_rows(docs_df, score=line_quality("text", model)["score"])
    return scored_df.where(F.col("score") >= threshold).select("doc.*")
