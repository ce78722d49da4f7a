"""Size-bounded sampling of training data for the classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.arrays import sanitize_text
from feedloom.llm.joins import lookup


def sample_per_label(examples: DataFrame, bytes_per_label: int) -> DataFrame:
    """Sample distinct (``label``, ``text``) rows, up to ``bytes_per_label`` per label, without truncating texts.

    The sample depends only on the texts, not on ids, row order or partitioning. Texts are downsampled map-side, so
    only the sample is shuffled. Null labels are dropped, and null texts are treated as empty.
    """
    with_size = examples.select(
        "label", sanitize_text("text").alias("text")
    ).withColumn("size", F.octet_length("text") + 1)
    eligible = with_size.where(
        F.col("label").isNotNull() & (F.col("size") <= bytes_per_label)
    )
    sample_rate = 2 * bytes_per_label / F.sum("size")
    label_rates = eligible.groupBy("label").agg(
        sample_rate.alias("rate"), F.min(_text_hash_fraction()).alias("least")
    )
    with_rate = lookup(eligible, label_rates, ["label"], spread_by=F.col("text"))
    sampled = (
        with_rate.where(_text_hash_fraction() <= F.greatest("rate", "least"))
        .select("label", "text", "size")
        .distinct()
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy(_text_hash_fraction(), "text")
    )
    return (
        sampled.withColumn("used", cumulative_bytes)
        .where(F.col("used") <= bytes_per_label)
        .select("label", "text")
    )


def _text_hash_fraction():
    """Hash the text to a deterministic value between 0 and 1."""
    return F.xxhash64("text") / float(1 << 64) + 0.5
