"""Compare each document's fingerprint with those of its edited version and of the next document by id.

The next document is usually unrelated, so the two similarities show how well a Hamming distance threshold separates
edits from unrelated texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.arrays import sanitize_text
from feedloom.llm.fingerprints import BlockTables, simhash_similarity, term_simhash
from feedloom.llm.simhash import to_hex
from feedloom.session import get_shuffle_partitions
from feedloom.sources.scratch import materialize

_RANGES_PER_PARTITION = 16


def _compute_range_boundaries(docs: DataFrame) -> list[int]:
    """Return ids that split the table into roughly equal ranges. The shuffle partition count bounds their number."""
    n_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(docs)
    quantiles = docs.stat.approxQuantile(
        "doc_id", [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    return sorted({int(value) for value in quantiles if abs(value) < 1 << 63})


def _range_index(doc_id: Column, boundaries: list[int]) -> Column:
    """Count the sorted ``boundaries`` that are <= ``doc_id`` using binary search. A null id maps to 0."""
    boundary_array = F.from_json(F.lit(str(boundaries)), "array<bigint>")
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= doc_id, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``range``, ``key``, ``text`` and ``next_text``, the text of the next document by ascending id.

    Null ids sort first, and ties are broken by text hash. Each range ends with an overlap row, flagged ``guest``: a
    copy of the first row of the next range, wrapping around after the last range. Every row's successor is therefore
    in the same range, and the texts are shuffled only once.
    """
    text = sanitize_text("text")
    sort_key = F.struct("doc_id", F.xxhash64(text).alias("tie"))
    range_index = _range_index(F.col("doc_id"), _compute_range_boundaries(docs))
    rows = docs.select(
        range_index.alias("range"), sort_key.alias("key"), text.alias("text")
    )
    first_ids = rows.groupBy("range").agg(F.min(F.struct("key.doc_id")).alias("first"))
    previous_range = F.coalesce(
        F.lag("range").over(Window.orderBy("range")),
        F.max("range").over(Window.partitionBy()),
    )
    overlap_targets = first_ids.select("first", previous_range.alias("host"))
    joined = rows.join(
        F.broadcast(overlap_targets), F.struct("key.doc_id") == F.col("first"), "left"
    )
    with_overlap = joined.selectExpr(
        "key", "text", "stack(2, range, false, host, true) AS (range, guest)"
    )
    return with_overlap.where("range IS NOT NULL").withColumn(
        "next_text", F.lead("text").over(_range_window())
    )


def _range_window() -> Window:
    return Window.partitionBy("range").orderBy("guest", "key")


def compare_edits(rows: DataFrame, tables: BlockTables = BlockTables()) -> DataFrame:
    """Return each document's fingerprint, neighbours, and similarity to its edited version and the next document.

    ``rows`` is the output of ``with_next_text`` with an extra text column, ``edited``. Null texts are treated as empty,
    and long texts are not truncated. Duplicate rows are kept and are adjacent in the ordering. Empty input returns
    no rows.
    """
    fingerprints = rows.select(
        "range",
        "guest",
        "key",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        term_simhash("text").alias("fingerprint"),
        term_simhash("edited").alias("edited_fingerprint"),
    )
    paired = fingerprints.withColumn(
        "next_fingerprint", F.lead("fingerprint").over(_range_window())
    ).where("NOT guest")
    materialized = materialize(
        paired.withColumn("doc_id", F.col("key.doc_id")).drop("range", "guest", "key"),
        "fingerprints",
    )
    return tables.with_neighbours(materialized).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        to_hex("fingerprint").alias("fingerprint"),
        to_hex("edited_fingerprint").alias("edited_fingerprint"),
        simhash_similarity("fingerprint", "edited_fingerprint").alias("near_edited"),
        simhash_similarity("fingerprint", "next_fingerprint").alias("near_next"),
        "n_links",
        "class_id",
    )
