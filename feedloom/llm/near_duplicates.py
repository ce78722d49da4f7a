"""Detect and remove near-duplicate documents using SimHash fingerprints and a Gray-order hierarchical index."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import map_texts
from feedloom.llm.classes import assign_component_ids
from feedloom.llm.gray_index import GrayIndex
from feedloom.llm.joins import pack_rows
from feedloom.llm.simhash import shingle_hashes, weighted_bit_majority
from feedloom.operators.screening import split_by_bloom_filter
from feedloom.operators.skew import salted_join
from feedloom.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def shingle_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: a bit is set if more than half of the shingle hashes, counting duplicates, set it.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is a single shingle.
    Null texts and texts without words hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        tokenized_texts = (
            text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(
            [
                weighted_bit_majority(shingle_hashes(words, shingle_words))
                for words in tokenized_texts
            ],
            pa.int64(),
        )

    return map_texts(text, compute_fingerprints, "bigint")


def near_duplicate_classes(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster (``doc_id``, ``text``) rows into connected components of near-duplicates.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component`` and ``component_id`` for each row. Fingerprints
    are connected when their Hamming distance is at most ``max_distance``, with no false negatives. ``component`` is
    the component's lowest fingerprint, and ``component_id`` its lowest id. Texts without words have fingerprint 0
    and are matched normally. Duplicate rows are preserved, and empty input returns no rows. ``component_id`` is null
    only when every id in the component is null.
    """
    fingerprint = shingle_simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs_df.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint),
        "fingerprints",
    )
    components_df = assign_component_ids(
        fingerprints_df, GrayIndex(max_distance).links(fingerprints_df)
    )
    labelled_df = salted_join(
        fingerprints_df, components_df, ["fingerprint"], F.col("doc_id"), "inner"
    )
    return labelled_df.select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Exactly one row of each class of ``near_duplicate_classes``, with all its columns: that of the lowest id.

    Null ids come last. Rows that share the lowest id are told apart by hashes of their content, so that every
    run keeps the same one. Texts that are alone in their class are not shuffled. An empty table stays empty.
    """
    components_df = near_duplicate_classes(docs_df, shingle_words, max_distance)
    members_df = materialize(
        components_df.select(F.struct("doc_id", "text_hash").alias("key"), "component"),
        "members",
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    canonical_df = members_df.groupBy("component").agg(
        F.min(sort_key)["key"].alias("key"), F.count("*").alias("n")
    )
    canonical_df = materialize(canonical_df, "kept")
    # Match the join key's type exactly, since an implicit cast would shuffle the texts a second time.
    packed_df = pack_rows(
        docs_df,
        key=F.struct("doc_id", F.xxhash64("text")).cast(
            canonical_df.schema["key"].dataType
        ),
    )
    candidates_df, singletons_df = split_by_bloom_filter(
        packed_df,
        members_df.join(canonical_df.where("n = 1"), "key", "left_anti"),
        F.xxhash64("key"),
    )
    deduplicated_df = candidates_df.groupBy("key").agg(
        F.min_by("doc", F.xxhash64(F.col("doc").cast("string"))).alias("doc")
    )
    return (
        deduplicated_df.join(canonical_df, "key", "left_semi")
        .unionByName(singletons_df)
        .select("doc.*")
    )
