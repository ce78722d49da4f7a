"""Prefilter rows with a blocked Bloom filter to avoid shuffling those that cannot match.

The filter is a table of bounded size, so it can be broadcast regardless of the number of keys. Exceeding its
capacity only raises the false positive rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most 2^21 64-bit words. At five keys per word, the false positive rate is 1%.
MOST_WORD_BITS = 21
_KEYS_PER_WORD = 5


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, key_hash: Column, n_known: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``build_df``, by 64-bit ``key_hash``.

    The possible matches include every true match and a few false positives. ``n_known`` is an upper bound on the
    number of keys in ``build_df``, used to size the filter.
    """
    n_index_bits = (
        MOST_WORD_BITS
        if n_known is None
        else (n_known // _KEYS_PER_WORD + 1).bit_length()
    )
    word_index = F.shiftrightunsigned(
        key_hash, 64 - min(n_index_bits, MOST_WORD_BITS)
    ).alias("_word")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = F.broadcast(
        build_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )
    probe_df = rows.select("*", word_index)
    might_contain = F.col("_bits").bitwiseAND(bitmask) == bitmask
    possible_matches = probe_df.join(bloom_filter, "_word").where(might_contain)
    non_matches = probe_df.join(bloom_filter, "_word", "left").where(
        ~might_contain.eqNullSafe(True)
    )
    return possible_matches.drop("_word", "_bits"), non_matches.drop("_word", "_bits")


def bloom_filter_join(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys``, shuffling only the ``rows`` that pass a Bloom filter. ``small_df`` is scanned twice."""
    return split_by_bloom_filter(rows, small_df, F.xxhash64(*keys))[0].join(
        small_df, list(keys)
    )


def split_matched_unmatched(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the semi join and the anti join of ``rows`` with ``lookup_df``.

    Optimized for ``rows`` whose keys repeat and mostly match: only the distinct keys and the possibly unmatched
    rows are shuffled. ``rows`` is scanned several times.
    """
    key_dfs = [
        df.select(*keys, F.lit(is_known).alias("_known"))
        for df, is_known in [(rows, False), (lookup_df, True)]
    ]
    key_flags = (
        key_dfs[0]
        .union(key_dfs[1].dropna())
        .groupBy(*keys)
        .agg(F.bool_or("_known").alias("_known"))
    )
    possibly_unmatched, definitely_matched = split_by_bloom_filter(
        rows, key_flags.where("NOT _known"), F.xxhash64(*keys)
    )
    # Use a left join: Spark would push a semi or anti join below the Bloom filter and shuffle every row.
    flagged = possibly_unmatched.join(key_flags, list(keys), "left").fillna(
        {"_known": False}
    )
    matched, unmatched = (
        flagged.where(condition).select(rows.columns)
        for condition in ["_known", "NOT _known"]
    )
    return definitely_matched.union(matched), unmatched
