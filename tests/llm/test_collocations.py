import re
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import frequent_phrases, sharded_table
from feedloom.llm.arrays import flat
from feedloom.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    rank_collocations,
)
from feedloom.llm.queries import collocations
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.samples import documents, random_text, small_batches, run_reference_sql
from tests.samples import frame

DOCS_SCHEMA = "lang string, text string"


def count_all_ngrams(docs: list[tuple], max_words: int) -> Counter:
    """Count n-grams by (language, words). The empty n-gram holds the language's total word count."""
    counts = Counter()
    for lang, text in docs:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words, language = [word.decode() for word in segment.split()], (
                "und" if lang is None else lang
            )
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update((language, tuple(words[start:end])) for end in ends)
    return counts


def reference_collocations(docs: list[tuple], config: CollocationConfig) -> list[tuple]:
    counts = count_all_ngrams(docs, config.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) >= 2 and count >= config.min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= config.absorbed_percent * counts[lang, words[start:end]]
    }
    by_language = {}
    for lang, words in candidates.keys() - subsumed:
        count, splits = counts[lang, words], [
            (words[:k], words[k:]) for k in range(1, len(words))
        ]
        split_counts = [
            (counts[lang, prefix], counts[lang, suffix]) for prefix, suffix in splits
        ]
        weakest_split = min(
            split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
        )
        row = (
            " ".join(words),
            count,
            *weakest_split,
            counts[lang, ()],
            2_000_000 * count // sum(weakest_split),
        )
        by_language.setdefault(lang, []).append(row)
    return [
        (lang, rank, *row)
        for lang, rows in by_language.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[-1], -r[1], r[0].encode()))[: config.top], 1
        )
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = Random(1)
    words = [
        *"a b c d A É é 😀 ￿ \xa0 . ? x,y".split(" "),
        "\t",
        "\v",
        "new york",
        "in the long run",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(90))) for _ in range(70)]
    docs = [(rng.choice(["en", "en", "fr", "und", "", None]), text) for text in texts]
    return [
        *docs,
        docs[0],
        ("en", None),
        ("de", ""),
        ("it", "...."),
        ("la", "la " * 60_000),
        ("eo", "a"),
    ]


@pytest.mark.parametrize(
    "mining, broadcast_bytes",
    [
        (CollocationConfig(min_count=3, top=150), sharded_table.BROADCAST_BYTES),
        (CollocationConfig(4, 3, 50, 10, parts=2), -1),
    ],
    ids=["broadcast", "shuffled"],
)
def test_collocations_match_reference(spark, corpus, mining, broadcast_bytes):
    with (
        mock.patch.object(sharded_table, "BROADCAST_BYTES", broadcast_bytes),
        mock.patch.object(frequent_phrases, "SHARD_TOKENS", 10_000),
        small_batches(spark, 20),
    ):
        assert_rows_equal(
            mine_collocations(documents(spark, corpus, DOCS_SCHEMA), mining),
            reference_collocations(corpus, mining),
        )


def test_hash_collisions_do_not_merge_phrase_counts(spark, corpus):
    with mock.patch.object(
        frequent_phrases, "as_keys", lambda hashes, _: hashes & np.uint64(0x7F0)
    ):
        phrases_df = frequent_phrases.find_frequent_phrases(
            frame(spark, DOCS_SCHEMA, corpus), F.expr("nvl(lang, 'und')"), 9, 2, 1
        )
    counts = count_all_ngrams(corpus, 2).items()
    assert_rows_equal(
        phrases_df,
        [
            (lang, " ".join(words), len(words), n)
            for (lang, words), n in counts
            if n >= 9
        ],
    )


def test_interleaves_ngram_lengths_and_counts_each_phrase_for_one_cycle(spark):
    rng = Random(2)
    scan_counts = []
    original_tally = frequent_phrases._tally
    docs_df = frame(
        spark,
        DOCS_SCHEMA,
        [("en", f"one two three {random_text(rng, 3, 10**9)}") for _ in range(30)],
    ).coalesce(1)

    def tally_spy(*args, **kwargs):
        counts_df = original_tally(*args, **kwargs)
        keys, counts = (
            flat(column).to_numpy()
            for column in counts_df.select("keys", "counts").toArrow().columns
        )
        scan_counts.append(Counter(np.repeat(keys & 15, counts).tolist()))
        return counts_df

    with mock.patch.object(frequent_phrases, "_tally", tally_spy):
        frequent_phrases.find_frequent_phrases(
            docs_df, F.col("lang"), min_count=10, max_words=3
        )
    # Occurrences counted per scan, by n-gram length. Multi-word phrases containing a rare word are pruned.
    assert scan_counts == [
        {1: 60},
        {1: 60, 2: 20},
        {1: 60, 2: 20, 3: 10},
        {2: 20, 3: 10},
        {3: 10},
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    max_long = 2**63 - 1
    counts = [("", 0, max_long), ("a", 1, max_long), ("b", 1, max_long)]
    counts += [("a b", 2, max_long - 1), ("b a", 2, max_long // 2), ("a b a", 3, 2**62)]
    counts_df = frame(
        spark, "phrase string, n_words int, count bigint", counts
    ).withColumn("lang", F.lit("en"))
    expected = [
        ("en", 1, "a b", max_long - 1, max_long, max_long, max_long, 999_999),
        ("en", 2, "a b a", 2**62, max_long - 1, max_long, max_long, 500_000),
    ]
    assert_rows_equal(rank_collocations(counts_df), expected)


def test_empty_table(spark):
    assert (
        mine_collocations(
            documents(spark, [], DOCS_SCHEMA), CollocationConfig(parts=1)
        ).count()
        == 0
    )


def test_stored_documents_match_reference_sql(spark, tables_dir):
    assert_tables_equal(
        collocations(spark, tables_dir), run_reference_sql(tables_dir, "collocations")
    )
