import math
from collections import Counter
from itertools import pairwise
from random import Random
from statistics import mean
from unittest import mock

import pytest
from xxhash import xxh64_intdigest

from feedloom.llm import fingerprints
from feedloom.llm.fingerprints import BlockTables, simhash_similarity, term_simhash
from tests.compare import assert_rows_equal, tuples
from tests.llm.plain_simhash import flip_random_bits, signed
from tests.llm.samples import documents, edited, random_text
from tests.plain_network import components
from tests.samples import frame

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint, n_links string, row string"


def plain_fingerprint(words: list[str]) -> int:
    term_counts = (
        Counter(map(" ".join, pairwise(words))) if len(words) > 1 else Counter(words)
    )
    weighted_hashes = [
        (xxh64_intdigest(term.encode(), 42), round(16 * (1 + math.log(n))))
        for term, n in term_counts.items()
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0
        )
    )


def test_weighted_simhash_matches_reference(spark):
    long_text = random_text(Random(1), 50_000, vocabulary=30)
    cases = {None: [], "": [], " ,. ": [], "Mot": ["mot"], long_text: long_text.split()}
    cases["ÉTÉ, chaud!\n été chaud"] = ["été", "chaud"] * 2
    fingerprints_df = documents(spark, list(enumerate(cases))).select(
        "doc_id", term_simhash("text")
    )
    assert_rows_equal(
        fingerprints_df, list(enumerate(map(plain_fingerprint, cases.values())))
    )


def test_similarity_decreases_as_edits_increase(spark):
    rng = Random(2)
    texts = [random_text(rng, 200) for _ in range(30)]
    rows = [
        (n_edits, text, edited(rng, text, n_edits))
        for text in texts
        for n_edits in (0, 5, 40, 200)
    ]
    pairs_df = frame(spark, "n int, a string, b string", rows)
    similarities = tuples(
        pairs_df.select("n", simhash_similarity(term_simhash("a"), term_simhash("b")))
    )
    means = [
        mean(similarity for n_edits, similarity in similarities if n_edits == n)
        for n in (0, 5, 40, 200)
    ]
    assert means == pytest.approx([1, 0.9, 0.72, 0.5], abs=0.04)


@pytest.mark.parametrize(
    "tables",
    [BlockTables(3, slice_size=9), BlockTables(5, key_blocks=1)],
    ids=["sliced", "wide"],
)
def test_block_tables_count_each_neighbour_once(spark, tables):
    rng = Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    hashes = [
        flip_random_bits(rng, rng.choice(centres), rng.randrange(7)) for _ in range(400)
    ]
    rows = [*enumerate(hashes), (0, hashes[0]), (None, hashes[1]), (None, 12345)]
    neighbours = {
        a: [b for _, b in rows if (a ^ b).bit_count() <= tables.radius] for _, a in rows
    }
    roots = components([(a, b) for a in neighbours for b in neighbours[a]])
    min_id_by_root = {
        roots[bits]: doc_id for doc_id, bits in reversed(list(enumerate(hashes)))
    }
    expected = [
        (
            doc_id,
            signed(bits),
            "kept",
            len(neighbours[bits]) - 1,
            min_id_by_root.get(roots[bits]),
        )
        for doc_id, bits in rows
    ]

    input_rows = [
        (doc_id, signed(bits), "replaced", "kept") for doc_id, bits in rows
    ] + [(7, None, None, None)]
    assert_rows_equal(
        tables.with_neighbours(frame(spark, FINGERPRINTS_SCHEMA, input_rows)),
        [*expected, (7, None, None, None, None)],
    )


def test_skewed_bucket_is_split_to_avoid_all_pairs_comparison(spark):
    rng = Random(4)
    # These hashes share their lowest 26 bits, which form the bucket key of the first block table.
    skewed_hashes = [rng.getrandbits(38) << 26 for _ in range(2000)]
    hashes = skewed_hashes + [
        flip_random_bits(rng, bits, rng.randrange(5)) for bits in skewed_hashes[:500]
    ]
    expected = [
        (doc_id, sum((a ^ b).bit_count() <= 3 for b in hashes) - 1)
        for doc_id, a in enumerate(hashes)
    ]
    materialized_dfs = {}
    original_materialize = fingerprints.materialize

    def materialize_spy(df, label):
        materialized_dfs[label] = original_materialize(df, label)
        return materialized_dfs[label]

    input_df = frame(
        spark, "doc_id bigint, fingerprint bigint", list(enumerate(map(signed, hashes)))
    )
    with mock.patch.object(fingerprints, "materialize", materialize_spy):
        assert_rows_equal(
            BlockTables(3, slice_size=100)
            .with_neighbours(input_df)
            .select("doc_id", "n_links"),
            expected,
        )
    (n_comparisons,) = (
        materialized_dfs["slices"]
        .selectExpr("sum(n_slices * pow(size(members), 2) / 2)")
        .first()
    )
    assert n_comparisons < 20 * len(hashes)


def test_empty_table(spark):
    assert (
        BlockTables().with_neighbours(frame(spark, FINGERPRINTS_SCHEMA, [])).count()
        == 0
    )
