import math
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.llm import hard_negatives
from feedloom.llm.four_russians import BitPlanes, SubsetSums, to_padded_matrix
from feedloom.llm.hard_negatives import HardNegativeConfig, mine_hard_negatives
from feedloom.llm.queries import standard_hard_negatives, table
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.samples import documents, run_reference_sql

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label string"


def brute_force_negatives(
    rows: list[tuple], anchor_interval: int, config: HardNegativeConfig
) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x * 256) < 2**53 for x in vector
        ):
            row = label, [math.floor(256 * x) for x in vector]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor_id, (label, anchor) in valid_rows.items():
        scores = [
            (math.sumprod(*zip(*zip(anchor, vector), (0, 0))), other_id)
            for other_id, (_, vector) in valid_rows.items()
        ]
        ranked = sorted(
            (-score, other_id)
            for score, other_id in scores
            if other_id != anchor_id and abs(score) < 2**63
        )
        positives = [
            (other_id, -score)
            for score, other_id in ranked
            if valid_rows[other_id][0] == label and anchor_id % anchor_interval == 0
        ]
        negatives = [
            (other_id, -score)
            for score, other_id in ranked
            if valid_rows[other_id][0] != label
        ]
        for positive_rank, (positive_id, positive_score) in enumerate(
            positives[: config.n_positives], 1
        ):
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            in_band = [
                (other_id, score)
                for other_id, score in negatives
                if low <= 100 * score <= high
            ][: config.n_negatives]
            triplets += [
                (
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    score,
                    positive_rank,
                )
                for rank, (negative_id, score) in enumerate(in_band, 1)
            ]
    return triplets


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return vectors with few distinct values to force score ties, a third of them duplicates, plus edge cases."""
    rng = Random(1)
    vectors = [
        [rng.randint(-3, 4) / 256 + 0.001 for _ in range(11)] for _ in range(300)
    ]
    rows = [(i - 30, vectors[i * (i % 3 > 0)], rng.choice("abc")) for i in range(300)]
    edge_cases = [
        None,
        [],
        [0.0] * 11,
        [math.nan],
        [1.0, math.inf],
        [None, 1.0],
        [1e30],
        [-0.5],
        [0.01] * 70_000,
    ]
    rows += [(1000 + 5 * i, vector, "a") for i, vector in enumerate(edge_cases)]
    rows += [
        (None, vectors[1], "a"),
        (2000, vectors[1], None),
        (2010, vectors[1], "alone"),
        rows[0],
        (10, [9.0], "b"),
    ]
    # Scores that overflow int64 when scaled by a percentage, one that overflows unscaled, and a positive scoring below zero.
    rows += [
        (3000, [1e7], "big"),
        (3001, [1.1e7], "big"),
        (3002, [9e6], "a"),
        (3003, [1e9], "big"),
    ]
    return [*rows, (4000, [1.0], "opposed"), (4001, [-1.0], "opposed")]


@pytest.mark.parametrize(
    "tiles",
    [{}, {"STRIPE_COMPONENTS": 2000, "GROUP_COMPONENTS": 300}],
    ids=["one", "many"],
)
def test_triplets_match_brute_force(spark, rows, tiles):
    config = (
        HardNegativeConfig(n_positives=3, n_negatives=40, high_percent=100)
        if tiles
        else HardNegativeConfig()
    )
    with mock.patch.multiple(
        hard_negatives, PAGE_ROWS=100 - 70 * bool(tiles), PAGE_ANCHORS=7, **tiles
    ):
        triplets_df = mine_hard_negatives(
            documents(spark, rows, EMBEDDINGS_SCHEMA), F.col("vec_id") % 10 == 0, config
        )
        expected = brute_force_negatives(rows, 10, config)
        assert {(3000, 3001, 1, 3002)} <= {row[:4] for row in expected}
        assert_rows_equal(triplets_df, expected)


def test_tables_without_rows_or_anchors(spark, rows):
    assert (
        mine_hard_negatives(
            documents(spark, [], EMBEDDINGS_SCHEMA), F.lit(True)
        ).count()
        == 0
    )
    assert (
        mine_hard_negatives(
            documents(spark, rows, EMBEDDINGS_SCHEMA), F.lit(None)
        ).count()
        == 0
    )


def test_stored_embeddings_match_reference_sql(spark, tables_dir):
    triplets_df = standard_hard_negatives(table(spark, tables_dir, "embeddings"))
    assert_tables_equal(
        triplets_df, run_reference_sql(tables_dir, "hard_negatives", "embeddings")
    )


def integer_vectors(bits: int):
    return st.lists(
        st.lists(st.integers(-(1 << bits), 1 << bits), max_size=20),
        min_size=1,
        max_size=4,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(*[st.sampled_from([0, 7, 12, 15, 31, 52]).flatmap(integer_vectors)] * 2)
def test_lookup_tables_compute_exact_dot_products(anchors, candidates):
    matrices = [
        to_padded_matrix(pa.array(vectors, pa.list_(pa.int64())))
        for vectors in (anchors, candidates)
    ]
    scores, is_exact = SubsetSums(matrices[0]).scores(BitPlanes(matrices[1]))
    expected = np.array(
        [[sum(x * y for x, y in zip(a, c)) for a in anchors] for c in candidates],
        object,
    )
    assert np.all(is_exact == (expected == scores)) and np.all(
        is_exact == ((-(2**63) <= expected) & (expected < 2**63))
    )
