import math
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import log_frequency_filter, ngram_model, sharded_table
from feedloom.llm.ngram_model import NgramConfig, fit_ngram_model, score_texts
from feedloom.llm.queries import document_likelihoods
from feedloom.llm.word_blocks import Block
from tests.compare import assert_rows_equal, tuples
from tests.llm.samples import (
    documents,
    assign_fold,
    random_text,
    small_batches,
    read_stored_rows,
)

END = b""


def ngrams(text: str | None, length: int) -> list[tuple]:
    """Return the n-gram ending at each token, left-padding the text with None."""
    tokens = [*[None] * (length - 1), *(text or "").encode().lower().split(), END]
    return list(zip(*(tokens[i:] for i in range(length))))


def reference_scores(
    training_texts: list[str | None], docs: list[tuple], design: NgramConfig
) -> list[tuple]:
    """Compute scores from in-memory counts, quantised to powers of two as in a filter with no false positives."""
    counts = Counter(
        gram
        for text in training_texts
        for length in range(design.order)
        for gram in ngrams(text, length + 1)
    )
    unigram_counts = [n for gram, n in counts.items() if len(gram) == 1]
    smoothed_total = sum(unigram_counts) + len(unigram_counts) + 1

    def estimate_count(gram: tuple) -> float:
        if gram[-1] is None:
            return len(training_texts)
        if len(gram) == 1 or not counts[gram]:
            return counts[gram]
        lower_bound = 1 << counts[gram].bit_length() - 1
        return min(
            (3 * lower_bound - 1) / 2,
            estimate_count(gram[1:]),
            estimate_count(gram[:-1]),
        )

    def probability(gram: tuple) -> float:
        if len(gram) == 1:
            return (counts[gram] + 1) / smoothed_total
        n_successors = (
            design.novelty * max(estimate_count(gram[:-1]), 1) ** design.heaps
        )
        return (estimate_count(gram) + n_successors * probability(gram[1:])) / (
            estimate_count(gram[:-1]) + n_successors
        )

    def score(text: str | None, length: int) -> float:
        return sum(math.log10(probability(gram)) for gram in ngrams(text, length))

    return [
        (
            doc_id,
            len(unigrams),
            sum(word in counts for word in unigrams),
            score(text, 1),
            score(text, design.order),
        )
        for doc_id, text in docs
        for unigrams in [ngrams(text, 1)]
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = Random(1)
    texts = [random_text(rng, rng.randrange(60), 12) for _ in range(60)]
    texts += [
        None,
        "",
        " \t\n\v\f\r",
        "W1 w1\tW2\nÉ é \xa0 \0 </s>",
        "w1 " * 40_000,
        random_text(rng, 30, 10**6),
    ]
    return [*enumerate(texts), (3, texts[3]), (None, texts[4])]


@pytest.mark.parametrize(
    "broadcast_bytes",
    [sharded_table.BROADCAST_BYTES, -1],
    ids=["broadcast", "shuffled"],
)
def test_scores_match_reference(spark, corpus, broadcast_bytes):
    config = NgramConfig(order=4, bits_per_entry=2000)
    training_docs = corpus[::2]
    with (
        mock.patch.object(sharded_table, "BROADCAST_BYTES", broadcast_bytes),
        mock.patch.object(ngram_model, "SHARD_TEXT_BYTES", 3000),
        small_batches(spark, 16),
    ):
        model = fit_ngram_model(documents(spark, training_docs), config)
        result_df = score_texts(documents(spark, corpus), model)
        assert model.table.n_shards > 30
        assert_rows_equal(
            result_df.drop("perplexity"),
            reference_scores([text for _, text in training_docs], corpus, config),
        )


def test_single_shard_is_replicated_for_many_blocks(spark, corpus):
    model = fit_ngram_model(documents(spark, corpus[:9]))
    expected = tuples(score_texts(documents(spark, corpus), model))
    with mock.patch.object(sharded_table, "BROADCAST_BYTES", -1), small_batches(
        spark, 2
    ):
        assert_rows_equal(score_texts(documents(spark, corpus), model), expected)


def test_empty_tables(spark):
    model = fit_ngram_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).count() == 0
    assert_rows_equal(
        score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )


def test_stored_documents_match_reference(spark, tables_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(tables_dir, "documents")
    ]
    held_out_ids = {doc_id for doc_id, _ in docs if assign_fold(doc_id, 7) == 2}
    expected = reference_scores(
        [text for doc_id, text in docs if doc_id not in held_out_ids],
        docs,
        NgramConfig(),
    )
    n_train = sum(row[1] for row in expected if row[0] not in held_out_ids)
    actual = document_likelihoods(spark, tables_dir).toArrow().sort_by("doc_id")
    expected_exact = [
        (doc_id, doc_id in held_out_ids, n, n_known, n_train, base)
        for doc_id, n, n_known, base, _ in expected
    ]
    assert_rows_equal(actual.drop_columns(["score", "perplexity"]), expected_exact)

    # False positives change scores only slightly, and held-out texts score higher than under the unigram baseline.
    assert np.allclose(
        actual["score"], [row[4] for row in sorted(expected)], rtol=0.03, atol=4
    )
    held_out_scores = [
        (row["score"], row["base_score"])
        for row in actual.to_pylist()
        if row["held_out"]
    ]
    assert (
        sum(base for _, base in held_out_scores)
        < sum(score for score, _ in held_out_scores)
        < 0
    )
    assert sum(row[3] for row in expected if row[0] in held_out_ids) < sum(
        row[4] for row in expected if row[0] in held_out_ids
    )


@pytest.mark.parametrize("ratio", [1.5, 2, 10])
def test_filter_never_underestimates_and_rarely_overestimates_levels(ratio):
    rng = np.random.default_rng(1)
    keys, absent_keys = np.split(
        rng.choice(1 << 32, 400_000, replace=False).astype(np.int32), 2
    )
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**62)
    levels = log_frequency_filter.quantise(counts, ratio)
    assert np.all(
        np.abs(np.log(log_frequency_filter.expected_counts(levels, ratio) / counts))
        < math.log(ratio)
    )
    bit_array = log_frequency_filter.build(keys, levels, NgramConfig().bits_per_entry)
    errors = log_frequency_filter.read(bit_array, keys) - levels
    assert errors.min() == 0 and np.mean(errors > 0) < 0.01
    assert np.mean(log_frequency_filter.read(bit_array, absent_keys) > 0) < 0.01


def test_block_splits_on_whitespace_and_break_characters():
    block = Block.split(
        pa.array([1, 2, 3]), pa.array(["skipped", "A É.b\ta ", "", "b"])[1:], b"."
    )
    assert block.vocabulary.take(block.tokens).to_pylist() == [
        "a",
        "É",
        "",
        "b",
        "a",
        "",
        "",
        "b",
        "",
    ]
    assert block.lengths.tolist() == [6, 1, 2]


def test_count_accumulator_sums_incrementally():
    accumulator = sharded_table.CountAccumulator()
    with mock.patch.object(sharded_table, "_PENDING_COUNTS", 3):
        for _ in range(5):
            accumulator.add(pa.array(["a", "b"]), pa.array([2**31 - 1, 1], pa.int32()))
    assert [column.tolist() for column in accumulator.result()] == [
        ["a", "b"],
        [5 * (2**31 - 1), 5],
    ]


@pytest.mark.parametrize("n_shards", [1, 100, 2**30])
def test_lookup_results_map_back_to_keys_for_any_shard_count(n_shards):
    rng = np.random.default_rng(1)
    hashes = rng.choice(rng.integers(0, 2**64, 3000, np.uint64), 10_000)
    keys = sharded_table.as_keys(
        hashes ^ rng.integers(0, 2, len(hashes), np.uint64), n_shards
    )
    lookup = sharded_table.LookupKeys(keys)
    shards, fingerprints = lookup.questions()
    assert (
        np.all(np.diff(shards) >= 0)
        and shards.max() < n_shards
        and len(shards) < 0.7 * len(keys)
    )
    assert np.array_equal(
        lookup.answered(pa.array(fingerprints)), keys.astype(np.int32)
    )
