import math
import re
from collections import Counter
from collections.abc import Iterator
from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.readwriter import DataFrameWriter
from xxhash import xxh64_intdigest

from feedloom.llm import joins
from feedloom.llm.decontamination import (
    Matching,
    drop_contaminated,
    find_contamination,
    join_within_radius,
)
from feedloom.llm.queries import benchmark_leaks
from tests.compare import assert_rows_equal, tuples
from tests.llm.plain_simhash import flip_random_bits, signed
from tests.llm.samples import documents, edited, random_text, read_stored_rows
from tests.samples import frame

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", (text or "").lower()))


def make_shingles(words: tuple) -> list[tuple]:
    return [words[i : i + 5] for i in range(max(len(words) - 4, 1))]


def find_shared_positions(words: tuple, other_words: tuple) -> set[int]:
    """Return the word positions covered by shared shingles, matching each occurrence in `other_words` at most once."""
    remaining_counts = Counter(make_shingles(other_words))
    positions = set()
    for start, shingle in enumerate(make_shingles(words)):
        remaining_counts[shingle] -= 1
        positions.update(
            range(start, start + len(shingle)) if remaining_counts[shingle] >= 0 else ()
        )
    return positions


def brute_force_matches(
    docs: list[tuple], items: list[tuple], matching: Matching
) -> list[tuple]:
    """Return the best match per document and item, checking similarity and Hamming distance at every word offset."""
    shingle_frequency = Counter(
        shingle
        for item in {tokenize_words(text) for _, text in items}
        for shingle in set(make_shingles(item))
    )

    def word_weights(words: tuple) -> np.ndarray:
        shingle_weights = [
            math.ceil(1024 / (1 + math.log(shingle_frequency[shingle] or 1)))
            for shingle in make_shingles(words)
        ]
        return np.array(
            shingle_weights + shingle_weights[-1:] * (len(words) - len(shingle_weights))
        )

    def simhash_bits(words: tuple) -> np.ndarray:
        hashes = np.array(
            [xxh64_intdigest(word.encode(), 42) for word in words], np.uint64
        )
        return 2 * (
            word_weights(words) @ np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        ) > sum(word_weights(words))

    def find_matching_windows(words: tuple, item: tuple) -> Iterator[tuple]:
        for start in range(len(words)):
            window = (words[start : start + len(item)] + ("",) * len(item))[: len(item)]
            if n_shared := len(find_shared_positions(window, item)):
                shared_weight = min(
                    word_weights(item)[list(find_shared_positions(item, window))].sum(),
                    1024 * n_shared,
                )
                similarity = float(
                    shared_weight
                    / (word_weights(item).sum() + 1024 * (len(item) - n_shared))
                )
                distance = (
                    sum(simhash_bits(window) != simhash_bits(item))
                    if similarity >= matching.threshold
                    else math.inf
                )
                if distance <= matching.radius:
                    yield start, len(item), similarity, int(distance)

    matches, items = [], [
        (item_id, tokenize_words(text))
        for item_id, text in set(items)
        if tokenize_words(text)
    ]
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in set(docs)):
        doc_shingles = set(make_shingles(words))
        for item_id, item in (
            row
            for row in items
            if len(row[1]) < 5 or doc_shingles.intersection(make_shingles(row[1]))
        ):
            matches += [
                (doc_id, item_id, *best)
                for best in sorted(
                    find_matching_windows(words, item), key=lambda m: -m[2]
                )[:1]
            ]
    return matches


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = Random(1)
    shared_prefix = random_text(rng, 9)
    texts = [random_text(rng, n) for n in (5, 14, 60, 60, 120)] + [
        f"{shared_prefix} {random_text(rng, 45)}" for _ in range(3)
    ]
    texts.append(" ".join([random_text(rng, 6)] * 5))
    items = [
        *enumerate(texts),
        (20, texts[1].upper()),
        (1, texts[1]),
        (None, texts[2]),
        (21, "too short"),
        (22, None),
    ]
    passages = [
        edited(rng, text, n_edits) for text in texts for n_edits in (0, 1, 2, 4)
    ]
    passages += [text.replace(" ", " inserted ", 1) for text in texts] + [
        text[: len(text) // 2] for text in texts
    ]
    docs = [
        f"{random_text(rng, rng.randrange(30))} {text} {random_text(rng, rng.randrange(3))}"
        for text in passages
    ]
    docs += [texts[2].rpartition(" ")[0], texts[3].upper().replace(" ", ",\n")]
    docs += [f"{texts[1]} {texts[0]} {texts[1]}", shared_prefix]
    return [
        *enumerate(docs),
        (0, docs[0]),
        (None, docs[4]),
        (90, None),
        (91, ""),
        (92, "Far too short!"),
    ], items


@pytest.mark.parametrize(
    "matching, broadcast_bytes",
    [
        (Matching(), joins.BROADCAST_BYTES),
        (Matching(threshold=0.5, radius=12, blocks=5), -1),
    ],
    ids=["standard", "loose and without broadcasts"],
)
def test_window_pruning_matches_brute_force(spark, corpus, matching, broadcast_bytes):
    docs, items = corpus
    expected = brute_force_matches(docs, items, matching)
    assert (
        sum(row[4] < 1 for row in expected) > 5 and (92, 21, 1, 2, 1.0, 0) in expected
    )
    with mock.patch.object(joins, "BROADCAST_BYTES", broadcast_bytes):
        assert_rows_equal(
            find_contamination(
                documents(spark, docs), documents(spark, items, ITEMS_SCHEMA), matching
            ),
            expected,
        )


@pytest.fixture(scope="module")
def stored_items(tables_dir) -> list[tuple]:
    return [
        (row["item_id"], row["text"])
        for row in read_stored_rows(tables_dir, "benchmark")
    ]


def test_stored_documents_match_brute_force(spark, tables_dir, stored_items):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(tables_dir, "documents")
    ]
    assert_rows_equal(
        benchmark_leaks(spark, tables_dir),
        brute_force_matches(docs, stored_items, Matching()),
    )


def test_detects_edited_items_with_high_recall_at_default_radius(spark, stored_items):
    rng = Random(4)
    edit_types = ["changed", "inserted", "deleted", "changed thrice", "halved"]
    docs = []
    for words in (list(tokenize_words(text)) for _, text in stored_items):
        head, (middle, *tail) = words[: len(words) // 2], words[len(words) // 2 :]
        variants = [*head, "other", *tail], [*head, "other", middle, *tail], head + tail
        for passage in [
            *map(" ".join, variants),
            edited(rng, " ".join(words), 3),
            " ".join(head),
        ]:
            docs.append(
                (len(docs), f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}")
            )
    matches_df = find_contamination(
        documents(spark, docs), frame(spark, ITEMS_SCHEMA, stored_items)
    )
    matched_pairs = set(tuples(matches_df.select("doc_id", "item_id")))
    match_counts = Counter(
        edit_types[doc_id % len(edit_types)] for doc_id, _ in matched_pairs
    )
    assert (
        min(match_counts[edit_type] for edit_type in edit_types[:3])
        >= 0.9 * len(stored_items)
        and not match_counts["halved"]
    )
    similar_pairs = {
        row[:2] for row in brute_force_matches(docs, stored_items, Matching(radius=64))
    }
    assert matched_pairs <= similar_pairs and len(matched_pairs) >= 0.95 * len(
        similar_pairs
    )


def test_heavily_contaminated_documents(spark, stored_items):
    repetitive_items = [(1000 + n, "la " * (20 + n) + "fin") for n in range(3)]
    docs = [(1, " ".join([text for _, text in stored_items] * 12)), (2, "la " * 13_000)]
    matches_df = find_contamination(
        documents(spark, docs),
        frame(spark, ITEMS_SCHEMA, stored_items + repetitive_items),
    )
    expected = [(1, item_id) for item_id, _ in stored_items] + [
        (2, item_id) for item_id, _ in repetitive_items
    ]
    assert_rows_equal(matches_df.select("doc_id", "item_id"), expected)


def test_keeps_clean_rows_without_python_udfs_or_cross_joins(spark, corpus, capsys):
    _, items = corpus
    rng, leaked_text = Random(2), items[2][1]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (3, "clean"),
        (None, "clean"),
        (4, leaked_text[: len(leaked_text) // 3]),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (3, leaked_text),
            (None, leaked_text),
            (5, f"{random_text(rng, 100_000)} {leaked_text}"),
        ],
    )
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
        clean_df = drop_contaminated(docs_df, frame(spark, ITEMS_SCHEMA, items))
    clean_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        clean_df.select("doc_id", "text", "key"), [(*row, "key") for row in clean_rows]
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "a b c d e")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b c d e")]), frame(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )


@pytest.mark.parametrize("matching", [Matching(), Matching(radius=17, blocks=6)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, matching):
    rng = Random(3)
    item_fingerprints = [rng.getrandbits(64) for _ in range(10)]
    flip_counts = [
        0,
        1,
        9,
        *(matching.radius + offset for offset in (-1, 0, 0, 0, 1, 2)),
    ]
    window_fingerprints = [
        flip_random_bits(rng, bits, n_flips)
        for bits in item_fingerprints
        for n_flips in flip_counts
    ]
    input_dfs = [
        frame(
            spark,
            f"size int, {name}_print bigint",
            [(1, signed(bits)) for bits in fingerprints],
        )
        for name, fingerprints in {
            "window": window_fingerprints,
            "item": item_fingerprints,
        }.items()
    ]
    pairs = [
        (signed(a), signed(b), (a ^ b).bit_count())
        for a in window_fingerprints
        for b in item_fingerprints
    ]
    joined_df = join_within_radius(*input_dfs, matching).select(
        "window_print", "item_print", "distance"
    )
    assert_rows_equal(joined_df, [pair for pair in pairs if pair[2] <= matching.radius])
