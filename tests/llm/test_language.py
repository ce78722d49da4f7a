from collections import Counter, defaultdict
from math import log2
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import ppm
from feedloom.llm.language import fit_language_models, identify_languages
from feedloom.llm.queries import document_languages
from tests.compare import assert_rows_equal, tuples
from tests.llm.samples import (
    documents,
    assign_fold,
    random_text,
    read_stored_rows,
    write_corpus_with_overrides,
)

LABELLED_DOCS_SCHEMA = "lang string, text string"
# Both sentences are synthetic test data.
ENGLISH = "the weather is nice and the children are there"
FRENCH = "le temps est beau et les enfants sont là"


def tree_of(texts: list[str], order: int) -> list[ppm.ContextTreeLevel]:
    grams = np.concatenate(
        [chunk for chunk, _ in ppm.iter_text_grams(pa.array(texts), order)]
    )
    return ppm.build_context_tree(*np.unique(grams, return_counts=True), order)


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits with a byte-by-byte reference PPM (method C with exclusion)."""
    counts = defaultdict(Counter)
    for padded in (b"\xff" * order + sample.encode() for sample in training_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                counts[padded[pos - depth : pos]][padded[pos]] += 1
    bits, padded = 0.0, b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        excluded = set()
        for byte_counts in filter(
            None, (counts[padded[pos - depth : pos]] for depth in range(order, -1, -1))
        ):
            total = sum(
                n for byte, n in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits += log2(total / (byte_counts[padded[pos]] or len(byte_counts)))
            if byte_counts[padded[pos]]:
                break
            excluded |= byte_counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab é", min_size=1, max_size=30), min_size=1, max_size=3),
    st.lists(st.text("ab éz\0", max_size=20), min_size=1, max_size=4),
    st.integers(0, ppm.MAX_ORDER),
    st.integers(1, 50),
)
def test_code_lengths_match_reference_for_any_slice_size(
    training_texts, texts, order, slice_bytes
):
    with mock.patch.object(ppm, "SLICE_BYTES", slice_bytes):
        actual = ppm.code_lengths([tree_of(training_texts, order)], pa.array(texts))
    assert actual[:, 0] == pytest.approx(
        [reference_ppm_bits(training_texts, text, order) for text in texts], abs=1e-4
    )


@pytest.mark.parametrize("context", [b"the", b"zhe", b"zzz"])
def test_probabilities_sum_to_one(context):
    bits = ppm.gram_bits(
        tree_of([ENGLISH], 3), int.from_bytes(context) << 8 | np.arange(256)
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_document_languages_fits_on_training_fold_only(spark, tables_dir, tmp_path):
    docs = [
        row
        for row in read_stored_rows(tables_dir, "documents")
        if 100 < row["n_chars"] < 600 and row["text"][0] > "@"
    ]
    docs = [
        row | {"lang": "wrong"} if assign_fold(row["doc_id"], 3) == 1 else row
        for row in docs[:40]
    ]
    languages = sorted({row["lang"] for row in docs} - {"wrong"})
    texts_by_lang = {
        lang: list({row["text"] for row in docs if row["lang"] == lang})
        for lang in languages
    }
    result_df = document_languages(
        spark, write_corpus_with_overrides(tables_dir, tmp_path, documents=docs)
    )
    for row, (doc_id, held_out, predicted, _, bits) in zip(
        docs, sorted(tuples(result_df)), strict=True
    ):
        min_bits, lang = min(
            (reference_ppm_bits(texts, row["text"], 4), lang)
            for lang, texts in texts_by_lang.items()
        )
        assert (doc_id, held_out, predicted) == (
            row["doc_id"],
            row["lang"] == "wrong",
            lang,
        )
        assert bits == pytest.approx(min_bits, rel=1e-5)


def test_held_out_accuracy(spark, tables_dir):
    lang_by_id = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(tables_dir, "documents")
    }
    actual = tuples(document_languages(spark, tables_dir))
    assert sorted(row[0] for row in actual) == sorted(lang_by_id)
    assert (
        np.mean(
            [
                lang == lang_by_id[doc_id]
                for doc_id, held_out, lang, *_ in actual
                if held_out
            ]
        )
        > 0.98
    )


def test_edge_case_rows(spark):
    examples = [
        ("en", ENGLISH),
        ("fr", FRENCH),
        ("fr2", FRENCH),
        (None, "unlabelled"),
        ("xx", None),
        ("xx", "123"),
    ]
    models = fit_language_models(documents(spark, examples, LABELLED_DOCS_SCHEMA))
    assert list(models) == ["en", "fr", "fr2"]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 - 3 😀"),
        (4, FRENCH),
        (4, FRENCH),
        (None, ENGLISH * 60_000),
    ]
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "fr", 0.5),
        (4, "fr", 0.5),
        (None, "en", 1.0),
    ]
    assert_rows_equal(
        identify_languages(documents(spark, rows), models).drop("code_bits"), expected
    )
    assert identify_languages(documents(spark, []), models).count() == 0


def test_size_limit_is_shared_across_language_models(spark):
    rng = Random(1)
    examples = [(f"lang{n % 40}", random_text(rng, 10)) for n in range(2000)]
    models = fit_language_models(
        documents(spark, examples, LABELLED_DOCS_SCHEMA), total_bytes=8000
    )
    assert len(models) == 40
    assert sum(len(tree[-1].grams) for tree in models.values()) <= 8000


def test_language_is_undetermined_without_training_data(spark):
    models = fit_language_models(documents(spark, [], LABELLED_DOCS_SCHEMA))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, ENGLISH)]), models),
        [(1, "und", 0.0, None)],
    )
