from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedloom.llm.queries import standard_mixture
from feedloom.llm.token_files import read_tokens
from tests.compare import assert_rows_equal, tuples
from tests.llm.plain_simhash import reference_clusters
from tests.llm.samples import read_stored_rows, write_corpus_with_overrides

# ID of the long document built by concatenating the other texts.
LONG_ID = 10**9


@pytest.fixture(scope="module")
def given(tables_dir) -> list[dict]:
    """Return the pipeline input: the stored documents with an extra column, plus synthetic edge-case rows."""
    docs = [row | {"key": "extra"} for row in read_stored_rows(tables_dir, "documents")]
    for row, column in zip(docs, ["doc_id", "text", "lang", "source", "n_chars"] * 4):
        row[column] = None
    long_doc = docs[31] | {
        "doc_id": LONG_ID,
        "text": "\n".join(dict.fromkeys(row["text"] for row in docs[20:])),
    }
    return [
        *docs,
        *docs[20:30],
        docs[30] | {"text": ""},
        dict.fromkeys(docs[0]),
        long_doc,
    ]


@pytest.fixture(scope="module")
def outputs(spark, tables_dir, given, tmp_path_factory) -> dict:
    """Run the pipeline once and return each stage's output and the token file directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(given), corpus_dir / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (corpus_dir / name).symlink_to(Path(tables_dir, name))
    captured = {"folder": f"{corpus_dir}/tokens"}
    materialize = corpus_pipeline.materialize

    def materialize_and_capture(df, name):
        materialized_df = materialize(df, name)
        captured[name] = materialized_df.toArrow()
        return materialized_df

    with mock.patch.object(corpus_pipeline, "materialize", materialize_and_capture):
        corpus_pipeline.run(spark, str(corpus_dir), captured["folder"])
    return captured


def id_text_pairs(table: pa.Table) -> list[tuple]:
    return tuples(table.select(["doc_id", "text"]))


def test_stages_before_last_filter_rows_without_modifying_them(given, outputs):
    input_rows = {tuple(row.values()) for row in given}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].column_names == list(given[0])
        assert set(tuples(outputs[name])) < input_rows
        input_rows = set(tuples(outputs[name]))


def test_quality_stage_drops_low_quality_and_keeps_clean_documents(tables_dir, outputs):
    retained_ids = {doc_id for doc_id, _ in id_text_pairs(outputs["quality"])}
    confusion = Counter(
        (row["quality"], row["doc_id"] in retained_ids)
        for row in read_stored_rows(tables_dir, "labels")
    )
    assert (
        confusion[0, False] > 20 * confusion[0, True]
        and confusion[1, True] > 20 * confusion[1, False]
    )


def test_deduplication_keeps_one_document_per_cluster(outputs):
    expected_ids = {
        component
        for _, _, component in reference_clusters(id_text_pairs(outputs["quality"]))
    } - {None}
    assert sorted(
        doc_id
        for doc_id, _ in id_text_pairs(outputs["near_duplicates"])
        if doc_id is not None
    ) == sorted(expected_ids)


def test_decontamination_drops_only_documents_with_benchmark_items(tables_dir, outputs):
    items = [
        " ".join(row["text"].lower().split())
        for row in read_stored_rows(tables_dir, "benchmark")
    ]
    input_rows = id_text_pairs(outputs["near_duplicates"])
    expected = [
        row
        for row in input_rows
        if not any(item in " ".join(row[1].lower().split()) for item in items)
    ]
    assert_rows_equal(outputs["decontamination"].select(["doc_id", "text"]), expected)


def test_token_files_contain_every_sampled_row(spark, outputs):
    assert_rows_equal(
        outputs["token_ids"].select(["doc_id"]),
        tuples(outputs["mixing"].select(["doc_id"])),
    )
    assert_rows_equal(
        read_tokens(spark, outputs["folder"], with_ids=False),
        tuples(outputs["token_ids"]),
    )


def test_written_token_counts_match_budgeted_counts(spark, outputs):
    sampled_df = standard_mixture(
        spark.createDataFrame(outputs["decontamination"])
    ).select("doc.doc_id", "n_tokens")
    assert_rows_equal(
        sampled_df, tuples(outputs["token_ids"].select(["doc_id", "n_tokens"]))
    )


def test_decontamination_scans_long_document_in_full(outputs):
    is_retained = [
        LONG_ID in outputs[name]["doc_id"].to_pylist()
        for name in ["near_duplicates", "decontamination"]
    ]
    assert is_retained == [True, False]


def test_empty_table(spark, tables_dir, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_with_overrides(tables_dir, tmp_path, documents=[])
        ).count()
        == 0
    )
