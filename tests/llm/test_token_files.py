import os
import tracemalloc
import zlib
from collections import Counter
from itertools import product
from pathlib import Path
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedloom.llm import stream_vbyte
from feedloom.llm.queries import TOKENIZER_FILENAME, token_ids
from feedloom.llm.token_files import read_tokens, write_tokens
from feedloom.llm.token_shards import DOCUMENT_DTYPE, Shard, pack_shard, unpack_shard
from feedloom.llm.tokenizing import TextEncoder
from tests.compare import assert_rows_equal, tuples
from tests.llm.samples import documents, random_text, small_batches, read_stored_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "\x1c",
    "'s",
    "<|endoftext|>",
    *"aZéíßж×'7.,@中😀",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


@pytest.fixture(scope="module", params=[TOKENIZER_FILENAME, "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_rows(rows: list[tuple], tokenizer_file: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)
    return expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=20,
    )
)
def test_stream_vbyte_round_trip(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert len(data) == sum(max(1, -(-value.bit_length() // 8)) for value in values)
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0203, 0x040506, 0x0708090A, 255])
    )
    assert (control.tolist(), data.tolist()) == (
        [0b11100100, 0],
        [1, 3, 2, 6, 5, 4, 10, 9, 8, 7, 255],
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def measure_peak_memory(func, *args) -> tuple:
    """Call `func` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_shard_round_trip_has_bounded_peak_memory():
    rng = np.random.default_rng(0)
    ranks = rng.integers(2**32, size=2_000_003, dtype=np.uint32) >> rng.integers(
        32, size=2_000_003, dtype="u1"
    )
    content, pack_peak = measure_peak_memory(
        pack_shard, Shard(0, np.array([(1, False, len(ranks))], DOCUMENT_DTYPE), ranks)
    )
    shard, unpack_peak = measure_peak_memory(unpack_shard, content)
    assert np.array_equal(shard.ranks, ranks)
    assert max(pack_peak, unpack_peak) < 3 * ranks.nbytes


def test_encoding_many_distinct_words_bounds_peak_memory_and_releases_unused_memory(
    tokenizer_file,
):
    # Generate synthetic words so that every word is unique.
    words = ["".join(letters) for letters in product("jkqvwxyz", repeat=6)]
    texts = [
        " ".join(words[start : start + 512]) for start in range(0, len(words), 512)
    ]
    encoder = TextEncoder(Path(tokenizer_file).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    with mock.patch.object(pa, "default_memory_pool") as mock_pool:
        (ids, _), peak = measure_peak_memory(encoder.encode, pa.array(texts))
    assert ids.tolist() == [
        token_id
        for text in texts
        for token_id in tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert peak < 8 * ids.nbytes
    mock_pool().release_unused.assert_called()


@pytest.mark.parametrize(
    "damage",
    [
        lambda b: b[:10],
        lambda b: b[:-1],
        lambda b: b[:-1] + b"\xff",
        lambda b: b"X" + b[1:],
    ],
)
def test_rejects_corrupt_shard(damage):
    content = pack_shard(
        Shard(0, np.array([(1, False, 2)], DOCUMENT_DTYPE), np.array([300, 0]))
    )
    with pytest.raises(ValueError):
        unpack_shard(damage(content))


def test_stored_documents_match_reference(spark, tables_dir, tokenizer_file):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(tables_dir, "documents")
    )
    assert_rows_equal(
        token_ids(spark, tables_dir),
        [row[:-1] for row in reference_rows(rows, tokenizer_file)],
    )


def test_edge_case_rows_round_trip_through_many_shards(spark, tokenizer_file, tmp_path):
    rng = Random(1)
    output_dir = str(tmp_path / "my tokens")
    rows = [
        (None, "no id"),
        (-(2**63), "😀"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
    ]
    rows += [(4, random_text(rng, 50_000))]
    rows += [(10 + n, random_text(rng, n)) for n in range(60)]
    expected = reference_rows(rows, tokenizer_file)
    with small_batches(spark, 7):
        unordered_df = documents(spark, rng.sample(rows, len(rows)))
        manifest_df = write_tokens(
            unordered_df, output_dir, tokenizer_file, shard_tokens=500
        )
    assert_rows_equal(read_tokens(spark, output_dir), expected)

    shards = manifest_df.collect()
    assert all(shard.n_tokens <= 500 or shard.n_docs == 1 for shard in shards)
    assert {shard.file for shard in shards} == {
        f"shards/{path.name}" for path in Path(output_dir, "shards").iterdir()
    }
    counts = Counter(token for row in expected for token in row[-1])
    ranks_df = (
        spark.read.parquet(f"{output_dir}/ranks")
        .where("n > 0")
        .orderBy("rank")
        .select("token_id", "n")
    )
    assert tuples(ranks_df) == sorted(
        counts.items(), key=lambda pair: (-pair[1], pair[0])
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), output_dir, tokenizer_file)


def test_duplicate_rows_are_distributed_across_tasks(spark, tokenizer_file, tmp_path):
    duplicates_df = spark.range(1200, numPartitions=12).selectExpr(
        "7L AS doc_id", "'the same row' AS text"
    )
    manifest_df = write_tokens(duplicates_df, f"{tmp_path}/tokens", tokenizer_file)
    assert max(shard.n_docs for shard in manifest_df.collect()) < 1200
    assert_rows_equal(
        read_tokens(spark, f"{tmp_path}/tokens"),
        reference_rows([(7, "the same row")] * 1200, tokenizer_file),
    )


def test_empty_table(spark, tokenizer_file, tmp_path):
    assert (
        write_tokens(documents(spark, []), f"{tmp_path}/tokens", tokenizer_file).count()
        == 0
    )
    assert read_tokens(spark, f"{tmp_path}/tokens").count() == 0


def test_tokenizer_is_not_loaded_on_driver(spark, tokenizer_file, tmp_path):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "'A short text.' AS text")
    with mock.patch(
        "feedloom.llm.tokenizing.Tokenizer", wraps=Tokenizer
    ) as mock_tokenizer:
        manifest_df = write_tokens(docs_df, str(tmp_path / "tokens"), tokenizer_file)
    assert not mock_tokenizer.mock_calls
    assert sum(n_docs for (n_docs,) in tuples(manifest_df.select("n_docs"))) == 3
