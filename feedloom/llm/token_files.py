"""Store a corpus as binary files of token ids, encoded so that the most frequent ids take one byte.

A token folder holds ``shards/`` (see ``token_shards``), the Parquet table ``ranks`` (``token_id``, ``rank``, ``n``)
and the Parquet table ``manifest`` (``file``, ``start``, ``n_docs``, ``n_tokens``, ``n_bytes``). Shards are written
atomically under deterministic names, and only those in the manifest are read, so task retries are idempotent.
"""

import io
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    sanitize_text,
    release_unused_memory,
    spans,
)
from feedloom.llm.token_shards import DOCUMENT_DTYPE, Shard, pack_shard, unpack_shard
from feedloom.llm.tokenizing import TEXT_BATCH_BYTES, TextEncoder
from feedloom.session import get_shuffle_partitions, repartition_across_cluster
from feedloom.sources import filesystem
from feedloom.sources.scratch import new_scratch_path, scratch_scope
from feedloom.sources.transfer import open_payload, write_file

_RANKS_SCHEMA = "token_id bigint, rank bigint, n bigint"
_MANIFEST_SCHEMA = (
    "file string, start bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"
)
_ENCODED_SCHEMA = "part int, doc_id bigint, offset bigint, n_tokens bigint, ids binary"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize each (``doc_id``, ``text``) row, append ``end_id``, and write the token ids ordered by ``doc_id``.

    Returns the manifest. ``folder`` must not exist. Documents are never split across shards, so a shard exceeds
    ``shard_tokens`` only if a single document does. Null text is treated as empty and produces only ``end_id``.
    Null doc ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved. Empty input
    produces no shards.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(_get_vocab_size(spark, tokenizer_json), end_id + 1)
    id_type = np.dtype(np.min_scalar_type(vocab_size - 1)).newbyteorder("<")
    with scratch_scope(spark):
        encoded = _encode_in_order(docs, tokenizer_json, end_id, id_type)
        ranks = _compute_frequency_ranks(encoded, vocab_size, id_type)
        spark.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/ranks"
        )
        writer = partial(
            _write_shards,
            folder=filesystem.qualify_path(spark, folder),
            rank_of=ranks["rank"].to_numpy().astype(np.uint32),
            id_type=id_type,
            shard_tokens=shard_tokens,
        )
        _with_start_offsets(encoded).mapInArrow(writer, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def _get_vocab_size(spark: SparkSession, tokenizer_json: str) -> int:
    """Return the tokenizer's ``n_ids``.

    Runs in a task instead of on the driver, because a process that loads a tokenizer retains most of that memory.
    """

    def emit_vocab_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch({"n_ids": [TextEncoder(tokenizer_json).n_ids]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(emit_vocab_size, "n_ids bigint")
        .collect()[0]
        .n_ids
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode a token folder into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

    ``start`` is the document's token offset in the corpus. The checksum covers its ids as little-endian uint32.
    """
    ranks = spark.read.schema(_RANKS_SCHEMA).parquet(f"{folder}/ranks").toArrow()
    id_by_rank = ranks.sort_by("rank")["token_id"].to_numpy().astype("<u4")
    root = filesystem.qualify_path(spark, folder)

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with open_payload({"path": f"{root}/{name}"}) as source:
                start, documents, shard_ranks = unpack_shard(source.read())
            ids, offsets = id_by_rank[shard_ranks], lengths_to_offsets(
                documents["n_tokens"]
            )
            columns = {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["unnamed"].copy()
                ),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": pa.array(
                    [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets.tolist())],
                    pa.int64(),
                ),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.astype(np.int32)
                )
            yield pa.record_batch(columns)

    files = repartition_across_cluster(
        read_manifest(spark, folder).select("file"), "file"
    )
    return files.mapInArrow(
        decode_shards,
        f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA,
    )


def _encode_in_order(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize documents into a scratch table, range-partitioned and sorted by ``doc_id``.

    Each row has the document's token ids, its partition id (``part``) and its token ``offset`` in that partition.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n_written = None, 0
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json)
            for start, end in spans(to_byte_buffer(batch["text"])[1], TEXT_BATCH_BYTES):
                chunk = batch[start:end]
                ids, offsets = encoder.encode(chunk["text"])
                ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                buffers = [
                    None,
                    pa.py_buffer((offsets * id_type.itemsize).astype(np.int32)),
                    pa.py_buffer(ids),
                ]
                metadata = {
                    "part": chunk["part"],
                    "doc_id": chunk["doc_id"],
                    "offset": n_written + offsets[:-1],
                }
                payload = {
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), len(chunk), buffers),
                }
                yield pa.record_batch(metadata | payload)
                n_written += len(ids)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    # Duplicate rows may come in any order. Salting with the source partition id reduces skew and is stable on retry.
    salted = texts.withColumn("origin", F.spark_partition_id())
    partitioned = salted.repartitionByRange(
        get_shuffle_partitions(docs), *sort_keys, "origin"
    )
    ordered = partitioned.drop("origin").sortWithinPartitions(*sort_keys)
    path = new_scratch_path(docs.sparkSession, "encoded")
    encoded = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode_partition, _ENCODED_SCHEMA
    )
    encoded.write.option("parquet.block.size", 16 << 20).parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(_ENCODED_SCHEMA).parquet(path)


def _compute_frequency_ranks(
    encoded: DataFrame, vocab_size: int, id_type: np.dtype
) -> pa.Table:
    """Return the corpus-wide count and frequency rank of every token id. Ties go to the lower id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(counts, to_byte_buffer(batch["ids"])[0].view(id_type), 1)
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_ids, "token_id bigint, n bigint"
    )
    token_counts = (
        partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[token_counts["token_id"].to_numpy()] = token_counts["n"].to_numpy()
    return pa.table(
        {
            "token_id": np.arange(vocab_size),
            "rank": np.argsort(np.argsort(-totals, kind="stable")),
            "n": totals,
        }
    )


def _with_start_offsets(encoded: DataFrame) -> DataFrame:
    """Add each document's global ``start`` offset. The totals have one row per partition, so broadcasting is safe."""
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"),
    )
    return encoded.join(F.broadcast(offsets), "part").selectExpr(
        "doc_id", "before + offset AS start", "n_tokens", "ids"
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Yield runs of documents that are contiguous in the corpus and fit in one shard."""
    buffered, shard_start, shard_end = [], 0, 0
    for batch in batches:
        first_row = 0
        for row, (start, n_tokens) in enumerate(
            zip(batch["start"].to_pylist(), batch["n_tokens"].to_pylist())
        ):
            if start != shard_end or start + n_tokens - shard_start > shard_tokens:
                if shard_end > shard_start:
                    yield pa.Table.from_batches([*buffered, batch[first_row:row]])
                buffered, shard_start, first_row = [], start, row
            shard_end = start + n_tokens
        buffered.append(batch[first_row:])
    if shard_end > shard_start:
        yield pa.Table.from_batches(buffered)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    rank_of: np.ndarray,
    id_type: np.dtype,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    for rows in _split_into_shards(batches, shard_tokens):
        release_unused_memory()
        documents = np.empty(len(rows), DOCUMENT_DTYPE)
        documents["doc_id"], documents["unnamed"] = (
            rows["doc_id"].fill_null(0),
            rows["doc_id"].is_null(),
        )
        documents["n_tokens"] = rows["n_tokens"]
        ids = to_byte_buffer(rows["ids"].combine_chunks())[0].view(id_type)
        start = rows["start"][0].as_py()
        name = f"shards/{start:016d}-{start + len(ids):016d}.tok"
        n_bytes = write_file(
            io.BytesIO(pack_shard(Shard(start, documents, rank_of[ids]))),
            f"{folder}/{name}",
        )
        manifest_row = {
            "file": name,
            "start": start,
            "n_docs": len(rows),
            "n_tokens": len(ids),
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([manifest_row])
