"""Dictionary-encode a corpus into blocks of words, so texts are split once and later steps work on integers.

A block holds a few megabytes of whole texts, or one longer text, as a vocabulary and a sequence of indices into it.
Words are split on ASCII whitespace, with A-Z lower-cased. The empty string is a *boundary* token: it terminates
every text and replaces each delimiter character within a text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh3_64_digest

from feedloom.llm.arrays import (
    lengths_to_offsets,
    flat,
    to_byte_buffer,
    to_single_list_array,
    packed_type,
    sanitize_text,
    spans,
)
from feedloom.sources.scratch import materialize_partitions

BLOCK_BYTES = 4 << 20
# For chains of jobs that materialize their results: each job's shuffle files can be deleted as soon as it finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Also cap the Arrow batch size, so block-sized rows are sent to Python workers only one or two at a time.
LARGE_ROW_CONF = SHUFFLE_CLEANUP_CONF | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)
}

_WHITE_SPACE = b" \t\n\v\f\r"
_TERMINATOR = b"\xff"  # This byte never occurs in valid UTF-8.
_LETTER, _SPACE, _BREAK = range(3)
_PACKED_COLUMN_TYPES = {"lengths": "int64", "vocabulary": "words", "tokens": "int32"}
_BLOCK_SCHEMA = ", ".join(
    [
        "part int",
        "n_tokens bigint",
        *(f"{name} {packed_type(kind)}" for name, kind in _PACKED_COLUMN_TYPES.items()),
    ]
)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text."""
    return np.frombuffer(
        b"".join(map(xxh3_64_digest, texts.cast(pa.binary()).to_numpy(False).tolist())),
        "<u8",
    )


@dataclass(frozen=True)
class Block:
    """Concatenated texts stored as ``tokens`` that index the ``vocabulary``, with a tag and token count per text."""

    tags: pa.Array
    lengths: np.ndarray
    vocabulary: pa.Array
    tokens: np.ndarray

    @classmethod
    def split(cls, tags: pa.Array, texts: pa.Array, delimiters: bytes = b"") -> "Block":
        data, offsets = to_byte_buffer(texts)
        data = np.insert(data, offsets[1:], ord(_TERMINATOR))
        text, delimiters = data.tobytes().lower(), delimiters + _TERMINATOR
        class_table = bytes(
            _BREAK if b in delimiters else _SPACE if b in _WHITE_SPACE else _LETTER
            for b in range(256)
        )
        byte_classes = np.frombuffer(text.translate(class_table), np.uint8)
        in_word = byte_classes == _LETTER
        last_bytes = np.flatnonzero(
            (byte_classes == _BREAK) | (in_word & ~np.append(in_word[1:], False))
        )
        first_bytes = np.flatnonzero(
            (byte_classes == _BREAK) | (in_word & ~np.append(False, in_word[:-1]))
        )
        word_offsets = lengths_to_offsets(
            last_bytes - first_bytes + in_word[last_bytes]
        ).astype(np.int32)
        word_bytes = text.translate(None, delimiters + _WHITE_SPACE)
        words = pa.StringArray.from_buffers(
            len(last_bytes), pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
        )
        encoded = words.dictionary_encode()
        lengths = np.diff(
            np.flatnonzero(data[last_bytes] == ord(_TERMINATOR)), prepend=-1
        )
        return cls(tags, lengths, encoded.dictionary, encoded.indices.to_numpy())

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first token."""
        return lengths_to_offsets(self.lengths)[:-1]

    @property
    def is_word(self) -> np.ndarray:
        """A boolean mask of the tokens that are not boundaries."""
        return pc.not_equal(self.vocabulary, "").to_numpy(False)[self.tokens]


def select_tagged_texts(docs: DataFrame, tag: Column) -> DataFrame:
    """Select the ``tag`` and ``text`` of each document, replacing null text with an empty string."""
    return docs.select(tag.alias("tag"), sanitize_text("text").alias("text"))


def iter_blocks(
    batch: pa.RecordBatch | pa.Table, delimiters: bytes = b""
) -> Iterator[Block]:
    """Yield the blocks in a batch of rows from either ``select_tagged_texts`` or ``save_blocks``."""
    if "text" in batch.column_names:
        for start, end in spans(to_byte_buffer(batch["text"])[1], BLOCK_BYTES):
            yield Block.split(
                batch["tag"][start:end], batch["text"][start:end], delimiters
            )
    else:
        for row in range(len(batch)):
            lengths, vocabulary, tokens = (
                flat(batch[name][row : row + 1]) for name in _PACKED_COLUMN_TYPES
            )
            yield Block(
                batch["tags"][row].values,
                lengths.to_numpy(),
                vocabulary,
                tokens.to_numpy(),
            )


def map_blocks(
    df: DataFrame, func: Callable[[Block], pa.RecordBatch], output_schema: StructType
) -> DataFrame:
    """Apply ``func`` to each block and return the resulting rows."""
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(block).cast(arrow_schema)
            for batch in batches
            for block in iter_blocks(batch)
        )

    return df.mapInArrow(map_partition, output_schema)


def save_blocks(
    texts: DataFrame, n_partitions: int, delimiters: bytes = b""
) -> list[DataFrame]:
    """Partition tagged texts round-robin and materialize them as blocks with a ``block`` id and ``n_tokens``."""
    spark_schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "tags", ArrayType(texts.schema["tag"].dataType)
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition in range(min(n_partitions, len(batch))):
                for block in iter_blocks(
                    batch.take(np.arange(partition, len(batch), n_partitions)),
                    delimiters,
                ):
                    columns = {
                        name: to_single_list_array(getattr(block, name))
                        for name in _PACKED_COLUMN_TYPES
                    }
                    tags = pa.ListArray.from_arrays([0, len(block.tags)], block.tags)
                    columns |= {
                        "part": [partition],
                        "n_tokens": [len(block.tokens)],
                        "tags": tags,
                    }
                    yield pa.record_batch(columns).select(arrow_schema.names).cast(
                        arrow_schema
                    )

    blocks = texts.mapInArrow(build_blocks, spark_schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return list(
        materialize_partitions(
            blocks, "blocks", "part", list(map(str, range(n_partitions)))
        ).values()
    )
