"""Arrow and NumPy helpers for processing text within a task as size-bounded slices of UTF-8 bytes."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all values, and their n + 1 offsets."""
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large_type else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    data = np.frombuffer(data or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def packed_type(kind: str) -> str:
    """Return the Spark type for a packed list of "words" or of a NumPy dtype.

    Lists are stored as binary, which the JVM copies without deserializing.
    """
    return f"struct<{kind}: binary>"


def pack_lists(values: np.ndarray | pa.Array, offsets) -> pa.Array:
    """Pack the segments between ``offsets`` into a ``packed_type`` column. Values are numbers or words without spaces."""
    if isinstance(values, pa.Array):
        data, word_offsets = to_byte_buffer(
            pc.binary_join_element_wise(values, "", " ")
        )
        kind, offsets = "words", word_offsets[offsets]
    else:
        kind = values.dtype.name
        data = np.ascontiguousarray(values)
        offsets = np.multiply(offsets, values.itemsize)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.StructArray.from_arrays(
        [pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)], [kind]
    )


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Unpack a ``packed_type`` column into flattened values and offsets. Null lists are treated as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    (data, offsets), kind = to_byte_buffer(lists.field(0)), lists.type[0].name
    if kind != "words":
        return pa.array(data.view(kind)), offsets // np.dtype(kind).itemsize
    space_indices = np.flatnonzero(data == ord(" "))
    word_offsets = np.append(0, space_indices - np.arange(len(space_indices))).astype(
        np.int32
    )
    word_bytes = pa.py_buffer(data.tobytes().translate(None, b" "))
    return pa.StringArray.from_buffers(
        len(space_indices), pa.py_buffer(word_offsets), word_bytes
    ), np.searchsorted(space_indices, offsets)


def flat(lists: pa.Array | pa.ChunkedArray) -> pa.Array:
    return unpack_lists(lists)[0]


def to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    """Pack all values into a column containing a single list."""
    return pack_lists(values, [0, len(values)])


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert the lengths of n contiguous segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each integer segment between ``offsets``, which must cover all of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def spans(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) indices for batches of consecutive segments with a total size of at most ``max_size``.

    An oversized segment gets its own batch.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. Texts are never split, so an oversized one gets its own slice."""
    return (
        texts[start:end] for start, end in spans(to_byte_buffer(texts)[1], max_bytes)
    )


def release_unused_memory() -> None:
    """Return freed memory to the OS.

    Arrow and the C allocator each cache freed pages, so a long-lived process otherwise retains the peak usage of both.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF. Other columns stay in the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in slices(texts, max_bytes)]
        )

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into every filter and field that uses it.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))
