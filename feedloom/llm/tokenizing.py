"""Encode batches of text into token ids using a ``tokenizers`` JSON definition."""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer, models, pre_tokenizers

from feedloom.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    map_texts,
    ranges,
    release_unused_memory,
    slices,
)

# Larger batches contain a higher share of duplicate words, which are encoded only once.
TEXT_BATCH_BYTES = 16 << 20

_PIECE_BATCH_SIZE = 1 << 12
_EMPTY_IDS = np.empty(0, np.uint32)
# A piece that the byte-level pre-tokenizer never splits: Latin or Cyrillic letters with an optional leading space.
_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ѿ]+$"
# An added token that cannot span a piece boundary or occur inside a word, such as "<|endoftext|>".
_SAFE_ADDED_TOKEN_PATTERN = r"[<\[][A-Za-z0-9_|/<>\[\]]+"

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 256 + np.arange(len(_UNPRINTABLE_BYTES))


class TextEncoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges across a word boundary. For such tokenizers, texts are split at those boundaries and
    each distinct piece in a batch is encoded once, which is several times faster and keeps memory usage low for very
    long texts. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = None
        if _splits_at_spaces(self._tokenizer, vocabulary):
            self._token_bytes = np.zeros(self.n_ids, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the n + 1 offsets that delimit them."""
        encoded = (
            self._encode_whole(texts)
            if self._token_bytes is None
            else self._encode_cut(texts)
        )
        release_unused_memory()
        return encoded

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._ids(text.as_py(), is_pretokenized=False) for text in texts
        ]
        return np.concatenate([_EMPTY_IDS, *ids_per_text]), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Only piece deduplication spans the whole batch. Everything else runs one small slice at a time.
        pieces, text_offsets = zip(*map(_pieces, [*slices(texts)] or [texts]))
        unified = pa.chunked_array(pieces).unify_dictionaries()
        del pieces
        release_unused_memory()
        ids, starts, lengths = self._encode_pieces(unified.chunk(0).dictionary)
        id_chunks, token_counts = [], []
        for chunk, chunk_offsets in zip(unified.chunks, text_offsets):
            indices = chunk.indices.to_numpy()
            id_chunks.append(
                ids.take(ranges(starts.take(indices), lengths.take(indices)))
            )
            token_counts.append(
                np.diff(lengths_to_offsets(lengths.take(indices))[chunk_offsets])
            )
        return np.concatenate(id_chunks), lengths_to_offsets(
            np.concatenate(token_counts)
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces, and each piece's start offset and token count."""
        is_word = pc.match_substring_regex(pieces, _WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(~is_word, kind="stable")
        ordered = pieces.take(order)
        words = ordered[: is_word.sum()]
        non_words = ordered[is_word.sum() :]
        non_word_ids = (
            self._ids(batch.to_pylist(), is_pretokenized=True)
            for batch in _batch_pieces(non_words)
        )
        ids = np.concatenate(
            [_EMPTY_IDS, *map(self._word_ids, _batch_pieces(words)), *non_word_ids]
        )
        # Every byte belongs to exactly one token, so cumulative byte lengths locate the piece boundaries.
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes.take(ids)), to_byte_buffer(ordered)[1]
        )
        inverse_order = np.argsort(order)
        return ids, offsets.take(inverse_order), np.diff(offsets).take(inverse_order)

    def _word_ids(self, words: pa.Array) -> np.ndarray:
        """Encode words directly with the BPE model. They need no pre-tokenization, which cuts the cost to a third."""
        data, offsets = to_byte_buffer(words)
        chars = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return np.array(
            [
                token.id
                for a, b in pairwise(offsets.tolist())
                for token in tokenize(chars[a:b])
            ],
            np.uint32,
        )

    def _ids(self, text: str | list[str], is_pretokenized: bool) -> np.ndarray:
        # Pass one input per call: a larger batch would use the library's thread pool and compete with Spark's tasks.
        encode = self._tokenizer.encode_batch_fast
        return np.array(
            encode([text], is_pretokenized=is_pretokenized, add_special_tokens=False)[
                0
            ].ids,
            np.uint32,
        )


def count_tokens(text: Column | str, tokenizer_file: str) -> Column:
    """Return the number of tokens in each text, without truncation. Null text counts as zero."""
    counter = _TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    return map_texts(text, counter, "bigint", TEXT_BATCH_BYTES)


class _TokenCounter:
    """Token counter that serializes only the tokenizer's JSON and builds the encoder lazily on the executor."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _encoder(self) -> TextEncoder:
        return TextEncoder(self._definition)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(self._encoder.encode(texts)[1]))


def _splits_at_spaces(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            re.fullmatch(_SAFE_ADDED_TOKEN_PATTERN, token.content)
            for token in added_tokens
        )
    )


def _batch_pieces(pieces: pa.Array) -> Iterator[pa.Array]:
    """Yield pieces in small batches. As Python objects, they and their ids use ten times the memory of arrays."""
    return (
        pieces[start : start + _PIECE_BATCH_SIZE]
        for start in range(0, len(pieces), _PIECE_BATCH_SIZE)
    )


def _pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded pieces, returned with the n + 1 offsets that delimit each text's pieces."""
    data, offsets = to_byte_buffer(texts)
    boundaries = _find_piece_boundaries(data, offsets)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer is guaranteed to split, regardless of the wider context.

    These are text boundaries, a space or line feed after a visible character, a full stop or comma after a letter,
    and the end of a single line feed between visible characters. Characters above U+07FF are not examined.
    """
    ascii_visible = (data > 0x20) & (data < 0x7F)
    line_feed = data == 0x0A
    ends_visible = ascii_visible.copy()
    ends_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & ((data[1:] == 0x20) | line_feed[1:])
    is_boundary[1:-1] |= ends_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:-1] |= ends_visible[:-2] & line_feed[1:-1] & ascii_visible[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
