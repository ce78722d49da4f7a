"""Line-level features for the quality model: surface statistics of each line and of the previous and next lines.

No feature depends on a vocabulary, so one model works for all languages that separate words with spaces.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.arrays import lengths_to_offsets, to_byte_buffer, segment_sums, spans
from feedloom.llm.crf import Chains

# Byte classes whose fraction of a line is a feature: uppercase letters, digits, prose punctuation and other symbols.
_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
)
_SENTENCE_TERMINATORS = ".?"
_N_BASE_FEATURES = len(_BYTE_CLASSES) + 6
N_FEATURES = 3 * _N_BASE_FEATURES + 2
# Memory budget for one chunk of lines, covering both their text and their features.
CHUNK_BYTES = 4 << 20


class Lines:
    """The lines of a batch of texts, split on line feeds and flattened. An empty text yields one empty line."""

    def __init__(self, texts: pa.Array):
        lines_per_text = pc.split_pattern(texts, "\n")
        self.chains = Chains(lines_per_text.value_lengths().to_numpy().astype(np.int64))
        self._lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
        #: Line sizes in bytes, including the line break.
        self.sizes = np.diff(to_byte_buffer(self._lines)[1]) + 1
        self._owners = np.repeat(np.arange(len(texts)), self.chains.lengths)
        self._repeated = _is_duplicate_in_group(self._lines, self._owners) & (
            self.sizes > 1
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield the features of all lines, in chunks bounded by line count and byte size."""
        for start, end in spans(
            lengths_to_offsets(self.sizes + 8 * N_FEATURES), CHUNK_BYTES
        ):
            window = slice(max(start - 1, 0), end + 1)
            base_features = self._own_features(window)
            index = np.arange(start, end) - window.start
            is_text_boundary = np.diff(self._owners[window], prepend=-1, append=-1) != 0
            is_first = is_text_boundary[index]
            is_last = is_text_boundary[index + 1]
            yield np.column_stack(
                [
                    base_features[index],
                    base_features[index - ~is_first],
                    base_features[index + ~is_last],
                    is_first,
                    is_last,
                ]
            )

    def _own_features(self, window: slice) -> np.ndarray:
        lines = self._lines[window]
        sizes = self.sizes[window]
        data, offsets = to_byte_buffer(lines)
        last_bytes = np.where(sizes > 1, np.append(np.uint8(0), data)[offsets[1:]], 0)
        return np.column_stack(
            [
                *(
                    np.sqrt(
                        segment_sums(_byte_membership_mask(byte_class)[data], offsets)
                        / sizes
                    )
                    for byte_class in _BYTE_CLASSES
                ),
                np.log(np.minimum(sizes, 1000)),
                _byte_membership_mask(_SENTENCE_TERMINATORS)[last_bytes],
                self._repeated[window],
                *_word_features(lines, sizes),
            ]
        )


def _byte_membership_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _factorize_within_groups(values: pa.Array, groups: np.ndarray) -> np.ndarray:
    """Return an integer code for each value. Equal values in the same group get the same code."""
    return groups << 32 | values.dictionary_encode().indices.to_numpy()


def _is_duplicate_in_group(values: pa.Array, groups: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[
        np.unique(_factorize_within_groups(values, groups), return_index=True)[1]
    ] = False
    return is_duplicate


def _word_features(lines: pa.Array, sizes: np.ndarray) -> list[np.ndarray]:
    """Return each line's log mean word length and its fractions of words repeating the previous or any earlier word."""
    words_per_line = pc.ascii_split_whitespace(lines)
    n_words = words_per_line.value_lengths().to_numpy()
    word_codes = _factorize_within_groups(
        words_per_line.flatten(), np.repeat(np.arange(len(lines)), n_words)
    )

    def adjacent_repeat_ratio(codes: np.ndarray) -> np.ndarray:
        return (
            np.bincount(codes[1:][codes[1:] == codes[:-1]] >> 32, minlength=len(lines))
            / n_words
        )

    return [
        np.log(np.minimum(sizes / n_words, 50)),
        adjacent_repeat_ratio(word_codes),
        adjacent_repeat_ratio(np.sort(word_codes)),
    ]
