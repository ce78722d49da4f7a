"""Byte-level prediction by partial matching with static counts (Cleary and Witten, 1984; Moffat's method C, 1990).

Each byte is coded starting from the longest context the model has seen. In that context, a byte seen n times has
probability n / (total + distinct). The remaining mass is the probability of escaping to the next shorter context,
where bytes seen in the longer context are excluded. Below the empty context, all unseen bytes are equally likely.

A *gram* is a context and its next byte packed into one integer, with that byte least significant. The initial context
of each text is padded with 0xFF, which never occurs in UTF-8.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedloom.llm.arrays import SLICE_BYTES, to_byte_buffer

MAX_ORDER = 6
# Code lengths are summed as fixed-point integers so that the totals do not depend on how texts are batched.
UNITS_PER_BIT = 1 << 24


class ContextTreeLevel(NamedTuple):
    """The sorted nodes at one depth of a context tree, with the cost in bits of each gram and escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def iter_text_grams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the gram at every byte position in bounded-size chunks, each with the text offsets within that chunk."""
    data, offsets = to_byte_buffer(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), SLICE_BYTES):
        size = min(SLICE_BYTES, len(data) - start)
        grams = np.zeros(size, np.int64)
        for byte_index in range(order + 1):
            grams <<= 8
            grams |= padded[start + byte_index : start + byte_index + size]
        for context_len in range(order):
            positions = (
                offsets[:-1][np.diff(offsets) > context_len] + context_len - start
            )
            grams[positions[(positions >= 0) & (positions < size)]] |= _low_bytes_mask(
                order + 1
            ) ^ _low_bytes_mask(context_len + 1)
        yield grams, np.clip(offsets - start, 0, size)


def build_context_tree(
    grams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextTreeLevel]:
    """Build a context tree from the counts of the highest-order grams, starting at the empty context.

    The bytes excluded by an escape depend only on its context. Their effect on the shorter context is therefore
    constant and is included in the escape cost.
    """
    levels = []
    for depth in range(order + 1):
        level_grams, gram_indices = np.unique(
            grams & _low_bytes_mask(depth + 1), return_inverse=True
        )
        gram_counts = np.bincount(gram_indices, counts)
        contexts, context_indices, n_distinct = np.unique(
            level_grams >> 8, return_inverse=True, return_counts=True
        )
        mass = np.bincount(context_indices, gram_counts) + n_distinct
        if depth == 0:
            remaining_fraction = (256 - n_distinct) / 256
        else:
            prev_level, prev_counts, prev_mass = levels[-1]
            excluded_mass = np.bincount(
                context_indices,
                prev_counts[
                    np.searchsorted(
                        prev_level.grams, level_grams & _low_bytes_mask(depth)
                    )
                ],
            )
            remaining_fraction = (
                1
                - excluded_mass
                / prev_mass[
                    np.searchsorted(
                        prev_level.contexts, contexts & _low_bytes_mask(depth - 1)
                    )
                ]
            )
        level = ContextTreeLevel(
            level_grams,
            np.log2(mass[context_indices] / gram_counts),
            contexts,
            np.log2(mass / n_distinct * remaining_fraction),
        )
        levels.append((level, gram_counts, mass))
    return [level for level, _, _ in levels]


def gram_bits(tree: list[ContextTreeLevel], grams: np.ndarray) -> np.ndarray:
    """Return the exact code length, in bits, of each gram's last byte."""
    bits = np.zeros(len(grams))
    uncoded = np.arange(len(grams))
    for depth, level in reversed(list(enumerate(tree))):
        level_grams = grams[uncoded] & _low_bytes_mask(depth + 1)
        indices, found = _search_sorted_keys(level.grams, level_grams)
        bits[uncoded[found]] += level.gram_bits[indices[found]]
        uncoded = uncoded[~found]
        contexts = level_grams[~found] >> 8
        indices, found = _search_sorted_keys(level.contexts, contexts)
        bits[uncoded[found]] += level.escape_bits[indices[found]]
    bits[uncoded] += 8
    return bits


def code_lengths(trees: list[list[ContextTreeLevel]], texts: pa.Array) -> np.ndarray:
    """Return the code length in bits of each text (rows) under each tree (columns), deduplicating lookups per chunk."""
    total_units = np.zeros((len(texts), len(trees)), np.int64)
    for grams, offsets in iter_text_grams(texts, len(trees[0]) - 1):
        encoded = pa.array(grams).dictionary_encode()
        distinct_grams = encoded.dictionary.to_numpy()
        gram_indices = encoded.indices.to_numpy().astype(np.intp)
        sort_order = np.argsort(distinct_grams)
        is_nonempty = offsets[1:] > offsets[:-1]
        costs = np.empty(len(distinct_grams), np.int64)
        for tree_index, tree in enumerate(trees):
            costs[sort_order] = np.rint(
                gram_bits(tree, distinct_grams[sort_order]) * UNITS_PER_BIT
            )
            total_units[is_nonempty, tree_index] += np.add.reduceat(
                costs.take(gram_indices), offsets[:-1][is_nonempty]
            )
    return total_units / UNITS_PER_BIT


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _search_sorted_keys(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return indices, keys[indices] == wanted
