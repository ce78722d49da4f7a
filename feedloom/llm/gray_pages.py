"""Lower levels of the Gray-order index: bounded-size pages that are built and searched within tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedloom.llm.arrays import lengths_to_offsets, ranges, spans
from feedloom.llm.forests import union_components
from feedloom.llm.simhash import BITS

PAGE_SCHEMA = "rotation int, head bigint, first_rank bigint, mask bigint, pattern bigint, members array<bigint>"
_FAN_OUT = 4
_MEMBER_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 14


class _Level(NamedTuple):
    """One tree level: the bits common to each node's members, and the offsets of its children in the level below."""

    mask: np.ndarray
    pattern: np.ndarray
    children: np.ndarray | None

    def above(self, child_offsets: np.ndarray) -> "_Level":
        common_ones = np.bitwise_and.reduceat(self.pattern, child_offsets[:-1])
        common_mask = ~(
            common_ones ^ np.bitwise_or.reduceat(self.pattern, child_offsets[:-1])
        )
        return _Level(
            np.bitwise_and.reduceat(self.mask, child_offsets[:-1]) & common_mask,
            common_ones,
            child_offsets,
        )


def cut_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted (``rotation``, ``head``, ``rank``, ``code``) rows into pages that each belong to a single tree."""
    for batch in batches:
        rotation, head, rank, code = (
            batch[name].to_numpy() for name in ("rotation", "head", "rank", "code")
        )
        tree_offsets = np.flatnonzero(
            np.r_[True, (rotation[1:] != rotation[:-1]) | (head[1:] != head[:-1]), True]
        )
        pages = _build_leaf_level(code).above(
            _split_into_groups(np.diff(tree_offsets), page_size)[0]
        )
        page_starts = pages.children[:-1]
        members = pa.ListArray.from_arrays(pages.children.astype(np.int32), code)
        key_columns = {
            "rotation": rotation[page_starts],
            "head": head[page_starts],
            "first_rank": rank[page_starts],
        }
        yield pa.record_batch(
            key_columns
            | {"mask": pages.mask, "pattern": pages.pattern, "members": members}
        )


def search_pages(
    batches: Iterator[pa.RecordBatch], shifts: list[int], prefixes: list[int]
) -> Iterator[pa.RecordBatch]:
    """Match each page of ``members`` against ``others``, or against itself if ``others`` is empty.

    ``shifts`` gives the bit offset of each ``rotation``, and at most k bits may differ within ``prefixes[k]``. Each
    row's matches are emitted as a spanning forest of (``node``, ``to_node``) edges between unrotated fingerprints.
    """
    for batch in batches:
        sizes = sum(
            batch[side].value_lengths().to_numpy() for side in ("members", "others")
        )
        for start, end in spans(lengths_to_offsets(sizes), _MEMBER_BATCH_SIZE):
            yield _build_spanning_forests(
                batch[start:end],
                np.array(shifts, np.uint64),
                np.array(prefixes, np.uint64),
            )


def _build_spanning_forests(
    batch: pa.RecordBatch, shifts: np.ndarray, prefixes: np.ndarray
) -> pa.RecordBatch:
    sides = batch["members"], batch["others"]
    codes = np.concatenate([side.flatten().to_numpy() for side in sides]).view(
        np.uint64
    )
    sizes = np.concatenate([side.value_lengths().to_numpy() for side in sides])
    page_ids = np.cumsum(sizes > 0) - 1
    left = page_ids[: len(batch)]
    right = np.where(sizes[len(batch) :] > 0, page_ids[len(batch) :], left)

    roots = np.arange(len(codes))
    for edges in _find_linked_pairs(
        _build_tree_levels(codes, sizes[sizes > 0]), left, right, prefixes
    ):
        union_components(roots, *edges)
    code_shifts = np.repeat(np.tile(shifts[batch["rotation"].to_numpy()], 2), sizes)
    fingerprints = (codes >> code_shifts | codes << (BITS - code_shifts) % BITS).view(
        np.int64
    )
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    return pa.record_batch(
        {"node": fingerprints[non_roots], "to_node": fingerprints[roots[non_roots]]}
    )


def _find_linked_pairs(
    levels: list[_Level], left: np.ndarray, right: np.ndarray, prefixes: np.ndarray
) -> Iterator[tuple]:
    """Yield matching member pairs under the given node pairs of ``levels[-1]``, depth-first to limit memory use."""
    mask, pattern, child_offsets = levels[-1]
    diff_bits = (pattern[left] ^ pattern[right]) & mask[left] & mask[right]
    for max_distance, prefix in reversed(list(enumerate(prefixes))):
        is_candidate = np.bitwise_count(diff_bits & prefix) <= max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        diff_bits = diff_bits[is_candidate]
    if child_offsets is None:
        yield left, right
        return
    left_step, right_step = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        left_parent = left[start : start + _PAIR_BATCH_SIZE, None]
        right_parent = right[start : start + _PAIR_BATCH_SIZE, None]
        left_child = child_offsets[left_parent] + left_step
        right_child = child_offsets[right_parent] + right_step
        is_valid = (
            (left_child < child_offsets[left_parent + 1])
            & (right_child < child_offsets[right_parent + 1])
            & (left_child <= right_child)
        )
        yield from _find_linked_pairs(
            levels[:-1], left_child[is_valid], right_child[is_valid], prefixes
        )


def _build_leaf_level(codes: np.ndarray) -> _Level:
    return _Level(~np.zeros_like(codes), codes, None)


def _build_tree_levels(codes: np.ndarray, sizes: np.ndarray) -> list[_Level]:
    """Build the tree levels bottom-up for pages of the given sizes, from the leaves to one root node per page."""
    levels = [_build_leaf_level(codes)]
    while sizes.max() > 1:
        child_offsets, sizes = _split_into_groups(sizes, _FAN_OUT)
        levels.append(levels[-1].above(child_offsets))
    return levels


def _split_into_groups(
    sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs of the given sizes into groups of at most ``max_size``. Return group offsets and group counts per run."""
    counts = -(-sizes // max_size)
    run_offsets = lengths_to_offsets(sizes)
    return (
        np.r_[
            np.repeat(run_offsets[:-1], counts)
            + max_size * ranges(np.zeros_like(counts), counts),
            run_offsets[-1],
        ],
        counts,
    )
