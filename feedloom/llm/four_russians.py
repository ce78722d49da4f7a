"""Exact inner products of integer vectors, computed within a task using the Method of Four Russians.

Dimensions are split into groups of eight. For each group, a lookup table stores an anchor's sum over each of the 256
subsets. Each candidate is decomposed into two's complement bit planes, so one byte of a plane identifies a subset: the
dimensions of the group in which that bit is set. Looking up the bytes, then shifting and adding from the most
significant plane down, gives the product without multiplication. Each lookup returns the sums for all anchors at once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_SIZE = 8


def to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded to a common width that is a multiple of ``GROUP_SIZE``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(vectors), -(-int(lengths.max(initial=0)) // GROUP_SIZE) * GROUP_SIZE),
        np.int64,
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class BitPlanes:
    """Candidate vectors packed into ``bytes``, indexed by (plane, group, row), with enough planes for the widest value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n_planes = (
            int(max(vectors.max(initial=0), ~vectors.min(initial=0))).bit_length() + 1
        )
        planes = ((vectors >> plane & 1).astype(np.uint8) for plane in range(n_planes))
        self.bytes = np.stack(
            [np.packbits(bits, axis=1, bitorder="little").T for bits in planes]
        )


class SubsetSums:
    """Subset-sum lookup tables indexed by (group, subset, anchor), in the smallest dtype that fits a plane's sum."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._reach = np.abs(vectors).sum(axis=1, dtype=np.float64).max(initial=0)
        components = vectors.T.reshape(
            vectors.shape[1] // GROUP_SIZE, GROUP_SIZE, len(vectors)
        )
        self._tables = np.zeros(
            (len(components), 1 << GROUP_SIZE, len(vectors)),
            _smallest_int_dtype(self._reach),
        )
        for bit in range(GROUP_SIZE):
            self._tables[:, 1 << bit : 2 << bit] = (
                self._tables[:, : 1 << bit] + components[:, bit, None]
            )

    def scores(self, candidates: BitPlanes) -> tuple[np.ndarray, np.ndarray | bool]:
        """Return the inner products by (candidate, anchor) and a mask of those that fit in 64 bits and are exact."""
        bound = self._reach * 2.0 ** len(candidates.bytes)
        sign_plane, *lower_planes = candidates.bytes[::-1]
        scores = -self._plane_sums(sign_plane).astype(_smallest_int_dtype(bound))
        for plane in lower_planes:
            scores <<= 1
            scores += self._plane_sums(plane)
        if bound < 2.0**62:
            return scores.astype(np.int64), True
        # The sums are correct modulo 2^64, so a floating-point approximation is enough to detect overflow.
        approx_scores = (
            candidates.vectors[:, : self._vectors.shape[1]]
            * 1.0
            @ self._vectors.T[: candidates.vectors.shape[1]]
        )
        return scores, np.abs(approx_scores - scores) < 2.0**63

    def _plane_sums(self, plane: np.ndarray) -> np.ndarray:
        sums = np.zeros((plane.shape[1], len(self._vectors)), self._tables.dtype)
        for table, subsets in zip(self._tables, plane):
            sums += table.take(subsets, axis=0)
        return sums


def _smallest_int_dtype(bound: float) -> type:
    return np.int16 if bound < 2**15 else np.int32 if bound < 2**31 else np.int64
