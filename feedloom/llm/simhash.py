"""Shared task-level helpers for SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

BITS = 64
# Matches the seed of Spark's xxhash64, so that a shingle has the same hash here as in SQL.
HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined shingle of ``width`` consecutive words.

    Input with fewer than ``width`` words forms a single shingle, and empty input produces none.
    """
    n_shingles = max(len(words) - width + 1, min(len(words), 1))
    shingles = zip(*(words[i:] for i in range(min(width, len(words)))))
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        "<u8",
        n_shingles,
    )


def weighted_bit_majority(hashes: np.ndarray, weights: np.ndarray | None = None) -> int:
    """Return the bitwise majority vote of ``hashes`` as a signed 64-bit integer.

    A bit is set if the hashes that have it set account for more than half of the total integer weight.
    """
    bit_votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch = slice(start, start + _HASH_BATCH_SIZE)
        bits = np.unpackbits(hashes[batch].view(np.uint8), bitorder="little").reshape(
            -1, BITS
        )
        bit_votes += (
            bits.sum(axis=0, dtype=np.uint16)
            if weights is None
            else np.einsum("i,ij", weights[batch], bits)
        )
    total_weight = len(hashes) if weights is None else weights.sum()
    return int.from_bytes(
        np.packbits(2 * bit_votes > total_weight, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def block_widths(n_blocks: int) -> list[int]:
    """Return the bit widths that split a fingerprint into ``n_blocks`` blocks as evenly as possible."""
    if not 1 <= n_blocks <= BITS:
        raise ValueError(
            f"A fingerprint has between 1 and {BITS} blocks, not {n_blocks}."
        )
    return [(BITS + n_blocks - 1 - i) // n_blocks for i in range(n_blocks)]


def block_masks(n_blocks: int) -> list[int]:
    """Return an unsigned bit mask for each of ``n_blocks`` blocks, least significant first."""
    widths = block_widths(n_blocks)
    return [((1 << width) - 1) << sum(widths[:i]) for i, width in enumerate(widths)]


def to_signed_long(unsigned: int) -> Column:
    """Reinterpret an unsigned 64-bit integer as a Spark long literal."""
    return F.lit(unsigned - (unsigned >> (BITS - 1) << BITS)).cast("long")


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Hamming distance between two fingerprint columns."""
    left, right = (
        F.col(side) if isinstance(side, str) else side for side in (left, right)
    )
    return F.bit_count(left.bitwiseXOR(right))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")
