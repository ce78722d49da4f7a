"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores approximate counts within a task.

Each count is quantised to a *level* on a logarithmic scale, and its key is inserted once for every level up to that
one. A lookup probes successive levels until the first miss. Most keys are rare, so storing counts costs little more
than storing membership. Levels are never underestimated, and each extra level requires another false positive.
"""

import math

import numpy as np

# Levels are stored as int8. 63-bit counts need fewer levels than this as long as the ratio is at least 1.5.
MAX_LEVELS = 127
# Bits set per entry. They all fall in one 64-bit word, so a probe needs only one memory access.
_BITS_PER_KEY = 5
_KEY_BATCH_SIZE = 1 << 16


def level_lower_bounds(ratio: float) -> np.ndarray:
    """Return the minimum count of each level: 0, followed by the powers of ``ratio`` rounded up."""
    return np.unique(
        [
            0.0,
            *(
                float(math.ceil(ratio**power))
                for power in range(math.ceil(math.log(2**63, ratio)) + 1)
            ),
        ]
    )


def quantise(counts: np.ndarray, ratio: float) -> np.ndarray:
    return (np.searchsorted(level_lower_bounds(ratio), counts, "right") - 1).astype(
        np.int8
    )


def expected_counts(levels: np.ndarray, ratio: float) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    lower_bounds = level_lower_bounds(ratio)
    return ((lower_bounds[:-1] + lower_bounds[1:] - 1) / 2).take(levels, mode="clip")


def build(keys: np.ndarray, levels: np.ndarray, bits_per_entry: int) -> np.ndarray:
    """Build a filter that stores a level for each 32-bit key. Return its 64-bit words, sized to the entry count."""
    words = np.zeros(
        math.ceil(levels.sum(dtype=np.int64) * bits_per_entry / 64), np.uint64
    )
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        batch_keys = keys[start : start + _KEY_BATCH_SIZE]
        batch_levels = levels[start : start + _KEY_BATCH_SIZE]
        for level in range(1, int(batch_levels.max()) + 1):
            np.bitwise_or.at(
                words,
                *_filter_positions(batch_keys[batch_levels >= level], level, len(words))
            )
    return words.view(np.int64)


def read(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level: the number of successful probes before the first miss."""
    words = words.view(np.uint64)
    levels = np.zeros(len(keys), np.int8)
    for start in range(0, len(keys) if len(words) else 0, _KEY_BATCH_SIZE):
        active_indices = np.arange(start, min(start + _KEY_BATCH_SIZE, len(keys)))
        for level in range(1, MAX_LEVELS + 1):
            word_indices, masks = _filter_positions(
                keys[active_indices], level, len(words)
            )
            active_indices = active_indices[words[word_indices] & masks == masks]
            if not len(active_indices):
                break
            levels[active_indices] = level
    return levels


def _filter_positions(
    keys: np.ndarray, level: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each key's entry at ``level``."""
    hashes = _splitmix64_mix(keys.view(np.uint32) | np.uint64(level << 32))
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _BITS_PER_KEY, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * np.uint64(n_words) >> 32).view(np.int64), masks


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
