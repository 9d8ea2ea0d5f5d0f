"""Log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to its bit length, called its *level*, and the key is inserted once for
every level up to that one. A lookup probes successive levels until the first miss, so it can
overestimate a level but never underestimate it. All bits of a probe fall in the same 64-bit word,
so each probe costs one memory access.
"""

from __future__ import annotations

import numpy as np

_BITS_PER_ENTRY = 12
_BITS_PER_PROBE = 5
_MAX_LEVEL = 63
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def scramble(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def build(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter, as 64-bit words, from distinct ``keys`` and their positive ``counts``."""
    levels = np.frexp(counts)[1]
    words = np.zeros(levels.sum() * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_compute_probes(keys, level, len(words)))
    return words


def lookup_levels(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's level, or 0 if it is absent. The false positive rate is about 1%."""
    levels = np.zeros(len(keys), np.uint8)
    present = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _compute_probes(keys[present], level, len(words))
        present = present[words[word_indices] & masks == masks]
        if not len(present):
            break
        levels[present] = level
    return levels


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each level's count bounds, as small counts are more common."""
    upper_bounds = 2.0 ** np.arange(_MAX_LEVEL + 1)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def _compute_probes(
    keys: np.ndarray, level: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = scramble(keys + level * _GOLDEN % 2**64)
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_PER_PROBE):
        masks |= 1 << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * size >> 32).view(np.int64), masks
