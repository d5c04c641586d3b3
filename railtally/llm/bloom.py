"""A log-frequency Bloom filter (Talbot and Osborne, 2007), sharded by key range.

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level up to that one.
A lookup probes successive levels until the first miss. Levels can be overestimated but never underestimated, and the
probability of an error decays exponentially with its size.
"""

from typing import NamedTuple

import numpy as np

from railtally.llm.arrays import GOLDEN_RATIO_64, hash_to_bucket, mix64

_BITS_SET_PER_ENTRY = 5
# Hashing allocates about a dozen temporary arrays the length of its input; chunking keeps them in the CPU cache.
_KEYS_PER_CHUNK = 1 << 15


def level_lower_bounds(base: float) -> np.ndarray:
    """Return the minimum count for each level starting at 1: the powers of `base`, rounded up and deduplicated."""
    return np.unique(np.ceil(base ** np.arange(62 / np.log2(base))).astype(np.int64))


def level_midpoints(base: float) -> np.ndarray:
    """Return the representative count for each level starting at 0: the geometric mean of the level's bounds."""
    lower_bounds = level_lower_bounds(base).astype(float)
    return np.concatenate(
        [[0], np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1)), lower_bounds[-1:]]
    )


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_KEYS_PER_CHUNK, len(values), _KEYS_PER_CHUNK))


def _compute_bit_masks(
    keys: np.ndarray, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's word index and bit mask. Using one word per entry makes a probe a single memory access."""
    hashes = mix64(keys * GOLDEN_RATIO_64 + np.uint64(level))
    masks = np.zeros_like(hashes)
    for i in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return hash_to_bucket(hashes, n_words), masks


def build_shard(
    keys: np.ndarray, counts: np.ndarray, base: float, bits_per_entry: int
) -> np.ndarray:
    """Encode counts as a shard of 64-bit words, sized by entry count to keep the false positive rate consistent."""
    levels = np.searchsorted(level_lower_bounds(base), counts, "right")
    words = np.zeros(levels.sum() * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        for chunk in _split_into_chunks(keys):
            np.bitwise_or.at(words, *_compute_bit_masks(chunk, level, len(words)))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return words


class ShardedBloomFilter(NamedTuple):
    """A contiguous range of the `n_shards` shards. Shard `first + i` is stored in `words[bounds[i]:bounds[i + 1]]`."""

    n_shards: int
    first: int
    bounds: np.ndarray
    words: np.ndarray

    def levels(self, keys: np.ndarray, max_level: int) -> np.ndarray:
        """Count the consecutive successful probes for each key. All keys must belong to these shards."""
        shard_idx = hash_to_bucket(keys, self.n_shards) - self.first
        shard_offsets = self.bounds[shard_idx]
        shard_sizes = np.diff(self.bounds)[shard_idx]

        def probe_level(key_idx: np.ndarray, level: int) -> np.ndarray:
            word_idx, masks = _compute_bit_masks(
                keys[key_idx], level, shard_sizes[key_idx]
            )
            return key_idx[
                self.words[shard_offsets[key_idx] + word_idx] & masks == masks
            ]

        levels, active_idx = np.zeros(len(keys), np.uint16), np.arange(len(keys))
        for level in range(1, max_level + 1):
            active_idx = np.concatenate(
                [probe_level(chunk, level) for chunk in _split_into_chunks(active_idx)]
            )
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels
