"""NumPy helpers for ragged arrays (flat values plus offsets), and a vectorised hash set."""

from __future__ import annotations

import numpy as np

# Fibonacci hashing: an odd 64-bit golden ratio multiplier that spreads values over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the lists at ``indices``, which may contain duplicates."""
    lengths = np.diff(offsets)[indices]
    new_offsets = lengths_to_offsets(lengths)
    positions = np.repeat(offsets[indices] - new_offsets[:-1], lengths)
    positions += np.arange(new_offsets[-1])
    return values[positions], new_offsets


class HashSet:
    """A set of distinct, well-mixed 64-bit hashes with vectorised lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._hashes = sorted_hashes
        bits = max(16, len(sorted_hashes).bit_length() + 4)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``hashes`` and their indices in the set."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        member_indices = (
            np.searchsorted(self._hashes, hashes[candidates], side="right") - 1
        )
        is_match = self._hashes[member_indices] == hashes[candidates]
        return candidates[is_match], member_indices[is_match]
