"""Sort selected suffixes of a byte array by comparing polynomial hashes.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte orders them. A mergesort with this comparison builds
the suffix array. The result is verified against the bytes; a collision retries with a new hash base.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from nestflow.llm.arrays import is_run_start

# A prime below 2^32, so that the product of two residues fits in 64 bits.
MODULUS = 2**32 - 5
MAX_ATTEMPTS = 64

# Batch size for verifying pairs against the raw bytes.
CHECK_ROWS = 4096


class HashCollisionError(ArithmeticError):
    """Raised when two different substrings have the same hash."""


class Suffixes(NamedTuple):
    """Suffix i is ``data[at[i]:end[i]]``, and its left context starts at ``begin[i]``.

    Suffixes in the same ``bucket`` are contiguous and are compared only within that bucket.
    """

    data: np.ndarray
    bucket: np.ndarray
    begin: np.ndarray
    at: np.ndarray
    end: np.ndarray


class Matches(NamedTuple):
    """Suffixes ``a`` and ``b`` share their first ``ahead`` bytes and ``behind`` preceding bytes."""

    a: np.ndarray
    b: np.ndarray
    behind: np.ndarray
    ahead: np.ndarray


class HashedSuffixes:
    """Hash-based suffix comparisons, vectorized over arrays of suffix indices."""

    def __init__(self, suffixes: Suffixes, base: int, modulus: int = MODULUS):
        self.data, self.bucket, self.begin, self.at, self.end = suffixes
        self.modulus = np.uint64(modulus)
        self.powers = np.ones(len(self.data) + 1, np.uint64)
        n_computed = 1
        while n_computed < len(self.powers):
            chunk = self.powers[n_computed : 2 * n_computed]
            chunk[:] = self._reduced(
                self.powers[: len(chunk)] * np.uint64(pow(base, n_computed, modulus))
            )
            n_computed *= 2
        self.prefix_hashes = np.zeros(len(self.powers), np.uint64)
        np.cumsum(self.powers[:-1] * self.data, out=self.prefix_hashes[1:])

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, division by a constant is much faster than modulo.
        return values - values // self.modulus * self.modulus

    def _hashes_equal(
        self, x: np.ndarray, y: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Compare substring hashes, cross-multiplying since each is scaled by its offset's power."""
        prefix_hashes = self.prefix_hashes
        mod = self._reduced
        hash_x = mod(prefix_hashes[x + length] - prefix_hashes[x])
        hash_y = mod(prefix_hashes[y + length] - prefix_hashes[y])
        return mod(hash_x * self.powers[y]) == mod(hash_y * self.powers[x])

    def extension(
        self, a: np.ndarray, b: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return the longest common extension in bytes. Collisions can only overestimate it."""
        x, y = self.at[a], self.at[b]
        bounds = self.begin if backwards else self.end
        max_length = np.minimum(abs(bounds[a] - x), abs(bounds[b] - y))
        length = np.zeros_like(max_length)
        for bit in reversed(range(int(max_length.max(initial=0)).bit_length())):
            candidate = np.minimum(length + (1 << bit), max_length)
            shift = candidate if backwards else 0
            length = np.where(
                self._hashes_equal(x - shift, y - shift, candidate), candidate, length
            )
        return length

    def _byte_after(self, a: np.ndarray, length: np.ndarray) -> np.ndarray:
        position = self.at[a] + length
        return np.where(
            position < self.end[a], self.data.take(position, mode="clip"), np.int16(-1)
        )

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check whether suffix ``a`` sorts strictly before ``b``."""
        lcp = self.extension(a, b)
        return self._byte_after(a, lcp) < self._byte_after(b, lcp)

    def verify(self, x: np.ndarray, y: np.ndarray, length: np.ndarray) -> None:
        """Raise ``HashCollisionError`` unless the ``length`` bytes at ``x`` and ``y`` match."""
        width = int(length.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)
        for start in range(0, len(x), CHECK_ROWS):
            batch = slice(start, start + CHECK_ROWS)
            mismatches = windows[x[batch]] != windows[y[batch]]
            mismatches[:, -1] = True
            if (mismatches.argmax(axis=1) < length[batch]).any():
                raise HashCollisionError

    def sort(self) -> np.ndarray:
        """Build and verify the suffix arrays of all buckets in a single bottom-up mergesort."""
        order = indices = np.arange(len(self.at))
        is_bucket_start = is_run_start(self.bucket)
        rank = indices - np.maximum.accumulate(indices * is_bucket_start)
        for level in range(int(rank.max(initial=0)).bit_length()):
            order = self._merge_runs(order, rank, 1 << level)
        a = order[:-1][~is_bucket_start[1:]]
        b = order[~is_bucket_start]
        self.verify(self.at[a], self.at[b], self.extension(a, b))
        if self.precedes(b, a).any():
            raise HashCollisionError
        return order

    def _merge_runs(
        self, order: np.ndarray, rank: np.ndarray, width: int
    ) -> np.ndarray:
        """Merge sorted runs pairwise, binary searching the left run for each right-run suffix."""
        in_right_run = rank & width > 0
        right_suffixes = order[in_right_run]
        run_offsets = rank[in_right_run] % width
        high = np.flatnonzero(in_right_run) - run_offsets
        low = high - width
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            is_before = self.precedes(right_suffixes[active], order[middle])
            high[active[is_before]] = middle[is_before]
            low[active[~is_before]] = middle[~is_before] + 1
        if (np.diff(low) < 0).any():
            raise HashCollisionError
        merged = np.full_like(order, -1)
        merged[low + run_offsets] = right_suffixes
        merged[merged < 0] = order[~in_right_run]
        return merged


def _adjacent_suffix_pairs(suffixes: Suffixes, order: np.ndarray) -> np.ndarray:
    """Return pairs adjacent in the suffix array, as is or after extending all suffixes leftwards.

    Extending left by one byte partitions each sorted group by that byte and preserves the order
    within each partition, so no further suffix comparisons are needed.
    """
    group = suffixes.bucket[order]
    successor = np.full(len(order), -1)
    pairs, lookback = [np.empty((2, 0), np.int64)], 0
    while len(order):
        is_group_start = is_run_start(group)
        is_new = ~is_group_start[1:] & (successor[order[:-1]] != order[1:])
        pairs.append(np.stack((order[:-1][is_new], order[1:][is_new])))
        successor[pairs[-1][0]] = pairs[-1][1]

        group = np.cumsum(is_group_start)
        lookback = lookback + 1
        position = suffixes.at[order] - lookback
        is_active = (np.bincount(group)[group] > 2) & (
            position >= suffixes.begin[order]
        )
        group = group[is_active] * 256 + suffixes.data[position[is_active]]
        sort_indices = np.argsort(group, kind="stable")
        order = order[is_active][sort_indices]
        group = group[sort_indices]
    return np.concatenate(pairs, axis=1)


def longest_matches(
    suffixes: Suffixes, min_length: int, modulus: int = MODULUS
) -> Matches:
    """Find verified matches of at least ``min_length`` bytes spanning two suffixes' start offsets.

    Every such substring that also occurs around another suffix in its bucket is covered by a match.
    """
    for base in np.random.default_rng(0).integers(2, modulus, MAX_ATTEMPTS).tolist():
        hashed = HashedSuffixes(suffixes, base, modulus)
        try:
            a, b = _adjacent_suffix_pairs(suffixes, hashed.sort())
            matches = Matches(
                a, b, hashed.extension(a, b, backwards=True), hashed.extension(a, b)
            )
            a, b, behind, ahead = np.compress(
                matches.behind + matches.ahead >= min_length, matches, 1
            )
            hashed.verify(
                suffixes.at[a] - behind, suffixes.at[b] - behind, behind + ahead
            )
        except HashCollisionError:
            continue
        return Matches(a, b, behind, ahead)
    raise HashCollisionError(f"{MAX_ATTEMPTS} hash functions in a row collided")
