"""Select the small subset of corpus suffixes that must be sorted to find all long duplicates.

A window is a substring of the minimum duplicate length. Its anchor is the position near its start
with the minimum hash. Identical windows have their anchors at the same relative offset, and
adjacent windows usually share an anchor. See Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from nestflow.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    is_run_start,
    map_text_slices,
    update_hashes,
    struct_array,
)

# Windows processed per block, sized to fit in the CPU cache regardless of text length.
BLOCK_SIZE = 1 << 15
POSITION_MASK = np.uint64(2**32 - 1)

RUNS_SCHEMA = "array<struct<seed: bigint, anchor: int, first: int, end: int>>"


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


class AnchorSelector(NamedTuple):
    """Selects anchors for sliding windows of ``window`` bytes."""

    window: int

    @property
    def seed_bytes(self) -> int:
        """Bytes hashed at an anchor: about 2/5 of a window, and contained in all of its windows."""
        return max(self.window // 20, 1) * 8

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.window - self.seed_bytes + 1

    def _changes(self, data: np.ndarray, block_start: int) -> np.ndarray:
        """Return the window offsets in one block where the anchor changes, and the new anchors."""
        num_positions = (
            min(BLOCK_SIZE, len(data) - self.window + 1 - block_start) + self.reach - 1
        )
        min_hashes = (
            _sliding_uint64_view(data)[block_start : block_start + num_positions]
            * HASH_MULTIPLIER
            & ~POSITION_MASK
        )
        min_hashes |= np.arange(num_positions, dtype=np.uint64)
        covered = 1
        while step := min(covered, self.reach - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        run_starts = np.flatnonzero(is_run_start(min_hashes))
        return (
            np.stack(
                (run_starts, (min_hashes[run_starts] & POSITION_MASK).astype(np.int64))
            )
            + block_start
        )

    def _find_runs(self, texts: pa.Array, for_counting: bool) -> pa.Array:
        data, offsets = Ragged.of_bytes(texts)
        block_starts = range(0, len(data) - self.window + 1, BLOCK_SIZE)
        change_offsets, anchors = np.hstack(
            [[[0], [0]], *(self._changes(data, start) for start in block_starts)]
        )

        first = np.sort(np.concatenate((change_offsets, offsets[:-1])))
        row = np.searchsorted(offsets[:-1], first, "right") - 1
        end = np.minimum(
            np.append(first[1:], len(data)), offsets[row + 1] - self.window + 1
        )
        first, end, row = np.compress(first < end, (first, end, row), 1)
        anchor = anchors[np.searchsorted(change_offsets, first, "right") - 1]

        seed = np.zeros(len(anchor), np.uint64)
        for byte_offset in range(0, self.seed_bytes, 8):
            update_hashes(seed, _sliding_uint64_view(data)[anchor + byte_offset])
        keep_mask = np.ones(len(seed), bool)
        if for_counting:
            keep_mask[2:] = (seed[2:] != seed[1:-1]) | (seed[2:] != seed[:-2])
        anchor, first, end = (np.stack((anchor, first, end)) - offsets[row]).astype(
            np.int32
        )
        runs = struct_array(
            seed=seed.view(np.int64), anchor=anchor, first=first, end=end
        )
        row_offsets = np.searchsorted(row[keep_mask], np.arange(len(offsets)))
        return Ragged(runs.filter(keep_mask), row_offsets).to_lists()

    def runs(self, text: Column | str, for_counting: bool = False) -> Column:
        """Group a text's windows into runs ``[first, end)`` that share an ``anchor``.

        ``seed`` hashes the bytes at the anchor, so identical windows fall in runs with equal seeds.
        Periodic text yields many consecutive runs with the same seed. Two are enough for counting,
        so ``for_counting`` drops the rest.
        """

        def anchor_runs(texts: pa.Array) -> pa.Array:
            return self._find_runs(texts, for_counting)

        return map_text_slices(anchor_runs, RUNS_SCHEMA, text)
