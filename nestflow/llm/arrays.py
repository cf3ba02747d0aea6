"""Array helpers for the work inside tasks, which handles many texts in each numpy call."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Texts are worked on in slices of about this size, which bounds a task's temporary arrays.
SLICE_BYTES = 1 << 20

# Spark's own default of 64 MB is held several times over, outside the heap, by every task.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# What a row counts for in a slice besides its text, so that empty rows fill one too.
ROW_BYTES = 256

# An odd number with evenly mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """Rows of different lengths, end to end: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """The bytes of strings or binary values. A null has none."""
        filled = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def rows(self) -> Iterator[np.ndarray]:
        """A view of each row."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def keep(self, wanted: np.ndarray) -> "Ragged":
        """The same rows with only the values that are marked."""
        places = np.flatnonzero(wanted)
        return Ragged(self.values[places], np.searchsorted(places, self.offsets))

    def to_lists(self) -> pa.Array:
        """An Arrow list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """The raw bytes of each row, without a copy."""
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, *buffers]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` consecutive numbers from each ``starts[i]``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first always does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_true_runs(marks: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the unbroken runs of true values. No run crosses rows."""
    padded = np.concatenate(([False], marks.values, [False]))
    before, here = padded[:-1], padded[1:]
    edge = before != here
    edge[marks.offsets] = True
    return np.flatnonzero(edge & here), np.flatnonzero(edge & before)


def update_hashes(hashes: np.ndarray, values: np.ndarray) -> None:
    """Mix 64-bit values into running hashes, in place. The order of the calls matters."""
    hashes ^= values
    hashes *= HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)


def struct_array(**fields) -> pa.StructArray:
    """An Arrow struct of equally long arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts that exceed ``limit`` bytes by one text at most."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    cuts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(texts)]))


def limit_arrow_batch_size() -> None:
    """Let texts reach Python in small batches, unless the session has chosen their size."""
    settings = SparkSession.active().conf
    if settings.get(ARROW_BATCH_SETTING, None) is None:
        settings.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def map_text_slices(
    compute: Callable[..., pa.Array], returns: DataType | str, *columns: Column | str
) -> Column:
    """Call ``compute`` on bounded slices of the columns, the first of which holds the texts."""

    def in_slices(*batch: pa.Array) -> pa.Array:
        parts = [
            compute(*(column[part] for column in batch))
            for part in text_slices(batch[0])
        ]
        return pa.concat_arrays(parts)

    limit_arrow_batch_size()
    in_slices.__name__ = compute.__name__
    return F.arrow_udf(in_slices, returns)(*columns)


def expand_struct(struct: Column) -> Column:
    """A costly struct as columns. Spark will not compute it again for a later filter."""
    return F.inline(F.array(struct))
