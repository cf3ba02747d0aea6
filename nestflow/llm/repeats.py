"""Remove duplicate substrings from a corpus using a sparse, distributed suffix array.

Only suffixes that start at anchors are sorted (``anchors.py``). Spark buckets them by prefix:

1. A suffix in a singleton bucket has no match. A count finds these without shuffling any text.
2. The rest are shuffled as pieces, each holding the bytes of the windows that the suffix anchors.
   Oversized buckets are split on more of those bytes until they are small enough.
3. Tasks sort each bucket (``suffix_sort.py``). A window is a duplicate if a neighbor shares it.

Each step emits only the windows it proves unique, so any number of identical pieces can be merged
at any stage without mapping results back to their source documents.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.columns import evaluate_once, with_column_once
from nestflow.llm.anchors import AnchorSelector
from nestflow.llm.arrays import Ragged, text_slices
from nestflow.llm.frames import (
    ROW_KEY,
    join_null_safe,
    wrap_rows,
    store,
    materialize_for_join,
    unwrap_rows,
)
from nestflow.llm.suffix_sort import Suffixes, longest_matches
from nestflow.scratch import temporary_stages

# Maximum number of suffixes sorted as one bucket, and the fan-out when splitting a larger one.
MAX_BUCKET_SIZE = 2_000
SPLIT_FACTOR = 11

# Windows per passage when chunking long texts, and bytes per sort batch.
PASSAGE_WINDOWS = 1 << 14
SORT_BYTES = 2 << 20

# A piece's location in the corpus. ``start`` is null once the piece is a known duplicate.
ORIGIN_COLUMNS = (*ROW_KEY, "start")


def _bounds_per_row(windows: DataFrame) -> DataFrame:
    """Merge each row's disjoint ``[first, end)`` ranges into ``bounds``: start, end, start, ..."""
    starts = F.collect_list("first")
    ends = F.collect_list("end")
    bounds = F.sort_array(
        F.concat(F.array_except(starts, ends), F.array_except(ends, starts))
    )
    return windows.groupBy(*ROW_KEY).agg(bounds.alias("bounds"))


def _bounds_to_ranges(bounds: Column) -> Column:
    """Convert flat bounds to an array of (``first``, ``end``) structs, dropping empty ranges."""

    def pair_bounds(bounds: Column) -> Column:
        starts = F.filter(bounds, lambda _, idx: idx % 2 == 0)
        ends = F.filter(bounds, lambda _, idx: idx % 2 == 1)
        return F.zip_with(
            starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("end"))
        )

    return F.filter(
        evaluate_once(bounds, pair_bounds), lambda span: span["first"] < span["end"]
    )


def _complement_ranges(bounds: Column, size: Column) -> Column:
    """Return the ranges in ``[0, size)`` outside ``bounds``, treating null bounds as empty."""
    return _bounds_to_ranges(
        F.concat(F.array(F.lit(0)), F.coalesce(bounds, F.array()), F.array(size))
    )


def _slice_bytes(data: Column | str, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)


def _transform_with_bytes(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(bytes, item)`` to each item.

    Referencing the ``bytes`` column directly would copy it for every item.
    """
    return evaluate_once(
        F.col("bytes"), lambda data: F.transform(items, lambda item: func(data, item))
    )


def _merge_duplicate_pieces(pieces: DataFrame, *keys: str) -> DataFrame:
    is_unique = F.count("*") == 1
    return pieces.groupBy(*keys).agg(
        *(F.when(is_unique, F.max(name)).alias(name) for name in ORIGIN_COLUMNS)
    )


def _extract_unresolved_passages(
    texts: DataFrame, resolved: Column, window: int
) -> DataFrame:
    """Extract the ``bytes`` of windows outside the ``resolved`` bounds, in rows of bounded size."""

    def split_gap(gap: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            end = F.least(start + PASSAGE_WINDOWS, gap["end"])
            return F.struct(start.alias("first"), end.alias("end"))

        return F.transform(
            F.sequence(gap["first"], gap["end"] - 1, F.lit(PASSAGE_WINDOWS)),
            build_chunk,
        )

    def build_passage(data: Column, chunk: Column) -> Column:
        content = _slice_bytes(data, chunk["first"], chunk["end"] + window - 1)
        return F.struct(chunk["first"].alias("start"), content.alias("bytes"))

    chunks = F.flatten(
        F.transform(_complement_ranges(resolved, F.col("size") - window + 1), split_gap)
    )
    return texts.select(
        *ROW_KEY, F.inline(_transform_with_bytes(chunks, build_passage))
    )


def _find_singleton_runs(texts: DataFrame, selector: AnchorSelector) -> DataFrame:
    """Return the runs of windows whose seed occurs in no other run."""
    passages = _extract_unresolved_passages(texts, F.array(), selector.window)
    runs = passages.select(
        *ORIGIN_COLUMNS, F.inline(selector.runs("bytes", for_counting=True))
    )
    location_aggs = [F.max(name).alias(name) for name in ROW_KEY]
    location_aggs += [
        F.max(F.col("start") + F.col(name)).alias(name) for name in ("first", "end")
    ]
    return (
        runs.groupBy("seed")
        .agg(F.count("*").alias("runs"), *location_aggs)
        .filter("runs = 1")
    )


def _build_unresolved_pieces(texts: DataFrame, selector: AnchorSelector) -> DataFrame:
    """Build one piece per run of windows outside each text's ``bounds``."""

    def build_piece(data: Column, run: Column) -> Column:
        return F.struct(
            run["seed"].alias("seed"),
            (run["anchor"] - run["first"]).alias("anchor"),
            _slice_bytes(data, run["first"], run["end"] + selector.window - 1).alias(
                "bytes"
            ),
            (F.col("start") + run["first"]).alias("start"),
        )

    passages = _merge_duplicate_pieces(
        _extract_unresolved_passages(texts, F.col("bounds"), selector.window), "bytes"
    )
    passages = store(passages.withColumn("runs", selector.runs("bytes"))).rows
    return passages.select(
        *ROW_KEY, F.inline(_transform_with_bytes(F.col("runs"), build_piece))
    )


def _split_pieces(pieces: DataFrame, window: int, reach: int) -> DataFrame:
    """Split pieces by placing an anchor every ``reach`` windows, counting back from the original.

    Smaller groups of windows share more bytes, so the new seed is longer and its bucket smaller.
    """
    anchor = F.col("anchor")
    n_windows = F.length("bytes") - window + 1

    def build_piece(new_anchor: Column) -> Column:
        offset = F.greatest(new_anchor - reach + 1, F.lit(0))
        shared_bytes = _slice_bytes(
            "bytes", new_anchor, new_anchor + window - reach + 1
        )
        return F.struct(
            F.xxhash64("seed", anchor - new_anchor, shared_bytes).alias("seed"),
            (new_anchor - offset).alias("anchor"),
            _slice_bytes("bytes", offset, new_anchor + window).alias("bytes"),
            (F.col("start") + offset).alias("start"),
        )

    positions = F.sequence(anchor % reach, anchor, F.lit(reach))
    new_anchors = F.filter(positions, lambda pos: pos - reach + 1 < n_windows)
    return pieces.select(*ROW_KEY, F.inline(F.transform(new_anchors, build_piece)))


def _split_oversized_buckets(
    pieces: DataFrame, selector: AnchorSelector, max_bucket: int
) -> DataFrame:
    """Deduplicate pieces and repeatedly split buckets that still exceed ``max_bucket``.

    In the worst case a seed covers a whole window, and all its pieces then merge into one.
    """
    completed, reach = [], selector.reach
    while True:
        pieces = store(_merge_duplicate_pieces(pieces, "seed", "anchor", "bytes")).rows
        sizes = pieces.groupBy("seed").count()
        oversized = materialize_for_join(
            sizes.filter(F.col("count") > max_bucket).select("seed")
        )
        if not oversized.count or reach == 1:
            return reduce(DataFrame.unionByName, completed, pieces)
        completed.append(pieces.join(oversized.rows, "seed", "anti"))
        reach = math.ceil(reach / SPLIT_FACTOR)
        pieces = _split_pieces(
            pieces.join(oversized.rows, "seed", "semi"), selector.window, reach
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by seed so that no bucket spans multiple batches."""
    pending = []
    for batch in batches:
        for row_slice in text_slices(batch["bytes"], SORT_BYTES):
            buffer = pa.concat_batches([*pending, batch[row_slice]])
            seeds = buffer["seed"].to_numpy()
            if last_bucket_start := np.searchsorted(seeds, seeds[-1]):
                yield buffer[:last_bucket_start]
            pending = [buffer[last_bucket_start:]]
    yield from pending


def _unmatched_ends(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return each piece's window ranges before its first duplicate window and after its last.

    Those two windows overlap at the anchor, so they cover the bytes of every window between them.
    """
    data, offsets = Ragged.of_bytes(pieces["bytes"])
    anchor = pieces["anchor"].to_numpy()
    n_windows = np.diff(offsets) - window + 1
    begin = offsets[:-1]
    seed = pieces["seed"].to_numpy()
    matches = longest_matches(
        Suffixes(data, seed, begin, begin + anchor, offsets[1:]), window
    )
    low = n_windows.copy()
    high = np.zeros_like(n_windows)
    for piece_idx in (matches.a, matches.b):
        np.minimum.at(low, piece_idx, anchor[piece_idx] - matches.behind)
        np.maximum.at(high, piece_idx, anchor[piece_idx] + matches.ahead - window + 1)

    piece_start = pieces["start"].fill_null(-1).to_numpy()
    starts = piece_start + np.stack((np.zeros_like(low), np.maximum(low, high)))
    ends = piece_start + np.stack((low, n_windows))
    is_valid = (starts < ends) & (piece_start >= 0)
    ranges = pieces.select(ROW_KEY).take(np.nonzero(is_valid)[1])
    for name, values in (("first", starts), ("end", ends)):
        ranges = ranges.append_column(name, pa.array(values[is_valid], pa.int32()))
    return ranges


def _find_unique_windows(texts: DataFrame, window: int, max_bucket: int) -> DataFrame:
    """Return the ``bounds`` of the windows to keep, omitting rows that have none."""
    selector = AnchorSelector(window)
    singleton_bounds = materialize_for_join(
        _bounds_per_row(_find_singleton_runs(texts, selector))
    ).rows
    pieces = _build_unresolved_pieces(join_null_safe(texts, singleton_bounds), selector)
    buckets = _split_oversized_buckets(pieces, selector, max_bucket).repartition("seed")

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _unmatched_ends(pieces, window) for pieces in _rebatch_by_bucket(batches)
        )

    singletons = singleton_bounds.select(
        *ROW_KEY, F.inline(_bounds_to_ranges(F.col("bounds")))
    )
    unmatched = buckets.sortWithinPartitions("seed").mapInArrow(
        sort_buckets, singletons.schema
    )
    return _bounds_per_row(singletons.unionByName(unmatched))


def _trim_to_utf8_boundaries(data: Column, span: Column) -> Column:
    """Shrink a byte range so that it contains only complete UTF-8 characters."""

    def align(offset: Column, step: int) -> Column:
        positions = [offset + step * distance for distance in range(4)]
        is_continuation = [
            _slice_bytes(data, pos, pos + 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
            for pos in positions
        ]
        return F.coalesce(
            *(F.when(~flag, pos) for flag, pos in zip(is_continuation, positions)),
            positions[-1],
        )

    return F.struct(
        align(span["first"], 1).alias("first"), align(span["end"], -1).alias("end")
    )


def _concat_spans(spans: Column) -> Column:
    parts = _transform_with_bytes(
        spans, lambda data, span: _slice_bytes(data, span["first"], span["end"])
    )
    return F.array_join(parts.cast("array<string>"), "")


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Remove duplicate substrings from documents (``doc_id``, ``text``).

    A duplicate is at least ``min_bytes`` of UTF-8 that occur more than once. Occurrences may be in
    the same document and may overlap, but never span documents. Every occurrence is removed, so
    deduplicate whole documents first. Adds ``n_bytes``, ``removed`` (the maximal removed byte
    ranges), ``kept_bytes`` (the remaining bytes) and ``kept_text`` (which also drops partially
    removed characters). ``max_bucket`` only affects performance.

    Other columns are preserved unless they have one of these names. Null text has zero bytes and
    stays null. Ids may be null or duplicated, and duplicate rows count as duplicate text. Empty
    input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must have at least 8 bytes")
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = with_column_once(wrap_rows(documents), "bytes", content)
    rows = rows.withColumns(
        {"has_text": F.isnotnull("text"), "size": F.length("bytes")}
    )
    with temporary_stages(documents.sparkSession) as result:
        unique = _find_unique_windows(
            rows.select(*ROW_KEY, "bytes", "size"), min_bytes, max_bucket
        )
        unique = materialize_for_join(unique, result).rows

    # Keep a byte if every window covering it is unique. Fewer windows cover the ends of a text.
    size, overlap = F.col("size"), min_bytes - 1

    def to_byte_bounds(windows: Column) -> Column:
        start = F.when(windows["first"] > 0, windows["first"] + overlap).otherwise(0)
        end = F.when(windows["end"] < size - overlap, windows["end"]).otherwise(size)
        return F.array(start, end)

    byte_bounds = F.flatten(
        F.transform(_bounds_to_ranges(F.coalesce("bounds", F.array())), to_byte_bounds)
    )
    byte_bounds = F.when(size < min_bytes, F.array(F.lit(0), size)).otherwise(
        byte_bounds
    )
    annotated = with_column_once(
        join_null_safe(rows, unique), "kept", _bounds_to_ranges(byte_bounds)
    )
    kept_bounds = F.flatten(
        F.transform("kept", lambda span: F.array(span["first"], span["end"]))
    )
    utf8_spans = _transform_with_bytes(F.col("kept"), _trim_to_utf8_boundaries)
    return unwrap_rows(
        annotated,
        n_bytes=size.cast("long"),
        removed=_complement_ranges(kept_bounds, size),
        kept_bytes=_concat_spans(F.col("kept")).cast("binary"),
        kept_text=F.when(F.col("has_text"), _concat_spans(utf8_spans)),
    )
