"""Detect and remove passages of benchmark items from training documents.

The normalised items are indexed in a generalised suffix automaton. Each task streams its documents'
words through it and tracks the longest match at every word, so the corpus is scanned without a
shuffle. Words are compared as bytes, so hash collisions cannot cause false matches.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.llm.arrays import (
    Ragged,
    expand_struct,
    find_true_runs,
    map_text_slices,
    concat_ranges,
    struct_array,
)
from nestflow.llm.frames import (
    ROW_KEY,
    join_null_safe,
    wrap_rows,
    materialize_for_join,
    unwrap_rows,
)
from nestflow.llm.suffix_automaton import SuffixAutomaton
from nestflow.llm.words import NOT_PUNCTUATION, TokenizedTexts, split_words

# Bytes of benchmark text per automaton. A task needs about 80 times this much memory.
SHARD_BYTES = 4 << 20

HITS_SCHEMA = (
    "struct<starts: array<bigint>, ends: array<bigint>, item_ids: array<string>>"
)
SCAN_SCHEMA = f"n_words bigint, n_hit bigint, longest_match bigint, cut_text string, hits {HITS_SCHEMA}"


class BenchmarkIndex:
    """A suffix automaton over benchmark items, with the windows that can end at each state."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), NOT_PUNCTUATION)
        sequences = [row.tolist() for row in words.ids.rows()]
        self.vocabulary = words.vocabulary
        self.automaton = automaton = SuffixAutomaton(sequences)
        self.shortest_window = min([window, *(len(row) for row in sequences if row)])

        item_ids_by_state = defaultdict(lambda: defaultdict(set))
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            size = min(window, len(sequence))
            for state, match_length in automaton.walk(sequence):
                if match_length >= size:
                    item_ids_by_state[automaton.shortened(state, size)][size].add(
                        item_id
                    )
        self.windows = [()] * len(automaton.moves)
        for state in automaton.states_after_their_links():
            state_windows = tuple(item_ids_by_state.pop(state, {}).items())
            self.windows[state] = self.windows[automaton.link[state]] + state_windows

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, slice, int, set]]:
        """Yield (row, word span, longest match length, item IDs) for each matching window."""
        vocab_mapping = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        symbols = vocab_mapping[words.ids.values]
        # Out-of-vocabulary words reset the automaton, so only the runs between them can match.
        starts, ends = find_true_runs(Ragged(symbols >= 0, words.ids.offsets))
        is_long_enough = ends - starts >= self.shortest_window
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        rows = np.searchsorted(words.ids.offsets, starts, "right") - 1
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            steps = self.automaton.walk(symbols[start:end].tolist())
            for match_end, (state, match_length) in enumerate(steps, start + 1):
                for size, item_ids in self.windows[state]:
                    if size <= match_length:
                        yield row, slice(
                            match_end - size, match_end
                        ), match_length, item_ids


def _remove_byte_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges indexed into the concatenated texts. Returns null for unchanged texts."""
    data = Ragged.of_bytes(texts)
    keep_mask = np.ones(len(data.values), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    cleaned_texts = [None] * len(texts)
    for row in np.unique(np.searchsorted(data.offsets, starts, "right") - 1):
        row_slice = slice(data.offsets[row], data.offsets[row + 1])
        cleaned_texts[row] = (
            data.values[row_slice][keep_mask[row_slice]]
            .tobytes()
            .decode(errors="replace")
        )
    return pa.array(cleaned_texts, pa.string())


def _scan_shard(
    index: BenchmarkIndex, earlier_hits: Column, min_span_words: int
) -> Column:
    """Scan the texts against one shard's index and merge its hits with those of earlier shards."""

    def scan_for_items(texts: pa.Array, earlier_hits_batch: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_PUNCTUATION)
        offsets = words.ids.offsets
        hit_mask = np.zeros(offsets[-1], bool)
        starts, ends, item_ids = earlier_hits_batch.flatten()
        span_starts = starts.flatten().to_numpy()
        span_ends = ends.flatten().to_numpy()
        hit_mask[
            concat_ranges(
                offsets[pc.list_parent_indices(starts)] + span_starts,
                span_ends - span_starts,
            )
        ] = True
        item_ids_by_row = [set(ids or ()) for ids in item_ids.to_pylist()]

        longest_matches = [0] * len(texts)
        for row, window, match_length, matched_ids in index.occurrences(words):
            hit_mask[window] = True
            item_ids_by_row[row] |= matched_ids
            longest_matches[row] = max(longest_matches[row], match_length)

        span_starts, span_ends = find_true_runs(Ragged(hit_mask, offsets))
        spans = Ragged(span_starts, np.searchsorted(span_starts, offsets))
        row_starts = offsets[spans.row_numbers()]
        should_remove = span_ends - span_starts >= min_span_words
        return struct_array(
            n_words=words.ids.lengths(),
            n_hit=words.ids.keep(hit_mask).lengths(),
            longest_match=pa.array(longest_matches, pa.int64()),
            cut_text=_remove_byte_ranges(
                texts,
                words.starts[span_starts[should_remove]],
                words.ends[span_ends[should_remove] - 1],
            ),
            hits=struct_array(
                starts=Ragged(span_starts - row_starts, spans.offsets).to_lists(),
                ends=Ragged(span_ends - row_starts, spans.offsets).to_lists(),
                item_ids=pa.array(
                    [sorted(ids - {None}) for ids in item_ids_by_row],
                    pa.list_(pa.string()),
                ),
            ),
        )

    return expand_struct(
        map_text_slices(scan_for_items, SCAN_SCHEMA, "text", earlier_hits)
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into shards of at most ``shard_bytes`` plus one item."""
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_shards = 1
    while True:
        shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_sizes_df = items_df.groupBy(shard).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_shard_bytes = shard_sizes_df.agg(F.max("load")).first()[0] or 0
        if largest_shard_bytes <= shard_bytes:
            return [
                items_df.filter(shard == shard_id) for shard_id in range(num_shards)
            ]
        num_shards = num_shards * largest_shard_bytes // shard_bytes + 1


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    coverage_percent: int = 5,
    min_span_words: int = 13,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Check documents (``doc_id``, ``text``) for overlap with a benchmark (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is an n-gram of ``window`` words from a benchmark item, or the whole item if shorter.
    A document word is a hit if it lies within a matching window. Adds these columns:

    - ``n_words`` and ``n_hit``: the word and hit counts;
    - ``item_ids``: the IDs of the matching items, sorted as strings;
    - ``longest_match``: the most consecutive words that a match shares with a single item;
    - ``contaminated``: whether hits make up at least ``coverage_percent`` of the words;
    - ``clean_text``: the text with runs of ``min_span_words`` or more hits removed.

    Other columns are kept unless they have one of these names. Duplicate rows get the same results.
    Null text has no words and stays null. Items with no words match nothing, items with a null ID
    are matched but not listed, and duplicate IDs are listed once. An empty benchmark matches
    nothing. A benchmark over ``shard_bytes`` is sharded, with one document scan per shard.
    """

    def scan_documents(shard_df: DataFrame, df: DataFrame) -> DataFrame:
        index = BenchmarkIndex(shard_df.toArrow(), window)
        scanned_df = df.select(
            "*", _scan_shard(index, F.col("earlier_hits"), min_span_words)
        )
        return scanned_df.withColumn(
            "longest_match", F.greatest("longest_match", "earlier_match")
        )

    *earlier_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    initial_cols = {
        "earlier_hits": F.lit(None).cast(HITS_SCHEMA),
        "earlier_match": F.lit(0),
    }
    wrapped_df = wrap_rows(documents).withColumns(initial_cols)
    for shard_df in earlier_shards:
        hits_df = scan_documents(shard_df, wrapped_df).filter("n_hit > 0")
        hits_df = hits_df.selectExpr(
            *ROW_KEY, "hits earlier_hits", "longest_match earlier_match"
        )
        wrapped_df = join_null_safe(
            wrap_rows(documents), materialize_for_join(hits_df.distinct()).rows
        )

    n_words, n_hit = F.col("n_words"), F.col("n_hit")
    return unwrap_rows(
        scan_documents(last_shard, wrapped_df),
        n_words=n_words,
        n_hit=n_hit,
        item_ids=F.col("hits.item_ids"),
        longest_match=F.col("longest_match"),
        contaminated=(n_hit > 0) & (100 * n_hit >= coverage_percent * n_words),
        clean_text=F.coalesce("cut_text", "text"),
    )
