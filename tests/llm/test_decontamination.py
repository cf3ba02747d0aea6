"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nestflow.llm.decontamination import decontaminate
from nestflow.llm.queries import benchmark_overlap
from nestflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import collect_multiset, make_df, count_shuffles, read_table_rows


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                0 < len(words) <= 20 * len(hit_positions),
            )
        )
    return results


def benchmark(spark, items: list[tuple]):
    return with_clashing_columns(make_df(spark, items, "item_id long, text string"))


def collect_contamination_results(result_df) -> Counter:
    rows = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    return Counter((*row[:3], tuple(row.item_ids), row.contaminated) for row in rows)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_overlapping_items_with_small_vocabulary_match_reference(spark, shard_bytes):
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbcé") + rng.choice(" ,_\n") for _ in range(n_words)
        )

    items = [(n, make_text(rng.randint(3, 12))) for n in range(25)]
    items += [
        (3, make_text(9)),
        items[0],
        (None, "nameless item"),
        (40, None),
        (41, "?!"),
        (42, "Lone"),
    ]
    rows = [(n, make_text(rng.randint(0, 80))) for n in range(150)]
    rows += [
        rows[5],
        (None, make_text(60)),
        (None, None),
        (7, "a nameless item"),
        (8, "LONE É"),
    ]
    rows += [
        (200, "lone " + "x " * 19),
        (201, "lone " + "x " * 20),
        (202, generate_text(rng, 300_000)),
    ]
    result_df = decontaminate(
        documents(spark, rows), benchmark(spark, items), 5, 5, 5, shard_bytes
    )
    assert collect_contamination_results(result_df) == Counter(
        reference_contamination(rows, items, 5)
    )


def test_removes_only_long_spans_and_preserves_other_columns(spark):
    item = " ".join(f"wörd{n}" for n in range(20))
    rows = [(1, f"Before: {item.title()}. After"), (2, "a tiny item"), (3, None)]
    input_df = documents(spark, rows).withColumnRenamed("a", "n_hit")
    result_df = decontaminate(input_df, benchmark(spark, [(1, item), (2, "tiny item")]))
    assert collect_multiset(
        result_df.select("doc_id", "clean_text", "n_hit", "longest_match", "row")
    ) == {
        (1, "Before: . After", 20, 20, "row"): 1,
        (2, "a tiny item", 2, 2, "row"): 1,
        (3, None, 0, 0, "row"): 1,
    }


def test_handles_empty_inputs(spark):
    result_df = decontaminate(
        documents(spark, [(1, "some text")]), benchmark(spark, [])
    )
    assert collect_contamination_results(result_df) == {(1, 2, 0, (), False): 1}
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(1, "item")])).count()
        == 0
    )


def test_does_not_shuffle_documents(spark):
    input_df = make_df(spark, [(1, "text")], "documents")
    assert count_shuffles(decontaminate(input_df, benchmark(spark, [(1, "item")]))) == 0


def test_sample_documents_match_reference(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    items = [tuple(row.values()) for row in read_table_rows(data_dir, "benchmark")]
    expected = Counter(
        (
            *doc_stats,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *doc_stats, item_ids, is_contaminated in reference_contamination(
            rows, items
        )
    )
    assert (
        collect_multiset(benchmark_overlap(spark, data_dir).drop("longest_match"))
        == expected
    )
    assert any(row[-1] for row in expected)


SYMBOLS = st.lists(st.integers(0, 2), max_size=15).map(bytes)


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=5), SYMBOLS)
def test_suffix_automaton_tracks_longest_match(sequences, stream):
    def get_longest_match_length(end: int) -> int:
        match_starts = (
            start
            for start in range(end)
            if any(stream[start:end] in seq for seq in sequences)
        )
        return end - next(match_starts, end)

    match_lengths = [length for _, length in SuffixAutomaton(sequences).walk(stream)]
    assert match_lengths == [
        get_longest_match_length(end) for end in range(1, len(stream) + 1)
    ]
