"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from nestflow.llm import frames, set_join
from nestflow.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from nestflow.llm.queries import near_duplicate_groups
from tests.llm.corpus import documents, generate_text, mutate_text
from tests.support import collect_multiset, make_df, read_table_rows


def shingles(text: str | None, ngram_size: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - ngram_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + ngram_size]) for start in starts)


def brute_force_jaccard(
    rows: list[tuple], ngram_size: int, threshold_pct: int
) -> Counter:
    sets = [shingles(text, ngram_size) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(sorted(range(len(rows)), key=lambda n: len(sets[n])), 2):
        if (
            sets[a]
            and 100 * len(sets[a]) >= threshold_pct * len(sets[b])
            and b not in components[a]
        ):
            overlap = len(sets[a] & sets[b])
            if 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap):
                merged = components[a] | components[b]
                for index in merged:
                    components[index] = merged
    min_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, sets, min_ids)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build near-duplicates around the threshold, transitive chains, tiny sets and edge cases."""
    rng, texts = random.Random(1), []
    for n_words in (6, 8, 11, 12, 18, 19, 20, 40, 60, 150, 400):
        original = generate_text(rng, n_words)
        texts += [
            mutate_text(rng, original, rng.randint(0, 1 + n_words // 50))
            for _ in range(12)
        ]
        texts += [
            f"{original} {generate_text(rng, n_extra)}"
            for n_extra in (1, 2, 3, n_words // 6)
        ]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    long_text = generate_text(rng, 150_000)
    texts += [
        long_text,
        mutate_text(rng, long_text, 100),
        "one",
        "ONE",
        "one two",
        "one\x0btwo ",
        "É",
        "é",
    ]
    texts += ["a " * 50, "a " * 4, "a a", "one\xa0two", None, "", " \n"]
    rng.shuffle(texts)
    edge_cases = [
        (None, "no id"),
        (None, "no id"),
        (None, "one"),
        (None, None),
        (3, "a second text"),
    ]
    return [
        *enumerate(texts),
        *edge_cases,
        (900, "twice"),
        (900, "twice"),
        (901, ""),
        (901, ""),
    ]


@pytest.mark.parametrize("boundary", [0, 16, 512])
def test_components_are_independent_of_size_boundary(spark, rows, boundary):
    result_df = jaccard_components(documents(spark, rows), 4, 85, boundary)
    assert collect_multiset(result_df) == brute_force_jaccard(rows, 4, 85)


def test_emits_each_link_between_distinct_sets_once(spark, rows):
    rows = list(enumerate(text for _, text in rows if len(text or "") < 10_000))
    min_id_by_set = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    min_id_by_set.pop(frozenset())
    membership, links = jaccard_links(documents(spark, rows))
    assert collect_multiset(membership.drop("n_shingles")) == Counter(
        (doc_id, min_id_by_set.get(shingles(text, 5), doc_id)) for doc_id, text in rows
    )
    assert Counter(
        (frozenset(link[:2]), link.jaccard) for link in links.collect()
    ) == Counter(
        (frozenset((min_id_by_set[a], min_id_by_set[b])), len(a & b) / len(a | b))
        for a, b in combinations(min_id_by_set, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    )


def test_skewed_buckets_of_frequent_words_preserve_all_links(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(frames, "LANE_ROWS", 7)
    monkeypatch.setattr("nestflow.operators.joins.MAX_BROADCAST_BYTES", -1)
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 12))))
        for n in range(400)
    ]
    assert collect_multiset(
        jaccard_components(documents(spark, rows), 1, 75)
    ) == brute_force_jaccard(rows, 1, 75)


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    pair_counts = []
    original_verify = set_join._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(set_join, "_verified", count_and_verify)
    original = generate_text(random.Random(3), 200)
    rows = [(n, f"{original} number{n}") for n in range(1500)]
    result_df = jaccard_components(documents(spark, rows))
    assert collect_multiset(result_df.select("component_id")) == {(0,): 1500}
    assert sum(pair_counts) < 2 * len(rows)


def test_size_boundary_increases_with_inverted_list_length(spark):
    def compute_boundary(frequency: int) -> int:
        prefixes = [
            (size, size, frequency) for size in [8] * 3 + [64] * 11 + [4096] * 600
        ]
        schema = "set_id long, size long, frequency long"
        return set_join.choose_size_boundary(
            make_df(spark, prefixes, schema), 1_000_000
        )

    assert (compute_boundary(2), compute_boundary(500)) == (8, 64)


def test_deduplication_keeps_one_full_row_per_component(spark, rows):
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = brute_force_jaccard(rows, 5, 80)
    canonical_ids = Counter(
        doc_id for doc_id, size, min_id in expected if size and doc_id == min_id
    )
    empty_doc_ids = Counter(
        doc_id for doc_id, size, _ in expected.elements() if not size
    )
    assert (
        Counter(row.doc_id for row in deduplicated_df.select("doc_id").collect())
        == canonical_ids + empty_doc_ids
    )


def test_sample_documents_match_reference(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert collect_multiset(
        near_duplicate_groups(spark, data_dir)
    ) == brute_force_jaccard(rows, 4, 85)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_rejects_similarity_threshold_of_50_percent(spark):
    with pytest.raises(ValueError, match="51 to 100"):
        jaccard_components(documents(spark, []), percent=50)
