"""Tests for SimHash fingerprints and near-duplicate search against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from nestflow.llm import frames
from nestflow.llm.simhash import (
    choose_key_blocks,
    find_near_duplicate_pairs,
    summarize_neighbours,
    simhash,
    table_masks,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    mutate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, make_df


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    bit_sums = [0] * 64
    for word, count in Counter(re.findall(r"[^\W_]+", (text or "").lower())).items():
        word_hash = xxhash.xxh3_64_intdigest(word.encode())
        weight = min(len(word.encode()), 12)
        for bit in range(64):
            bit_sums[bit] += (
                weight * count.bit_length() * (1 if word_hash >> bit & 1 else -1)
            )
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def make_fingerprints_df(spark, rows: list[tuple]):
    return with_clashing_columns(make_df(spark, rows, "doc_id long, fingerprint long"))


def test_simhash_matches_weighted_reference(spark):
    rng = random.Random(1)
    texts = [None, "", "?!", "ab cd", "“Éa” éa_ÉA", generate_text(rng, 300)]
    texts.append(generate_text(rng, 50) * 6000 + " end")
    rows = [*enumerate(texts), (None, "no id"), (3, "ab cd")]
    result_df = documents(spark, rows).select("doc_id", simhash("text"))
    assert collect_multiset(result_df) == Counter(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )


def test_hamming_distance_is_small_for_edits_and_large_for_unrelated_text(spark):
    rng = random.Random(2)
    original = generate_text(rng, 1000)
    rows = list(
        enumerate([original, mutate_text(rng, original, 2), generate_text(rng, 1000)])
    )
    fingerprints = dict(
        documents(spark, rows).select("doc_id", simhash("text")).collect()
    )
    assert (
        distance(fingerprints[0], fingerprints[1]) <= 3
        and distance(fingerprints[0], fingerprints[2]) >= 15
    )


@pytest.mark.parametrize(
    ("radius", "key_blocks"), [(0, 1), (3, 1), (3, 2), (5, 3), (4, None)]
)
def test_finds_each_near_duplicate_pair_once(spark, monkeypatch, radius, key_blocks):
    monkeypatch.setattr(frames, "LANE_ROWS", 10)
    monkeypatch.setattr("nestflow.llm.simhash.LANE_ROWS", 10)
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_flips = [rng.sample(range(64), rng.randint(0, 4)) for _ in range(300)]
    fingerprints = [
        to_signed_int64(rng.choice(centres) ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    ]
    pairs = [
        (a, b, distance(a, b)) for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    fingerprints_df = make_fingerprints_df(
        spark, list(enumerate([*fingerprints, None]))
    )
    result_df = find_near_duplicate_pairs(fingerprints_df, radius, key_blocks)
    assert collect_multiset(result_df) == Counter(
        pair for pair in pairs if pair[2] <= radius
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_tables"),
    [(0, 4), (10**3, 4), (10**6, 10), (10**9, 20), (10**11, 35), (10**12, 56)],
)
def test_expected_bucket_size_stays_bounded_as_corpus_grows(n_fingerprints, n_tables):
    masks = table_masks(3, choose_key_blocks(n_fingerprints, 3))
    min_key_bits = min(distance(mask, 0) for mask in masks)
    assert n_fingerprints / 2**min_key_bits < 50 and len(masks) == n_tables


def test_neighbour_counts_include_exact_duplicates(spark):
    rows = [(5, 0), (5, 0), (None, 0), (2, 0b111), (1, 0b1111), (None, -1), (0, None)]
    assert collect_multiset(
        summarize_neighbours(make_fingerprints_df(spark, rows))
    ) == Counter([(0, 3, 2), (0b111, 4, 1), (0b1111, 1, 1), (-1, 0, None)])


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, []).withColumn("fingerprint", simhash("text"))
    assert summarize_neighbours(empty_df).count() == 0
