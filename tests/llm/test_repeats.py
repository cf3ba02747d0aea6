"""Tests for substring deduplication and suffix sorting against pure-Python references."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nestflow.llm.arrays import lengths_to_offsets
from nestflow.llm.queries import repeated_passages
from nestflow.llm.repeats import remove_duplicate_substrings
from nestflow.llm.suffix_sort import (
    HashCollisionError,
    HashedSuffixes,
    Suffixes,
    longest_matches,
)
from tests.llm.corpus import documents, generate_text, mutate_text
from tests.support import collect_multiset, write_tables


def reference_remove_repeats(texts: list[str | None], window: int) -> list[tuple]:
    """Return (removed ranges, kept bytes, kept text) for each text by counting every window."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [c[pos : pos + window] for pos in range(len(c) - window + 1)] for c in contents
    ]
    counts = Counter(substring for doc_windows in windows for substring in doc_windows)
    results = []
    for text, content, doc_windows in zip(texts, contents, windows):
        removal_mask = bytearray(len(content))
        for pos, substring in enumerate(doc_windows):
            if counts[substring] > 1:
                removal_mask[pos : pos + window] = b"\1" * window
        removed_ranges, kept_parts, pos = [], [], 0
        for is_removed, run in groupby(removal_mask):
            end = pos + len(list(run))
            (
                removed_ranges.append((pos, end))
                if is_removed
                else kept_parts.append(content[pos:end])
            )
            pos = end
        kept_text = "".join(part.decode(errors="ignore") for part in kept_parts)
        results.append(
            (
                tuple(removed_ranges),
                b"".join(kept_parts),
                None if text is None else kept_text,
            )
        )
    return results


def assert_matches_reference(spark, rows: list[tuple], window: int, **options) -> None:
    input_df = documents(spark, rows)
    result_df = remove_duplicate_substrings(input_df, window, **options)
    assert result_df.columns[: len(input_df.columns)] == input_df.columns
    actual = Counter(
        (
            row.doc_id,
            row.text,
            tuple(map(tuple, row.removed)),
            bytes(row.kept_bytes),
            row.kept_text,
        )
        for row in result_df.collect()
    )
    expected = reference_remove_repeats([text for _, text in rows], window)
    assert actual == Counter((*row, *output) for row, output in zip(rows, expected))


def test_handles_duplicates_shared_passages_overlaps_and_edge_cases(spark):
    rng = random.Random(1)
    original = generate_text(rng, 500)
    passage = generate_text(rng, 60)
    digits = str(rng.getrandbits(2000))
    texts = [mutate_text(rng, original, n_edits) for n_edits in (0, 0, 1, 3, 10, 30)]
    texts += [
        f"{generate_text(rng, n)} {passage[n:]} {generate_text(rng, 40 - n)}"
        for n in range(0, 40, 3)
    ]
    texts += [f"a{digits[:199]}b", f"c{digits[:199]}d"]
    texts += [f"é{digits[200:400]}ñ", f"©{digits[200:400]}ü"]
    texts += [
        digits[400:500],
        digits[500:600],
        digits[400:600],
        "z" * 200,
        "y" * 201,
        "xw" * 400,
    ]
    texts += [f"{generate_text(rng, 200_000)} {passage}", None, "", "short", "short"]
    dup_text = generate_text(rng, 80)
    null_id_text = generate_text(rng, 80)
    edge_cases = [
        (900, dup_text),
        (900, dup_text),
        (None, null_id_text),
        (None, f"{passage}!"),
        (0, generate_text(rng, 90)),
    ]
    assert_matches_reference(spark, [*enumerate(texts), *edge_cases], 200)


@pytest.mark.parametrize(("window", "max_bucket"), [(8, 2000), (17, 2000), (40, 2)])
def test_handles_large_buckets_from_two_letter_alphabet(spark, window, max_bucket):
    rng = random.Random(window)
    weights = (window**2, 100)
    texts = [
        "".join(rng.choices("ab", weights, k=rng.randint(0, 300))) for _ in range(40)
    ]
    assert_matches_reference(
        spark, list(enumerate(texts)), window, max_bucket=max_bucket
    )


def test_removes_passage_shared_by_all_documents_without_broadcast(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr("nestflow.operators.joins.MAX_BROADCAST_BYTES", -1)
    rng = random.Random(2)
    line = generate_text(rng, 28)
    passage = generate_text(rng, 50)
    parts = (
        (
            generate_text(rng, 30),
            line,
            generate_text(rng, 20),
            passage,
            generate_text(rng, 9),
        )
        for _ in range(200)
    )
    assert_matches_reference(
        spark, list(enumerate(map(" ".join, parts))), 200, max_bucket=20
    )


def test_removes_long_single_character_run_as_one_span(spark):
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, f"<{'a' * 8_000_000}>")])
    )
    assert result_df.select("removed", "kept_text").collect() == [
        ([(1, 8_000_001)], "<>")
    ]


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 200)


def test_report_counts_bytes_and_spans(spark, tmp_path):
    passage = str(random.Random(3).getrandbits(900))[:250]
    input_dir = write_tables(
        tmp_path, documents=[(1, f"é{passage}-{passage}!"), (2, None)]
    )
    assert collect_multiset(repeated_passages(spark, input_dir)) == {
        (1, 504, 500, 2, hashlib.sha256("é-!".encode()).hexdigest()): 1,
        (2, 0, 0, 0, hashlib.sha256().hexdigest()): 1,
    }


def make_suffixes(buckets: list[list[bytes]]) -> Suffixes:
    texts = [text for bucket in buckets for text in bucket]
    offsets = lengths_to_offsets([len(text) for text in texts])
    bucket = np.repeat(np.arange(len(buckets)), [len(members) for members in buckets])
    data = np.frombuffer(b"".join(texts), np.uint8)
    return Suffixes(data, bucket, offsets[:-1], offsets[:-1], offsets[1:])


TEXTS = st.lists(st.sampled_from(b"\x00a\xff"), min_size=1, max_size=9).map(bytes)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(TEXTS, min_size=1, max_size=20), min_size=1, max_size=4))
def test_mergesort_orders_each_bucket(buckets):
    texts = [text for bucket in buckets for text in bucket]
    order = HashedSuffixes(make_suffixes(buckets), base=1_234_567).sort()
    assert [texts[n] for n in order] == [
        text for bucket in buckets for text in sorted(bucket)
    ]


def test_sort_raises_on_hash_collision():
    # With base 1 a hash is the sum of the bytes, so these texts collide.
    with pytest.raises(HashCollisionError):
        HashedSuffixes(make_suffixes([[b"ab", b"ba"]]), base=1).sort()


def test_longest_matches_retries_with_new_hash_on_collision():
    rng = random.Random(4)
    for _ in range(30):
        texts = [bytes(rng.choices(b"abc", k=6)) for _ in range(4)]
        suffixes = make_suffixes([[*texts, texts[0]]])
        small_modulus_matches = longest_matches(suffixes, 3, modulus=61)
        assert np.array_equal(small_modulus_matches, longest_matches(suffixes, 3))
