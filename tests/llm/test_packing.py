"""Tests that sequence packing preserves the tokenizer's token IDs exactly."""

import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nestflow.llm import tokens
from nestflow.llm.packing import TOKEN_ID_DTYPE, explode_pieces, pack_documents
from nestflow.llm.queries import packed_pieces
from tests.llm.corpus import documents, generate_text
from tests.support import collect_multiset, read_table_rows

END = 1


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokens.default_tokenizer_path())


def ids_of(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]


def unpack_sequences(sequences: list) -> Counter:
    """Return a multiset of (doc ID, position in document, document length, token ID) tuples."""
    token_counts = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, TOKEN_ID_DTYPE).tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            piece_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            doc_id, doc_tokens = piece.doc_id, piece.doc_tokens
            token_counts.update(
                (doc_id, pos, doc_tokens, token) for pos, token in piece_tokens
            )
            offset += piece.length
        assert offset == len(ids) == sequence.n_tokens <= sequence.tier
    return token_counts


def expected_tokens(tokenizer: Tokenizer, rows: list[tuple]) -> Counter:
    encoded = [(doc_id, ids_of(tokenizer, text)) for doc_id, text in rows]
    return Counter(
        (doc_id, pos, len(ids), token)
        for doc_id, ids in encoded
        for pos, token in enumerate(ids)
    )


def test_packs_each_token_exactly_once_with_edge_case_rows(spark, tokenizer):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, rng.choice((3, 20, 100)))) for n in range(200)]
    rows += [(300, generate_text(rng, 20_000)), (301, None), (302, "")]
    rows += [(None, "no id"), rows[0], (1, " \n")]
    packed_df = pack_documents(
        documents(spark, rows), tiers=(32, 128, 512), pool_tokens=9000
    )
    assert unpack_sequences(sequences := packed_df.collect()) == expected_tokens(
        tokenizer, rows
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_sequences_fill_their_tier_and_steps_balance_attention_cost(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, int(rng.paretovariate(1.3) * 4))) for n in range(2000)
    ]
    sequences = pack_documents(
        documents(spark, rows), tiers=(64, 128, 256), step_size=4
    ).collect()
    assert {sequence.tier for sequence in sequences} == {64, 128, 256}
    assert sum(sequence.n_tokens < sequence.tier for sequence in sequences) <= 1
    longest_sequences = [sequence for sequence in sequences if sequence.tier == 256]
    assert any(
        piece.doc_tokens <= 64
        for sequence in longest_sequences
        for piece in sequence.pieces
    )

    steps = defaultdict(list)
    for sequence in sequences:
        assert sequence.attention_cost == sum(
            piece.length**2 for piece in sequence.pieces
        )
        steps[sequence.step_id].append(sequence)
    assert all(
        len(step) <= 4 and len({s.tier for s in step}) == 1 for step in steps.values()
    )
    synchronized_cost = sum(
        len(step) * max(s.attention_cost for s in step) for step in steps.values()
    )
    assert synchronized_cost < 1.1 * sum(
        sequence.attention_cost for sequence in sequences
    )


def test_packing_is_independent_of_input_order(spark):
    rng = random.Random(3)
    rows = [(n % 40, generate_text(rng, 10)) for n in range(100)]
    packed_dfs = [
        pack_documents(documents(spark, ordering), tiers=(64,))
        for ordering in (rows, rows[::-1])
    ]
    first, second = (
        collect_multiset(explode_pieces(df).drop("token_ids")) for df in packed_dfs
    )
    assert first == second


def test_supports_custom_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "Two  WORDS, twice: two words"), (2, None)]
    sequences = pack_documents(documents(spark, rows), path).collect()
    assert unpack_sequences(sequences) == expected_tokens(
        Tokenizer.from_file(path), rows
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).count() == 0


def test_packed_pieces_on_sample_data(spark, data_dir, tokenizer):
    ids_by_doc = {
        r["doc_id"]: ids_of(tokenizer, r["text"])
        for r in read_table_rows(data_dir, "documents")
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(packed_pieces(spark, data_dir).collect()):
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id, piece.tier] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sequence_lengths.total() > 0.995 * sum(tier for _, tier in sequence_lengths)


@pytest.fixture(scope="module")
def word_encoder():
    return tokens._WordEncoder(
        Path(tokens.default_tokenizer_path()).read_text(), TOKEN_ID_DTYPE
    )


TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　\x00aé'7.…漢😀",
    "  ",
    "s",
    "ll",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_word_cache_preserves_token_ids(tokenizer, word_encoder, texts):
    encoded = word_encoder.encode(pa.array(texts, pa.string()))
    assert [[*row, END] for row in encoded.rows()] == [
        ids_of(tokenizer, text) for text in texts
    ]


def test_word_cache_has_low_memory_overhead():
    encoder = tokens._WordEncoder(
        Path(tokens.default_tokenizer_path()).read_text(), TOKEN_ID_DTYPE
    )
    encoder.encode(pa.array(["warm up"]))
    n_words = 30_000
    texts = pa.array([" ".join(map(str, range(n_words)))])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 50 * n_words


def test_cache_eviction_preserves_token_ids(tokenizer, word_encoder, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    rng = random.Random(4)
    for text in (generate_text(rng, 30) for _ in range(20)):
        assert [*word_encoder.encode(pa.array([text])).values, END] == ids_of(
            tokenizer, text
        )
