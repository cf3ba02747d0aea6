"""Pack documents into training sequences of several context sizes.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Spark tokenizes the documents, splits
them at the maximum context length, assigns each piece to the smallest tier that fits, and shuffles
the pieces, which also mixes the sources. Each task then packs its pieces in bounded-size pools.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.columns import evaluate_once
from nestflow.llm.arrays import Ragged, lengths_to_offsets, is_run_start, struct_array
from nestflow.llm.tokens import Vocabulary, default_tokenizer_path

# Packed token ids are little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Number of tokens per packing pool. A larger pool finds more exact fits.
POOL_TOKENS = 4_000_000

# Low bits of a sequence id used for the counter; the higher bits hold the partition id.
SEQUENCE_BITS = 32


class TokenSlice(NamedTuple):
    """A token range within one piece of a pool. Slices sort by length."""

    length: int
    piece: int
    skip: int


def _fill_window(tier: int, queues: dict[int, list[TokenSlice]]) -> list[TokenSlice]:
    """Greedily fill a window with the longest slices that fit, from its tier, then smaller ones."""
    window, capacity = [], tier
    for queue in queues.values():
        while n_fitting := bisect_left(queue, (capacity + 1,)):
            window.append(queue.pop(n_fitting - 1))
            capacity -= window[-1].length
    if capacity and (queue := next(filter(None, reversed(queues.values())), None)):
        # No whole slice fits, so split the shortest to fill the gap and requeue the remainder.
        length, piece_idx, skip = queue.pop(0)
        window.append(TokenSlice(capacity, piece_idx, skip))
        remainder = TokenSlice(length - capacity, piece_idx, skip + capacity)
        insort(
            queues[min(size for size in queues if size >= remainder.length)], remainder
        )
    return window


def _plan_windows(
    pool: pa.Table, tiers: Sequence[int]
) -> list[tuple[int, int, list[TokenSlice]]]:
    """Return a sorted list of ``(tier, attention cost, slices)``, one per window."""
    queues = {tier: [] for tier in sorted(tiers, reverse=True)}
    lengths = pool["length"].to_pylist()
    piece_tiers = pool["tier"].to_pylist()
    for length, piece_idx in sorted(zip(lengths, range(len(pool)))):
        queues[piece_tiers[piece_idx]].append(TokenSlice(length, piece_idx, 0))
    windows = []
    for tier, queue in queues.items():
        while queue:
            slices = _fill_window(tier, queues)
            windows.append((tier, sum(s.length**2 for s in slices), slices))
    return sorted(windows)


def _pack_pool(
    pool: pa.Table,
    tiers: Sequence[int],
    step_size: int,
    id_type: np.dtype,
    first_id: int,
) -> pa.RecordBatch:
    tier, cost, windows = zip(*_plan_windows(pool, tiers))
    tier = np.array(tier, np.int32)
    length, piece_idx, skip = np.array([s for slices in windows for s in slices]).T
    layout = Ragged(length, lengths_to_offsets([len(slices) for slices in windows]))
    slice_offsets = lengths_to_offsets(length)
    window_starts = slice_offsets[layout.offsets]

    data, offsets = Ragged.of_bytes(pool["ids"].combine_chunks())
    ids = data.view(id_type)
    src_starts = offsets[piece_idx] // id_type.itemsize + skip
    parts = [
        ids[start : start + size]
        for start, size in zip(src_starts.tolist(), length.tolist())
    ]
    packed = Ragged(np.concatenate(parts, dtype=TOKEN_ID_DTYPE), window_starts)
    pieces = struct_array(
        doc_id=pool["doc_id"].take(piece_idx).combine_chunks(),
        start=pool["start"].to_numpy()[piece_idx] + skip,
        length=length,
        doc_tokens=pool["doc_tokens"].to_numpy()[piece_idx],
        offset=slice_offsets[:-1] - window_starts[layout.row_numbers()],
    )

    # Windows are sorted by tier and cost, so a step of adjacent ones balances load across devices.
    window_idx = np.arange(len(windows))
    idx_in_tier = window_idx - np.maximum.accumulate(window_idx * is_run_start(tier))
    return pa.record_batch(
        {
            "sequence_id": first_id + window_idx,
            "step_id": first_id + window_idx - idx_in_tier % step_size,
            "tier": tier,
            "n_tokens": packed.lengths(),
            "attention_cost": np.array(cost),
            "pieces": Ragged(pieces, layout.offsets).to_lists(),
            "token_ids": packed.to_binary().cast(pa.binary()),
        }
    )


def _iter_pools(
    batches: Iterator[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    """Rebatch a task's pieces into pools of up to ``pool_tokens``; the last may be twice that."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while (cumulative_tokens := np.cumsum(buffer["length"].to_numpy()))[
            -1
        ] > 2 * pool_tokens:
            n_rows = np.searchsorted(cumulative_tokens, pool_tokens, "right")
            yield buffer[:n_rows]
            buffer = buffer[n_rows:]
    if buffer:
        yield buffer


def _split_and_assign_tiers(
    tokenized: DataFrame, tiers: Sequence[int], id_bytes: int
) -> DataFrame:
    """Split documents at the largest tier size and assign each piece the smallest tier it fits."""
    max_length = max(tiers)
    doc_tokens = (F.length("ids") / id_bytes).cast("long")

    def split_into_pieces(ids: Column) -> Column:
        def build_piece(start: Column) -> Column:
            token_ids = F.substring(
                ids, (start * id_bytes + 1).cast("int"), max_length * id_bytes
            )
            return F.struct(start.alias("start"), token_ids.alias("ids"))

        return F.transform(
            F.sequence(F.lit(0), doc_tokens - 1, F.lit(max_length)), build_piece
        )

    pieces = tokenized.select(
        "doc_id",
        doc_tokens.alias("doc_tokens"),
        F.inline(evaluate_once(F.col("ids"), split_into_pieces)),
    ).withColumn("length", (F.length("ids") / id_bytes).cast("long"))
    eligible_tiers = [F.when(F.col("length") <= tier, tier) for tier in sorted(tiers)]
    return pieces.withColumn("tier", F.coalesce(*eligible_tiers))


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    tiers: Sequence[int] = (512, 1024, 2048),
    end_id: int = 1,
    step_size: int = 8,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``), each followed by ``end_id``, into sequences.

    Each row is a sequence of ``n_tokens`` ``token_ids`` (see ``TOKEN_ID_DTYPE``) that fills its
    ``tier`` exactly, unless it is the last of a pool. Larger tiers are packed first, with gaps
    filled from smaller ones. Every token belongs to exactly one of the ``pieces``, which record its
    source. Up to ``step_size`` sequences with the same tier and similar ``attention_cost`` (the sum
    of squared piece lengths) share a ``step_id``.

    Null or empty text is encoded as just ``end_id``. Duplicate rows and null ids are packed
    normally, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min(tiers) <= max(tiers) <= pool_tokens:
        raise ValueError("Tiers must be positive and no longer than a pool")
    vocabulary = Vocabulary(tokenizer_path or default_tokenizer_path())
    id_type = vocabulary.id_type
    tokenized = documents.select(
        "doc_id", vocabulary.encode(F.col("text"), end_id).alias("ids")
    )
    pieces = _split_and_assign_tiers(tokenized, tiers, id_type.itemsize)
    # Sort for determinism, so a retried task produces the same sequences and ids.
    shuffle_key = F.xxhash64("doc_id", "start", "ids")
    shuffled = (
        pieces.withColumn("lot", shuffle_key)
        .repartition("lot")
        .sortWithinPartitions("lot")
    )

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << SEQUENCE_BITS
        for pool in _iter_pools(batches, pool_tokens):
            sequences = _pack_pool(pool, tiers, step_size, id_type, next_id)
            next_id += len(sequences)
            yield sequences

    doc_id_type = documents.schema["doc_id"].dataType.simpleString()
    piece_ddl = f"doc_id: {doc_id_type}, start: long, length: long, doc_tokens: long, offset: long"
    return shuffled.mapInArrow(
        pack_pools,
        "sequence_id long, step_id long, tier int, n_tokens long, attention_cost long,"
        f" pieces array<struct<{piece_ddl}>>, token_ids binary",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``token_ids`` and ``ids_crc32``."""

    def with_token_ids(piece: Column) -> Column:
        start, size = (
            piece[name] * TOKEN_ID_DTYPE.itemsize for name in ("offset", "length")
        )
        token_ids = F.substring("token_ids", start.cast("int") + 1, size.cast("int"))
        return piece.withField("token_ids", token_ids)

    pieces = sequences.select(
        "sequence_id",
        "step_id",
        "tier",
        F.inline(F.transform("pieces", with_token_ids)),
    )
    return pieces.select(
        *(
            "doc_id",
            "start",
            "length",
            F.crc32("token_ids").alias("ids_crc32"),
            "doc_tokens",
        ),
        *("sequence_id", "offset", "tier", "step_id", "token_ids"),
    )
