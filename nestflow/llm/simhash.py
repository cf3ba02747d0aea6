"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

See Charikar (2002), and Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling"
(2007). A fingerprint depends only on its text, so fingerprints are comparable across runs.
"""

from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.llm.arrays import map_text_slices
from nestflow.llm.frames import (
    LANE_ROWS,
    ROW_COST,
    salt_count_for,
    salted_bucket_join,
    store,
    materialize_for_join,
)
from nestflow.llm.words import hash_words, split_terms

FINGERPRINT_BITS = 64

# Longer words are rarer and more informative, up to about this many bytes.
MAX_TERM_WEIGHT = 12

# Lookup table from each byte value to its eight bits, encoded as -1 or +1.
SIGNS = ((np.arange(256)[:, None] >> np.arange(8)) & 1) * 2.0 - 1.0


def _vote(texts: pa.Array) -> pa.Array:
    terms = split_terms(texts)
    row_ids, term_ids, term_counts = terms.counts()
    lengths = np.minimum(pc.binary_length(terms.vocabulary).to_numpy(), MAX_TERM_WEIGHT)
    weights = lengths[term_ids] * np.frexp(term_counts)[1].astype(float)
    # Sum the weights by hash byte value to process eight bits in a single pass.
    hash_bytes = (
        hash_words(terms.vocabulary).astype("<u8").view(np.uint8).reshape(-1, 8)
    )
    bin_offsets = row_ids * 256
    bit_sums = [
        np.bincount(bin_offsets + byte[term_ids], weights, len(texts) * 256).reshape(
            -1, 256
        )
        @ SIGNS
        for byte in np.ascontiguousarray(hash_bytes.T)
    ]
    return pa.array(np.packbits(np.hstack(bit_sums) > 0, bitorder="little").view("<i8"))


def simhash(text: Column | str) -> Column:
    """Compute a text's 64-bit fingerprint as the weighted bitwise majority of its term hashes.

    Terms are lowercased alphanumeric runs, weighted by their length times the bit length of their
    count. Ties give 0, so null texts and texts without terms have an all-zero fingerprint.
    """
    return map_text_slices(_vote, "long", text)


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return each hash table's key bitmask (its permutation's leading bits) as a signed integer.

    When split into ``radius + key_blocks`` blocks, fingerprints within the radius match in at least
    ``key_blocks`` blocks. There is one table for each combination of that many blocks.
    """
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > FINGERPRINT_BITS:
        raise ValueError("The radius and key blocks must make 1 to 64 blocks")
    boundaries = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = map(sum, combinations(block_masks, key_blocks))
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]


def choose_key_blocks(n_fingerprints: int, radius: int) -> int:
    """Choose the number of blocks per key that best balances table count and bucket collisions.

    With a fixed key size, random collisions would grow quadratically with corpus size.
    """

    def estimate_cost(key_blocks: int) -> float:
        n_blocks = radius + key_blocks
        expected_collisions = n_fingerprints / 2 ** (
            FINGERPRINT_BITS * key_blocks / n_blocks
        )
        return comb(n_blocks, key_blocks) * (ROW_COST + expected_collisions)

    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError("The radius must be 0 to 63 bits")
    return min(range(1, FINGERPRINT_BITS - radius + 1), key=estimate_cost)


def find_near_duplicate_pairs(
    df: DataFrame, radius: int = 3, key_blocks: int | None = None
) -> DataFrame:
    """Return ``fingerprint`` pairs ``low`` < ``high`` within ``radius``, with their ``distance``.

    Duplicate and null fingerprints are dropped. Increasing ``key_blocks`` gives more tables with
    smaller buckets. It affects only performance and defaults to a cost-based choice.
    """
    fingerprints, n_fingerprints = store(df.select("fingerprint").dropna().distinct())
    if key_blocks is None:
        key_blocks = choose_key_blocks(n_fingerprints, radius)
    masks = [F.lit(mask).cast("long") for mask in table_masks(radius, key_blocks)]
    entries = fingerprints.withColumn("mask", F.explode(F.array(*masks))).withColumn(
        "bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    skewed_buckets = (
        entries.groupBy("bucket").count().filter(F.col("count") > LANE_ROWS)
    )
    entries = entries.join(materialize_for_join(skewed_buckets).rows, "bucket", "left")
    entries = entries.withColumn("lanes", salt_count_for(F.coalesce("count", F.lit(1))))

    low = F.col("a.fingerprint")
    high = F.col("b.fingerprint")
    distance = hamming_distance(low, high)
    # A pair can match in several tables, so emit it only from the first to avoid duplicates.
    matching_masks = [
        F.when(low.bitwiseXOR(high).bitwiseAND(mask) == 0, mask) for mask in masks
    ]
    is_near = (
        (low < high)
        & (distance <= radius)
        & (F.coalesce(*matching_masks) == F.col("a.mask"))
    )
    pairs = salted_bucket_join(entries, entries, "fingerprint", is_near)
    return pairs.select(
        low.alias("low"), high.alias("high"), distance.alias("distance")
    )


def summarize_neighbours(
    df: DataFrame, radius: int = 3, key_blocks: int | None = None
) -> DataFrame:
    """Summarize the neighbours of each distinct fingerprint in (``doc_id``, ``fingerprint``) rows.

    ``n_near`` counts the other rows within the radius, including duplicates. ``least_near_id`` is
    the minimum id in that radius, including the row's own. Null ids count towards ``n_near`` only.
    Null fingerprints and other columns are ignored, and empty input returns no rows.
    """
    groups = df.select("doc_id", "fingerprint").dropna(subset="fingerprint")
    groups = groups.groupBy("fingerprint").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")
    )
    groups = store(groups).rows
    pairs = find_near_duplicate_pairs(groups, radius, key_blocks)
    symmetric_pairs = pairs.selectExpr(
        "stack(2, low, high, high, low) AS (centre, fingerprint)"
    )
    neighbours = symmetric_pairs.join(groups, "fingerprint").unionByName(
        groups.withColumn("centre", F.col("fingerprint"))
    )
    return neighbours.groupBy(F.col("centre").alias("fingerprint")).agg(
        (F.sum("copies") - 1).alias("n_near"), F.min("doc_id").alias("least_near_id")
    )
