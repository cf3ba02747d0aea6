"""Represent texts as sets of word shingles, each identified by a 64-bit hash."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from nestflow.llm.arrays import (
    Ragged,
    expand_struct,
    lengths_to_offsets,
    is_run_start,
    map_text_slices,
    concat_ranges,
    update_hashes,
    struct_array,
)
from nestflow.llm.words import NOT_SPACE, hash_words, split_words

# Number of 64-bit words in a set's parity sketch.
SKETCH_WORDS = 16


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct shingles. Fewer than ``width`` words form one shingle."""
    words = split_words(texts, NOT_SPACE)
    n_words = words.ids.lengths()
    # Zero padding stops shingles from spanning texts and fills out a short text's only shingle.
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hash_words(words.vocabulary)[
        words.ids.values
    ]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        update_hashes(hashes, padded[offset : offset + len(hashes)])

    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = Ragged(
        hashes[concat_ranges(starts[:-1], counts)].view(np.int64),
        lengths_to_offsets(counts),
    )
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = is_run_start(shingles.values)
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    return shingles.keep(is_first_occurrence)


def size_and_probes(text_col: str, width: int, fraction: float) -> Column:
    """Return ``n_shingles`` and ``probes``, the shingles in the lowest ``fraction`` of hash space."""
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63

    def sample_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        probes = sets.keep(sets.values <= max_hash)
        return struct_array(n_shingles=sets.lengths(), probes=probes.to_lists())

    return expand_struct(
        map_text_slices(
            sample_shingles, "n_shingles long, probes array<long>", text_col
        )
    )


def shingle_set_struct(text_col: str, width: int) -> Column:
    """Return a text's ``shingles``, a 128-bit ``digest`` of the set, and its parity ``sketch``.

    Each shingle flips one bit of the sketch, so the Hamming distance between two sketches is a
    lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * SKETCH_WORDS

    def build_shingle_structs(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        bit_indices = sets.row_numbers() * n_bits + sets.values % n_bits
        flip_counts = np.bincount(bit_indices, minlength=len(texts) * n_bits)
        sketches = np.packbits(flip_counts & 1).view(np.int64)
        return struct_array(
            digest=pa.array(map(xxhash.xxh3_128_digest, sets.rows()), pa.binary()),
            shingles=sets.to_lists(),
            sketch=Ragged(
                sketches, np.arange(len(texts) + 1) * SKETCH_WORDS
            ).to_lists(),
        )

    return_type = "digest binary, shingles array<long>, sketch array<long>"
    return expand_struct(map_text_slices(build_shingle_structs, return_type, text_col))
