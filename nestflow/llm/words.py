"""Tokenize and dictionary-encode texts, so downstream work runs once per distinct word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nestflow.llm.arrays import Ragged, find_true_runs, lengths_to_offsets

# Lookup tables indicating whether each byte value is part of a word.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


class TokenizedTexts(NamedTuple):
    """Texts encoded as vocabulary ids, with each token's byte range in the concatenated texts."""

    vocabulary: pa.Array
    ids: Ragged
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, word id and term frequency of each distinct word in each text."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs = self.ids.row_numbers() * vocab_size + self.ids.values
        keys, frequencies = np.unique(pairs, return_counts=True)
        return *np.divmod(keys, vocab_size), frequencies


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Tokenize texts into runs of the bytes flagged in ``word_bytes``, lowercasing ASCII only."""
    data, offsets = Ragged.of_bytes(pc.ascii_lower(texts))
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    starts, ends = find_true_runs(Ragged(in_word, offsets))
    encoded = (
        Ragged(data[in_word], lengths_to_offsets(ends - starts))
        .to_binary()
        .dictionary_encode()
    )
    ids = Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, offsets))
    return TokenizedTexts(encoded.dictionary, ids, starts, ends)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(texts, NON_ASCII_PUNCTUATION, " ")
    return split_words(pc.utf8_lower(normalized), NOT_PUNCTUATION)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, stable across tasks and runs."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
