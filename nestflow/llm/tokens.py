"""Encode full texts as token ids using a ``tokenizers`` file."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestflow.llm.arrays import (
    Ragged,
    limit_arrow_batch_size,
    lengths_to_offsets,
    text_slices,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# A byte-level tokenizer always splits before the last whitespace character preceding a word. These
# lookup tables flag ASCII whitespace, and bytes that cannot start any Unicode whitespace character.
IS_WHITESPACE = bytes(byte in b" \t\n\r" for byte in range(256))
IS_WORD_START = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)

# Each task clears its word cache once it exceeds this size.
CACHE_BYTES = 24 << 20

# Cache words in Arrow arrays, since Python objects take five times the memory.
WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})

SLICE_BYTES = 2 << 20
WORDS_PER_CALL = 256


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _supports_per_word_encoding(config: dict) -> bool:
    """Check whether a text's token ids equal the concatenated token ids of its words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order, and each text's starting word offset plus a final end offset."""
    data, offsets = Ragged.of_bytes(texts)
    raw = data.tobytes()
    is_space, is_word_start = (
        np.frombuffer(raw.translate(table), bool)
        for table in (IS_WHITESPACE, IS_WORD_START)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & is_word_start[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).to_binary().dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


class _TextEncoder:
    """Encoder that passes each text to the tokenizer unchanged."""

    def __init__(self, definition: str, id_type: np.dtype):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = id_type

    def ids_of(self, texts: list[str]) -> Ragged:
        """Return the token ids of each text."""
        # An encoding takes about 50 times the memory of its ids, so hold only one at a time.
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        rows = [np.array(encode([text])[0].ids, self.id_type) for text in texts]
        ids = np.concatenate([np.empty(0, self.id_type), *rows])
        return Ragged(ids, lengths_to_offsets([len(row) for row in rows]))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, treating nulls as empty strings."""
        return self.ids_of(texts.fill_null("").to_pylist())


class _WordEncoder(_TextEncoder):
    """Encoder that produces the same ids several times faster by caching them per distinct word."""

    def __init__(self, definition: str, id_type: np.dtype):
        super().__init__(definition, id_type)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
        self.known = WORD_CACHE_SCHEMA.empty_table()

    def _learn(self, words: pa.Array, batch_size: int) -> pa.Array:
        """Tokenize words in batches, split the ids per word by byte offset, and cache them."""
        data, word_offsets = Ragged.of_bytes(words)
        batches = Ragged(
            data, np.append(word_offsets[:-1:batch_size], word_offsets[-1])
        )
        ids = self.ids_of([batch.tobytes().decode() for batch in batches.rows()]).values
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), word_offsets
        )
        encoded = Ragged(ids, token_offsets).to_binary()
        self.known = pa.concat_tables(
            [self.known, pa.table([words, encoded], schema=WORD_CACHE_SCHEMA)]
        )
        return encoded

    def _word_ids(self, words: pa.Array, is_first_word: np.ndarray) -> pa.Array:
        """Return the token ids of each distinct word, using the cache where possible."""
        cache_hits = pc.index_in(self.known["word"], words)
        indices = [cache_hits.drop_null().to_numpy()]
        encoded = self.known["ids"].filter(cache_hits.is_valid()).chunks
        is_miss = np.ones(len(words), bool)
        is_miss[indices[0]] = False
        # A text's first word has no leading space, so it cannot follow another word in a batch.
        for mask, batch_size in (
            (is_miss & is_first_word, 1),
            (is_miss & ~is_first_word, WORDS_PER_CALL),
        ):
            if mask.any():
                indices.append(np.flatnonzero(mask))
                encoded.append(self._learn(words.filter(mask), batch_size))
        encoded = pa.chunked_array(encoded, pa.large_binary()).combine_chunks()
        return encoded.take(np.argsort(np.concatenate(indices)))

    def encode(self, texts: pa.Array) -> Ragged:
        if self.known.nbytes > CACHE_BYTES:
            self.known = WORD_CACHE_SCHEMA.empty_table()
        words, text_starts = _pretokenize(texts)
        is_first_word = np.zeros(len(words.dictionary), bool)
        is_first_word[
            words.indices.to_numpy()[text_starts[text_starts < len(words)]]
        ] = True
        ids, offsets = Ragged.of_bytes(
            self._word_ids(words.dictionary, is_first_word).take(words.indices)
        )
        return Ragged(
            ids.view(self.id_type), offsets[text_starts] // self.id_type.itemsize
        )


class Vocabulary:
    """A tokenizer definition, read on the driver and serialized with the tasks."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        max_id = max(Tokenizer.from_str(self.definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, text: Column, end_id: int) -> Column:
        """Return token ids plus ``end_id`` as packed ``id_type`` binary. Null text counts as empty."""
        definition = self.definition
        id_type = self.id_type
        encoder_cls = (
            _WordEncoder
            if _supports_per_word_encoding(json.loads(definition))
            else _TextEncoder
        )
        end_token = pa.scalar(np.array(end_id, id_type).tobytes(), pa.large_binary())
        separator = pa.scalar(b"", pa.large_binary())

        @F.arrow_udf("binary")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Arrow's memory pool retains freed memory, including from a worker's earlier tasks.
            encoder, pool = None, pa.default_memory_pool()
            pool.release_unused()
            for texts in batches:
                encoder = encoder or encoder_cls(definition, id_type)
                for row_slice in text_slices(texts, SLICE_BYTES):
                    ids = encoder.encode(texts[row_slice]).to_binary()
                    pool.release_unused()
                    yield pc.binary_join_element_wise(ids, end_token, separator).cast(
                        pa.binary()
                    )

        limit_arrow_batch_size()
        return token_ids(F.make_valid_utf8(text))
