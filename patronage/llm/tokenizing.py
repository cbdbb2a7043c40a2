"""Tokenize whole documents and split the token ids into chunks that fit a training sequence."""

import string
import zlib
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from tokenizers import Tokenizer

from patronage.llm.execution import (
    annotate,
    broadcast,
    column,
    enumerate_runs,
    counts_to_offsets,
    sanitize_text,
)
from patronage.llm.words import WHITESPACE_TABLE, split_words

# A worker clears its word cache once it exceeds this many token ids, which is about 60 MB including the keys.
_REMEMBERED_IDS = 8 << 20
_WORDS_PER_CALL = 512
_PROBE_TEXT = f"{string.ascii_lowercase} It's  12.5% done,\n\tnaïve (test)\r\n"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
    with_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``eos_token_id``, and split into chunks of up to ``max_tokens``.

    Returns one row per chunk with the document id, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length``, ``ids_crc32`` (over the ids as little-endian 32-bit integers) and, if requested, the ``ids``.

    A null or empty text yields only the EOS token. Long texts are not truncated, and every row gets its own chunks,
    including duplicates and rows with a null id. Other columns are ignored; empty input yields an empty result.
    """
    encoder = broadcast(
        docs.sparkSession, WordEncoder(Tokenizer.from_file(str(tokenizer_path)))
    )

    def tokenize_batch(texts: pa.Array) -> dict:
        ids, counts = encoder.value.encode(texts)
        ids, counts = (
            np.insert(ids, counts_to_offsets(counts)[1:], eos_token_id).astype("<i4"),
            counts + 1,
        )
        n_chunks = -(-counts // max_tokens)
        doc_idx, chunk_idx = enumerate_runs(n_chunks)
        lengths = np.minimum(counts[doc_idx] - chunk_idx * max_tokens, max_tokens)
        offsets = counts_to_offsets(lengths)
        checksums = np.array(
            [zlib.crc32(chunk) for chunk in np.split(ids, offsets[1:-1])], np.int64
        )
        fields = {
            "piece": chunk_idx,
            "start": chunk_idx * max_tokens,
            "length": lengths,
            "ids_crc32": checksums,
        }
        if with_ids:
            fields["ids"] = pa.ListArray.from_arrays(offsets, ids)
        return {
            "pieces": pa.ListArray.from_arrays(
                counts_to_offsets(n_chunks), pa.record_batch(fields).to_struct_array()
            )
        }

    chunk_schema = (
        "piece: int, start: bigint, length: bigint, ids_crc32: bigint"
        + ", ids: array<int>" * with_ids
    )
    texts = docs.select(column(id_column), sanitize_text(text_column)).toDF(
        "id", "text"
    )
    return annotate(
        texts, f"pieces array<struct<{chunk_schema}>>", tokenize_batch, col("text")
    ).select(col("id").alias(id_column), inline("pieces"))


class WordEncoder:
    """Tokenizer wrapper with identical output that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        probe_ids = list(
            chain.from_iterable(
                self._ids_of([word.encode() for word in _PROBE_TEXT.split()])
            )
        )
        self._by_words = (
            probe_ids == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )
        self._by_words &= not any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_words:
            return _flatten_with_lengths(
                [
                    self._tokenizer.encode(text, add_special_tokens=False).ids
                    for text in texts.tolist()
                ]
            )
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        words = split_words(texts, WHITESPACE_TABLE)
        word_codes, keys = pd.factorize(words.hashes(), sort=True)
        unique_idx = np.empty(len(keys), np.int64)
        unique_idx[word_codes] = np.arange(len(word_codes))

        cache_misses = np.flatnonzero(
            np.append(self._keys, np.uint64(0))[np.searchsorted(self._keys, keys)]
            != keys
        )
        spans = zip(
            words.starts[unique_idx[cache_misses]].tolist(),
            words.ends[unique_idx[cache_misses]].tolist(),
        )
        self._remember(
            keys[cache_misses],
            *_flatten_with_lengths(
                self._ids_of([words.data[start:end] for start, end in spans])
            ),
        )

        cache_idx = np.searchsorted(self._keys, keys)
        starts = self._starts[cache_idx][word_codes]
        counts = self._counts[cache_idx][word_codes]
        word_idx, token_offset = enumerate_runs(counts)
        return self._ids[starts[word_idx] + token_offset], np.diff(
            counts_to_offsets(counts)[words.offsets]
        )

    def _ids_of(self, words: list[bytes]) -> list[list[int]]:
        """Return each word's token ids. Lowercase ASCII words need no normalization or pre-tokenization, so skip both."""
        ids = [[] for _ in words]
        slow_path_positions = []
        tokenize_subwords = self._tokenizer.model.tokenize
        for position, word in enumerate(words):
            if word.isalpha() and word.islower():
                ids[position] = [token.id for token in tokenize_subwords(word.decode())]
            else:
                slow_path_positions.append(position)
        for start in range(0, len(slow_path_positions), _WORDS_PER_CALL):
            batch_positions = slow_path_positions[start : start + _WORDS_PER_CALL]
            texts = [words[position].decode() for position in batch_positions]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            for token, word in zip(encoding.ids, encoding.word_ids):
                ids[batch_positions[word]].append(token)
        return ids

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._starts = self._counts = self._ids = np.zeros(0, np.int32)

    def _remember(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        insert_idx = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, insert_idx, keys)
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) + counts_to_offsets(counts)[:-1]
        )
        self._counts = np.insert(self._counts, insert_idx, counts)
        self._ids = np.concatenate([self._ids, ids])


def _flatten_with_lengths(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.int32), np.fromiter(
        map(len, id_lists), np.int64, len(id_lists)
    )
