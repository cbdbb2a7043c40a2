"""Tokenize text columns and hash the words directly on UTF-8 bytes, without creating Python strings."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.functions.draws import splitmix64
from patronage.llm.execution import enumerate_runs

_SPACE = ord(" ")
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_separator_table(separators: Iterable[int]) -> bytes:
    separators = bytes(separators)
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables for tokenization. All map separators to spaces; the lowercase variants also map A-Z to a-z.
WHITESPACE_TABLE = make_separator_table(b"\t\n\v\f\r")
LOWERCASE_WHITESPACE_TABLE = WHITESPACE_TABLE.lower()
LOWERCASE_PUNCTUATION_TABLE = make_separator_table(
    code for code in range(128) if not chr(code).isalnum()
).lower()


class Words(NamedTuple):
    """Tokenized texts, with words stored as byte ranges of ``data``.

    Text ``i`` contains words ``offsets[i]:offsets[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def bytes_at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash over all bytes of each word."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self.bytes_at(self.starts, lengths), lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        run_indices, chunk_indices = enumerate_runs(
            (lengths[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[run_indices]
        chunk_starts = self.starts[word_indices] + 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            word_indices,
            splitmix64(
                self.bytes_at(chunk_starts, self.ends[word_indices] - chunk_starts),
                ~chunk_indices,
            ),
        )
        return hashes


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenize texts using one of the translation tables above. Every word in the result is surrounded by spaces."""
    padded = pc.binary_join_element_wise(
        b"", texts.cast(pa.binary()).fill_null(b""), b" "
    )
    text_offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = (
        padded.buffers()[2][: text_offsets[-1]]
        .to_pybytes()
        .translate(translation_table)
        + b" " * 8
    )
    word_boundaries = (
        np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != _SPACE)) + 1
    )
    starts, ends = word_boundaries.reshape(-1, 2).T.copy()
    return Words(
        data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets[:-1] + 1
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge any that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Merge the spans and replace each resulting range of ``text`` with ``replacement``."""
    boundaries = [
        0,
        *(offset for span in merge_spans(spans) for offset in span),
        len(text),
    ]
    return replacement.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
