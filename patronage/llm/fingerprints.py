"""Rabin-Karp fingerprints of all word n-grams in a batch of texts, with exact comparison to resolve collisions."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.functions.draws import splitmix64
from patronage.llm.execution import enumerate_runs
from patronage.llm.words import split_words

# An n-gram never spans one of these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

_TRANSLATION = bytes.maketrans(
    SEGMENT_DELIMITERS + b"\t", b" " * (len(SEGMENT_DELIMITERS) + 1)
).lower()
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
# Any odd base has an inverse modulo 2 ** 64; this is the 64-bit FNV prime.
_HASH_BASE = 0x100000001B3


class NGrams:
    """Word n-grams within the segments of a batch of texts. Equal n-grams in the same group have equal fingerprints.

    For each n-gram length, the batch's index is its distinct fingerprints in ascending order. A position in the index
    identifies all occurrences of that fingerprint and is stable when the index is rebuilt.
    """

    def __init__(
        self, texts: pa.Array, groups: pa.Array, group_hashes: np.ndarray, bits: int
    ):
        self._words = split_words(texts, _TRANSLATION)
        self._groups = groups.dictionary_encode()
        self._bits = bits
        row_ids = self._words.owners()
        self._word_groups = self._groups.indices.to_numpy()[row_ids]
        self._salts = group_hashes.astype(np.uint64)[row_ids]
        text_buffer = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts), "\n"
        )[0].as_buffer()
        self._pieces = np.searchsorted(
            np.flatnonzero(_IS_SEGMENT_DELIMITER[np.frombuffer(text_buffer, np.uint8)]),
            self._words.starts,
        )
        # The polynomial hash of a word range is the difference of two prefix sums, divided by the power at its start.
        self._prefixes = np.zeros(len(row_ids) + 1, np.uint64)
        np.cumsum(
            self._words.hashes() * _powers(_HASH_BASE, len(row_ids)),
            out=self._prefixes[1:],
        )
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(row_ids))

    def word_counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct groups and the number of words in each."""
        return self._groups.dictionary, np.bincount(
            self._word_groups, minlength=len(self._groups.dictionary)
        )

    def index(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct fingerprints for this n-gram length and their occurrence counts."""
        return np.unique(self._fingerprints(length)[1], return_counts=True)

    def phrases(
        self, length: int, positions: np.ndarray
    ) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Yield the group, text and count of the distinct n-grams at the given index positions.

        Each occurrence is compared word by word with the first occurrence of its fingerprint. Mismatches are hash
        collisions, which are resolved by repeating the comparison among themselves.
        """
        run_ids, starts = self._occurrences(length, positions)
        codes = self._vocabulary.indices.to_numpy()
        dictionary = self._vocabulary.dictionary
        while len(starts):
            run_starts = np.flatnonzero(np.diff(run_ids, prepend=-1))
            representatives = starts[run_starts]
            reference_starts = representatives.repeat(
                np.diff(run_starts, append=len(starts))
            )
            is_match = self._word_groups[starts] == self._word_groups[reference_starts]
            for offset in range(length):
                is_match &= codes[starts + offset] == codes[reference_starts + offset]
            words = (
                dictionary.take(codes[representatives + offset])
                for offset in range(length)
            )
            groups = self._groups.dictionary.take(self._word_groups[representatives])
            yield groups, pc.binary_join_element_wise(*words, " "), np.add.reduceat(
                is_match, run_starts, dtype=np.int64
            )
            run_ids = run_ids[~is_match]
            starts = starts[~is_match]

    def _fingerprints(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the fingerprint of every n-gram of this length."""
        end_segments = self._pieces[length - 1 :]
        starts = np.flatnonzero(self._pieces[: len(end_segments)] == end_segments)
        rolling_hashes = (
            self._prefixes[starts + length] - self._prefixes[starts]
        ) * self._inverse_powers[starts]
        return starts, splitmix64(rolling_hashes ^ self._salts[starts]) >> np.uint64(
            64 - self._bits
        )

    def _occurrences(
        self, length: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``positions`` and the starting word index of each occurrence of those fingerprints."""
        starts, fingerprints = self._fingerprints(length)
        order = fingerprints.argsort()
        bounds = np.concatenate(
            [[0], np.flatnonzero(np.diff(fingerprints[order])) + 1, [len(order)]]
        )
        run_ids, offsets_in_run = enumerate_runs(
            bounds[positions + 1] - bounds[positions]
        )
        return run_ids, starts[order[bounds[positions][run_ids] + offsets_in_run]]

    @cached_property
    def _vocabulary(self) -> pa.DictionaryArray:
        """All words in the batch, dictionary-encoded for exact comparison."""
        offsets = (
            np.column_stack([self._words.starts, self._words.ends])
            .astype(np.int32)
            .ravel()
        )
        words_and_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self._words.data)
        )
        return words_and_gaps.take(np.arange(0, len(offsets), 2)).dictionary_encode()


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
