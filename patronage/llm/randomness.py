"""Vectorized statistical tests for whether tokens look like text-encoded random bytes.

Tokens are ranges in a single ASCII byte array. Characters are processed in bounded-size chunks to accumulate the counts
and sums from which all test statistics are computed.
"""

import math
import string
from typing import NamedTuple

import numpy as np

from patronage.llm.execution import enumerate_runs_in_parts


class Encoding(NamedTuple):
    """A named alphabet, defined by its character classes."""

    name: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)


# RFC 4648 and common alphanumeric alphabets, smallest first.
ENCODINGS = (
    Encoding("decimal", (string.digits[:5], string.digits[5:])),
    Encoding("hex", (string.digits, "abcdef")),
    Encoding("hex", (string.digits, "ABCDEF")),
    Encoding("base32", (string.ascii_uppercase, "234567")),
    Encoding("base32", (string.ascii_lowercase, "234567")),
    Encoding("base36", (string.digits, string.ascii_uppercase)),
    Encoding("base36", (string.digits, string.ascii_lowercase)),
    Encoding("base62", (string.ascii_uppercase, string.ascii_lowercase, string.digits)),
    Encoding(
        "base64", (string.ascii_uppercase, string.ascii_lowercase, string.digits + "+/")
    ),
    Encoding(
        "base64", (string.ascii_uppercase, string.ascii_lowercase, string.digits + "-_")
    ),
)

BITS_PER_CHARACTER = np.log2([len(encoding.alphabet) for encoding in ENCODINGS])
NO_ENCODING = -1
TESTS = ("symbol_uniformity", "class_uniformity", "runs", "serial_correlation")

_TOKENS_PER_BATCH = 1 << 14
# For each byte value, a bitmask of the encodings whose alphabet contains it.
_ENCODING_MASK_BY_BYTE = np.array(
    [
        sum(
            (chr(code) in encoding.alphabet) << bit
            for bit, encoding in enumerate(ENCODINGS)
        )
        for code in range(256)
    ]
)
_IS_DIGIT, _IS_SMALL, _IS_CAPITAL = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
)


def infer_encodings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the index in ``ENCODINGS`` of the smallest alphabet that covers each token.

    Returns ``NO_ENCODING`` for mixed alphabets and for plain words. A token counts as plain words, possibly joined by
    punctuation, if it has no digit and no lowercase-to-uppercase transition.
    """
    encoding_masks = np.full(len(starts), -1)
    is_non_word = np.zeros(len(starts), bool)
    for token_indices, offsets in enumerate_runs_in_parts(lengths):
        positions = starts[token_indices] + offsets
        run_starts = np.flatnonzero(np.diff(token_indices, prepend=-1))
        characters = data[positions]
        encoding_masks[token_indices[run_starts]] &= np.bitwise_and.reduceat(
            _ENCODING_MASK_BY_BYTE[characters], run_starts
        )
        is_case_transition = (
            _IS_CAPITAL[characters] & _IS_SMALL[data[positions - 1]] & (offsets > 0)
        )
        is_non_word[token_indices[_IS_DIGIT[characters] | is_case_transition]] = True
    return np.where(
        is_non_word, np.frexp(encoding_masks & -encoding_masks)[1] - 1, NO_ENCODING
    )


def randomness_p_values(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, encodings: np.ndarray
) -> np.ndarray:
    """Return each token's p-value under the null hypothesis of randomness, combining the tests by Fisher's method."""
    combined = np.zeros(len(starts))
    for encoding_index, encoding in enumerate(ENCODINGS):
        token_indices = np.flatnonzero(encodings == encoding_index)
        for batch in (
            token_indices[start : start + _TOKENS_PER_BATCH]
            for start in range(0, len(token_indices), _TOKENS_PER_BATCH)
        ):
            p_values = run_randomness_tests(
                data, starts[batch], lengths[batch], encoding
            )
            combined[batch] = _chi_square_tail(
                -2 * np.log(np.maximum(p_values, 1e-300)).sum(axis=0), 2 * len(TESTS)
            )
    return combined


def run_randomness_tests(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, encoding: Encoding
) -> np.ndarray:
    """Return the p-value of each test in ``TESTS`` for each token of the given encoding.

    The tests check for uniform character frequencies; expected character class frequencies, which retains statistical
    power even if most characters are absent; the expected number of class transitions (runs test); and no serial
    correlation between the alphabet indices of adjacent characters.
    """
    n_symbols = len(encoding.alphabet)
    class_sizes = np.array([len(characters) for characters in encoding.classes])
    class_by_symbol = np.arange(len(class_sizes)).repeat(class_sizes)
    symbol_by_byte = np.zeros(256, int)
    symbol_by_byte[list(encoding.alphabet.encode())] = np.arange(n_symbols)
    counts = np.zeros(len(starts) * n_symbols, int)
    transitions = np.zeros(len(starts))
    covariance = np.zeros(len(starts))
    for token_indices, offsets in enumerate_runs_in_parts(lengths):
        symbols, prev_symbols = (
            symbol_by_byte[data[starts[token_indices] + offsets - lag]]
            for lag in (0, 1)
        )
        np.add.at(counts, token_indices * n_symbols + symbols, 1)
        transitions += np.bincount(
            token_indices,
            (offsets > 0) & (class_by_symbol[symbols] != class_by_symbol[prev_symbols]),
            len(starts),
        )
        products = (symbols - (n_symbols - 1) / 2) * (
            prev_symbols - (n_symbols - 1) / 2
        )
        covariance += np.bincount(token_indices, products * (offsets > 0), len(starts))

    counts = counts.reshape(-1, n_symbols)
    class_probs = class_sizes / n_symbols
    n_pairs = lengths - 1
    class_counts = np.add.reduceat(counts, class_sizes.cumsum() - class_sizes, axis=1)
    expected = lengths[:, None] * class_probs
    p_same_pair = (class_probs**2).sum()
    p_same_triple = (class_probs**3).sum()
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return np.array(
        [
            _chi_square_tail(
                n_symbols / lengths * (counts**2).sum(axis=1) - lengths, n_symbols - 1
            ),
            _chi_square_tail(
                ((class_counts - expected) ** 2 / expected).sum(axis=1),
                len(class_probs) - 1,
            ),
            _chi_square_tail(
                (transitions - n_pairs * (1 - p_same_pair)) ** 2 / variance, 1
            ),
            _chi_square_tail(
                (covariance / ((n_symbols**2 - 1) / 12)) ** 2 / n_pairs, 1
            ),
        ]
    )


def _chi_square_tail(statistics: np.ndarray, dof: int) -> np.ndarray:
    """Compute the chi-square survival function, starting at 0 or 1 degrees of freedom and adding a term per 2 more."""
    half = np.maximum(statistics / 2, 1e-300)
    tail = (
        np.fromiter(map(math.erfc, np.sqrt(half).tolist()), float)
        if dof % 2
        else np.zeros(len(half))
    )
    for shape in np.arange(dof % 2, dof, 2) / 2:
        tail += np.exp(shape * np.log(half) - half - math.lgamma(shape + 1))
    return tail
