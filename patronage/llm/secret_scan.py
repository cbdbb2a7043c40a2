"""Detect credentials using regex rules and randomness tests with false discovery rate (FDR) control.

Combined p-values are uniform for random tokens, but concentrate near 0 for identifiers, paths and padding, more so as
length grows. For each encoding and length band, the corpus tokens with p-values of at least 0.5 therefore estimate the
number of random tokens (Storey, 2002), and any excess above a threshold counts as false discoveries. Each band uses
the lowest threshold that keeps this excess within the target FDR.
"""

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from patronage.llm.execution import annotate, column, sanitize_text
from patronage.llm.randomness import (
    BITS_PER_CHARACTER,
    ENCODINGS,
    NO_ENCODING,
    infer_encodings,
    randomness_p_values,
)
from patronage.llm.words import (
    WHITESPACE_TABLE,
    Words,
    merge_spans,
    replace_spans,
    make_separator_table,
    split_words,
)


class Rule(NamedTuple):
    """A credential detection rule. The pattern's only capture group is the secret, which must meet ``min_length``."""

    kind: str
    pattern: str
    min_length: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{16,})"),
    Rule("hex", r"([0-9a-f]{24,})"),
)
# Candidate p-value thresholds for a band. A token below the lowest is never classified as random.
P_VALUE_THRESHOLDS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5)

_LENGTH_BANDS = np.array([16, 20, 24, 32, 48, 64, 128], np.int32)
_TOKEN_PATTERN = f"[A-Za-z0-9+/_-]{{{_LENGTH_BANDS[0]},}}"
_AT_TOKEN_ENDS, _AT_PART_ENDS = (
    make_separator_table(
        code for code in range(256) if not re.match(characters, chr(code))
    )
    for characters in ("[A-Za-z0-9+/_-]", "[A-Za-z0-9]")
)
_ENCODING_NAMES = [encoding.name for encoding in ENCODINGS]
_MIN_BITS = 80
# The two high bits of a UTF-8 continuation byte.
_CONTINUATION = 0b10
_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint, p_random: double, match_start: bigint>>"


class _ScoredTokens(NamedTuple):
    """Tokens with their row indices, start offsets in code points, encoding and band indices, and p-values."""

    tokens: Words
    rows: np.ndarray
    starts: np.ndarray
    encodings: np.ndarray
    bands: np.ndarray
    p_random: np.ndarray


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    mask: str = "[SECRET]",
    text_column: str = "text",
) -> DataFrame:
    """Add the ``spans`` of detected secrets, and ``redacted_text`` with each secret replaced by ``mask``.

    Spans are end-exclusive code point ranges, sorted by start and then by kind: ``RULES`` matches, which are always
    reported, then ``random``. A ``random`` span is a token of at least 16 characters and 80 bits that passes the
    randomness tests and is not covered by another span. ``start`` is the offset of the secret and ``match_start`` is
    the offset of the full match, which includes the key name for assignments. The corpus is scanned twice, to calibrate
    thresholds and to find spans, and is not shuffled.

    Null and empty texts have no spans and are unchanged, and long texts are scanned in full. Duplicate rows get
    identical results, and tokens are deduplicated for calibration. Existing ``spans`` and ``redacted_text`` columns are
    overwritten. Empty input returns an empty result.
    """
    thresholds = calibrate_band_thresholds(docs, false_discovery_rate, text_column)

    def scan_batch(texts: pa.Array) -> dict:
        spans = _find_secret_spans(texts, thresholds)
        redacted = [
            (
                replace_spans(text.as_py(), (span[1:3] for span in row_spans), mask)
                if row_spans
                else None
            )
            for text, row_spans in zip(texts, spans)
        ]
        return {"spans": spans, "redacted_text": redacted}

    scanned = annotate(
        docs,
        f"{_SPANS_SCHEMA}, redacted_text string",
        scan_batch,
        sanitize_text(text_column),
    )
    return scanned.withColumn(
        "redacted_text", coalesce("redacted_text", column(text_column))
    )


def calibrate_band_thresholds(
    docs: DataFrame, rate: float, text_column: str = "text"
) -> dict[tuple[str, int], float]:
    """Return the minimum p-value to classify a token as random, keyed by encoding and the band's minimum length."""

    def score_batch(texts: pa.Array) -> dict:
        scored = _score_tokens(texts)
        passed = np.searchsorted(P_VALUE_THRESHOLDS, scored.p_random, "right").astype(
            np.int32
        )
        encoding_names = pa.array(_ENCODING_NAMES).take(scored.encodings)
        bands = _LENGTH_BANDS[scored.bands]
        fields = [
            pa.array(scored.tokens.hashes().view(np.int64)),
            encoding_names,
            pa.array(bands),
            pa.array(passed),
        ]
        tokens = pa.StructArray.from_arrays(
            fields, ["token", "encoding", "band", "passed"]
        )
        return {
            "tokens": pa.ListArray.from_arrays(
                np.searchsorted(scored.rows, np.arange(len(texts) + 1)), tokens
            )
        }

    schema = (
        "tokens array<struct<token: bigint, encoding: string, band: int, passed: int>>"
    )
    tokens = annotate(docs, schema, score_batch, sanitize_text(text_column)).selectExpr(
        "inline(tokens)"
    )
    distinct_tokens = tokens.filter("passed > 0").distinct()
    pass_counts = defaultdict(lambda: np.zeros(len(P_VALUE_THRESHOLDS)))
    for encoding, band, passed, count in (
        distinct_tokens.groupBy("encoding", "band", "passed").count().collect()
    ):
        pass_counts[encoding, band][:passed] += count
    return {
        band: select_fdr_threshold(counts, rate) for band, counts in pass_counts.items()
    }


def select_fdr_threshold(pass_counts: Sequence[float], rate: float) -> float:
    """Return the lowest of ``P_VALUE_THRESHOLDS`` whose estimated FDR is at most ``rate``.

    ``pass_counts`` holds the number of tokens at or above each threshold. The number of random tokens is estimated by
    its upper confidence bound, so that sampling noise alone does not raise the threshold.
    """
    n_random = (math.sqrt(pass_counts[-1] + 1) + 1) ** 2 / (1 - P_VALUE_THRESHOLDS[-1])
    return next(
        threshold
        for threshold, count in zip(P_VALUE_THRESHOLDS, pass_counts)
        if count - n_random * (1 - threshold) <= rate * count
    )


def _find_secret_spans(
    texts: pa.Array, thresholds: Mapping[tuple[str, int], float]
) -> list[list[tuple]]:
    spans = [[] for _ in range(len(texts))]
    for rule in RULES:
        for row, text in _texts_matching(texts, rule.pattern):
            matches = (
                match
                for match in re.finditer(rule.pattern, text, re.ASCII)
                if len(match[1]) >= rule.min_length
            )
            spans[row] += [
                (rule.kind, *match.span(1), None, match.start()) for match in matches
            ]
    for row, tokens in groupby(_find_random_tokens(texts, thresholds), itemgetter(0)):
        rule_spans = merge_spans(span[1:3] for span in spans[row])
        last_end = 0
        for _, start, end, p_random in tokens:
            n_preceding = bisect_right(rule_spans, (start, math.inf))
            if end > max(
                last_end, rule_spans[n_preceding - 1][1] if n_preceding else 0
            ):
                spans[row].append(("random", start, end, p_random, start))
                last_end = end
    return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]


def _texts_matching(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Prefilter texts with Arrow's linear-time regex engine, so only matching rows are searched in Python."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def _find_random_tokens(
    texts: pa.Array, thresholds: Mapping[tuple[str, int], float]
) -> Iterator[tuple[int, int, int, float]]:
    """Return (row, start, end, p-value) for tokens that meet their band's threshold. Offsets are in code points."""
    tokens, rows, starts, encodings, bands, p_random = _score_tokens(texts)
    min_p_values = np.array(
        [
            [
                thresholds.get((name, band), P_VALUE_THRESHOLDS[0])
                for band in _LENGTH_BANDS
            ]
            for name in _ENCODING_NAMES
        ]
    )
    is_random = p_random >= min_p_values[encodings, bands]
    ends = starts + tokens.ends - tokens.starts
    return zip(
        *(values[is_random].tolist() for values in (rows, starts, ends, p_random))
    )


def _score_tokens(texts: pa.Array) -> _ScoredTokens:
    """Score each long token, then its long alphanumeric subtokens, as a key may follow a prefix or appear in a path."""
    rows = (
        pc.indices_nonzero(pc.match_substring_regex(texts, _TOKEN_PATTERN))
        .to_numpy()
        .astype(np.int64)
    )
    separator_tables = (WHITESPACE_TABLE, _AT_TOKEN_ENDS, _AT_PART_ENDS)
    words, tokens, subtokens = (
        split_words(texts.take(rows), table) for table in separator_tables
    )
    starts = np.append(tokens.starts, subtokens.starts)
    ends = np.append(tokens.ends, subtokens.ends)
    # Pack each range into one integer that sorts by start ascending, then length descending.
    ranges = np.unique(
        ((starts << 32) - ends)[ends - starts >= _LENGTH_BANDS[0]], return_counts=True
    )[0]
    starts = -(-ranges >> 32)
    ends = -ranges % (1 << 32)
    data = np.frombuffer(words.data, np.uint8)
    encodings = infer_encodings(data, starts, ends - starts)
    is_candidate = (encodings != NO_ENCODING) & (
        (ends - starts) * BITS_PER_CHARACTER[encodings] >= _MIN_BITS
    )
    starts = starts[is_candidate]
    ends = ends[is_candidate]
    encodings = encodings[is_candidate]

    text_indices = np.searchsorted(words.text_starts, starts, "right") - 1
    bounds = np.array([words.text_starts[text_indices], starts])
    code_point_offsets = np.diff(
        bounds - np.searchsorted(np.flatnonzero(data >> 6 == _CONTINUATION), bounds),
        axis=0,
    )[0]
    bands = np.searchsorted(_LENGTH_BANDS, ends - starts, "right") - 1
    p_random = randomness_p_values(data, starts, ends - starts, encodings)
    return _ScoredTokens(
        words._replace(starts=starts, ends=ends),
        rows[text_indices],
        code_point_offsets,
        encodings,
        bands,
        p_random,
    )
