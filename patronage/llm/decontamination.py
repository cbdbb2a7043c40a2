"""Detect and remove benchmark passages by streaming documents through a suffix automaton of the benchmark items."""

import math
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from patronage.llm.automaton import SuffixAutomaton
from patronage.llm.execution import annotate, broadcast, column, settle, sanitize_text
from patronage.llm.words import (
    LOWERCASE_PUNCTUATION_TABLE,
    Words,
    merge_spans,
    replace_spans,
    split_words,
)
from patronage.runtime import Limit, store

AUTOMATON_BYTES = Limit("spark.patronage.automatonBytes", 8 << 20)

_SPANS_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, longest_match bigint, items array<string>, spans {_SPANS_TYPE},"
    " contaminated boolean, clean_text string"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    span_limit: int = 13,
    coverage_limit: float = 0.05,
    text_column: str = "text",
) -> DataFrame:
    """Flag the words in each document that match a window of an item in ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``,
    ``n_hit``, ``longest_match`` (in words; 0 if none), ``items`` (sorted ids of the matched items), ``spans`` (matched
    ranges in words and code points) and ``contaminated`` (matches cover at least ``coverage_limit`` of the words).
    ``clean_text`` omits spans of at least ``span_limit`` words, or all spans if the document is contaminated.

    The corpus is never shuffled. It is scanned once per ``automatonBytes`` of benchmark text.

    Null and empty texts have no words and are left unchanged, long texts are not truncated, and duplicate rows get
    identical results. Items with no words match nothing, items with the same id count once, and a null id is treated
    as "". An empty benchmark matches nothing, and an empty input gives an empty result. Input columns with the same
    names as the output columns are overwritten.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    thresholds = _ContaminationThresholds(
        window_words, span_limit, Fraction(coverage_limit).limit_denominator(10**6)
    )
    items = store(
        benchmark.select(sanitize_text("item_id"), sanitize_text("text"))
        .toDF("item_id", "text")
        .distinct()
    )
    n_passes = max(1, math.ceil(items.n_bytes / AUTOMATON_BYTES.of(spark)))
    prior_findings = [lit(0), array().cast("array<string>"), array().cast(_SPANS_TYPE)]
    for pass_index in range(n_passes):
        shard = (
            items.rows.filter(
                f"pmod(xxhash64(item_id, text), {n_passes}) = {pass_index}"
            )
            .toArrow()
            .to_pydict()
        )
        scanner = broadcast(
            spark,
            _ContaminationScanner(
                SuffixAutomaton(shard["text"], window_words),
                shard["item_id"],
                thresholds,
            ),
        )
        docs = annotate(
            settle(docs) if pass_index else docs,
            _FINDINGS_SCHEMA,
            lambda *columns, scanner=scanner: scanner.value.scan(*columns),
            sanitize_text(text_column),
            *prior_findings,
        )
        prior_findings = [col("longest_match"), col("items"), col("spans")]
    return docs.withColumn("clean_text", coalesce("clean_text", column(text_column)))


class _ContaminationThresholds(NamedTuple):
    window: int
    span: int
    coverage: Fraction


class _ContaminationScanner(NamedTuple):
    automaton: SuffixAutomaton
    item_ids: list[str]
    limits: _ContaminationThresholds

    def scan(
        self, texts: pa.Array, longest: pa.Array, items: pa.Array, spans: pa.Array
    ) -> dict:
        """Scan the texts and merge this automaton's findings with those of earlier passes."""
        words = split_words(texts, LOWERCASE_PUNCTUATION_TABLE)
        longest, items, spans = (
            longest.to_pylist(),
            items.to_pylist(),
            spans.to_pylist(),
        )
        for row, matches in self.automaton.matching_statistics(words):
            hits, patterns, match_length = self._hits(matches)
            if hits:
                prior_hits = [
                    (span["first_word"], span["first_word"] + span["n_words"])
                    for span in spans[row]
                ]
                spans[row] = _locate_spans(merge_spans(prior_hits + hits), words, row)
                items[row] = sorted(
                    {*items[row], *(self.item_ids[pattern] for pattern in patterns)}
                )
                longest[row] = max(longest[row], match_length)
        n_words = words.counts.tolist()
        n_hit = [sum(span["n_words"] for span in row_spans) for row_spans in spans]
        contaminated = [
            matched > 0 and matched >= self.limits.coverage * total
            for matched, total in zip(n_hit, n_words)
        ]
        return {
            "n_words": n_words,
            "n_hit": n_hit,
            "longest_match": longest,
            "items": items,
            "spans": spans,
            "contaminated": contaminated,
            "clean_text": list(map(self._cleaned, texts, spans, contaminated)),
        }

    def _hits(self, matches) -> tuple[list[tuple[int, int]], set[int], int]:
        """Return one text's matched word ranges, the indices of the matched items, and the longest match length."""
        end_by_start = {}
        window_states = set()
        patterns = set()
        for match in matches:
            if match.length >= self.limits.window:
                end_by_start[match.end - match.length] = match.end
                window_states.add(match.state)
            for pattern in self.automaton.whole_patterns(match):
                end_by_start[match.end - self.automaton.pattern_lengths[pattern]] = (
                    match.end
                )
                patterns.add(pattern)
        for state in {
            self.automaton.suffix_state(state, self.limits.window)
            for state in window_states
        }:
            patterns.update(pattern for pattern, _ in self.automaton.occurrences(state))
        return (
            list(end_by_start.items()),
            patterns,
            max((end - start for start, end in end_by_start.items()), default=0),
        )

    def _cleaned(
        self, text: pa.Scalar, spans: list[dict], contaminated: bool
    ) -> str | None:
        to_remove = [
            (span["start"], span["end"])
            for span in spans
            if contaminated or span["n_words"] >= self.limits.span
        ]
        return replace_spans(text.as_py(), to_remove, "") if to_remove else None


def _locate_spans(hits: list[tuple[int, int]], words: Words, row: int) -> list[dict]:
    """Convert one text's sorted word ranges to spans with code point offsets."""
    spans, cursor, end = [], words.text_starts[row], 0
    for first, stop in hits:
        byte_start = words.starts[words.offsets[row] + first]
        byte_end = words.ends[words.offsets[row] + stop - 1]
        start = end + len(words.data[cursor:byte_start].decode())
        cursor = byte_end
        end = start + len(words.data[byte_start:byte_end].decode())
        spans.append(
            {"first_word": first, "n_words": stop - first, "start": start, "end": end}
        )
    return spans
