"""Licence detection: compute matching statistics with a suffix automaton and chain the matches into spans."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.llm.automaton import Match, SuffixAutomaton
from patronage.llm.execution import annotate, broadcast, sanitize_text
from patronage.llm.license_texts import PHRASES, TEMPLATES
from patronage.llm.words import LOWERCASE_PUNCTUATION_TABLE, split_words

LabelledTexts = Sequence[tuple[str, str]]

_FINDINGS_SCHEMA = (
    "n_words bigint, phrases array<struct<label: string, first_word: bigint>>,"
    " licenses array<struct<label: string, first_word: bigint, end_word: bigint, covered: bigint, coverage: double>>,"
    " score double"
)
# Short notices may differ by a single word, such as a version, so they must match in full.
_MIN_PARTIAL_MATCH_WORDS = 12


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Detect licence texts, even if reflowed, commented out or partly edited, in one pass without a shuffle.

    ``templates`` and ``phrases`` are (label, text) pairs. Matches of at least ``min_match`` words are chained if they
    follow each other within ``max_gap`` words in both document and template. Adds ``n_words``, ``phrases`` (every
    phrase occurrence), ``licenses`` (chains covering at least ``min_coverage`` of their template) and ``score`` (the
    highest coverage of any chain). Overlapping licences are resolved by most words covered, then highest template
    coverage, then label order.

    Null and empty texts have no words and score 0. Long texts are not truncated, and duplicate rows get identical
    results. Empty input returns an empty result. Input columns with the same names as the added ones are overwritten.
    """
    labels = [label for label, _ in (*phrases, *templates)]
    texts = [text for _, text in (*phrases, *templates)]
    scanner = _LicenseScanner(
        SuffixAutomaton(texts, min_match),
        labels,
        len(phrases),
        min_match,
        max_gap,
        min_coverage,
    )
    scanner_bc = broadcast(docs.sparkSession, scanner)
    return annotate(
        docs,
        _FINDINGS_SCHEMA,
        lambda texts: scanner_bc.value.scan(texts),
        sanitize_text(text_column),
    )


class _Anchor(NamedTuple):
    """An exact match between a document and a template, with its end offset in each."""

    end: int
    template_end: int
    length: int


class _Span(NamedTuple):
    label: str
    first_word: int
    end_word: int
    covered: int
    coverage: float


class _LicenseScanner(NamedTuple):
    automaton: SuffixAutomaton
    labels: list[str]
    n_phrases: int
    min_match: int
    max_gap: int
    min_coverage: float

    def scan(self, texts: pa.Array) -> dict:
        words = split_words(texts, LOWERCASE_PUNCTUATION_TABLE)
        phrases = [[]] * len(texts)
        licenses = [[]] * len(texts)
        scores = [0.0] * len(texts)
        for row, matches in self.automaton.matching_statistics(words):
            phrases[row], anchors = self._anchors(matches)
            spans = [
                span
                for template, group in anchors.items()
                for span in self._chains(template, sorted(group))
            ]
            licenses[row] = _resolve_overlaps(filter(self._is_enough, spans))
            scores[row] = max((span.coverage for span in spans), default=0.0)
        return {
            "n_words": words.counts,
            "phrases": phrases,
            "licenses": licenses,
            "score": scores,
        }

    def _anchors(
        self, matches: Iterator[Match]
    ) -> tuple[list[tuple[str, int]], dict[int, set[_Anchor]]]:
        """Return a text's phrase occurrences and its anchors per template: full matches and long maximal matches."""
        phrases, anchors = [], defaultdict(set)
        for match, next_match in pairwise(chain(matches, [None])):
            for pattern in self.automaton.whole_patterns(match):
                length = self.automaton.pattern_lengths[pattern]
                if pattern < self.n_phrases:
                    phrases.append((self.labels[pattern], match.end - length))
                else:
                    anchors[pattern].add(_Anchor(match.end, length, length))
            if match.length >= self.min_match and not (
                next_match and next_match.length > match.length
            ):
                for pattern, end in self.automaton.occurrences(match.state):
                    if pattern >= self.n_phrases:
                        anchors[pattern].add(_Anchor(match.end, end, match.length))
        return phrases, anchors

    def _chains(self, template: int, anchors: list[_Anchor]) -> Iterable[_Span]:
        """Chain each anchor to the predecessor that maximizes coverage, and return the best chain per start offset."""
        template_length = self.automaton.pattern_lengths[template]
        best_by_anchor = []
        best_by_start = {}
        for index, anchor in enumerate(anchors):
            covered = anchor.length
            start = anchor.end - anchor.length
            for prev in range(index - 1, -1, -1):
                deltas = (
                    anchor.end - anchors[prev].end,
                    anchor.template_end - anchors[prev].template_end,
                )
                if deltas[0] > anchor.length + self.max_gap:
                    break
                new_covered = best_by_anchor[prev].covered + min(anchor.length, *deltas)
                if (
                    min(deltas) > 0
                    and deltas[1] <= anchor.length + self.max_gap
                    and new_covered > covered
                ):
                    covered = new_covered
                    start = best_by_anchor[prev].first_word
            best_by_anchor.append(
                _Span(
                    self.labels[template],
                    start,
                    anchor.end,
                    covered,
                    covered / template_length,
                )
            )
            if start not in best_by_start or covered > best_by_start[start].covered:
                best_by_start[start] = best_by_anchor[-1]
        return best_by_start.values()

    def _is_enough(self, span: _Span) -> bool:
        return (
            span.coverage == 1
            or span.coverage >= self.min_coverage
            and span.covered >= _MIN_PARTIAL_MATCH_WORDS
        )


def _resolve_overlaps(spans: Iterable[_Span]) -> list[_Span]:
    """Greedily select non-overlapping spans, best match first, and return them in document order."""
    selected, covered_positions = [], set()
    for span in sorted(
        spans,
        key=lambda span: (-span.covered, -span.coverage, span.label, span.first_word),
    ):
        if covered_positions.isdisjoint(range(span.first_word, span.end_word)):
            covered_positions.update(range(span.first_word, span.end_word))
            selected.append(span)
    return sorted(selected, key=lambda span: span.first_word)
