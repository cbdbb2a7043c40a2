"""A word-level generalised suffix automaton (Blumer et al., 1987) that indexes all substrings of a set of patterns."""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from patronage.llm.execution import enumerate_runs, counts_to_offsets
from patronage.llm.words import LOWERCASE_PUNCTUATION_TABLE, Words, split_words

_ROOT = 0


class Match(NamedTuple):
    """The longest substring of any pattern that ends at word offset ``end`` (exclusive) of a text."""

    end: int
    length: int
    state: int


class SuffixAutomaton:
    """Linear-time matcher for substrings of at least ``shortest`` words and complete patterns of any length.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def __init__(self, patterns: Sequence[str | None], shortest: int):
        words = split_words(
            pa.array(patterns, pa.string()), LOWERCASE_PUNCTUATION_TABLE
        )
        symbols, vocabulary = pd.factorize(words.hashes())
        pattern_ids, positions = enumerate_runs(words.counts)
        self.pattern_lengths = words.counts.tolist()
        self._vocabulary = pd.Index(vocabulary)
        self._neighbours = pd.Index(
            np.unique(self._pair_keys(symbols)[positions[1:] > 0])
        )
        self._needed = np.full(len(vocabulary), shortest)
        np.minimum.at(self._needed, symbols, words.counts[pattern_ids])

        transitions, link, depth, prefix_states = _build_automaton(
            symbols[start:stop].tolist() for start, stop in pairwise(words.offsets)
        )
        self._link = array("i", link)
        self._depth = array("i", depth)
        self._first_move = array(
            "i", counts_to_offsets([len(edges) for edges in transitions])
        )
        self._move_symbols = array(
            "i", (symbol for edges in transitions for symbol in sorted(edges))
        )
        self._move_targets = array(
            "i", (edges[symbol] for edges in transitions for symbol in sorted(edges))
        )
        self._index_endings(prefix_states, pattern_ids, positions + 1)

    def matching_statistics(
        self, words: Words
    ) -> Iterator[tuple[int, Iterator[Match]]]:
        """Yield each candidate text's index and the longest match ending at each word of its candidate spans."""
        symbols = self._vocabulary.get_indexer(words.hashes())
        for text_id, spans in groupby(
            self._promising(symbols, words.offsets), itemgetter(0)
        ):
            text_symbols = symbols[words.offsets[text_id] : words.offsets[text_id + 1]]
            yield text_id, (
                match
                for _, start, stop in spans
                for match in self._stream(text_symbols, start, stop)
            )

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state that represents the last ``length`` words of a match."""
        while self._depth[self._link[state]] >= length:
            state = self._link[state]
        return state

    def occurrences(self, state: int) -> list[list[int]]:
        """Return the pattern index and exclusive end word offset of each occurrence of the state's substrings."""
        return self._endings[
            self._first_ending[state] : self._last_ending[state]
        ].tolist()

    def whole_patterns(self, match: Match) -> Iterator[int]:
        """Yield the index of each complete pattern that is a suffix of the match."""
        state = self._nearest_whole[match.state]
        while state != _ROOT:
            if self._depth[state] <= match.length:
                yield from self._whole[state]
            state = self._nearest_whole[self._link[state]]

    def _pair_keys(self, symbols: np.ndarray) -> np.ndarray:
        return symbols[:-1] * len(self._vocabulary) + symbols[1:]

    def _promising(self, symbols: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Return spans long enough to match, as [text index, start, stop]. A match cannot cross an unknown bigram."""
        in_vocab = symbols >= 0
        extends_span = np.zeros(len(symbols) + 1, bool)
        bigram_starts = np.flatnonzero(in_vocab[:-1] & in_vocab[1:])
        extends_span[bigram_starts + 1] = (
            self._neighbours.get_indexer(self._pair_keys(symbols)[bigram_starts]) >= 0
        )
        extends_span[offsets] = False
        starts = np.flatnonzero(in_vocab & ~extends_span[:-1])
        stops = np.flatnonzero(in_vocab & ~extends_span[1:]) + 1
        min_lengths = np.minimum.reduceat(
            self._needed[symbols[in_vocab]], counts_to_offsets(stops - starts)[:-1]
        )
        starts, stops = (
            starts[stops - starts >= min_lengths],
            stops[stops - starts >= min_lengths],
        )
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        return np.column_stack(
            [text_ids, starts - offsets[text_ids], stops - offsets[text_ids]]
        ).tolist()

    def _stream(self, symbols: np.ndarray, start: int, stop: int) -> Iterator[Match]:
        state, length = _ROOT, 0
        for end, symbol in enumerate(symbols[start:stop].tolist(), start + 1):
            while (target := self._move(state, symbol)) is None:
                state = self._link[state]
                length = self._depth[state]
            state, length = target, length + 1
            yield Match(end, length, state)

    def _move(self, state: int, symbol: int) -> int | None:
        stop = self._first_move[state + 1]
        index = bisect_left(self._move_symbols, symbol, self._first_move[state], stop)
        return (
            self._move_targets[index]
            if index < stop and self._move_symbols[index] == symbol
            else None
        )

    def _index_endings(
        self, prefix_states: list[int], pattern_ids: np.ndarray, ends: np.ndarray
    ) -> None:
        """Sort pattern end positions in preorder of the suffix link tree, so each state maps to a contiguous range."""
        self._whole = defaultdict(list)
        for position in np.flatnonzero(
            ends == np.array(self.pattern_lengths, int)[pattern_ids]
        ):
            self._whole[prefix_states[position]].append(int(pattern_ids[position]))
        states_by_depth = np.argsort(self._depth)[1:].tolist()
        n_assigned = np.bincount(
            np.array(prefix_states, int), minlength=len(self._link)
        ).tolist()
        subtree_sizes = list(n_assigned)
        starts = [0] * len(n_assigned)
        nearest_terminal = [_ROOT] * len(n_assigned)
        for state in reversed(states_by_depth):
            subtree_sizes[self._link[state]] += subtree_sizes[state]
        for state in states_by_depth:
            parent = self._link[state]
            starts[state] = starts[parent] + n_assigned[parent]
            n_assigned[parent] += subtree_sizes[state]
            nearest_terminal[state] = (
                state if state in self._whole else nearest_terminal[parent]
            )
        self._nearest_whole = array("i", nearest_terminal)
        self._first_ending = np.array(starts, np.int32)
        self._last_ending = self._first_ending + np.array(subtree_sizes, np.int32)
        self._endings = np.column_stack([pattern_ids, ends]).astype(np.int32)[
            np.argsort(self._first_ending[prefix_states])
        ]


def _build_automaton(
    patterns: Iterator[list[int]],
) -> tuple[list[dict], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link and maximum length, plus the state for each pattern prefix."""
    transitions = [{}]
    link = [-1]
    depth = [0]
    prefix_states = []

    def add_state(edges: dict, suffix_link: int, length: int) -> int:
        transitions.append(edges)
        link.append(suffix_link)
        depth.append(length)
        return len(transitions) - 1

    def get_or_clone_successor(state: int, symbol: int) -> int:
        """Return the successor exactly one word deeper, cloning the target if it also represents longer substrings."""
        target = transitions[state][symbol]
        if depth[target] == depth[state] + 1:
            return target
        clone = link[target] = add_state(
            dict(transitions[target]), link[target], depth[state] + 1
        )
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = link[state]
        return clone

    for pattern in patterns:
        last = _ROOT
        for symbol in pattern:
            if symbol in transitions[last]:
                last = get_or_clone_successor(last, symbol)
            else:
                state, last = last, add_state({}, _ROOT, depth[last] + 1)
                while state >= 0 and symbol not in transitions[state]:
                    transitions[state][symbol] = last
                    state = link[state]
                if state >= 0:
                    link[last] = get_or_clone_successor(state, symbol)
            prefix_states.append(last)
    return transitions, link, depth, prefix_states
