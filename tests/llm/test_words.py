import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import execution, words
from patronage.llm.automaton import SuffixAutomaton
from tests.llm.support import ascii_lower, plain_words

TEXTS = st.lists(
    st.none() | st.text("abAB éÉ語\t\n\x1c\x00-_.9", max_size=60),
    min_size=2,
    max_size=6,
)
SENTENCES = st.lists(st.lists(st.sampled_from("abcd"), max_size=14), max_size=5)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_split_words_matches_regex_tokenization(texts):
    column = pa.array(texts, pa.string())[1:]
    for translation, tokenize in (
        (words.LOWERCASE_PUNCTUATION_TABLE, plain_words),
        (
            words.LOWERCASE_WHITESPACE_TABLE,
            lambda text: re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)),
        ),
    ):
        actual, expected = words.split_words(column, translation), [
            tokenize(text) for text in texts[1:]
        ]
        tokens = [
            actual.data[start:end].decode()
            for start, end in zip(actual.starts, actual.ends)
        ]
        assert tokens == sum(expected, []) and actual.counts.tolist() == list(
            map(len, expected)
        )
        assert (
            len(set(tokens))
            == len(set(actual.hashes()))
            == len(set(zip(tokens, actual.hashes())))
        )


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    texts = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "x" * 5000 + "y",
        "x" * 5001,
    ]
    assert (
        len(set(words.split_words(pa.array(texts), words.WHITESPACE_TABLE).hashes()))
        == 4
    )


def test_overlapping_spans_are_replaced_once():
    assert (
        words.replace_spans("0123456789", [(5, 7), (1, 3), (2, 4), (7, 8)], "*")
        == "0*4*89"
    )


def test_slices_are_bounded_and_cover_every_row():
    sizes = [10, execution.SLICE_SIZE * 3, 0, 5, execution.SLICE_SIZE, 1]
    assert execution.slice_by_size(pa.array(["x" * size for size in sizes])) == [
        slice(0, 2),
        slice(2, 5),
        slice(5, 6),
    ]


def test_consecutive_groups_are_merged_across_batches():
    batches = [
        pa.record_batch({"key": np.array(keys, int)})
        for keys in ([1, 1, 2], [2], [], [2, 3])
    ]
    groups = execution.consecutive_groups(batches, "key")
    assert [group["key"].to_pylist() for group in groups] == [[1, 1], [2] * 3, [3]]


@HYPOTHESIS_SETTINGS
@given(SENTENCES, st.lists(st.sampled_from("abcde"), min_size=1, max_size=30))
def test_suffix_automaton_finds_longest_matches_and_all_occurrences(patterns, text):
    def find_occurrences(ngram):
        candidates = (
            [pattern_id, end]
            for pattern_id, pattern in enumerate(patterns)
            for end in range(len(ngram), len(pattern) + 1)
        )
        return [
            [pattern_id, end]
            for pattern_id, end in candidates
            if patterns[pattern_id][end - len(ngram) : end] == ngram
        ]

    automaton = SuffixAutomaton([" ".join(pattern) for pattern in patterns], shortest=1)
    match_stats = automaton.matching_statistics(
        words.split_words(pa.array([" ".join(text)]), words.LOWERCASE_PUNCTUATION_TABLE)
    )
    match_by_end = {match.end: match for _, matches in match_stats for match in matches}
    for end in range(1, len(text) + 1):
        max_length = max(
            (end - start for start in range(end) if find_occurrences(text[start:end])),
            default=0,
        )
        assert max_length == (match_by_end[end].length if end in match_by_end else 0)
        if max_length:
            for length in range(1, max_length + 1):
                state = automaton.suffix_state(match_by_end[end].state, length)
                assert sorted(automaton.occurrences(state)) == find_occurrences(
                    text[end - length : end]
                )
            full_match_ids = [
                pattern_id
                for pattern_id, pattern in enumerate(patterns)
                if pattern and text[:end][-len(pattern) :] == pattern
            ]
            assert sorted(automaton.whole_patterns(match_by_end[end])) == full_match_ids
