import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from patronage.llm.collocations import (
    BATCH_BYTES,
    count_phrases,
    score_phrases,
    top_phrases,
)
from patronage.runtime import BROADCAST_BYTES
from tests.llm.support import row_multiset, ascii_lower, generate_words, records, table

SCHEMA = "lang string, text string"
COUNTS_SCHEMA = "group string, phrase string, length int, frequency bigint"


def reference_counts(rows, min_count, max_words=5) -> dict:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            group, words = "und" if lang is None else lang, re.findall(
                r"[^\x20\x09]+", segment
            )
            counts[group, ()] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (group, tuple(words[start : start + length]))
                    for start in range(len(words) - length + 1)
                )
    return {
        key: count for key, count in counts.items() if count >= min_count or not key[1]
    }


def reference_scores(counts, covered_pct) -> list:
    scored = []
    for (group, words), count in counts.items():
        superphrase_counts = (
            other_count
            for (other_group, other_words), other_count in counts.items()
            if other_group == group
            and other_words != words
            and f" {' '.join(words)} " in f" {' '.join(other_words)} "
        )
        if (
            len(words) > 1
            and 100 * max(superphrase_counts, default=0) < covered_pct * count
        ):
            splits = [
                (index, counts[group, words[:index]], counts[group, words[index:]])
                for index in range(1, len(words))
            ]
            score, *weakest_split = min(
                (
                    1000 * count * counts[group, ()] // (left_count * right_count),
                    index,
                    left_count,
                    right_count,
                )
                for index, left_count, right_count in splits
            )
            scored.append(
                (
                    group,
                    " ".join(words),
                    len(words),
                    count,
                    *weakest_split,
                    counts[group, ()],
                    score,
                )
            )
    return scored


def counts_to_rows(counts) -> list:
    return [
        (group, " ".join(words), len(words), count)
        for (group, words), count in counts.items()
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    edge_cases = [
        "New York City",
        "É é",
        "ha ha ha ha ha ha",
        ".",
        "!\n",
        "\t",
        "\r",
        "x y",
        "new, york",
        "nul\0byte",
    ]

    def generate_text():
        return " ".join(
            rng.choice([word, word, rng.choice(edge_cases)])
            for word in generate_words(rng, rng.randrange(80), 30)
        )

    rows = [
        (rng.choice(["en", "en", "de", "und", None, ""]), generate_text())
        for _ in range(300)
    ]
    return (
        rows
        + [rows[0]] * 5
        + [
            ("en", None),
            ("silent", ""),
            ("silent", " ... "),
            ("long", "again and " * 60_000),
        ]
    )


@pytest.mark.parametrize("bits, batch_bytes", [(32, 1 << 23), (32, 3000), (2, 20_000)])
def test_counts_are_exact_despite_fingerprint_collisions(
    spark, corpus, set_limit, monkeypatch, bits, batch_bytes
):
    monkeypatch.setattr("patronage.llm.collocations._PHRASES_AT_ONCE", 700)
    set_limit(BATCH_BYTES, batch_bytes)
    rows = corpus if batch_bytes > 10_000 else corpus[:-1]
    docs = table(spark, rows, SCHEMA).withColumns(
        {name: lit(0) for name in ("group", "phrase", "batch")}
    )
    assert row_multiset(
        count_phrases(docs, min_count=6, fingerprint_bits=bits)
    ) == Counter(counts_to_rows(reference_counts(rows, 6)))


@pytest.mark.parametrize("covered_pct, broadcast_bytes", [(100, 1 << 20), (60, 0)])
def test_scores_and_ranks_match_reference(
    spark, corpus, set_limit, covered_pct, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    counts = reference_counts(corpus, 6)
    expected = sorted(
        reference_scores(counts, covered_pct),
        key=lambda row: (-row[-1], -row[3], row[1].encode()),
    )
    actual = top_phrases(
        score_phrases(table(spark, counts_to_rows(counts), COUNTS_SCHEMA), covered_pct),
        150,
    )
    assert len(expected) > 150 and row_multiset(actual) == Counter(
        (*row, rank)
        for group in {row[0] for row in expected}
        for rank, row in enumerate(
            [row for row in expected if row[0] == group][:150], 1
        )
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    n_words = 10**14 + 7
    bigram_count = 10**12 + 1
    left_count = 3 * 10**12 + 1
    right_count = 7 * 10**12 + 3
    counts = table(
        spark,
        [
            ("en", "", 0, n_words),
            ("en", "a", 1, left_count),
            ("en", "b", 1, right_count),
            ("en", "a b", 2, bigram_count),
        ],
        COUNTS_SCHEMA,
    )
    assert [row["score"] for row in records(score_phrases(counts))] == [
        1000 * bigram_count * n_words // (left_count * right_count)
    ]


def test_empty_or_null_input_returns_no_phrases(spark):
    assert records(score_phrases(count_phrases(table(spark, [], SCHEMA)))) == []
    assert row_multiset(
        count_phrases(table(spark, [("en", None)], SCHEMA), group_column=None)
    ) == Counter([("und", "", 0, 0)])
