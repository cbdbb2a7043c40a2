import random
from itertools import combinations, pairwise

from pyspark.sql.functions import lit

from patronage.llm.license_texts import PHRASES, TEMPLATES
from patronage.llm.licenses import scan_licenses
from tests.llm.support import plain_words, generate_words, records, table

MIT = plain_words(TEMPLATES[0][1])


def run_license_scan(spark, texts, **scan_options):
    return records(
        scan_licenses(
            table(spark, enumerate(texts)).withColumn("score", lit("clash")),
            **scan_options,
        )
    )


def test_identifies_each_template_unambiguously_in_code_comment(spark):
    texts = [
        "import os\n# " + text.upper().replace("\n", "\n# ") + "\nprint(1)"
        for _, text in TEMPLATES
    ]
    for (label, text), row in zip(TEMPLATES, run_license_scan(spark, texts)):
        n_words = len(plain_words(text))
        assert row["licenses"] == [
            dict(
                label=label,
                first_word=2,
                end_word=2 + n_words,
                covered=n_words,
                coverage=1,
            )
        ]


def test_chains_matches_across_edits_but_not_large_gaps_or_reordering(spark):
    filler = generate_words(random.Random(1), 50_000)
    texts = [
        filler + MIT[:30] + ["edited", "here"] + MIT[35:100] + MIT[110:],
        MIT[:80] + filler[:100] + MIT[80:],
        MIT[80:] + MIT[:80],
        MIT + filler[:5] + MIT + "All rights reserved".split(),
        "Apache License, Version 2.1".split(),
    ]
    actual = run_license_scan(spark, map(" ".join, texts))
    assert [[span["label"] for span in row["licenses"]] for row in actual] == [
        ["mit"],
        [],
        [],
        ["mit", "mit", "all-rights-reserved"],
        [],
    ]
    assert actual[0]["licenses"][0]["first_word"] == 50_000 and actual[0]["score"] == (
        len(MIT) - 15
    ) / len(MIT)
    assert actual[1]["score"] == (len(MIT) - 80) / len(MIT)


def reference_coverage(words, template, min_match=4, max_gap=20):
    """Return the largest fraction of template words covered by a chain of maximal matches, trying every subset."""
    matches = []
    for doc_start in range(len(words)):
        for template_start in range(len(template)):
            length = next(
                n
                for n, pair in enumerate(
                    zip(words[doc_start:] + [0], template[template_start:] + [1])
                )
                if len(set(pair)) > 1
            )
            if length >= min_match and not (
                doc_start
                and template_start
                and words[doc_start - 1] == template[template_start - 1]
            ):
                matches.append((doc_start, template_start, length))

    def can_chain(previous_match, next_match):
        gap_bounds = [
            (previous_match[axis] + previous_match[2], next_match[axis])
            for axis in (0, 1)
        ]
        return all(
            end < start + next_match[2] and start - end <= max_gap
            for end, start in gap_bounds
        )

    subsets = (
        chain
        for size in range(len(matches) + 1)
        for chain in combinations(matches, size)
    )
    chains = (
        chain for chain in subsets if all(can_chain(*pair) for pair in pairwise(chain))
    )
    return max(
        len(
            {
                template_start + n
                for _, template_start, length in chain
                for n in range(length)
            }
        )
        for chain in chains
    ) / len(template)


def test_scores_match_brute_force_coverage(spark):
    rng = random.Random(3)
    template = [f"clause{i}" for i in range(90)]

    def generate_passage(offset):
        start = max(0, offset + rng.randrange(-18, 18))
        return template[start : start + rng.randrange(2, 16)] + generate_words(
            rng, rng.choice([1, 5, 20, 21])
        )

    texts = [
        [word for offset in range(0, 90, 12) for word in generate_passage(offset)]
        for _ in range(40)
    ]
    actual = run_license_scan(
        spark, map(" ".join, texts), templates=[("own", " ".join(template))], phrases=[]
    )
    assert [row["score"] for row in actual] == [
        reference_coverage(words, template) for words in texts
    ]


def test_phrases_match_brute_force_search(spark):
    rng = random.Random(2)
    vocabulary = (
        "MIT license Apache general public License under the gnu licenseé".split()
    )
    texts = [
        rng.choice(" -\n").join(rng.choices(vocabulary, k=rng.randrange(300)))
        for _ in range(60)
    ]
    for row in run_license_scan(spark, texts + [None, "", texts[0]]):
        words = plain_words(row["text"])
        expected_matches = [
            (label, start)
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start:][: len(plain_words(phrase))] == plain_words(phrase)
        ]
        assert sorted(tuple(match.values()) for match in row["phrases"]) == sorted(
            expected_matches
        )
        assert row["n_words"] == len(words) and 0 <= row["score"] <= bool(words)


def test_custom_templates_break_ties_by_label_and_empty_table_returns_no_rows(spark):
    duplicate_templates = [("b", "do as you like"), ("a", "Do as you like")]
    (row,) = run_license_scan(
        spark, ["Do as you like."], templates=duplicate_templates, phrases=[]
    )
    assert [span["label"] for span in row["licenses"]] == ["a"]
    assert run_license_scan(spark, []) == []
