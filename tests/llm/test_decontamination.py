import random

import pytest
from pyspark.sql.functions import lit

from patronage.llm import decontamination
from patronage.llm.decontamination import find_contamination
from tests.llm.support import (
    plain_words,
    get_executed_plan,
    generate_words,
    records,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(text, items):
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, plain_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 1500])
def test_hits_match_brute_force_ngram_search(spark, set_limit, automaton_bytes):
    set_limit(decontamination.AUTOMATON_BYTES, automaton_bytes)
    rng = random.Random(1)
    passages = [generate_words(rng, rng.randrange(3, 40), 12) for _ in range(25)] + [
        ["ce"] * 20,
        ["Naïve"],
    ]
    passages += [passages[0][2:] + passages[1], passages[2]]
    items = [
        *enumerate(map(" ".join, passages)),
        (3, "the same id again"),
        (None, "no id"),
        (50, None),
        (51, "?!"),
    ]
    texts = [
        None,
        "",
        "naïve",
        "NAÏVE",
        "The same ID, again: no-id.",
        " ".join(generate_words(rng, 30_000, 12) + passages[4]),
    ]
    for _ in range(150):
        leaked_words = [
            word
            for passage in rng.sample(passages, 2)
            for word in passage[rng.randrange(3) :]
        ]
        texts.append(
            rng.choice([" ", ", ", "\n"])
            .join(generate_words(rng, rng.randrange(900), 50) + leaked_words)
            .title()
        )
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[9])]

    actual = records(
        find_contamination(table(spark, rows), table(spark, items, ITEMS_SCHEMA))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row["n_words"],
            row["n_hit"],
            row["items"],
            row["contaminated"],
        ) == brute_force(row["text"], items)
        for span in row["spans"]:
            leaked_words = plain_words(row["text"])[span["first_word"] :][
                : span["n_words"]
            ]
            assert plain_words(row["text"][span["start"] : span["end"]]) == leaked_words


def test_spans_are_removed_by_length_or_by_coverage(spark):
    long_item = " ".join(f"w{i}" for i in range(15))
    filler = "é " * 400
    texts = [
        f"{filler}<{long_item}> a short one",
        "ü, short one!",
        f"short one{' x' * 38}",
        f"short one{' x' * 39}",
        None,
    ]
    docs = table(spark, enumerate(texts)).withColumns(
        {"items": lit(1), "spans": lit(2), "kept": lit(3)}
    )
    scanned_docs = find_contamination(
        docs, table(spark, [(1, long_item), (2, "short one")], ITEMS_SCHEMA)
    )
    actual = records(scanned_docs)
    assert [row["clean_text"] for row in actual] == [
        f"{filler}<> a short one",
        "ü, !",
        " x" * 38,
        texts[3],
        None,
    ]
    assert [row["contaminated"] for row in actual] == [False, True, True, False, False]
    assert [(row["longest_match"], row["kept"]) for row in actual] == [
        (15, 3),
        (2, 3),
        (2, 3),
        (2, 3),
        (0, 3),
    ]
    plan = get_executed_plan(scanned_docs.filter("NOT contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_tables(spark):
    assert (
        records(
            find_contamination(
                table(spark, []), table(spark, [(1, "a b")], ITEMS_SCHEMA)
            )
        )
        == []
    )
    (row,) = records(
        find_contamination(table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA))
    )
    assert (row["n_words"], row["n_hit"], row["clean_text"]) == (2, 0, "a b")
