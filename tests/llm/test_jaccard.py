import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from patronage.llm import jaccard, linkage
from patronage.runtime import ROWS_PER_TASK, Limit, materialize
from tests.llm.support import (
    row_multiset,
    brute_force_components,
    ascii_lower,
    get_executed_plan,
    generate_words,
    records,
    table,
)


def edited(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), 30
        )
    return words


def corpus():
    rng, texts = random.Random(1), []
    for n_words, n_copies in ((120, 150), (40, 20), (9, 15), (300, 6), (20_000, 2)):
        original = generate_words(rng, n_words)
        texts += [edited(rng, original, rng.randrange(5)) for _ in range(n_copies)]
    sliding_window_source = generate_words(rng, 200)
    texts += [sliding_window_source[start : start + 100] for start in range(0, 100, 4)]
    texts += [generate_words(rng, rng.randrange(1, 12), 4) for _ in range(80)] + [
        generate_words(rng, 50) for _ in range(20)
    ]
    numbers = list(map(str, range(30)))
    texts += [numbers[:12], numbers[:11], numbers[:10], numbers[15:29], numbers[15:27]]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one two",
        "ONE\tTWO",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    rows += [(1000 + i, text) for i, text in enumerate(edge_cases)]
    return rows + [
        rows[0],
        (rows[1][0], "another text with the same id"),
        (None, rows[2][1]),
        (None, "no id"),
    ]


def brute_force(rows, shingle_size, threshold):
    def get_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    shingle_sets = [get_shingles(text) for _, text in rows]
    min_similarity = Fraction(str(threshold))

    def are_linked(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and overlap >= min_similarity * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    components = brute_force_components([doc_id for doc_id, _ in rows], are_linked)
    return Counter(
        (row[0], len(shingles), component_id, n_links)
        for row, shingles, (n_links, component_id) in zip(
            rows, shingle_sets, components
        )
    )


def test_jaccard_join_matches_brute_force(spark):
    rows = corpus()
    docs = table(spark, rows).withColumns(
        {name: lit("clash") for name in ("node", "batch", "n_shingles")}
    )
    assert row_multiset(
        jaccard.jaccard_join(docs, 3, 0.9, count_links=True)
    ) == brute_force(rows, 3, 0.9)


@pytest.mark.parametrize("count_links", [True, False])
def test_small_batches_and_blocks_do_not_drop_or_duplicate_links(
    spark, set_limit, count_links
):
    set_limit(jaccard.BATCH_BYTES, 40_000)
    set_limit(jaccard.MAX_TASKS, 3)
    set_limit(jaccard.BLOCK_SHINGLES, 10_000)
    rows = corpus()
    expected = Counter(
        row[: 3 + count_links] for row in brute_force(rows, 2, 0.7).elements()
    )
    assert (
        row_multiset(
            jaccard.jaccard_join(table(spark, rows), 2, 0.7, count_links=count_links)
        )
        == expected
    )


def test_shuffle_volume_scales_linearly_with_near_duplicates(
    spark, set_limit, monkeypatch
):
    set_limit(jaccard.BLOCK_SHINGLES, 50 * 1024)
    tile_row_counts = []
    original_link_tiles = linkage.link_tiles
    words = list(map(str, range(200)))
    monkeypatch.setattr(
        linkage,
        "link_tiles",
        lambda tiles, pairs: tile_row_counts.append(tiles.count())
        or original_link_tiles(tiles, pairs),
    )

    def count_shuffled_sets(n_copies):
        near_duplicates = [
            (
                doc_id,
                " ".join(
                    [*words[: doc_id % 200], f"own{doc_id}", *words[doc_id % 200 + 1 :]]
                ),
            )
            for doc_id in range(n_copies)
        ]
        below_threshold_doc = (
            n_copies,
            " ".join([*words, *(f"more{i}" for i in range(21))]),
        )
        tile_row_counts.clear()
        actual = jaccard.jaccard_join(
            table(spark, [*near_duplicates, below_threshold_doc]), 3, 0.9
        )
        assert row_multiset(actual.select("component_id")) == {
            (0,): n_copies,
            (n_copies,): 1,
        }
        return sum(tile_row_counts)

    assert count_shuffled_sets(2000) < 5 * count_shuffled_sets(500)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    words = generate_words(random.Random(2), 200)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-3])
    rows = [
        (5, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (9, text),
        (None, text),
        (5, "other"),
        (7, None),
        (8, None),
        (6, ""),
    ]
    deduplicated = jaccard.drop_near_duplicates(
        table(spark, rows).withColumn("node", lit(1))
    )
    assert row_multiset(deduplicated) == Counter(
        [
            (3, near_duplicate, 1),
            (5, "other", 1),
            (7, None, 1),
            (8, None, 1),
            (6, "", 1),
        ]
    )


def test_empty_table_has_no_links(spark):
    assert records(jaccard.jaccard_join(table(spark, []))) == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_join(table(spark, []), threshold=0)


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *zip(range(50), range(1, 51)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, leaf) for leaf in range(200, 299)),
    ]
    actual = linkage.connected_components(
        table(spark, edges + [(7, 7), (0, 1)], "node bigint, parent bigint")
    )
    assert row_multiset(actual) == Counter(
        (node, node // 100 * 100) for node in set(sum(edges, ())) if node % 100
    )


def test_small_graph_uses_one_checkpoint_and_matches_iterative_result(
    spark, set_limit, monkeypatch
):
    rng = random.Random(4)
    checkpoints = []
    original_settle = linkage.settle
    monkeypatch.setattr(
        linkage, "settle", lambda df: checkpoints.append(df) or original_settle(df)
    )
    nodes = [(False, f"{'aZé'[i % 3]}{i}") for i in range(80)] + [(True, None)]
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(50)] + [
        (nodes[-1], nodes[0])
    ] * 2
    node_type = "struct<unnamed: boolean, id: string>"
    edges = spark.createDataFrame(pairs, f"node {node_type}, parent {node_type}")
    single_pass_result = Counter(linkage.connected_components(edges).collect())
    assert len(checkpoints) == 1 and len(single_pass_result) > 40
    set_limit(ROWS_PER_TASK, 10)
    assert (
        Counter(linkage.connected_components(edges).collect()) == single_pass_result
        and len(checkpoints) > 3
    )


def test_connected_components_of_path_exceeding_task_row_limit(spark, set_limit):
    set_limit(ROWS_PER_TASK, 10)
    path = random.Random(5).sample(range(60), 60)
    actual = linkage.connected_components(
        table(spark, list(zip(path, path[1:])), "node bigint, parent bigint")
    )
    assert row_multiset(actual) == Counter((node, 0) for node in range(1, 60))


def test_label_members_uses_skew_join_for_many_exact_duplicates(spark, set_limit):
    aqe_config = {
        "advisoryPartitionSizeInBytes": 1000,
        "skewJoin.skewedPartitionThresholdInBytes": 1000,
    }
    for name, value in aqe_config.items():
        set_limit(Limit(f"spark.sql.adaptive.{name}", 0), value)
    set_limit(Limit("spark.sql.autoBroadcastJoinThreshold", 0), -1)
    members = materialize(
        spark.range(30_000, numPartitions=6).selectExpr(
            "id AS node", "least(id, 50) AS fingerprint"
        )
    )
    duplicate_groups = materialize(linkage.collapse_exact_duplicates(members))
    links = table(spark, [], "node long, parent long, n_links long")
    labelled = linkage.label_members(members, duplicate_groups, links)
    assert Counter(row.leader for row in labelled.collect())[
        50
    ] == 29_950 and "skew=true" in get_executed_plan(labelled)
