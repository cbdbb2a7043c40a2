"""Check pair counts against brute-force enumeration, along with their shuffle and materialization behaviour."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from patronage.operators import graph
from patronage.operators.graph import (
    PRODUCTS_PER_TILE,
    basket_graph,
    count_shared_baskets,
)
from patronage.operators.pairs import PAIRS_PER_BUCKET, count_pairs


@pytest.mark.parametrize("bucket_pairs, at_least", [(1 << 20, 1), (300, 3)])
def test_pair_counts_match_brute_force(spark, set_limit, bucket_pairs, at_least):
    set_limit(PAIRS_PER_BUCKET, bucket_pairs)
    rng = np.random.default_rng(51)
    baskets = [
        ("ab"[i % 2], sorted((rng.permutation(30)[: 1 + i % 11] ** 4).tolist()))
        for i in range(200)
    ]
    expected = Counter(
        (shop, *pair) for shop, nodes in baskets for pair in combinations(nodes, 2)
    )
    baskets_df = spark.createDataFrame(baskets, "shop string, nodes array<int>")
    actual = sorted(map(tuple, count_pairs(baskets_df, "shop", at_least).collect()))
    assert actual == sorted(
        (*pair, count) for pair, count in expected.items() if count >= at_least
    )
    for no_pairs_filter in ("size(nodes) = 1", "false"):
        assert count_pairs(baskets_df.filter(no_pairs_filter), "shop").collect() == []


def test_basket_graph_does_not_shuffle_pair_rows(spark):
    items_df = spark.range(60).selectExpr(
        "0 AS scope", "id div 6 AS basket_id", "id % 6 AS product_id", "id AS line_no"
    )
    edges_df = basket_graph(items_df, "scope").edges
    plan = edges_df._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("node_b" in line for line in exchanges)
    assert [edge.co_count for edge in edges_df.collect()] == [10] * 30


def test_large_basket_does_not_materialize_all_rare_pairs(
    spark, set_limit, monkeypatch
):
    set_limit(PRODUCTS_PER_TILE, 20)
    materialized, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    baskets = [
        range(21),
        [0, 1],
        [0, 1],
        *(range(start, start + 20) for start in range(100, 500, 20)),
    ]
    items = [
        (0, basket_id, node)
        for basket_id, nodes in enumerate(baskets)
        for node in nodes
    ]
    items_df = spark.createDataFrame(items, "scope int, basket_id int, node int")
    assert list(map(tuple, count_shared_baskets(items_df, "scope").collect())) == [
        (0, 0, 1, 3)
    ]
    assert max(df.count() for df in materialized) <= len(items)
