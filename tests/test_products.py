import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from patronage.models import embedding as solver
from patronage.models.convergence import ConvergenceError
from patronage.models.embedding import PRODUCTS_PER_PARTITION, embed
from patronage.operators import neighbours
from patronage.operators.graph import PRODUCTS_PER_TILE, Graph, count_shared_baskets
from patronage.operators.neighbours import VECTORS_PER_CELL, nearest_neighbours
from patronage.plans import products
from patronage.runtime import ROWS_PER_TASK
from tests.support import (
    write_input_file,
    order_line,
    to_pandas,
    read_published,
    run_named_query,
)


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms >= 1e-6)


def dense_embedding(adjacency):
    u, singular_values, _ = np.linalg.svd(adjacency)
    rank = min(32, len(adjacency) - 1)
    return (
        normalize_rows(u[:, :rank] * np.sqrt(singular_values[:rank])),
        singular_values[:rank],
    )


def make_basket_items_df(spark, baskets):
    rows = [
        (1, basket_id, int(node))
        for basket_id, basket in enumerate(baskets)
        for node in basket
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["scope", "basket_id", "node"])
    )


@pytest.mark.parametrize("tile", [4, 256])
def test_pair_counts_match_brute_force_for_mixed_basket_sizes(spark, set_limit, tile):
    set_limit(PRODUCTS_PER_TILE, tile)
    rng = np.random.default_rng(2)
    baskets = [
        sorted(rng.choice(40, size, replace=False))
        for size in [*rng.integers(1, 7, 60), 40, 33, 25, 25]
    ]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    actual = count_shared_baskets(
        make_basket_items_df(spark, baskets), "scope"
    ).collect()
    assert {(row.node_a, row.node_b): row.co_count for row in actual} == {
        p: n for p, n in counts.items() if n >= 3
    }


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    large_df = spark.range(200_000).selectExpr(
        "1L AS scope", "100 + id % 2 AS basket_id", "id div 2 AS node"
    )
    actual = count_shared_baskets(
        make_basket_items_df(spark, [[5, 9], [5, 9, 70_000]]).union(large_df), "scope"
    ).collect()
    assert {(row.node_a, row.node_b): row.co_count for row in actual} == {
        (5, 9): 4,
        (5, 70_000): 3,
        (9, 70_000): 3,
    }


@pytest.fixture(scope="module")
def three_graphs(spark):
    rng = np.random.default_rng(3)
    # Besides its main component, the large graph has a disconnected low-weight pair and isolated nodes.
    large = np.pad(
        np.triu(3 * rng.random((250, 250)) * (rng.random((250, 250)) < 0.1), 1), (0, 5)
    )
    large[250, 251] = 0.5
    graphs = {
        "large": large + large.T,
        "path": np.eye(4, k=1) + np.eye(4, k=-1),
        "bare": np.zeros((3, 3)),
    }
    graphs["path"][0, 2] = graphs["path"][2, 0] = 0.3
    edges = [
        (scope, int(a), int(b), m[a, b])
        for scope, m in graphs.items()
        for a, b in zip(*np.nonzero(m))
    ]
    nodes = [
        (scope, f"p{node:03}", 5, node)
        for scope, matrix in graphs.items()
        for node in range(len(matrix))
    ]
    graph = Graph(
        "scope",
        spark.createDataFrame(
            pd.DataFrame(nodes, columns=["scope", "product_id", "n_baskets", "node"])
        ),
        spark.createDataFrame(
            pd.DataFrame(edges[::-1], columns=["scope", "node_a", "node_b", "ppmi"])
        ),
    )
    return graphs, graph


def test_embeddings_match_dense_svd_regardless_of_partitioning(three_graphs, set_limit):
    graphs, graph = three_graphs
    baseline = to_pandas(embed(graph).vectors.where("scope = 'large'"), "product_id")
    set_limit(PRODUCTS_PER_PARTITION, 60)
    actual = dict(list(to_pandas(embed(graph).vectors, "product_id").groupby("scope")))
    assert np.allclose(
        np.stack(actual["large"].embedding),
        np.stack(baseline.embedding),
        rtol=0,
        atol=1e-6,
    )
    for scope, adjacency in graphs.items():
        expected, singular_values = dense_embedding(adjacency)
        vectors = np.stack(actual[scope].embedding)
        assert actual[scope].singular_values.iloc[0] == pytest.approx(
            singular_values, rel=1e-3
        )
        assert np.abs(vectors @ vectors.T - expected @ expected.T).mean() < 1e-3
        assert vectors.any(axis=1).tolist() == expected.any(axis=1).tolist()


def test_embedding_raises_when_not_converged(three_graphs, monkeypatch):
    monkeypatch.setattr(solver, "_MAX_PASSES", 2)
    monkeypatch.setattr(solver, "_COLLECTED_SUMS", 1)
    with pytest.raises(ConvergenceError, match="embedding"):
        embed(three_graphs[1])


@pytest.mark.parametrize("limit, n_edges, n_dropped", [(2, 4, 5), (None, 8, 0)])
def test_basket_limit_is_optional_and_dropped_counts_are_published(
    spark, tmp_path, limit, n_edges, n_dropped
):
    lines = [
        order_line(1, f"{basket}{i}", "2011-01-01", stock_code=code, line_no=line_no)
        for basket in ("ABC", "DE")
        for i in range(5)
        for line_no, code in enumerate(basket)
    ]
    input_dir = write_input_file(tmp_path, "invoice_lines", lines)
    edges = to_pandas(
        products.product_copurchase_graph(spark, input_dir, tmp_path / "out", limit)
    )
    assert edges.ppmi.tolist() == pytest.approx([np.log(2)] * n_edges)
    assert read_published(tmp_path / "out", "basket_losses").iloc[0].tolist() == [
        0,
        25,
        n_dropped,
    ]


@pytest.mark.parametrize("size, cell", [(3, 1024), (300, 16)])
def test_neighbours_match_brute_force(spark, set_limit, size, cell):
    set_limit(VECTORS_PER_CELL, cell)
    set_limit(ROWS_PER_TASK, 200)
    rng = np.random.default_rng(4)
    vectors = normalize_rows(
        3 * rng.normal(size=(6, 8))[rng.integers(0, 6, size)]
        + rng.normal(size=(size, 8))
    )
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        [(f"p{i:03}", vector.tolist()) for i, vector in enumerate(vectors)],
        ["id", "vector"],
    )
    actual = to_pandas(nearest_neighbours(vectors_df), "id", "neighbour_rank")

    cosines = (vectors @ vectors.T).round(12) - 9 * np.eye(size)
    top_indices = np.argsort(-cosines, axis=1, kind="stable")[:, : min(5, size - 1)]
    assert actual.neighbour.tolist() == [f"p{i:03}" for i in top_indices.ravel()]
    assert actual.cosine.to_numpy() == pytest.approx(
        np.take_along_axis(cosines, top_indices, axis=1).ravel()
    )


def test_fraction_of_cells_probed_decreases_with_vocabulary_size(
    spark, set_limit, monkeypatch
):
    set_limit(VECTORS_PER_CELL, 32)
    probe_counts, original_met = [], neighbours._met

    def record_probes(query_batches, nodes, func, schema):
        if "cosine" in schema.names:
            probe_counts.append(
                query_batches.selectExpr("sum(size(guests))").first()[0]
            )
        return original_met(query_batches, nodes, func, schema)

    def measure_probed_fraction(size):
        vectors = normalize_rows(np.random.default_rng(5).normal(size=(size, 5)))
        probe_counts.clear()
        nearest_neighbours(
            spark.createDataFrame(
                pd.DataFrame({"id": range(size), "vector": vectors.tolist()})
            )
        )
        return sum(probe_counts) / (size * size / 32)

    monkeypatch.setattr(neighbours, "_met", record_probes)
    assert measure_probed_fraction(6400) < measure_probed_fraction(800) / 4


def test_taste_profiles_match_dense_reference(spark, data_root, tmp_path):
    input_dir = data_root / "sf0.001"
    lines = (
        run_named_query(input_dir, "clean_lines")
        .query("invoice_date < '2011-06-01'")
        .astype({"revenue": float})
    )
    vocabulary = (
        lines.groupby("stock_code")
        .invoice.nunique()
        .loc[lambda counts: counts >= 5]
        .index
    )
    edges = run_named_query(input_dir, "product_copurchase_graph").pivot(
        index="product_a", columns="product_b", values="ppmi"
    )
    embedding, _ = dense_embedding(
        edges.reindex(index=vocabulary, columns=vocabulary).fillna(0).to_numpy()
    )

    def build_spend_matrix(period_lines):
        totals = period_lines.pivot_table("revenue", "customer_id", "stock_code", "sum")
        return (
            totals.reindex(index=sorted(set(lines.customer_id)), columns=vocabulary)
            .fillna(0)
            .to_numpy()
        )

    full = build_spend_matrix(lines)
    recent = build_spend_matrix(lines.query("invoice_date >= '2011-03-02'"))
    all_windows_df = products.customer_taste_profiles(spark, str(input_dir), tmp_path)
    profiles = to_pandas(all_windows_df.where("window_id = 3"), "customer_id")
    assert profiles.full_count.tolist() == (full > 0).sum(axis=1).tolist()
    assert profiles.recent_count.tolist() == (recent > 0).sum(axis=1).tolist()
    cosines = (
        normalize_rows(full @ embedding) * normalize_rows(recent @ embedding)
    ).sum(axis=1)
    assert profiles.drift.to_numpy() == pytest.approx(1 - cosines, abs=2e-3)
    coverage = read_published(tmp_path, "taste_coverage").set_index("window_id").loc[3]
    assert (coverage.n_customers, coverage.recent_share) == pytest.approx(
        (len(full), recent.any(axis=1).mean())
    )
