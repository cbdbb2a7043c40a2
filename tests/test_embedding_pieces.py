"""Tests for edge chunking, which limits how much data the embedding solver passes to a task at once."""

import numpy as np
import pytest

from patronage.models import embedding


def make_edges_df(spark, n_nodes, edge_condition):
    pairs_df = spark.range(n_nodes * n_nodes).selectExpr(
        "0 AS scope", f"id div {n_nodes} AS node_a", f"id % {n_nodes} AS node_b"
    )
    return pairs_df.filter(edge_condition).selectExpr(
        "*", "2 + sin(node_a * node_b + node_a + node_b) AS ppmi"
    )


def test_dense_graph_is_stored_in_bounded_chunks(spark):
    _, tiles_df = embedding._build_edge_tiles(
        make_edges_df(spark, 700, "node_a != node_b"), "scope", {0: 700}
    )
    max_chunk_size, total_edges = tiles_df.selectExpr(
        "max(size(rows))", "sum(size(rows))"
    ).first()
    assert max_chunk_size <= 1 << 18 and total_edges == 700 * 699


def test_eigenvectors_are_independent_of_chunk_size(spark, set_limit):
    edges_df = make_edges_df(spark, 90, "node_a != node_b AND node_a * node_b % 7 > 1")
    set_limit(embedding.PRODUCTS_PER_PARTITION, 40)

    def compute_vectors():
        vectors_df, _ = embedding._solve_eigenvectors(edges_df, "scope", {0: 90})
        return np.array([row.vector for row in vectors_df.orderBy("node").collect()])

    expected = compute_vectors()
    set_limit(embedding.EDGES_PER_CHUNK, 37)
    assert expected.shape == (
        90,
        embedding.DIMENSIONS,
    ) and compute_vectors() == pytest.approx(expected, abs=1e-6)
