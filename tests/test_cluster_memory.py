"""Tests for the per-task memory use of clustering."""

from pyspark import SparkContext

from patronage.models.blocks import GroupedModels
from patronage.operators import clusters
from patronage.operators.rfm import RFM_MEASURES


def test_block_size_accounts_for_all_kmeans_initializations(spark, monkeypatch):
    block_sizes = []

    def fake_fit_kmeans(blocks, feature_spaces, k):
        block_sizes.extend(
            blocks.reduce(lambda block: (len(block.seeds),), tuple.__add__)["everyone"]
        )
        return {
            name: GroupedModels(columns, {}) for name, columns in feature_spaces.items()
        }

    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(clusters, "fit_kmeans", fake_fit_kmeans)
    measure_exprs = (f"id % 9 AS {name}" for name in RFM_MEASURES)
    clusters.with_clusters(
        spark.range(60_000).selectExpr(
            "id AS customer_id", "array(sin(id)) AS taste", *measure_exprs
        )
    )
    assert sum(block_sizes) == 60_000 and max(block_sizes) < 25_000
