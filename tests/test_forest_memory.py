"""Tests for the data retained on and sent to the driver when fitting forests."""

import gc
import pickle
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from patronage.models.blocks import GLOBAL_GROUP, Blocks


@pytest.fixture
def rows(spark):
    return spark.range(1500).selectExpr(
        "id", "id % 3 AS shop", "sin(id) AS a", "cos(3 * id) AS b", "a * b + shop AS y"
    )


def test_large_closure_broadcasts_are_destroyed_after_each_pass(rows, monkeypatch):
    lookup_table = np.arange(300_000)
    broadcasts = []
    original_broadcast = SparkContext.broadcast

    def sum_block(block):
        return {"total": lookup_table[block.columns["id"].astype(int)].sum()}

    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: broadcasts.append(original_broadcast(*args)) or broadcasts[-1],
    )
    with Blocks(rows, GLOBAL_GROUP, "id", ["id"]) as blocks:
        for n_bytes in (1, 48 << 20):
            assert blocks.reduce_each(sum_block, {"total": int}, n_bytes) == {
                "total": sum(range(1500))
            }
    assert len(broadcasts) == 2 and not any(
        Path(broadcast._path).exists() for broadcast in broadcasts
    )
