"""Tests for the storage, memory use and cleanup of block passes on the driver and executors."""

import gc
import pickle
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD, SparkContext, TaskContext

from patronage.models.blocks import (
    GLOBAL_GROUP,
    Blocks,
    GroupedModels,
    with_predictions,
)
from patronage.models.boosting import BoostingParams, Target, fit_boosted
from patronage.models.histograms import Scales, encode
from patronage.models.losses import SquaredError
from patronage.runtime import ROWS_PER_TASK, get_checkpoint_dir
from patronage.sources.files import find


@pytest.fixture
def blocks(spark, set_limit):
    set_limit(ROWS_PER_TASK, 25)
    with Blocks(
        spark.range(500), "id < 170", "id", ["id"], fill_cores=False
    ) as grouped_blocks:
        yield grouped_blocks


def test_extensions_are_checkpointed_only_on_settle_and_survive_cache_loss(
    spark, blocks
):
    def list_checkpoints():
        return set(find(spark, get_checkpoint_dir(spark), "*/rdd-*"))

    initial_checkpoints = list_checkpoints()
    for step in range(1, 11):
        blocks.extend(lambda block: {"id": block.columns["id"] + 1})
        if step in (7, 9):
            blocks.settle()
        totals = blocks.reduce(lambda block: block.columns["id"].sum())
        assert totals == {
            True: sum(range(170)) + 170 * step,
            False: sum(range(170, 500)) + 330 * step,
        }
        assert len(list_checkpoints() - initial_checkpoints) == (step >= 7)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)


def test_large_results_are_combined_on_executors(blocks):
    def combine(left, right):
        return left[0] + right[0], left[1] or right[1] or TaskContext.get() is None

    totals = blocks.reduce(
        lambda block: (len(block.seeds), False), combine, n_bytes=48 << 20
    )
    assert totals == {True: (170, False), False: (330, False)}


def test_large_models_are_serialized_one_group_at_a_time(spark):
    tables = {group: np.full(1 << 19, float(group)) for group in range(12)}
    models = {
        group: lambda matrix, table=table: table[: len(matrix)]
        for group, table in tables.items()
    }
    with_predictions(spark.range(1), "id", {"value": GroupedModels(["id"], {})})
    tracemalloc.start()
    predictions_df = with_predictions(
        spark.range(13), "id", {"value": GroupedModels(["id"], models)}
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < sum(table.nbytes for table in tables.values()) / 2
    assert dict(predictions_df.collect()) == {group: group for group in tables} | {
        12: None
    }


def test_reduce_cleans_up_shuffle_files(spark, blocks):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    blocks.reduce(lambda block: 0)
    initial_files = list_shuffle_files()
    assert blocks.reduce(lambda block: len(block.seeds), n_bytes=48 << 20) == {
        True: 170,
        False: 330,
    }
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files


def test_large_group_is_split_across_cores_and_small_group_stays_in_one_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    with Blocks(
        spark.range(300_000), "id < 90000", "id", ["id"], fill_cores=False
    ) as grouped_blocks:
        partition_ids = grouped_blocks.reduce(
            lambda block: {TaskContext.get().partitionId()}, set.union
        )
        assert partition_ids == {False: set(range(7)), True: {7}}
        assert grouped_blocks.reduce(lambda block: len(block.seeds)) == {
            False: 210_000,
            True: 90_000,
        }


def test_sparse_partial_sums_are_compressed_before_shuffle(blocks, monkeypatch):
    record_sizes = []
    original_partition_by = RDD.partitionBy

    def spy_partition_by(partials, *args):
        record_sizes.extend(
            partials.map(lambda entry: len(pickle.dumps(entry))).collect()
        )
        return original_partition_by(partials, *args)

    def build_histogram(block):
        return {
            block.group: np.bincount(block.columns["id"].astype(int), minlength=100_000)
        }

    monkeypatch.setattr(RDD, "partitionBy", spy_partition_by)
    assert blocks.reduce_each(
        build_histogram, {True: np.sum, False: np.argmax}, 48 << 20
    ) == {True: 170, False: 170}
    assert max(record_sizes) < 20_000


def test_large_block_is_stored_in_small_records_and_reassembled(spark):
    def check_block(block):
        return np.array_equal(
            block.columns["table"], np.outer(range(7), block.columns["id"])
        ), len(block.seeds)

    with Blocks(
        spark.range(90_000), GLOBAL_GROUP, "id", ["id"], fill_cores=False
    ) as global_blocks:
        global_blocks.extend(
            lambda block: {
                "table": np.outer(range(7), block.columns["id"]),
                "none": np.zeros(0),
            }
        )
        global_blocks.settle()
        assert global_blocks.reduce(check_block) == {"everyone": (True, 90_000)}
        assert (
            global_blocks._stored.map(lambda record: len(pickle.dumps(record))).max()
            < 1_100_000
        )


def test_fit_is_pickled_once_across_passes(spark, set_limit):
    pickle_calls = []

    class PickleCountingLoss(SquaredError):
        def __reduce__(self):
            pickle_calls.append(self)
            return SquaredError, ()

    set_limit(ROWS_PER_TASK, 100)
    target = Target(
        ["id"],
        "id",
        PickleCountingLoss(),
        held_back="false",
        settings=BoostingParams(max_trees=2),
    )
    model = fit_boosted(spark.range(200), GLOBAL_GROUP, "id", {"only": target})[
        "only"
    ].models["everyone"]
    assert len(model.trees) == 2 and len(pickle_calls) == 1


def test_workers_exclude_imported_libraries_from_gc_scans(blocks):
    is_scanned = blocks.reduce(
        lambda block: any(obj is vars(np) for obj in gc.get_objects()), max
    )
    assert is_scanned == {True: False, False: False}


def test_encode_stores_indicator_columns_in_one_byte_per_row(spark):
    passthrough_cols = ["id % 2 = 0", "true", "id % 3 / 2"]
    scales = {
        "everyone": Scales(
            np.array([[-1.0, 60.0, 60.0]]), np.array([1 << 20], np.int32)
        )
    }
    with Blocks(
        spark.range(60), GLOBAL_GROUP, "id", ["id", *passthrough_cols], fill_cores=False
    ) as global_blocks:
        encode(global_blocks, ["id"], scales, passthrough_cols)
        actual = global_blocks.reduce(
            lambda block: [
                (block.columns[name].nbytes, block.columns[name].sum())
                for name in passthrough_cols
            ]
        )
    assert actual == {"everyone": [(60, 30), (60, 60), (480, 30)]}
