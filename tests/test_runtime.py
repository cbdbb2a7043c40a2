import re
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from patronage.models.blocks import GLOBAL_GROUP, Blocks
from patronage.operators.ordering import with_ranks
from patronage.operators.snapshots import week_window_features
from patronage.plans import backtests, reports
from patronage.plans.inputs import load_grocery_lines_with_week
from patronage.runtime import (
    ROWS_PER_TASK,
    run_concurrently,
    materialize,
    release_checkpoint,
    get_checkpoint_dir,
    store,
)


def test_checkpoints_use_configured_directory(spark, tmp_path):
    original_dir = get_checkpoint_dir(spark)
    SparkSession.builder.config("spark.checkpoint.dir", str(tmp_path)).getOrCreate()
    try:
        retained_df = materialize(spark.range(5))
        released_df = materialize(spark.range(6))
        release_checkpoint(released_df)
        assert retained_df.count() == 5
    finally:
        SparkSession.builder.config("spark.checkpoint.dir", original_dir).getOrCreate()
    assert len({part_file.parent for part_file in tmp_path.rglob("part-*")}) == 1


def test_materialize_cleans_up_shuffle_files(spark):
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

    files_before = list_shuffle_files()
    counts_df = spark.range(100).selectExpr("id % 4 AS rest").groupBy("rest").count()
    materialized_df = materialize(counts_df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert (
        dict(materialized_df.collect())
        == dict(counts_df.collect())
        == dict.fromkeys(range(4), 25)
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_stored_size_includes_nested_strings(spark):
    stored = store(
        spark.range(10).selectExpr("struct(id, repeat('x', 1000) AS text) AS nested")
    )
    assert stored.n_rows == 10 and 10_000 < stored.n_bytes < 11_000


def test_task_retries_do_not_affect_results(spark, set_limit):
    set_limit(ROWS_PER_TASK, 50)

    def fail_first_attempt():
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise ConnectionError("executor lost, on purpose")

    def flaky_passthrough(batches):
        yield from batches
        fail_first_attempt()

    def flaky_sum(block):
        fail_first_attempt()
        return block.columns["place"].sum()

    ranked_df = with_ranks(
        spark.range(0, 200, 1, 2).mapInArrow(flaky_passthrough, "id bigint"),
        {"place": ["id"]},
    )
    assert sorted(ranked_df.collect()) == [(i, i + 1, 200) for i in range(200)]
    with Blocks(ranked_df, GLOBAL_GROUP, "id", ["place"]) as blocks:
        assert list(blocks.reduce(flaky_sum).values()) == [sum(range(201))]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "done") == [3, "done"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize(
    "job",
    [
        reports.rfm_metrics,
        reports.monthly_active_customers,
        backtests.walkforward_sequences,
    ],
)
def test_plans_scan_once_with_column_pruning_and_predicate_pushdown(
    spark, data_root, capsys, job
):
    job(spark, str(data_root / "sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "description" not in read_schema and "stock_code" not in read_schema
    assert re.search(r"PushedFilters: .*GreaterThan\(price,0.0\)", plan)
    assert "Join" not in plan and "SinglePartition" not in plan


def test_week_window_features_aggregate_before_exploding(spark, data_root, capsys):
    week_window_features(
        load_grocery_lines_with_week(spark, str(data_root / "sf0.001"))
    ).explain()
    plan_above_scan, _ = capsys.readouterr().out.split("FileScan")
    assert plan_above_scan.rindex("HashAggregate") > plan_above_scan.rindex("Generate")


def test_materialize_is_serializable_in_task_closure(spark):
    assert spark.sparkContext.parallelize([0], 1).map(
        lambda _: materialize.__name__
    ).collect() == ["materialize"]
