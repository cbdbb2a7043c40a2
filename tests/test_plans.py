"""Check the large-table scans and intermediate writes of jobs planned for large inputs."""

import pytest

from patronage.cli import jobs
from patronage.operators.splits import with_folds
from patronage.operators.walkforward import MAIN_WINDOWS
from patronage.plans.inputs import (
    WINDOW_KEY,
    build_backtest_customers,
    build_labelled_customers,
    load_shop_lines,
)
from patronage.runtime import ROWS_PER_TASK
from tests.support import to_pandas


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record the DataFrames that are checkpointed during the test."""
    dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return dfs


def test_fold_assignment_avoids_extra_feature_checkpoints(
    spark, data_root, set_limit, checkpointed
):
    set_limit(ROWS_PER_TASK, 50)
    args = (
        load_shop_lines(spark, str(data_root / "sf0.001")),
        MAIN_WINDOWS,
        ["monetary"],
    )
    actual = to_pandas(build_backtest_customers(*args), "window_id", "customer_id")
    assert sum("monetary" in df.columns for df in checkpointed) == 2

    expected = to_pandas(
        with_folds(build_labelled_customers(*args), WINDOW_KEY),
        "window_id",
        "customer_id",
    )
    assert len(actual) > 50 and list(actual) == list(expected)
    assert actual.select_dtypes(exclude=float).equals(
        expected.select_dtypes(exclude=float)
    )
