import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from patronage.operators.combine import join_lookup
from patronage.operators.ordering import (
    quantile_position,
    ntile_bucket,
    quantile_bucket,
    quantiles,
    with_ranks,
    with_running_totals,
    top_n_per_group,
)
from patronage.runtime import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import to_pandas


@pytest.fixture(scope="module")
def skewed():
    """Build skewed data with a hot key, a null key, a single-row group and about half of the values tied at 0."""
    rng = np.random.default_rng(1)
    groups = [
        *rng.choice(np.array(["hot", "cold", None]), 599, p=[0.8, 0.1, 0.1]),
        "single",
    ]
    values = rng.integers(-40, 40, 600) * rng.integers(0, 2, 600) / 4
    return pd.DataFrame({"id": np.arange(600), "group": groups, "value": values})


@pytest.fixture(params=[7, 100, 100_000])
def rows(request, spark, skewed, set_limit):
    set_limit(ROWS_PER_TASK, request.param)
    return spark.createDataFrame(skewed)


def test_ranks_match_pandas(rows, skewed):
    result = to_pandas(
        with_ranks(
            rows, {"place": [desc("value"), "id"]}, ["group"], ties={"place": "value"}
        ),
        "id",
    )
    values = skewed.groupby("group", dropna=False).value
    for column, method in (
        ("place", "first"),
        ("mid_place", "average"),
        ("last_place", "max"),
    ):
        assert (
            result[column].tolist()
            == values.rank(method=method, ascending=False).tolist()
        )
    assert result.n.tolist() == values.transform("size").tolist()


def test_running_totals_accumulate_across_partitions(rows, skewed):
    result = to_pandas(with_running_totals(rows, ["id"], {"so_far": "value"}), "id")
    assert result.so_far.tolist() == skewed.value.cumsum().tolist()
    assert set(result.so_far_total) == {skewed.value.sum()}


def test_quantiles_interpolate_linearly(rows, skewed):
    levels = {"low": 0, "tenth": 0.1, "upper": 0.93, "high": 1}
    result = quantiles(
        rows,
        "value",
        {name: quantile_position(level) for name, level in levels.items()},
        ["group"],
    ).collect()
    assert len(result) == 4
    for group, *actual in result:
        values = skewed.value[skewed.group.fillna("") == (group or "")]
        assert actual == pytest.approx(np.quantile(values, list(levels.values())))


def test_hot_key_is_spread_across_partitions(spark, set_limit):
    set_limit(ROWS_PER_TASK, 20)
    tied_df = spark.range(4000).selectExpr("id", "0 AS group", "0 AS value")
    ranked_df = with_ranks(tied_df, {"place": ["value", "id"]}, ["group"])
    partition_sizes = to_pandas(
        ranked_df.select("place", spark_partition_id().alias("task"))
    ).task.value_counts()
    assert partition_sizes.sum() == 4000 and partition_sizes.max() < 1000


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_with_small_and_large_n(spark, count):
    df = spark.range(4000).selectExpr("id", "int(id = 0) AS group")
    top_rows = to_pandas(
        top_n_per_group(df, ["group"], [desc("id")], count, "place"), "group", "place"
    )
    assert top_rows.id.tolist() == [*range(3999, 3999 - count, -1), 0]


def test_ntile_and_quantile_buckets_match_reference_sql(spark):
    ranks_df = spark.range(1, 40).selectExpr(
        "id AS n", "explode(sequence(1L, id)) AS place"
    )
    comparison_df = ranks_df.selectExpr(
        f"{ntile_bucket('place', 5)} = ntile(5) OVER (PARTITION BY n ORDER BY place) AS equal",
        f"{quantile_bucket('place', 10)} = greatest(1, ceil(try_divide(10 * (place - 1), n - 1))) AS cut",
    )
    assert comparison_df.where("NOT (equal AND cut)").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(spark, skewed, set_limit, how):
    set_limit(BROADCAST_BYTES, 0)
    set_limit(ROWS_PER_TASK, 50)
    fact_df = spark.createDataFrame(skewed)
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('single', 2), ('unused', 3) AS t(group, code)"
    )
    joined_df = join_lookup(fact_df, lookup_df, ["group"], how)
    pd.testing.assert_frame_equal(
        to_pandas(joined_df, "id"),
        to_pandas(fact_df.join(lookup_df, "group", how), "id"),
    )
