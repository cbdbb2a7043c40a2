import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from patronage.models.blocks import GLOBAL_GROUP, Blocks, with_predictions
from patronage.models.boosting import BoostingParams, Target, fit_boosted
from patronage.models.hurdle import fit_hurdle
from patronage.models.kmeans import fit_kmeans
from patronage.models.linear import fit_linear
from patronage.models.losses import LogLoss, PinballLoss, sigmoid
from patronage.runtime import ROWS_PER_TASK
from tests.support import to_pandas


def make_customer_df(spark, **columns):
    return spark.createDataFrame(
        pd.DataFrame(columns).rename_axis("customer_id").reset_index()
    )


def get_single_model(fitted):
    (model,) = fitted.models.values()
    return model


def test_share_runs_each_function_in_a_separate_task(spark):
    def describe_block(block):
        return block.group, len(block.seeds), TaskContext.get().partitionId()

    df = spark.range(200).selectExpr("id", "if(id < 10, 'few', 'many') AS group")
    with Blocks(df, "group", "id", ["id"]) as blocks:
        results = blocks.share(
            [
                ("many", describe_block),
                ("few", describe_block),
                ("many", describe_block),
            ]
        )
    assert results == [("many", 190, 0), ("few", 10, 1), ("many", 190, 2)]


def test_reduce_aggregates_across_blocks_and_is_repeatable_after_unpersist(
    spark, set_limit
):
    set_limit(ROWS_PER_TASK, 25)
    df = spark.range(1000).selectExpr(
        "id", "int(id < 900) AS group", "if(id = 5, NULL, id) AS x"
    )
    with Blocks(df, "group", "id", ["x"]) as blocks:
        assert blocks.reduce(lambda block: len(block.seeds), max)[1] < 60
        cached_seeds = blocks.reduce(
            lambda block: [block.seeds.tolist()], lambda acc, x: acc + x
        )
        totals = blocks.reduce(lambda block: {"x": block.columns["x"].sum()})
    assert totals == {0: {"x": sum(range(900, 1000))}, 1: {"x": sum(range(900)) - 5}}
    assert (
        blocks.reduce(lambda block: [block.seeds.tolist()], lambda acc, x: acc + x)
        == cached_seeds
    )


def test_least_squares_returns_minimum_norm_solution_and_ignores_constant_features(
    spark, set_limit
):
    set_limit(ROWS_PER_TASK, 30)
    a, b, noise = np.random.default_rng(5).normal(size=(3, 100))
    df = make_customer_df(
        spark, a=1e6 + a, twin=2 * a, b=b, constant=0.1, y=3 * a - b + noise
    )
    model = get_single_model(
        fit_linear(df, GLOBAL_GROUP, "customer_id", ["a", "twin", "b", "constant"], "y")
    )
    z_scores = np.column_stack([(x - x.mean()) / x.std() for x in (a, a, b)])
    assert model.slopes == pytest.approx(
        [*np.linalg.lstsq(z_scores, 3 * a - b + noise, rcond=1e-8)[0], 0]
    )


def test_least_squares_is_numerically_stable_with_extreme_outlier(spark):
    a, b = np.append(
        np.random.default_rng(5).normal(size=(2, 500)), [[3e8], [5e8]], axis=1
    )
    model = get_single_model(
        fit_linear(
            make_customer_df(spark, a=a, b=b, y=1 + 2 * a - b),
            GLOBAL_GROUP,
            "customer_id",
            ["a", "b"],
            "y",
        )
    )
    assert model(np.array([[1.0, 0.0], [0.0, 2.0]])) == pytest.approx([3, -1], abs=1e-5)


def test_ridge_penalty_matches_brute_force_leave_one_out_cv(spark):
    rng = np.random.default_rng(6)
    penalties = [0.01, 1, 10, 100]
    x = rng.normal(size=(25, 6))
    y = x[:, 0] + rng.normal(size=25)
    z_scores = (x - x.mean(axis=0)) / x.std(axis=0)
    design = np.column_stack([np.ones(25), z_scores])

    def compute_loocv_error(penalty):
        def compute_residual(i):
            x_train = np.delete(design, i, axis=0)
            y_train = np.delete(y, i)
            return y[i] - design[i] @ np.linalg.solve(
                x_train.T @ x_train + np.diag([0] + [penalty] * 6), x_train.T @ y_train
            )

        return sum(compute_residual(i) ** 2 for i in range(25))

    df = make_customer_df(spark, y=y, **dict(zip("abcdef", x.T)))
    model = get_single_model(
        fit_linear(df, GLOBAL_GROUP, "customer_id", list("abcdef"), "y", penalties)
    )
    assert model.penalty == min(penalties, key=compute_loocv_error)
    assert model.left_out_error(x, y) == pytest.approx(
        compute_loocv_error(model.penalty)
    )


@pytest.fixture(scope="module")
def opposite_groups(spark):
    """Build two groups whose labels depend on the same two-feature interaction with opposite signs."""
    rng = np.random.default_rng(7)
    x = rng.random((8000, 3))
    sign = np.repeat([1, -1], 4000)
    signal = 4 * sign * x[:, 0] * (x[:, 1] > 0.5)
    bought = rng.random(8000) < sigmoid(signal)
    df = make_customer_df(
        spark,
        sign=sign,
        a=x[:, 0],
        b=x[:, 1],
        c=x[:, 2],
        y=signal + rng.normal(size=8000),
        bought=bought,
    )
    x_test = rng.random((2000, 3))
    return (
        df.selectExpr("*", "customer_id % 7 = 0 AS held_back"),
        x_test,
        4 * x_test[:, 0] * (x_test[:, 1] > 0.5),
    )


def test_boosting_learns_means_odds_and_quantiles_per_group(opposite_groups):
    df, x_test, signal = opposite_groups
    targets = {
        "mean": Target(("a", "b", "c"), "y"),
        "odds": Target(("a", "b", "c"), "bought", LogLoss()),
        "upper": Target(("a", "b", "c"), "y", PinballLoss(0.9)),
        "noise": Target(("c",), "y", settings=BoostingParams(learning_rate=0.3)),
        "nobody": Target(("a",), "y", among="a > 2"),
    }
    fitted = fit_boosted(df, "sign", "customer_id", targets)
    for sign in (1, -1):
        assert np.abs(fitted["mean"].models[sign](x_test) - sign * signal).mean() < 0.12
        assert (
            np.abs(
                sigmoid(fitted["odds"].models[sign](x_test)) - sigmoid(sign * signal)
            ).mean()
            < 0.04
        )
        assert (
            np.abs(fitted["upper"].models[sign](x_test) - sign * signal - 1.2816).mean()
            < 0.25
        )
        assert len(fitted["noise"].models[sign].trees) < len(
            fitted["mean"].models[sign].trees
        )
    assert (
        with_predictions(df, "sign", fitted)
        .where("nobody IS NOT NULL OR mean IS NULL")
        .isEmpty()
    )


def test_incremental_margins_match_full_ensemble_predictions(spark):
    x = np.random.default_rng(15).random((3000, 2))
    y = np.sin(9 * x[:, 0]) * x[:, 1]
    target = Target(
        ["a", "b"],
        "y",
        held_back="customer_id < 500",
        settings=BoostingParams(120, learning_rate=0.02),
    )
    df = make_customer_df(spark, a=x[:, 0], b=x[:, 1], y=y)
    model = get_single_model(
        fit_boosted(df, GLOBAL_GROUP, "customer_id", {"slow": target})["slow"]
    )
    assert len(model.trees) == 120 and model.errors[-1] == pytest.approx(
        np.mean((model(x) - y)[:500] ** 2), rel=1e-5
    )


def test_hurdle_forecasts_are_null_without_buyers(spark):
    df = make_customer_df(
        spark,
        group=1,
        x=np.arange(20.0),
        actual_clv=0.0,
        fold=["test", "fit"] * 10,
        held_back=False,
    )
    forecasts = to_pandas(fit_hurdle(df, "group", {"only": ["x"]}).forecasts(df))
    assert len(forecasts) == 10
    assert (
        forecasts[["buy_probability", "mu", "correction", "predicted_clv"]]
        .isna()
        .all(axis=None)
    )


def test_kmeans_recovers_separated_clusters_and_handles_few_distinct_points(spark):
    rng = np.random.default_rng(11)
    true_labels = np.append(rng.integers(0, 5, 2999), 5)
    points = 12 * np.eye(6)[true_labels] * np.where(true_labels == 5, 20, 1)[
        :, None
    ] + rng.normal(size=(3000, 6))
    df = make_customer_df(spark, coin=true_labels % 2, **dict(zip("abcdef", points.T)))
    with Blocks(df, GLOBAL_GROUP, "customer_id", [*"abcdef", "coin"]) as blocks:
        fitted = fit_kmeans(blocks, {"wide": "abcdef", "narrow": ["coin"]}, 6)
    clusters = get_single_model(fitted["wide"])(points)
    assert len(set(clusters)) == len(set(zip(clusters, true_labels))) == 6
    assert len(set(get_single_model(fitted["narrow"])(true_labels[:, None] % 2))) == 2
