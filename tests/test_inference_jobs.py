"""Check the hypothesis test and bootstrap jobs against reference SQL queries and NumPy resampling."""

import numpy as np
import pandas as pd
import pytest

from tests.support import job, norm_gini, run_named_query


@pytest.fixture(scope="module")
def tables(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def delivered(tables):
    """Return the first window's test customers with Hurdle and Monetary forecast columns."""
    forecasts = pd.read_parquet(tables / "backtest_forecasts.parquet").query(
        "fold == 'test' and window_id == 1"
    )
    pivoted = forecasts.pivot_table(
        "forecast", ["customer_id", "later_spend"], "model_name"
    )
    return pivoted[["Hurdle", "Monetary"]].reset_index()


def bootstrap_statistic(df, statistic):
    rng = np.random.default_rng(31)
    return np.array(
        [statistic(df.iloc[rng.integers(0, len(df), len(df))]) for _ in range(1000)]
    )


def assert_central_interval(interval, samples):
    assert (
        0.003 < np.mean(samples < interval.ci_low) < 0.06
        and 0.003 < np.mean(samples > interval.ci_high) < 0.06
    )


@job("bootstrap_ranking_intervals")
def test_ranking_intervals(result, delivered):
    df = delivered.dropna(subset="Hurdle")
    interval = result.set_index(["window_id", "metric"]).loc[1, "norm_gini"]
    assert interval.estimate == pytest.approx(norm_gini(df, "Hurdle", "later_spend"))
    assert_central_interval(
        interval,
        bootstrap_statistic(
            df, lambda sample: norm_gini(sample, "Hurdle", "later_spend")
        ),
    )


@job("bootstrap_model_difference")
def test_model_difference_matches_numpy_bootstrap(result, delivered):
    def compute_gini_diff(df):
        return norm_gini(df, "Hurdle", "later_spend") - norm_gini(
            df, "Monetary", "later_spend"
        )

    stats = result.set_index("window_id").loc[1]
    diffs = bootstrap_statistic(delivered.dropna(), compute_gini_diff)
    assert stats.difference == pytest.approx(compute_gini_diff(delivered.dropna()))
    assert stats.boot_std == pytest.approx(diffs.std(), rel=0.2)
    assert stats.p_not_better == pytest.approx(np.mean(diffs <= 0), abs=0.06)


@job("best_model_tests")
def test_paired_t_tests_compare_best_model_with_others(result, tables):
    ginis = run_named_query(tables, "forecast_ranking_metrics").pivot_table(
        "norm_gini", "window_id", "model_name"
    )
    best_model = ginis.mean().idxmax()
    assert len(result) > 1 and best_model not in set(result.model_name)
    for stats in result.itertuples():
        diffs = (ginis[best_model] - ginis[stats.model_name]).dropna()
        assert (stats.delta, stats.t_stat) == pytest.approx(
            (diffs.mean(), diffs.mean() / diffs.sem())
        )


@job("segment_value_tests")
def test_segments_differ_in_future_value(result, tables):
    for window_id, window in run_named_query(tables, "window_segments").groupby(
        "window_id"
    ):
        stats = result.set_index("window_id").loc[window_id]
        values = window.actual_clv.astype(float)
        n = len(window)
        clv_df = pd.DataFrame({"values": values, "ranks": values.rank()})
        value_eta_sq, rank_eta_sq = (
            clv_df.groupby(window.rfm_segment).transform("mean").var() / clv_df.var()
        )
        assert stats.f_stat == pytest.approx(
            value_eta_sq / (1 - value_eta_sq) * (n - 5) / 4
        )
        assert (
            stats.h_stat == pytest.approx((n - 1) * rank_eta_sq) and stats.h_p < 0.001
        )
