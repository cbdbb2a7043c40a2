"""Model quality thresholds, which are only meaningful with at least 500 test customers per window or context."""

import numpy as np
import pytest

from tests.support import job, rank_correlation, run_named_query


@pytest.fixture(scope="module")
def tables(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def customers(tables):
    features, labels, split = (
        run_named_query(tables, f"walkforward_{part}")
        for part in ("features", "labels", "split")
    )
    test_df = features.merge(labels).merge(split).query("fold == 'test'")
    return test_df[["window_id", "customer_id", "monetary", "actual_clv"]]


def beats_past_spend(df):
    forecast_corr, baseline_corr = (
        rank_correlation(df[col], df.actual_clv)
        for col in ("predicted_clv", "monetary")
    )
    return len(df) >= 500 and forecast_corr > baseline_corr


def has_informative_intervals(df, min_coverage_pct):
    coverage_pct = 100 * df.actual_clv.between(df.lower_bound, df.upper_bound).mean()
    return (
        coverage_pct >= min_coverage_pct
        and rank_correlation(df.upper_bound, df.actual_clv) >= 0.25
    )


@job("customer_value_scoring")
def test_scores_beat_baseline_at_first_cutoff_and_stay_stable_at_next(
    result, customers
):
    first, second = (df for _, df in result.groupby("score_date"))
    test_df = first.drop(columns="monetary").merge(customers.query("window_id == 5"))
    joined_df = first.merge(second, on="customer_id")
    assert beats_past_spend(test_df) and has_informative_intervals(test_df, 91)
    assert rank_correlation(joined_df.predicted_clv_x, joined_df.predicted_clv_y) > 0.7
    assert all(
        rank_correlation(df.buy_probability, df.recency) < -0.5
        for df in (first, second)
    )


@job(
    "hurdle_forecast",
    "forest_forecast",
    "ridge_log_forecast",
    "zero_inflated_lognormal_forecast",
)
def test_trained_models_beat_past_spend_in_every_window(result, customers):
    for _, df in (
        result.drop(columns="actual_clv").merge(customers).groupby("window_id")
    ):
        assert beats_past_spend(df)
        if "buy_probability" in df:
            assert df.buy_probability.mean() == pytest.approx(
                (df.actual_clv > 0).mean(), abs=0.07
            )
