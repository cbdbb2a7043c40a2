"""End-to-end tests for model training jobs: holdout accuracy and consistency with published outputs."""

import math

import numpy as np
import pytest
from patronage.operators.walkforward import BASE_FEATURES
from patronage.plans import evaluation, scoring
from tests.support import (
    job,
    norm_gini,
    to_pandas,
    read_published,
    rank_correlation,
    run_named_query,
)

FORECAST_JOBS = [
    "repeat_purchase_forecast",
    "linear_forecast",
    "ridge_log_forecast",
    "forest_forecast",
    "tuned_boosted_forecast",
    "hurdle_forecast",
    "zero_inflated_lognormal_forecast",
    "tuned_hurdle_forecast",
]


@pytest.fixture(scope="module")
def tables(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def customers(tables):
    features, labels, split = (
        run_named_query(tables, f"walkforward_{part}")
        for part in ("features", "labels", "split")
    )
    return features.merge(labels).merge(split)


@job(*FORECAST_JOBS)
def test_forecasts_rank_unseen_customers(result, customers):
    test_df = customers.query("fold == 'test' and window_id <= 3")
    assert (
        len(result.merge(test_df))
        == len(result)
        == len(test_df) * (2 if "variant" in result else 1)
    )
    assert (result.predicted_clv >= 0).all() and np.isfinite(result.predicted_clv).all()
    for _, window in result.groupby("window_id"):
        assert rank_correlation(window.predicted_clv, window.actual_clv) > 0.3


@job("linear_forecast")
def test_linear_forecast_matches_least_squares(result, output, customers):
    window = customers.query("window_id == 2").fillna(0).sort_values("customer_id")
    design = np.column_stack([np.ones(len(window)), window[list(BASE_FEATURES)]])
    is_train = window.fold != "test"
    expected = (
        design[~is_train]
        @ np.linalg.lstsq(design[is_train], window.actual_clv[is_train])[0]
    )
    forecasts = result.query("window_id == 2").sort_values("customer_id")
    assert forecasts.predicted_clv.to_numpy() == pytest.approx(
        np.maximum(expected, 0), rel=1e-6
    )
    metrics = output("linear_metrics").set_index("window_id")
    assert metrics.norm_gini[2] == pytest.approx(
        norm_gini(forecasts, "predicted_clv", "actual_clv")
    )


@job("hurdle_forecast")
def test_hurdle_forecast_is_product_of_stages(result):
    assert np.allclose(
        result.predicted_clv,
        result.buy_probability * np.expm1(result.mu) * result.correction,
    )
    assert result.buy_probability.mean() == pytest.approx(
        (result.actual_clv > 0).mean(), abs=0.07
    )


@job("tuned_boosted_forecast")
def test_tuning_selects_trial_with_lowest_cv_error(result, output):
    trials = (
        output("boosting_trials")
        .sort_values(["cv_error", "trial"])
        .groupby(["window_id", "variant"])
    )
    assert set(trials.size()) == {20}
    assert (
        result.groupby(["window_id", "variant"]).best_trial.max().to_dict()
        == trials.trial.first().to_dict()
    )


@job("tuned_hurdle_forecast")
def test_hurdle_stages_are_tuned_on_separate_metrics(result, output):
    trials = output("hurdle_trials")
    selected = result.groupby(["window_id", "variant"]).first()
    assert set(trials.groupby(["window_id", "variant", "stage"]).size()) == {15}
    assert (
        trials.learning_rate.between(0.01, 0.2).all()
        and trials.max_leaves.between(15, 80).all()
    )
    assert trials.learning_rate.nunique() == 15 and (2**trials.max_depth >= 15).all()
    for stage, metric, ascending in (
        ("buy", "cv_auc", False),
        ("spend", "cv_error", True),
    ):
        sorted_trials = trials[trials.stage == stage].sort_values(
            ["cv_score", "trial"], ascending=[ascending, True]
        )
        best = sorted_trials.groupby(["window_id", "variant"]).first()
        assert selected[
            f"{stage}_trial"
        ].tolist() == best.trial.tolist() and np.allclose(
            selected[metric], best.cv_score
        )
    assert selected.cv_auc.between(0.7, 0.95).all()
    assert np.allclose(
        result.predicted_clv,
        result.buy_probability * np.expm1(result.mu) * result.correction,
    )


@job("tuned_boosted_forecast", "tuned_hurdle_forecast")
def test_tuned_models_beat_past_spend_in_every_window(result, customers):
    for _, df in result.merge(customers).groupby(["window_id", "variant"]):
        assert rank_correlation(df.predicted_clv, df.actual_clv) > rank_correlation(
            df.monetary, df.actual_clv
        )


@job("hurdle_stage_diagnostics")
def test_stage_diagnostics_report_buyer_counts_and_acceptable_auc(result, customers):
    n_buyers = (
        customers.query("fold == 'test' and window_id <= 3 and actual_clv > 0")
        .groupby("window_id")
        .size()
    )
    assert (
        result.set_index("window_id").n_buyers.to_dict() == n_buyers.to_dict()
        and result.auc_roc.min() > 0.7
    )


@job("repeat_purchase_forecast")
def test_order_values_are_consistent_with_published_parameters(
    result, output, customers
):
    df = (
        result.merge(customers)
        .merge(output("repeat_purchase_parameters"))
        .query("frequency > 1")
    )
    n_repeat_orders = df.frequency - 1
    expected = (
        df.p
        * (df.v + n_repeat_orders * df.avg_order_value)
        / (df.p * n_repeat_orders + df.q - 1)
    )
    assert (
        np.allclose(df.expected_order_value, expected)
        and not df.purchase_fit_failed.any()
    )


@job("linear_forecast")
def test_leaderboard_includes_model_from_output_folder(
    spark, tables, outputs, name, output
):
    leaderboard = to_pandas(
        evaluation.model_leaderboard(spark, str(tables), outputs / name)
    ).set_index("model_name")
    assert leaderboard.gini_mean["own linear"] == pytest.approx(
        output("linear_metrics").norm_gini.mean()
    )


@job("customer_value_scoring")
def test_saved_model_scores_without_retraining(
    spark, tables, outputs, name, result, customers, monkeypatch
):
    first, second = (
        df.sort_values("value_rank", ignore_index=True)
        for _, df in result.groupby("score_date")
    )
    window = customers.query("window_id == 5")
    assert len(first.merge(window)) == len(first) == len(window) < len(second)
    assert (
        first.predicted_clv.is_monotonic_decreasing
        and first.value_rank.tolist() == list(range(1, len(first) + 1))
    )

    monkeypatch.setattr("patronage.models.boosting.tree_blocks", None)
    rescored_df = scoring.score_customers(
        spark, str(tables), outputs / name, "2011-12-01"
    )
    assert to_pandas(rescored_df, "value_rank").equals(second)
    assert len(read_published(outputs / name, "value_scores/2011-09-01")) == len(first)


@job("product_neighbours")
def test_neighbours_are_the_closest_published_embeddings(result, output):
    embeddings = (
        output("product_embeddings")
        .set_index("stock_code")
        .embedding.loc[lambda column: column.map(np.any)]
    )
    vectors = np.stack(embeddings.sort_index())
    top_cosines = -np.sort(9 * np.eye(len(vectors)) - vectors @ vectors.T)[:, :5]
    assert np.allclose(
        result.sort_values(["stock_code", "neighbour_rank"]).cosine, top_cosines.ravel()
    )
    assert (
        result.description.notna().all()
        and (result.stock_code != result.neighbour_code).all()
    )


@job("customer_clusters")
def test_customers_are_assigned_to_nearest_centroid(result, output):
    for feature_space in ("taste", "rfm"):
        vectors = np.stack(result[feature_space])
        clusters = result[f"{feature_space}_cluster"]
        centroids = np.array(
            [vectors[clusters == cluster].mean(axis=0) for cluster in range(6)]
        )
        assert (
            ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
        ).mean() >= 0.99
    assert output("cluster_value_tests").set_index("clustering").h_p["rfm"] < 0.001

    def count_pairs(*columns):
        return sum(math.comb(size, 2) for size in result.groupby(list(columns)).size())

    n_taste = count_pairs("taste_cluster")
    n_rfm = count_pairs("rfm_cluster")
    n_both = count_pairs("taste_cluster", "rfm_cluster")
    expected_index = n_taste * n_rfm / math.comb(len(result), 2)
    adjusted_rand = (n_both - expected_index) / ((n_taste + n_rfm) / 2 - expected_index)
    assert output("cluster_agreement").adjusted_rand[0] == pytest.approx(adjusted_rand)


@job("taste_cluster_report")
def test_cluster_report_is_consistent_with_assignments(
    result, output, tables, customers
):
    assignments = output("taste_assignment")
    report = result.set_index("taste_cluster").sort_index()
    members = (
        customers.query("window_id == 3").merge(assignments).groupby("taste_cluster")
    )
    assert np.allclose(report.mean_monetary, members.monetary.mean())
    assert np.allclose(report.median_clv, members.actual_clv.median())
    lines = (
        run_named_query(tables, "clean_lines")
        .query("invoice_date < '2011-06-01'")
        .astype({"revenue": float})
    )
    for cluster, cluster_lines in lines.merge(assignments).groupby("taste_cluster"):
        assert list(report.top_products[cluster]) == list(
            cluster_lines.groupby("description")
            .revenue.sum()
            .round(2)
            .nlargest(5)
            .index
        )


@job("shop_model_leaderboard")
def test_leaderboard_is_consistent_with_forecasts(result, output):
    leaderboard = result.set_index("model_name")
    assert (
        len(leaderboard) == 12
        and leaderboard.model_rank["Mean predictor"] == 12
        and leaderboard.delta_gini["Monetary"] == 0
    )
    for model_name, forecasts in output("shop_forecasts").groupby("model_name"):
        ginis = [
            norm_gini(window, "predicted_clv", "actual_clv")
            for _, window in forecasts.groupby("window_id")
        ]
        assert leaderboard.gini_mean[model_name] == pytest.approx(np.mean(ginis))
