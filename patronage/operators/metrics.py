"""Evaluation metrics for customer value forecasts. Inputs have ``customer_id``, ``forecast`` and ``actual`` columns.

``by`` lists the grouping columns that identify each set of forecasts, such as window and model. All groups are
evaluated together, and ranking ties are broken by ascending customer id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from patronage.functions.expressions import (
    array_of,
    has_variation,
    aliased_columns,
    ratio_or_zero,
    struct_of,
    top_count,
)
from patronage.operators.combine import join_lookup
from patronage.operators.ordering import (
    Order,
    quantile_position,
    column_quantiles,
    quantile_bucket,
    with_ranks,
    with_running_totals,
)
from patronage.operators.splits import VIP_QUANTILE
from patronage.runtime import materialize

CONTACT_RATES = (1, 5, 10, 15, 20, 25, 30, 40, 50, 70, 100)
# Divisors smaller than this in magnitude are floating-point error from sums that should cancel to 0.
EPSILON = "1e-12"


def order_by_score_desc(score: str) -> Order:
    return [desc(score), "customer_id"]


def gini(rank_column: str) -> str:
    return ratio_or_zero(
        f"sum(actual * (2 * {rank_column} - n))", "2 * count(*) * sum(actual)"
    )


def capture(rank_column: str, pct) -> str:
    """Return an aggregate expression for the percentage of total value in the top ``pct`` percent of a ranking."""
    return f"100 * {ratio_or_zero(f'sum(if({rank_column} <= {top_count(pct)}, actual, 0D))', 'sum(actual)')}"


def correlation(left: str, right: str) -> str:
    """Return an aggregate expression for the Pearson correlation, which is 0 if either side is constant."""
    pearson = f"try_divide(covar_pop({left}, {right}), stddev_pop({left}) * stddev_pop({right}))"
    return f"if({has_variation(left)} AND {has_variation(right)}, {pearson}, 0D)"


def _r_squared(forecast: str, actual: str) -> str:
    return f"if({has_variation(actual)}, 1 - try_divide(avg(pow({forecast} - {actual}, 2)), var_pop({actual})), NULL)"


RELATIVE_ERROR = (
    "abs(actual - forecast) / greatest((abs(actual) + abs(forecast)) / 2, 1)"
)

ERROR_METRICS = {
    "mae": "avg(abs(forecast - actual))",
    "rmse": "sqrt(avg(pow(forecast - actual, 2)))",
    "r2": f"coalesce({_r_squared('forecast', 'actual')}, 0D)",
    "spearman": correlation("mid_position", "mid_ideal"),
}
RANKING_METRICS = {
    "gini": gini("position"),
    "norm_gini": f"if(abs({gini('ideal')}) < {EPSILON}, 0D, gini / {gini('ideal')})",
    "centred_gini": f"if({has_variation('actual')} AND sum(actual) != 0, "
    + ratio_or_zero("gini - 0.5D / count(*)", f"{gini('ideal')} - 0.5D / count(*)")
    + ", 0D)",
    "capture_10": capture("position", 10),
    "capture_20": capture("position", 20),
    "lift_10": "capture_10 / 10",
    "precision_10": f"avg(int(ideal <= {top_count(10)})) FILTER (WHERE position <= {top_count(10)})",
    "top5_mape": f"avg({RELATIVE_ERROR}) FILTER (WHERE position <= {top_count(5, at_least=0)})",
    "top10_mape": f"avg({RELATIVE_ERROR}) FILTER (WHERE position <= {top_count(10, at_least=0)})",
}
ALL_METRICS = (*RANKING_METRICS, *ERROR_METRICS)


def as_forecasts(
    predictions: DataFrame, by: Sequence[str], forecast: str, actual: str = "actual_clv"
) -> DataFrame:
    """Rename columns to this module's input schema, dropping rows with a null forecast or actual."""
    renamed = predictions.selectExpr(
        *by, "customer_id", f"{forecast} AS forecast", f"{actual} AS actual"
    )
    return renamed.filter("forecast IS NOT NULL AND actual IS NOT NULL")


def as_staged_forecasts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rename a two-stage model's prediction columns to the schema that ``stage_diagnostics`` expects."""
    return predictions.selectExpr(
        *by,
        "predicted_clv AS forecast",
        "actual_clv AS actual",
        "buy_probability AS buy_chance",
    )


def with_positions(
    forecasts: DataFrame, by: Sequence[str], average_ties: bool = False
) -> DataFrame:
    """Add each row's rank by forecast (``position``) and by actual value (``ideal``)."""
    tie_columns = {"position": "forecast", "ideal": "actual"} if average_ties else None
    projected = forecasts.select(*by, "customer_id", "forecast", "actual")
    return with_ranks(
        projected,
        {
            "position": order_by_score_desc("forecast"),
            "ideal": order_by_score_desc("actual"),
        },
        by,
        tie_columns,
    )


def ranking_metrics(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute normalised Gini, revenue capture, lift, precision and the error among top-ranked customers."""
    return (
        with_positions(forecasts, by)
        .groupBy(*by, "n")
        .agg(*aliased_columns(**RANKING_METRICS))
    )


def all_metrics(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ranking metrics plus MAE, RMSE, R-squared and Spearman correlation."""
    ranked = with_positions(forecasts, by, average_ties=True)
    return ranked.groupBy(*by, "n").agg(
        *aliased_columns(**RANKING_METRICS, **ERROR_METRICS)
    )


def scorecard(
    predictions: DataFrame, by: Sequence[str], forecast: str = "predicted_clv"
) -> DataFrame:
    """Compute ``all_metrics`` for test predictions of ``actual_clv``. Models that predict only nulls still get a row."""
    test_counts = predictions.groupBy(*by).agg(*aliased_columns(n_test="count(*)"))
    return test_counts.join(
        all_metrics(as_forecasts(predictions, by, forecast), by).drop("n"),
        list(by),
        "left",
    )


def summarize_across_windows(
    metrics: DataFrame, by: Sequence[str], names: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Compute the mean and sample standard deviation of each metric across windows."""
    agg_exprs = {
        f"{name}_{stat}": f"{stat}({name})"
        for name in names
        for stat in ("mean", "std")
    }
    return metrics.groupBy(*by).agg(
        *aliased_columns(n_windows="int(count(*))", **agg_exprs)
    )


def threshold_metrics(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, capture and lift for customers at or above the 90th percentile, including ties."""
    projected = materialize(forecasts.select(*by, "customer_id", "forecast", "actual"))
    threshold_columns = {"forecast_threshold": "forecast", "actual_threshold": "actual"}
    flagged = join_lookup(
        projected,
        column_quantiles(
            projected, threshold_columns, quantile_position(VIP_QUANTILE), by
        ),
        by,
    ).selectExpr(
        "*",
        "forecast >= forecast_threshold AS selected",
        "actual >= actual_threshold AS vip",
    )
    return flagged.groupBy(*by, *threshold_columns).agg(
        *aliased_columns(
            n_selected="count_if(selected)",
            n_vip="count_if(vip)",
            vip_precision="count_if(selected AND vip) / n_selected",
            capture_pct=ratio_or_zero(
                "100 * sum(actual) FILTER (WHERE selected)", "sum(actual)"
            ),
            lift="capture_pct / 10",
        )
    )


def decile_calibration(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare forecasts with actuals in each forecast decile, where decile 10 is the highest."""
    ranked = with_ranks(
        forecasts.select(*by, "customer_id", "forecast", "actual"),
        {"p": ["forecast", "customer_id"]},
        by,
    )
    deciles = ranked.groupBy(
        *by, *aliased_columns(decile=quantile_bucket("p", 10))
    ).agg(
        *aliased_columns(
            n_customers="count(*)",
            forecast_mean="avg(forecast)",
            forecast_min="min(forecast)",
            forecast_max="max(forecast)",
            actual_mean="avg(actual)",
            actual_sum="sum(actual)",
        )
    )
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    total = f"sum(actual_sum) OVER ({partition_clause})"
    running_total = f"sum(actual_sum) OVER ({partition_clause} ORDER BY decile DESC)"
    return deciles.select(
        "*",
        *aliased_columns(
            cumulative_actual=running_total,
            share_pct=f"try_divide(100 * actual_sum, {total})",
            cumulative_pct=f"try_divide(100 * {running_total}, {total})",
            decile_mape=f"avg(abs(actual_mean - forecast_mean) / greatest(actual_mean, 1)) OVER ({partition_clause})",
        ),
    )


def decile_summary(deciles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ratio of the top decile's value share to the bottom decile's, flooring the latter at 0.01%."""
    return deciles.groupBy(*by).agg(
        *aliased_columns(
            decile_mape="max(decile_mape)",
            top_share_pct="max_by(share_pct, decile)",
            bottom_share_pct="min_by(share_pct, decile)",
            top_to_bottom="top_share_pct / greatest(bottom_share_pct, 0.01D)",
        )
    )


def capture_curve(
    forecasts: DataFrame, model: str, window: str, rates: Sequence[int] = CONTACT_RATES
) -> DataFrame:
    """Compare each model's revenue capture with perfect targeting at each contact rate, averaged across windows."""
    points = (
        struct_of(k_pct=str(k), got=capture("position", k), best=capture("ideal", k))
        for k in rates
    )
    curves = (
        with_positions(forecasts, [window, model])
        .groupBy(window, model)
        .agg(*aliased_columns(points=array_of(points)))
    )
    gain = "100 * (capture_mean - k_pct) / (oracle_mean - k_pct)"
    return (
        curves.selectExpr(model, "inline(points)")
        .groupBy(model, "k_pct")
        .agg(
            *aliased_columns(
                n_windows="int(count(*))",
                capture_mean="avg(got)",
                capture_std="stddev_pop(got)",
                oracle_mean="avg(best)",
                lift="capture_mean / k_pct",
                oracle_gain_pct=f"if(k_pct = 100 OR abs(oracle_mean - k_pct) < 100 * {EPSILON}, NULL, {gain})",
            )
        )
    )


def cumulative_capture(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the forecast rank (``position``) and cumulative actual value (``captured``), plus both as percentages."""
    running_totals = with_running_totals(
        forecasts,
        order_by_score_desc("forecast"),
        {"position": "1L", "captured": "actual"},
        by,
    )
    share_columns = aliased_columns(
        n="position_total",
        capture_pct=ratio_or_zero("100 * captured", "captured_total"),
        rank_pct="100 * position / n",
    )
    return running_totals.select(
        *forecasts.columns, "position", "captured", *share_columns
    )


def stage_diagnostics(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Evaluate the buy stage as a classifier and the spend stage as a regressor, on rows with a ``buy_chance``."""
    labelled = forecasts.filter("buy_chance IS NOT NULL").select(
        *by,
        "buy_chance",
        *aliased_columns(
            buyer="int(actual > 0)",
            spend="if(actual > 0 AND buy_chance > 0, actual, NULL)",
            spend_forecast="try_divide(forecast, buy_chance)",
        ),
    )
    count_exprs = {
        "n": "count(*)",
        "n_buyers": "sum(buyer)",
        "zero_rate": "(n - n_buyers) / n",
    }
    metric_exprs = {
        "f1": "try_divide(2 * count_if(buyer = 1 AND buy_chance >= 0.5), count_if(buy_chance >= 0.5) + n_buyers)",
        "brier": "avg(pow(buy_chance - buyer, 2))",
        "spend_mae": "avg(abs(spend_forecast - spend))",
        "spend_rmse": "sqrt(avg(pow(spend_forecast - spend, 2)))",
        "spend_r2": _r_squared("spend_forecast", "spend"),
        "spend_mape": "100 * avg(abs(spend_forecast - spend) / spend)",
    }
    counts_by_score = labelled.groupBy(*by, "buy_chance").agg(
        *aliased_columns(buyers="sum(buyer)", others="count(*) - buyers")
    )
    running_totals = with_running_totals(
        counts_by_score,
        [desc("buy_chance")],
        {"hits": "buyers", "misses": "others"},
        by,
    )
    auc_metrics = running_totals.groupBy(*by).agg(
        *aliased_columns(
            auc_roc="try_divide(sum(others * (hits - buyers / 2)), double(sum(buyers)) * sum(others))",
            auc_pr="try_divide(sum(buyers * (hits / (hits + misses))), sum(buyers))",
        )
    )
    metrics = labelled.groupBy(*by).agg(*aliased_columns(**count_exprs, **metric_exprs))
    return metrics.join(auc_metrics, list(by)).select(
        *by, *count_exprs, "auc_roc", "auc_pr", *metric_exprs
    )


def scatter_pairs(
    forecasts: DataFrame, by: Sequence[str], axis_max: float = 10_000
) -> DataFrame:
    """Return log-scaled and capped values for scatter plots, for rows with a positive forecast and actual."""
    value_columns = ("forecast", "actual")
    return forecasts.filter("forecast > 0 AND actual > 0").selectExpr(
        *by,
        "customer_id",
        *(f"log1p({column}) AS log_{column}" for column in value_columns),
        *(
            f"least({column}, {axis_max}) AS capped_{column}"
            for column in value_columns
        ),
    )
