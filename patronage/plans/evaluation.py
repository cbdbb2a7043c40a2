"""Jobs that evaluate spend forecasts from external models, per backtest window and model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from patronage.functions.expressions import literal
from patronage.operators import bootstrap, conformal, leaderboard, metrics, targeting
from patronage.operators.combine import union_by_name
from patronage.operators.ordering import top_n_per_group
from patronage.operators.splits import IS_TEST
from patronage.runtime import run_concurrently, materialize
from patronage.sources.outputs import OutputFolder
from patronage.sources.tables import MissingInputError, read_table

MODEL_WINDOW_KEY = ["window_id", "model_name"]
MODEL_METRICS = "model_metrics"

_METRICS_SCHEMA = {
    "window_id": "int",
    "model_name": "string",
    "norm_gini": "double",
    "capture_10": "double",
    "mae": "double",
}


def forecast_error_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute errors and rank correlation per model and window, and write forecast/actual pairs for a scatter plot."""
    forecasts_df = materialize(_read_test_forecasts(spark, data_dir))
    metrics_df, _ = run_concurrently(
        spark,
        lambda: metrics.all_metrics(forecasts_df, MODEL_WINDOW_KEY),
        lambda: OutputFolder(spark, output_dir).write_table(
            "forecast_pairs", metrics.scatter_pairs(forecasts_df, MODEL_WINDOW_KEY)
        ),
    )
    return metrics_df.select(*MODEL_WINDOW_KEY, "n", *metrics.ERROR_METRICS)


def forecast_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's CLV ranking metrics: normalised Gini, capture, lift and precision."""
    return metrics.ranking_metrics(
        _read_test_forecasts(spark, data_dir), MODEL_WINDOW_KEY
    )


def forecast_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, capture and lift, selecting VIPs by percentile threshold so that ties are not split."""
    return metrics.threshold_metrics(
        _read_test_forecasts(spark, data_dir), MODEL_WINDOW_KEY
    )


def forecast_decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts with actuals in each forecast decile."""
    return metrics.decile_calibration(
        _read_test_forecasts(spark, data_dir), MODEL_WINDOW_KEY
    )


def forecast_decile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise calibration error and top-decile versus bottom-decile value per model and window."""
    return metrics.decile_summary(
        forecast_decile_calibration(spark, data_dir), MODEL_WINDOW_KEY
    )


def forecast_capture_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's revenue capture by contact rate, compared with random and perfect targeting."""
    return metrics.capture_curve(
        _read_test_forecasts(spark, data_dir), "model_name", "window_id"
    )


def forecast_cumulative_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains curve: the share of future revenue captured at every forecast rank."""
    curve_df = metrics.cumulative_capture(
        _read_test_forecasts(spark, data_dir), MODEL_WINDOW_KEY
    )
    return curve_df.selectExpr(
        *MODEL_WINDOW_KEY,
        "position AS forecast_rank",
        "customer_id",
        "rank_pct",
        "capture_pct",
    )


def forecast_stage_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the repurchase and spend stages of two-stage forecasts separately."""
    return metrics.stage_diagnostics(
        _read_test_forecasts(spark, data_dir, "buy_chance"), MODEL_WINDOW_KEY
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the external models across windows, along with any others that have metrics in the output folder."""
    output = OutputFolder(spark, output_dir)
    external_metrics_table = f"{MODEL_METRICS}/delivered"
    output.write_table(
        external_metrics_table,
        metrics.all_metrics(_read_test_forecasts(spark, data_dir), MODEL_WINDOW_KEY),
    )
    other_tables = [
        name for name in output.names(MODEL_METRICS) if name != external_metrics_table
    ]
    leaderboard_df = materialize(
        leaderboard.leaderboard(
            read_stored_metrics(output, [external_metrics_table, *other_tables])
        )
    )
    output.write_csv(
        leaderboard=leaderboard_df.orderBy("model_rank"),
        leaderboard_report=leaderboard.formatted(leaderboard_df),
    )
    return leaderboard_df


def read_stored_metrics(output: OutputFolder, table_names: Sequence[str]) -> DataFrame:
    """Union the existing metric tables and deduplicate by model and window; tables listed earlier take precedence."""
    metrics_dfs = [
        output.read_table(name, _METRICS_SCHEMA)
        for name in table_names
        if output.has(name)
    ]
    if not metrics_dfs:
        raise MissingInputError(
            f"none of the metric tables {', '.join(table_names)} is in {output.path}"
        )
    combined_df = union_by_name(
        df.withColumn("source", lit(priority))
        for priority, df in enumerate(metrics_dfs)
    )
    return top_n_per_group(
        combined_df.dropna(), MODEL_WINDOW_KEY, ["source"], 1, "choice"
    ).drop("source", "choice")


def best_model_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether the best model ranks customers significantly better than each of the other models."""
    tests_df = materialize(
        leaderboard.best_model_tests(forecast_ranking_metrics(spark, data_dir))
    )
    OutputFolder(spark, output_dir).write_csv(
        best_model_tests=tests_df.orderBy(asc_nulls_last("t_p"), "model_name")
    )
    return tests_df


def bootstrap_ranking_intervals(
    spark: SparkSession, data_dir: str, model: str = "Hurdle"
) -> DataFrame:
    """Compute bootstrap confidence intervals for one model's ranking metrics in each window."""
    return bootstrap.ranking_intervals(
        _read_test_forecasts(spark, data_dir).filter(f"model_name = {literal(model)}"),
        ["window_id"],
    )


def bootstrap_model_difference(
    spark: SparkSession, data_dir: str, model: str = "Hurdle", rival: str = "Monetary"
) -> DataFrame:
    """Run a paired bootstrap test per window of whether ``model`` ranks customers better than ``rival``."""
    tests_df = bootstrap.gini_differences(
        _read_test_forecasts(spark, data_dir), ["window_id"], model, [rival]
    )
    return tests_df.select(
        "window_id", "n", "difference", "boot_mean", "boot_std", "p_not_better"
    )


def conformal_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the external models' raw bounds into 95% prediction intervals for every test customer."""
    return conformal.delivered_intervals(
        _read_interval_bounds(spark, data_dir), MODEL_WINDOW_KEY
    )


def top_forecast_intervals(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return each model's highest forecasts with their distances to both calibrated bounds, for error bars."""
    top_df = conformal.delivered_intervals(
        _read_interval_bounds(spark, data_dir), MODEL_WINDOW_KEY, count
    ).filter("forecast IS NOT NULL")
    return top_df.selectExpr(
        "* EXCEPT (q_hat)",
        "greatest(forecast - lower_bound, 0D) AS error_below",
        "greatest(upper_bound - forecast, 0D) AS error_above",
    )


def interval_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare coverage and width across the raw intervals and three calibration methods."""
    output = OutputFolder(spark, output_dir)
    group_columns = [*MODEL_WINDOW_KEY, "method"]
    intervals_df = conformal.intervals_by_method(
        _read_interval_bounds(spark, data_dir), MODEL_WINDOW_KEY
    )
    coverage_df, _ = run_concurrently(
        spark,
        lambda: conformal.coverage(intervals_df, group_columns),
        lambda: output.write_csv(
            interval_rankings=conformal.interval_rankings(intervals_df, group_columns)
        ),
    )
    return coverage_df


def campaign_target_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "Hurdle",
    contact_pct: float = 10,
    margin_pct: float = 20,
    contact_cost: float = 3,
) -> DataFrame:
    """Export the customers to contact based on one model's forecast, with cumulative revenue capture and profit."""
    forecasts_df = _read_test_forecasts(spark, data_dir, "country").filter(
        f"model_name = {literal(model)}"
    )
    targets_df = targeting.target_list(
        forecasts_df, ["window_id"], contact_pct, margin_pct, contact_cost
    )
    OutputFolder(spark, output_dir).write_csv(
        target_list=targets_df.orderBy("window_id", "target_rank")
    )
    return targets_df


def campaign_profit_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit and ROI of contacting each model's top decile over a grid of margins and contact costs."""
    return targeting.profit_grid(
        _read_test_forecasts(spark, data_dir), MODEL_WINDOW_KEY
    )


def _read_backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backtest_forecasts").withColumnRenamed(
        "later_spend", "actual"
    )


def _read_test_forecasts(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the deduplicated test rows with non-null forecast and actual values."""
    test_df = _read_backtest_forecasts(spark, data_dir).filter(
        f"{IS_TEST} AND forecast IS NOT NULL AND actual IS NOT NULL"
    )
    return test_df.select(
        *MODEL_WINDOW_KEY, "customer_id", "forecast", "actual", *extra_columns
    ).distinct()


def _read_interval_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds_df = _read_backtest_forecasts(spark, data_dir).filter(
        "raw_low IS NOT NULL AND raw_high IS NOT NULL"
    )
    return materialize(bounds_df.drop("country", "buy_chance").distinct())
