"""Jobs that train CLV models on the web shop's three main windows and score the test customers."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from patronage.functions.expressions import SEED, literal, unpivot_expressions
from patronage.models import baselines, forecasters, forest, tuning
from patronage.models.boosting import BoostingParams
from patronage.models.feature_sets import (
    LOGNORMAL_FEATURES,
    SHOP_FEATURES,
    SHOP_GROUPS,
    TREE_FEATURES,
)
from patronage.models.histograms import BINS
from patronage.operators import leaderboard
from patronage.operators.combine import union_by_name
from patronage.operators.metrics import (
    summarize_across_windows,
    as_staged_forecasts,
    scorecard,
    stage_diagnostics,
)
from patronage.operators.walkforward import (
    BASE_FEATURES,
    CUSTOMER_WINDOW_KEY,
    MAIN_WINDOWS,
)
from patronage.plans.evaluation import MODEL_METRICS
from patronage.plans.inputs import WINDOW_KEY, build_backtest_customers, load_shop_lines
from patronage.runtime import run_concurrently, materialize
from patronage.sources.outputs import OutputFolder


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three baseline CLV forecasts to benchmark the models against."""
    return baselines.baseline_forecasts(
        _load_backtest_customers(spark, data_dir, SHOP_GROUPS["rfm"]), "window_id"
    )


def repeat_purchase_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast purchases with BG/NBD and order value with Gamma-Gamma, and export the fitted parameters."""
    customers_df = _load_backtest_customers(
        spark, data_dir, ["frequency", "purchase_span", "tenure", "avg_order_value"]
    )
    forecasts_df, params_df = forecasters.by_repeat_purchase(customers_df, MAIN_WINDOWS)
    OutputFolder(spark, output_dir).write_csv(repeat_purchase_parameters=params_df)
    return forecasts_df


def linear_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast CLV with least squares regression on the base features."""
    forecasts_df = forecasters.by_least_squares(
        _load_backtest_customers(spark, data_dir, BASE_FEATURES)
    )
    return publish_forecasts(forecasts_df, output_dir, "linear")


def ridge_log_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast log CLV with ridge regression, selecting the penalty by leave-one-out error."""
    return publish_forecasts(
        forecasters.by_ridge(_load_backtest_customers(spark, data_dir, BASE_FEATURES)),
        output_dir,
        "ridge",
    )


def forest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = forest.N_TREES,
    max_depth: int = forest.MAX_DEPTH,
    min_leaf_rows: int = forest.MIN_LEAF_ROWS,
    bins: int = BINS,
) -> DataFrame:
    """Forecast CLV with a random forest trained on the log-transformed label."""
    params = {
        "n_trees": n_trees,
        "max_depth": max_depth,
        "min_leaf_rows": min_leaf_rows,
        "bins": bins,
    }
    forecasts_df = forecasters.by_forest(
        _load_backtest_customers(spark, data_dir, BASE_FEATURES), **params
    )
    return publish_forecasts(forecasts_df, output_dir, "forest")


def tuned_boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    halving: int | None = None,
) -> DataFrame:
    """Tune boosted trees by cross-validation on the raw and log scales, and export all trials."""
    output = OutputFolder(spark, output_dir)
    search = tuning.BOOSTING_SEARCH._replace(seed=seed, halving=halving)
    forecasts_df, trials_df = forecasters.by_tuned_boosting(
        _load_backtest_customers(spark, data_dir, TREE_FEATURES), search=search
    )
    output.write_csv(boosting_trials=trials_df)
    return publish_forecasts(forecasts_df, output.path, "boosted", ["variant"])


def hurdle_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: Mapping | None = None,
) -> DataFrame:
    """Forecast CLV with a two-stage hurdle model: repurchase probability times conditional spend."""
    forecasts_df = forecasters.by_hurdle(
        _load_backtest_customers(spark, data_dir, TREE_FEATURES),
        settings=BoostingParams(**trees or {}),
    )
    return publish_forecasts(forecasts_df, output_dir, "hurdle")


def tuned_hurdle_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    halving: int | None = None,
) -> DataFrame:
    """Tune both hurdle stages by cross-validation, with and without sequence features, and export all trials."""
    output = OutputFolder(spark, output_dir)
    search = tuning.HURDLE_SEARCH._replace(seed=seed, halving=halving)
    forecasts_df, trials_df = forecasters.by_tuned_hurdle(
        _load_backtest_customers(spark, data_dir, SHOP_FEATURES), search
    )
    output.write_csv(hurdle_trials=trials_df)
    return publish_forecasts(forecasts_df, output.path, "tuned_hurdle", ["variant"])


def hurdle_stage_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the repurchase and spend stages of the built-in hurdle model per window."""
    forecasts_df = forecasters.by_hurdle(
        _load_backtest_customers(spark, data_dir, TREE_FEATURES)
    )
    return stage_diagnostics(as_staged_forecasts(forecasts_df, WINDOW_KEY), WINDOW_KEY)


def zero_inflated_lognormal_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each customer's CLV as a zero-inflated lognormal distribution."""
    customers_df = _load_backtest_customers(spark, data_dir, LOGNORMAL_FEATURES)
    return publish_forecasts(
        forecasters.by_lognormal(customers_df), output_dir, "lognormal"
    )


def shop_model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all of the shop's CLV models on the same customers, rank them, and test the best against the rest."""
    output = OutputFolder(spark, output_dir)
    customers_df = _load_backtest_customers(
        spark, data_dir, [*SHOP_FEATURES, "purchase_span"]
    )
    baseline_columns = {
        "Mean predictor": "mean_forecast",
        "Monetary": "monetary_forecast",
        "RFM score": "rfm_forecast",
    }
    forecasters_by_name = {
        "BG/NBD + Gamma-Gamma": lambda df: forecasters.by_repeat_purchase(
            df, MAIN_WINDOWS
        )[0],
        "Linear": forecasters.by_least_squares,
        "Ridge": forecasters.by_ridge,
        "Forest": forecasters.by_forest,
        "Boosted": lambda df: forecasters.by_tuned_boosting(df)[0],
        "Hurdle": forecasters.by_hurdle,
        "Hurdle + sequence": partial(forecasters.by_hurdle, features=SHOP_FEATURES),
        "ZILN": forecasters.by_lognormal,
    }

    def run_forecaster(
        model_name: str, forecaster: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        forecasts_df = forecaster(customers_df)
        name_expr = (
            f"{literal(model_name)} || ' ' || variant"
            if "variant" in forecasts_df.columns
            else literal(model_name)
        )
        return materialize(
            forecasts_df.selectExpr(
                *CUSTOMER_WINDOW_KEY,
                "actual_clv",
                f"{name_expr} AS model_name",
                "predicted_clv",
            )
        )

    def run_baselines() -> DataFrame:
        forecasts_df = baselines.baseline_forecasts(customers_df, "window_id")
        return forecasts_df.select(
            *CUSTOMER_WINDOW_KEY,
            "actual_clv",
            unpivot_expressions("model_name", "predicted_clv", baseline_columns),
        )

    forecast_dfs = run_concurrently(
        spark,
        run_baselines,
        *(partial(run_forecaster, *model) for model in forecasters_by_name.items()),
    )
    metrics_df = materialize(
        scorecard(
            output.write_table("shop_forecasts", union_by_name(forecast_dfs)),
            ["window_id", "model_name"],
        )
    )
    leaderboard_df = materialize(leaderboard.leaderboard(metrics_df))
    output.write_csv(
        shop_model_metrics=metrics_df,
        shop_leaderboard=leaderboard.formatted(leaderboard_df),
        shop_model_tests=leaderboard.best_model_tests(metrics_df),
    )
    return leaderboard_df


def publish_forecasts(
    forecasts_df: DataFrame,
    output_dir: str | None,
    model_name: str,
    variant_columns: Sequence[str] = (),
) -> DataFrame:
    """Write a model's forecasts, its per-window and summary metrics, and a metric table for ``model_leaderboard``."""
    output = OutputFolder(forecasts_df.sparkSession, output_dir)
    stored_df = output.write_table(f"{model_name}_forecasts", forecasts_df)
    metrics_df = materialize(scorecard(stored_df, [*WINDOW_KEY, *variant_columns]))
    reports = {
        f"{model_name}_metrics": metrics_df,
        f"{model_name}_metrics_summary": summarize_across_windows(
            metrics_df, variant_columns
        ),
    }
    model_metrics_df = metrics_df.withColumn(
        "model_name", concat_ws(" ", lit(f"own {model_name}"), *variant_columns)
    )
    run_concurrently(
        output.spark,
        lambda: output.write_csv(**reports),
        lambda: output.write_table(f"{MODEL_METRICS}/{model_name}", model_metrics_df),
    )
    return stored_df


def _load_backtest_customers(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return build_backtest_customers(
        load_shop_lines(spark, data_dir), MAIN_WINDOWS, columns
    )
