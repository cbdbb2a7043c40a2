"""Batch scoring jobs for the value model: train and save it once, then score all customers at any cutoff."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from patronage.functions.expressions import literal, aliased_columns
from patronage.models.blocks import GroupedModels
from patronage.models.boosting import MODEL_COLUMNS, BoostedTrees
from patronage.models.feature_sets import SHOP_FEATURES, TREE_FEATURES
from patronage.models.hurdle import SHIFTED_LOG, Hurdle, fit_hurdle
from patronage.models.quantile_bounds import QuantileModels, fit_quantiles, raw_bounds
from patronage.operators import conformal
from patronage.operators.combine import create_small_dataframe, union_by_name
from patronage.operators.metrics import order_by_score_desc
from patronage.operators.ordering import with_ranks
from patronage.operators.rfm import RFM_MEASURES
from patronage.operators.walkforward import (
    WINDOWS,
    BacktestWindow,
    build_window_features,
)
from patronage.plans.inputs import WINDOW_KEY, build_backtest_customers, load_shop_lines
from patronage.runtime import run_concurrently
from patronage.sources.outputs import OutputFolder

TRAINING_WINDOW = max(WINDOWS, key=lambda window: window.cutoff)
QUARTERS = ("2011-09-01", "2011-12-01")
VALUE_MODEL = "value_model"

_MODEL_PARTS_SCHEMA = f"part string, {MODEL_COLUMNS}, correction double, q_hat double, smallest_label double"
_TRAINING_WINDOW_ID = TRAINING_WINDOW.window_id


def customer_value_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = QUARTERS,
) -> DataFrame:
    """Score all customers at each cutoff, training the value model first if no saved model exists."""
    out = OutputFolder(spark, output_dir)
    if not out.has(VALUE_MODEL):
        train_value_model(spark, data_dir, out.path)
    return union_by_name(
        run_concurrently(
            spark,
            *(
                partial(score_customers, spark, data_dir, out.path, cutoff)
                for cutoff in cutoffs
            ),
        )
    )


def train_value_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the hurdle model and its 95% prediction interval on the latest window; save both with their corrections."""
    customers = build_backtest_customers(
        load_shop_lines(spark, data_dir), [TRAINING_WINDOW], SHOP_FEATURES
    )

    def fit_value_model() -> tuple[Mapping[str, GroupedModels], dict]:
        hurdle = fit_hurdle(customers, "window_id", {"hurdle": TREE_FEATURES})
        return hurdle.stages, {
            "correction": hurdle.forecasts(customers)
            .selectExpr("max(correction)")
            .first()[0]
        }

    def fit_interval_models() -> tuple[Mapping[str, GroupedModels], dict]:
        models = fit_quantiles(customers, "window_id", SHOP_FEATURES, [95])
        rule = {"q_hat": conformal.ceiling_rule()}
        corrections = conformal.corrections(
            raw_bounds(models, customers), WINDOW_KEY, "actual_clv", rule
        )
        q_hat = corrections.selectExpr("coalesce(max(q_hat), 0D)").first()[0]
        return models.ends, {
            "q_hat": q_hat,
            "smallest_label": models.smallest.get(_TRAINING_WINDOW_ID),
        }

    (stages, value_params), (bound_models, interval_params) = run_concurrently(
        spark, fit_value_model, fit_interval_models
    )
    records = (
        {"part": name} | _serialize_model(model) | value_params | interval_params
        for name, model in (stages | bound_models).items()
    )
    return OutputFolder(spark, output_dir).write_table(
        VALUE_MODEL, create_small_dataframe(spark, records, _MODEL_PARTS_SCHEMA)
    )


def score_customers(
    spark: SparkSession, data_dir: str, output_dir: str, cutoff: str = QUARTERS[-1]
) -> DataFrame:
    """Publish each customer's next-quarter forecast using the saved model. ``cutoff`` must be the first of a month."""
    out = OutputFolder(spark, output_dir)
    cutoff_ts = datetime.fromisoformat(cutoff)
    model_parts = {row.part: row for row in out.read_table(VALUE_MODEL).collect()}
    shared_params = model_parts["hurdle_buy"]
    stages = {
        name: _deserialize_model(model_parts[name])
        for name in ("hurdle_buy", "hurdle_spend")
    }
    bound_models = {
        name: _deserialize_model(model_parts[name]) for name in ("low_95", "high_95")
    }

    customers = build_window_features(
        load_shop_lines(spark, data_dir),
        [BacktestWindow(_TRAINING_WINDOW_ID, cutoff_ts, cutoff_ts)],
    )
    features_df = customers.select("window_id", "customer_id", *SHOP_FEATURES)
    bounds_df = QuantileModels(
        "window_id",
        [95],
        bound_models,
        {_TRAINING_WINDOW_ID: shared_params.smallest_label},
    ).bounds(features_df)
    hurdle = Hurdle("window_id", ["hurdle"], SHIFTED_LOG, stages)
    stage_outputs = hurdle.stage_outputs(
        bounds_df, "customer_id", *RFM_MEASURES, "raw_low", "raw_high"
    )
    scores = stage_outputs.selectExpr(
        "*", f"double({literal(shared_params.correction)}) AS correction"
    ).select(
        *aliased_columns(score_date=literal(cutoff_ts.date())),
        "customer_id",
        *RFM_MEASURES,
        "buy_probability",
        *aliased_columns(
            predicted_clv=SHIFTED_LOG.forecast,
            lower_bound=f"if(raw_low IS NULL, NULL, greatest(0D, raw_low - {literal(shared_params.q_hat)}))",
            upper_bound=f"raw_high + {literal(shared_params.q_hat)}",
        ),
    )
    return out.write_table(
        f"value_scores/{cutoff_ts.date()}",
        with_ranks(scores, {"value_rank": order_by_score_desc("predicted_clv")}).drop(
            "n"
        ),
    )


def _serialize_model(fitted: GroupedModels) -> dict:
    model = fitted.models.get(_TRAINING_WINDOW_ID)
    return model.record(fitted.features) if model else {"features": fitted.features}


def _deserialize_model(row: Row) -> GroupedModels:
    return GroupedModels(
        row.features,
        {} if row.start is None else {_TRAINING_WINDOW_ID: BoostedTrees.of(row)},
    )
