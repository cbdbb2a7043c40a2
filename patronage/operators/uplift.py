"""Uplift model evaluation on randomised trial data: ``client_id``, ``treatment_flg``, ``target_flg`` and scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from patronage.functions.expressions import (
    Z_95,
    aliased_columns,
    ratio_or_zero,
    unpivot_expressions,
    top_count,
    wilson_interval,
)
from patronage.operators.ordering import with_ranks, with_running_totals

TOP_PERCENTAGES = (10, 20, 30)

# Aggregate expressions for arm sizes, response rates and raw uplift with its 95% normal confidence interval.
ARM_RESPONSE = {
    "n_treated": "count_if(treatment_flg = 1)",
    "n_control": "count_if(treatment_flg = 0)",
    "treatment_ratio": "avg(treatment_flg)",
    "rate_treated": "avg(target_flg) FILTER (WHERE treatment_flg = 1)",
    "rate_control": "avg(target_flg) FILTER (WHERE treatment_flg = 0)",
    "raw_uplift": "rate_treated - rate_control",
    "ci_low": f"raw_uplift - {Z_95} * sqrt(try_divide(rate_treated * (1 - rate_treated), n_treated)"
    " + try_divide(rate_control * (1 - rate_control), n_control))",
    "ci_high": "2 * raw_uplift - ci_low",
}

# Each client's contribution to the four cumulative counts used by the Qini and uplift curves.
CURVE_COUNTS = {
    "n_treated": "treatment_flg",
    "n_control": "1 - treatment_flg",
    "y_treated": "target_flg * treatment_flg",
    "y_control": "target_flg * (1 - treatment_flg)",
}
_IDEAL_QINI = "ideal for qini"
_IDEAL_GAIN = "ideal for uplift gain"


def arm_difference(value_expr: str, condition: str = "true") -> str:
    """Return an aggregate expression for the treated mean minus the control mean; null if either arm is empty."""
    treated_mean, control_mean = (
        f"avg({value_expr}) FILTER (WHERE treatment_flg = {arm} AND {condition})"
        for arm in (1, 0)
    )
    return f"({treated_mean} - {control_mean})"


def arm_counts(outcomes: DataFrame) -> DataFrame:
    """Count clients and buyers per arm. Supports batch and streaming DataFrames."""
    return outcomes.groupBy("treatment_flg").agg(
        *aliased_columns(n_clients="count(*)", n_buyers="count_if(target_flg = 1)")
    )


def arm_rates(counts: DataFrame) -> DataFrame:
    """Add the response rate, its Wilson interval and the raw uplift to the two rows from ``arm_counts``."""
    ci_low, ci_high = wilson_interval("n_buyers", "n_clients")
    arms = counts.agg(
        *aliased_columns(
            arms="collect_list(struct(*))",
            uplift=arm_difference("n_buyers / n_clients"),
        )
    )
    return arms.selectExpr("inline(arms)", "uplift").select(
        *counts.columns,
        *aliased_columns(
            response_rate="n_buyers / n_clients",
            wilson_low=ci_low,
            wilson_high=ci_high,
            raw_uplift="uplift",
        ),
    )


def qini_curve(trial: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute cumulative incremental conversions per score column, with one point per distinct score."""
    points = _curve_points(trial, {model: model for model in models})
    return points.select(
        "model_name",
        "score",
        *aliased_columns(n_targeted="n_treated + n_control"),
        *CURVE_COUNTS,
        *aliased_columns(
            qini=_qini(*CURVE_COUNTS), uplift_gain=_uplift_gain(*CURVE_COUNTS)
        ),
    )


def curve_areas(trial: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute each model's Qini AUC and AUUC above the random baseline, normalised by those of a perfect model."""
    has_more_control_buyers = trial.selectExpr(
        "count_if(target_flg = 1 AND treatment_flg = 0) > count_if(target_flg = 0 AND treatment_flg = 1)"
    ).first()[0]
    tiebreak_col = "target_flg" if has_more_control_buyers else "treatment_flg"
    ideal_scores = {
        _IDEAL_QINI: "target_flg * (2 * treatment_flg - 1)",
        _IDEAL_GAIN: f"2 * int(target_flg = treatment_flg) + {tiebreak_col}",
    }
    points = _curve_points(trial, {model: model for model in models} | ideal_scores)

    def area_expr(curve_fn) -> str:
        # Derive the previous point by subtracting this step's counts from the running totals, avoiding a lag window.
        previous_value = curve_fn(
            *(f"({count_col} - new_{count_col})" for count_col in CURVE_COUNTS)
        )
        final_value = curve_fn(*(f"{count_col}_total" for count_col in CURVE_COUNTS))
        return f"sum((new_n_treated + new_n_control) * ({previous_value} + {curve_fn(*CURVE_COUNTS)} - {final_value}) / 2)"

    areas = points.groupBy("model_name").agg(
        *aliased_columns(qini=area_expr(_qini), gain=area_expr(_uplift_gain))
    )
    areas_with_ideals = areas.agg(
        *aliased_columns(
            models="collect_list(struct(model_name, qini, gain))",
            best_qini=f"max(qini) FILTER (WHERE model_name = '{_IDEAL_QINI}' AND abs(qini) > 1e-9)",
            best_gain=f"max(gain) FILTER (WHERE model_name = '{_IDEAL_GAIN}' AND abs(gain) > 1e-9)",
        )
    )
    model_areas = areas_with_ideals.selectExpr(
        "inline(models)", "best_qini", "best_gain"
    ).filter(col("model_name").isin(*models))
    return model_areas.selectExpr(
        "model_name", "qini / best_qini AS qini_auc", "gain / best_gain AS auuc"
    )


def uplift_metrics(trial: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute each model's Qini AUC, AUUC and uplift in the top 10, 20 and 30 percent."""
    unpivoted = _unpivot_scores(trial, {model: model for model in models})
    ranked = with_ranks(
        unpivoted, {"position": [desc("score"), "client_id"]}, ["model_name"]
    )
    uplift_at_k = {
        f"uplift_{pct}": arm_difference(
            "target_flg", f"position <= {top_count(pct, at_least=0)}"
        )
        for pct in TOP_PERCENTAGES
    }
    return curve_areas(trial, models).join(
        ranked.groupBy("model_name").agg(*aliased_columns(**uplift_at_k)), "model_name"
    )


def select_best_model(trial: DataFrame, models: Sequence[str]) -> str:
    """Return the score column with the highest Qini AUC, falling back to name order for tied or undefined AUCs."""
    best = (
        curve_areas(trial, models)
        .orderBy(F.round("qini_auc", 12).desc(), "model_name")
        .first()
    )
    return best.model_name if best else min(models)


def _unpivot_scores(trial: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    # Adding 0 normalises -0.0 to 0.0.
    columns = unpivot_expressions(
        "model_name",
        "score",
        {model: f"double({score}) + 0D" for model, score in scores.items()},
    )
    return trial.select("client_id", "treatment_flg", "target_flg", columns).filter(
        "score IS NOT NULL"
    )


def _curve_points(trial: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    increments = {
        f"new_{count_col}": f"sum({expr})" for count_col, expr in CURVE_COUNTS.items()
    }
    counts_by_score = (
        _unpivot_scores(trial, scores)
        .groupBy("model_name", "score")
        .agg(*aliased_columns(**increments))
    )
    return with_running_totals(
        counts_by_score,
        [desc("score")],
        dict(zip(CURVE_COUNTS, increments)),
        ["model_name"],
    )


def _qini(n_treated: str, n_control: str, y_treated: str, y_control: str) -> str:
    return f"({y_treated} - {y_control} * {ratio_or_zero(n_treated, n_control)})"


def _uplift_gain(n_treated: str, n_control: str, y_treated: str, y_control: str) -> str:
    rate_difference = (
        f"{ratio_or_zero(y_treated, n_treated)} - {ratio_or_zero(y_control, n_control)}"
    )
    return f"(({rate_difference}) * ({n_treated} + {n_control}))"
