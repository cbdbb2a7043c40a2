"""VIP flags and reproducible, stratified splits of customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patronage.functions.expressions import case_when, aliased_columns, seeded_digest
from patronage.operators.combine import join_lookup
from patronage.operators.ordering import quantile_position, quantiles, with_ranks
from patronage.runtime import materialize

VIP_QUANTILE = 0.9

# Cumulative upper bound of each fold as a fraction of the stratum; the remaining customers form the 'fit' fold.
FOLD_UPPER_BOUNDS = {"test": 0.2, "calibration": 0.35, "validation": 0.4475}
HOLDOUT_SHARE = 0.15
POSITIONAL_TRAIN_SHARE = 0.8
CAMPAIGN_TEST_SHARE = 0.3

IS_TEST = "fold = 'test'"
IS_TRAINING = "fold != 'test'"


def with_vip_flag(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flag customers whose ``actual_clv`` is at or above their group's exact 90th percentile."""
    customers = materialize(labelled)
    thresholds = quantiles(
        customers, "actual_clv", {"vip_threshold": quantile_position(VIP_QUANTILE)}, by
    )
    return join_lookup(customers, thresholds, by).selectExpr(
        "*", "int(actual_clv >= vip_threshold) AS is_vip"
    )


def with_folds(customers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign folds in hash order, stratified by group and VIP flag.

    ``draw_no`` is the customer's rank in that order, and ``held_back`` flags the 15% of training customers held out
    for early stopping.
    """
    fold_conditions = {
        fold: f"draw_no <= round({upper_bound} * n)"
        for fold, upper_bound in FOLD_UPPER_BOUNDS.items()
    }
    fold_cols = aliased_columns(
        fold=case_when(fold_conditions, "fit"),
        held_back=_holdout_condition(FOLD_UPPER_BOUNDS["test"]),
    )
    return _drawn(customers, "customer_id", [*by, "is_vip"]).select(
        *customers.columns, "draw_no", *fold_cols
    )


def with_positional_fold(customers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add an unstratified train/test split for diagnostics, assigning the lowest customer IDs to the training set."""
    fold_expr = f"if(position <= floor({POSITIONAL_TRAIN_SHARE} * n), 'train', 'test')"
    return with_ranks(customers, {"position": ["customer_id"]}, by).select(
        *customers.columns, *aliased_columns(positional_fold=fold_expr)
    )


def with_campaign_folds(clients: DataFrame) -> DataFrame:
    """Assign test and fit folds, stratified by treatment arm and outcome."""
    fold_cols = aliased_columns(
        fold=f"if(draw_no <= round({CAMPAIGN_TEST_SHARE} * n), 'test', 'fit')",
        held_back=_holdout_condition(CAMPAIGN_TEST_SHARE),
    )
    return _drawn(clients, "client_id", ["treatment_flg", "target_flg"]).select(
        *clients.columns, *fold_cols
    )


def holdout_by_key(key: str) -> str:
    """Return a SQL predicate that holds out about 15% of rows by key hash, for models not using the standard folds."""
    return f"pmod(xxhash64({key}, 'held back'), 100) < {round(100 * HOLDOUT_SHARE)}"


def _drawn(df: DataFrame, key: str, strata: Sequence[str]) -> DataFrame:
    return with_ranks(
        df.withColumn("_digest", expr(seeded_digest(key))),
        {"draw_no": ["_digest", key]},
        strata,
    )


def _holdout_condition(test_fraction: float) -> str:
    n_test = f"round({test_fraction} * n)"
    return f"draw_no - {n_test} BETWEEN 1 AND round({HOLDOUT_SHARE} * (n - {n_test}))"
