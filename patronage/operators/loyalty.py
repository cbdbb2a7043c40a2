"""Loyalty-card receipts, per-cardholder purchase history and campaign client features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from patronage.functions.expressions import (
    array_of,
    round_to_cents,
    has_variation,
    literal,
    aliased_columns,
    struct_of,
    full_days_between,
)
from patronage.runtime import materialize

# Receipt-level values that are repeated on every line item, and so must never be summed across lines.
RECEIPT_VALUES = (
    "purchase_sum",
    "regular_points_received",
    "express_points_received",
    "regular_points_spent",
    "express_points_spent",
)
HISTORY_FEATURES = (
    "n_transactions",
    "monetary",
    "avg_basket_value",
    "total_quantity",
    "n_product_lines",
    "recency_days",
    "tenure_days",
    "points_received",
    "points_spent",
    "avg_days_between_txn",
    "log_monetary",
    "log_frequency",
)
CARD_FEATURES = (
    "age",
    "gender_code",
    "card_tenure_days",
    "has_redeemed",
    "redeem_latency_days",
)
CLIENT_FEATURES = (*HISTORY_FEATURES, *CARD_FEATURES)

BALANCE_COVARIATES = (
    "monetary",
    "n_transactions",
    "avg_basket_value",
    "recency_days",
    "tenure_days",
    "n_product_lines",
    "points_received",
    "age",
)
SMD_THRESHOLD = 0.1


def receipts(lines: DataFrame) -> DataFrame:
    """Aggregate line items to one row per receipt, regardless of line order. Supports batch and streaming input."""
    return lines.groupBy("client_id", "transaction_id").agg(
        *aliased_columns(
            receipt_time="min(transaction_datetime)",
            **{column: f"max({column})" for column in RECEIPT_VALUES},
            total_quantity="coalesce(sum(product_quantity), 0D)",
            n_lines="count(*)",
        )
    )


def purchase_history(receipts_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate receipt count, spend, line count, quantity and first and last receipt time per client."""
    return receipts_df.groupBy("client_id").agg(
        *aliased_columns(
            n_transactions="count(*)",
            total_purchase_sum=round_to_cents("coalesce(sum(purchase_sum), 0D)"),
            n_product_lines="sum(n_lines)",
            total_quantity="sum(total_quantity)",
            first_receipt="min(receipt_time)",
            last_receipt="max(receipt_time)",
            **extra_aggs,
        )
    )


def with_history(clients: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Add the history features (0 where undefined) and ``as_of``, the latest receipt time across all clients."""

    def sum_points(kind: str) -> str:
        return f"sum(coalesce(regular_points_{kind}, 0D) + coalesce(express_points_{kind}, 0D))"

    history = materialize(
        purchase_history(
            receipts_df,
            avg_basket_value="avg(purchase_sum)",
            points_received=sum_points("received"),
            points_spent=sum_points("spent"),
        ).withColumnRenamed("total_purchase_sum", "monetary")
    )
    joined = clients.join(history, "client_id", "left").withColumn(
        "as_of", history.agg(F.max("last_receipt")).scalar()
    )
    features = joined.select(
        "*",
        *aliased_columns(
            recency_days=full_days_between("last_receipt", "as_of"),
            tenure_days=full_days_between("first_receipt", "last_receipt"),
            avg_days_between_txn="tenure_days / greatest(n_transactions - 1, 1)",
            log_monetary="log1p(greatest(monetary, 0D))",
            log_frequency="log1p(n_transactions)",
        ),
    )
    return features.select(
        *clients.columns,
        *aliased_columns(**{name: f"coalesce({name}, 0)" for name in HISTORY_FEATURES}),
        "as_of",
    )


def client_features(
    clients: DataFrame, receipts_df: DataFrame, members: DataFrame
) -> DataFrame:
    """Add history and card features to a table with one row per client. Card features are null for unknown cards."""
    cards = members.select(
        "*",
        *aliased_columns(
            gender_code="CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 ELSE -1 END",
            has_redeemed="int(first_redeem_date IS NOT NULL)",
            redeem_latency_days=full_days_between(
                "first_issue_date", "first_redeem_date"
            ),
        ),
    )
    joined = with_history(clients, receipts_df).join(cards, "client_id", "left")
    tenure = expr(full_days_between("first_issue_date", "as_of"))
    return joined.withColumn("card_tenure_days", tenure).select(
        *clients.columns, *CLIENT_FEATURES
    )


def covariate_balance(
    clients: DataFrame, covariates: Sequence[str] = BALANCE_COVARIATES
) -> DataFrame:
    """Compute each covariate's standardised mean difference between treatment and control in a single pass."""

    def build_balance_struct(name: str) -> str:
        treated, control = (
            f"if(treatment_flg = {arm}, {name}, NULL)" for arm in (1, 0)
        )
        smd = f"try_divide(avg({treated}) - avg({control}), sqrt((var_samp({treated}) + var_samp({control})) / 2))"
        return struct_of(
            covariate=literal(name),
            treated_mean=f"avg({treated})",
            control_mean=f"avg({control})",
            smd=f"coalesce(if({has_variation(treated)} OR {has_variation(control)}, {smd}, NULL), 0D)",
        )

    comparisons = clients.agg(
        *aliased_columns(comparisons=array_of(map(build_balance_struct, covariates)))
    )
    balance = comparisons.selectExpr(
        "inline(comparisons)",
        f"forall(comparisons, c -> abs(c.smd) < {SMD_THRESHOLD}) AS every",
    )
    return balance.selectExpr(
        "covariate",
        "treated_mean",
        "control_mean",
        "smd",
        f"abs(smd) < {SMD_THRESHOLD} AS balanced",
        "every AS all_balanced",
    )
