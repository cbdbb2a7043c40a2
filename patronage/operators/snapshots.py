"""Point-in-time customer features for any dataset that uses the shared line item schema.

Line items are first *scoped*: they are assigned the ``snapshot_date`` of a context or backtest window and flagged as
``observed`` if they fall on or before it. The remaining rows belong to the label period. All features are then keyed
by scope and customer.
"""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from patronage.functions.expressions import (
    array_of,
    array_sum,
    round_to_cents,
    dot,
    literal,
    aliased_columns,
    full_days_between,
)
from patronage.operators.combine import join_lookup
from patronage.runtime import exceeds_rescan_limit, materialize

RETAIL_SNAPSHOT = datetime.date(2011, 6, 30)
RETAIL_HORIZON_DAYS = 162
GROCERY_OBSERVED_DAYS = 546
GROCERY_HORIZON_DAYS = 91
PANEL_MONTHS = 12

RFM_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "log_monetary",
    "log_frequency",
)
BEHAVIOUR_FEATURES = (
    "tenure_days",
    "active_days",
    "avg_order_value",
    "avg_basket_size",
    "avg_days_between_orders",
    "product_diversity",
    "category_diversity",
    "regularity",
    "spend_per_active_day",
)
TREND_FEATURES = (
    "spend_last_period",
    "spend_recent_half",
    "recent_vs_older_ratio",
    "active_periods",
    "spend_slope",
    "orders_slope",
)
PANELS = ("spend_seq", "orders_seq")

DAY = "cast(purchase_time AS date)"

_VISIT_TOTALS = {"revenue": "sum(revenue)", "quantity": "sum(quantity)"}


class WeekWindow(NamedTuple):
    window_id: int
    observed_weeks: int
    label_weeks: int


WEEK_WINDOWS = (
    WeekWindow(1, 26, 8),
    WeekWindow(2, 39, 13),
    WeekWindow(3, 52, 13),
    WeekWindow(4, 78, 13),
)


def scope_to_snapshot(
    transactions: DataFrame, snapshot: datetime.date | None, horizon_days: int
) -> DataFrame:
    """Scope line items to one snapshot and its label period. The entire snapshot day counts as observed."""
    snapshot_expr = f"cast({literal(snapshot)} AS date)"
    filtered = transactions.filter(
        f"purchase_time < cast(date_add({snapshot_expr}, {horizon_days + 1}) AS timestamp_ntz)"
    )
    return filtered.selectExpr(
        "*",
        f"{snapshot_expr} AS snapshot_date",
        f"{DAY} <= {snapshot_expr} AS observed",
    )


def scope_to_relative_snapshot(
    transactions: DataFrame, observed_days: int, horizon_days: int
) -> DataFrame:
    """Scope line items to a snapshot ``observed_days`` after the earliest purchase date."""
    snapshot = transactions.selectExpr(
        f"date_add(min({DAY}), {observed_days})"
    ).first()[0]
    return scope_to_snapshot(transactions, snapshot, horizon_days)


def scope_to_week_windows(
    transactions: DataFrame, windows: Sequence[WeekWindow] = WEEK_WINDOWS
) -> DataFrame:
    """Scope line items to each window by ``week_no``, using the window's latest observed date as its snapshot."""
    snapshot_exprs = [
        f"max({DAY}) FILTER (WHERE week_no <= {window.observed_weeks})"
        for window in windows
    ]
    snapshots = transactions.selectExpr(*snapshot_exprs).first()
    scopes = [
        {**window._asdict(), "snapshot": snapshot}
        for window, snapshot in zip(windows, snapshots)
    ]
    exploded = transactions.selectExpr("*", f"inline({literal(scopes)})")
    return exploded.filter("week_no <= observed_weeks + label_weeks").selectExpr(
        "window_id",
        *transactions.columns,
        "date(snapshot) AS snapshot_date",
        "week_no <= observed_weeks AS observed",
    )


def customer_features(
    scoped: DataFrame, by: str, categories: DataFrame | None = None
) -> DataFrame:
    """Compute RFM, behaviour and trend features and ``actual_clv`` for every customer with observed line items.

    ``categories`` maps ``product_id`` to ``category``; if omitted, each product is its own category. Feature groups
    are joined one-to-one, so Catalyst prunes the joins whose columns are not selected.
    """
    key_cols = [by, "customer_id"]
    return _features(
        _roll_up_visits(scoped, key_cols),
        scoped.filter("observed"),
        key_cols,
        categories,
    )


def week_window_features(
    transactions: DataFrame, windows: Sequence[WeekWindow] = WEEK_WINDOWS
) -> DataFrame:
    """Compute ``customer_features`` for every window, pre-aggregating line items so only aggregates are exploded."""
    visits = transactions.groupBy(
        "customer_id", "basket_id", "purchase_time", "week_no"
    ).agg(*aliased_columns(**_VISIT_TOTALS))
    first_purchases = transactions.groupBy("customer_id", "product_id").agg(
        *aliased_columns(week_no="min(week_no)")
    )
    exploded = first_purchases.selectExpr(
        "*", f"inline({literal([window._asdict() for window in windows])})"
    )
    products = exploded.filter("week_no <= observed_weeks")
    return _features(
        scope_to_week_windows(materialize(visits), windows),
        products,
        ["window_id", "customer_id"],
        None,
    )


def _features(
    visits: DataFrame,
    products: DataFrame,
    key_cols: list[str],
    categories: DataFrame | None,
) -> DataFrame:
    midpoint = PANEL_MONTHS // 2
    joined = (
        _daily_totals(visits, key_cols)
        .join(_basket_totals(visits.filter("observed"), key_cols), key_cols, "left")
        .join(_diversity_features(products, key_cols, categories), key_cols, "left")
    )
    features = joined.select(
        "*",
        *aliased_columns(
            log_monetary="log1p(greatest(monetary, 0D))",
            log_frequency="log1p(frequency)",
            tenure_days=full_days_between("first_time", "last_time"),
            avg_order_value="monetary / frequency",
            avg_basket_size="quantity / frequency",
            regularity="if(active_days < 3, NULL, 1 / (1 + gap_deviation / avg_days_between_orders))",
            spend_per_active_day="monetary / active_days",
            spend_last_period="element_at(spend_seq, -1)",
            spend_recent_half=round_to_cents(
                array_sum(f"slice(spend_seq, {midpoint + 1}, {midpoint})")
            ),
            recent_vs_older_ratio="try_divide(spend_recent_half + 1, "
            f"{round_to_cents(array_sum(f'slice(spend_seq, 1, {midpoint})'))} + 1)",
            active_periods="bigint(size(array_remove(orders_seq, 0L)))",
            spend_slope=_slope("spend_seq"),
            orders_slope=_slope("orders_seq"),
        ),
    )
    return features.select(
        *key_cols,
        "snapshot_date",
        *RFM_FEATURES,
        *BEHAVIOUR_FEATURES,
        *PANELS,
        *TREND_FEATURES,
        "actual_clv",
    )


def _months_back(date_expr: str) -> str:
    return f"(12 * (year(snapshot_date) - year({date_expr})) + month(snapshot_date) - month({date_expr}))"


def _monthly_panel(agg_template: str) -> str:
    return array_of(
        agg_template.format(back=months_back)
        for months_back in reversed(range(PANEL_MONTHS))
    )


def _slope(panel: str) -> str:
    centred_months = [month - (PANEL_MONTHS - 1) / 2 for month in range(PANEL_MONTHS)]
    return f"{dot(panel, literal(centred_months))} / {literal(sum(offset**2 for offset in centred_months))}"


def _roll_up_visits(scoped: DataFrame, key_cols: list[str]) -> DataFrame:
    """Roll up large inputs to visit grain and materialize them, since two downstream aggregations read the result."""
    if not exceeds_rescan_limit(scoped):
        return scoped
    visits = scoped.groupBy(
        *key_cols, "snapshot_date", "basket_id", "purchase_time", "observed"
    )
    return materialize(visits.agg(*aliased_columns(**_VISIT_TOTALS)))


def _daily_totals(scoped: DataFrame, key_cols: list[str]) -> DataFrame:
    """Compute customer features from daily totals. Each lag window partition has at most one row per calendar day."""
    daily = scoped.groupBy(
        *key_cols, "snapshot_date", *aliased_columns(day=f"if(observed, {DAY}, NULL)")
    ).agg(
        *aliased_columns(
            spend="coalesce(sum(revenue) FILTER (WHERE observed), 0D)",
            later_spend="coalesce(sum(revenue) FILTER (WHERE NOT observed), 0D)",
            quantity="coalesce(sum(quantity) FILTER (WHERE observed), 0D)",
            first_time="min(purchase_time) FILTER (WHERE observed)",
            last_time="max(purchase_time) FILTER (WHERE observed)",
        )
    )
    with_gaps = daily.selectExpr(
        "*",
        f"{_months_back('day')} AS months_back",
        f"datediff(day, lag(day) OVER (PARTITION BY {', '.join(key_cols)} ORDER BY day)) AS gap",
    )
    totals = with_gaps.groupBy(*key_cols).agg(
        *aliased_columns(
            recency_days="bigint(min(datediff(snapshot_date, day)))",
            snapshot_date="max(snapshot_date)",
            monetary=round_to_cents("sum(spend)"),
            actual_clv=round_to_cents("sum(later_spend)"),
            quantity="sum(quantity)",
            first_time="min(first_time)",
            last_time="max(last_time)",
            active_days="count(day)",
            avg_days_between_orders="avg(gap)",
            gap_deviation="stddev_pop(gap)",
            spend_seq=_monthly_panel(
                round_to_cents("sum(if(months_back = {back}, spend, 0D))")
            ),
        )
    )
    return totals.filter("active_days > 0")


def _basket_totals(observed: DataFrame, key_cols: list[str]) -> DataFrame:
    """Count distinct baskets overall and per panel month, using a bitmask of the months each basket appears in."""
    month_bit = f"if({_months_back(DAY)} < {PANEL_MONTHS}, shiftleft(1, {_months_back(DAY)}), 0)"
    baskets = observed.groupBy(*key_cols, "basket_id").agg(
        *aliased_columns(months=f"bit_or({month_bit})")
    )
    return baskets.groupBy(*key_cols).agg(
        *aliased_columns(
            frequency="count(*)",
            orders_seq=_monthly_panel("sum(bit_get(months, {back}))"),
        )
    )


def _diversity_features(
    observed: DataFrame, key_cols: list[str], categories: DataFrame | None
) -> DataFrame:
    products = observed.select(*key_cols, "product_id").distinct()
    if categories is None:
        return products.groupBy(*key_cols).agg(
            *aliased_columns(
                product_diversity="count(*)", category_diversity="count(*)"
            )
        )
    return (
        join_lookup(products, categories, ["product_id"], "left")
        .groupBy(*key_cols)
        .agg(
            *aliased_columns(
                product_diversity="count(*)",
                category_diversity="count(DISTINCT category)",
            )
        )
    )
