"""Point-in-time customer features and future-spend labels for walk-forward backtests.

All windows share a start date, so order lines are never duplicated per window. They are pre-aggregated to a few rows
per customer, then to a single row with one array element per window, and only that row is exploded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from patronage.functions.expressions import (
    array_of,
    array_sum,
    round_to_cents,
    leader,
    literal,
    aliased_columns,
    full_days_between,
)
from patronage.operators.sales import HOME_COUNTRY, UNKNOWN_COUNTRY
from patronage.runtime import exceeds_rescan_limit, materialize

HISTORY_START = datetime(2009, 12, 1)

_DAY = "cast(invoice_date AS date)"


@dataclass(frozen=True)
class BacktestWindow:
    """An observation period of whole months in [``start``, ``cutoff``) and a label period through ``last_label_day``.

    If ``end_inclusive_day`` is false, both periods end at 00:00 (inclusive) on their last day, and lines later on
    those two days are excluded from both periods.
    """

    window_id: int
    cutoff: datetime
    last_label_day: datetime
    start: datetime = HISTORY_START
    end_inclusive_day: bool = True

    def __post_init__(self):
        if any(
            boundary != datetime(boundary.year, boundary.month, 1)
            for boundary in (self.start, self.cutoff)
        ):
            raise ValueError(
                "a window must start and be cut off at the beginning of a month"
            )
        if self.n_months < 3 or self.last_label_day < self.cutoff:
            raise ValueError(
                "a window needs three observed months and at least one label day"
            )

    @property
    def n_months(self) -> int:
        return (
            12 * (self.cutoff.year - self.start.year)
            + self.cutoff.month
            - self.start.month
        )

    @property
    def as_of(self) -> datetime:
        """The reference timestamp for recency and tenure."""
        return (
            self.cutoff if self.end_inclusive_day else self.cutoff - timedelta(days=1)
        )

    @property
    def observed_end(self) -> datetime:
        """The exclusive end of the observation period."""
        return self._end_of(self.cutoff - timedelta(days=1))

    @property
    def label_end(self) -> datetime:
        return self._end_of(self.last_label_day)

    @property
    def label_days(self) -> int:
        return (self.label_end - self.cutoff).days

    def _end_of(self, last_day: datetime) -> datetime:
        return last_day + (
            timedelta(days=1) if self.end_inclusive_day else timedelta(microseconds=1)
        )


Windows = Sequence[BacktestWindow]

WINDOWS = (
    BacktestWindow(1, datetime(2010, 12, 1), datetime(2011, 2, 28)),
    BacktestWindow(2, datetime(2011, 3, 1), datetime(2011, 5, 31)),
    BacktestWindow(3, datetime(2011, 6, 1), datetime(2011, 12, 9)),
    BacktestWindow(4, datetime(2010, 9, 1), datetime(2010, 11, 30)),
    BacktestWindow(5, datetime(2011, 9, 1), datetime(2011, 11, 30)),
)
MAIN_WINDOWS = WINDOWS[:3]
LONG_WINDOW = WINDOWS[2]
SNAPSHOT = BacktestWindow(0, datetime(2011, 7, 1), datetime(2011, 12, 9))

CUSTOMER_WINDOW_KEY = ("window_id", "customer_id")
SEQUENCES = ("revenue_seq", "frequency_seq")
BASE_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "tenure",
    "active_months",
    "product_diversity",
    "avg_order_value",
    "avg_days_between_orders",
    "regularity",
    "is_uk",
)
LOG_FEATURES = {
    "log_monetary": "log1p(monetary)",
    "log_frequency": "log1p(frequency)",
    "log_avg_order_value": "log1p(avg_order_value)",
}
INTERACTIONS = {
    **LOG_FEATURES,
    "m_per_f": "monetary / greatest(frequency, 1)",
    "m_per_t": "monetary / greatest(tenure, 1)",
    "active_ratio": "active_months / greatest(tenure / 30, 1)",
}
SMOOTHED_INTERACTIONS = {
    "m_per_t_smooth": "monetary / (tenure + 1)",
    "f_per_t_smooth": "frequency / (tenure + 1)",
    "active_ratio_smooth": "active_months / (tenure / 30 + 1)",
}


def _mean(array_expr: str) -> str:
    return f"({array_sum(array_expr)} / size({array_expr}))"


SEQUENCE_FEATURES = {
    "seq_mean": _mean("revenue_seq"),
    "seq_std": f"sqrt({array_sum('revenue_seq', '(x - seq_mean) * (x - seq_mean)')} / n_months)",
    "seq_max": "array_max(revenue_seq)",
    "seq_recent3_mean": _mean("slice(revenue_seq, -3, 3)"),
    "seq_recent3_max": "array_max(slice(revenue_seq, -3, 3))",
    "seq_active_months": "bigint(size(array_remove(revenue_seq, 0D)))",
    "seq_trend": _mean("slice(revenue_seq, int(n_months / 2) + 1, n_months)")
    + " - "
    + _mean("slice(revenue_seq, 1, int(n_months / 2))"),
}


def build_window_labels(lines: DataFrame, windows: Windows = WINDOWS) -> DataFrame:
    """Compute ``actual_clv`` for every customer known at each window's cutoff; 0 if they have no label-period spend."""
    customers = (
        _filter_lines_before(
            lines, windows, max(window.label_end for window in windows)
        )
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                first_time="min(invoice_date)",
                labels=per_window_array_expr(
                    windows, lambda w: _rounded_revenue_expr(_label_revenue_expr(w))
                ),
            )
        )
    )
    return explode_by_window(customers, windows).selectExpr(
        *CUSTOMER_WINDOW_KEY, "labels[slot] AS actual_clv"
    )


def build_window_features(lines: DataFrame, windows: Windows = WINDOWS) -> DataFrame:
    """Build features, monthly sequences, the most frequent country and the label for each window's known customers.

    The aggregates are joined one-to-one on ``customer_id``, so Catalyst prunes joins whose columns are not selected.
    """
    orders = _preaggregate_orders(lines, windows)
    observed_orders = filter_observed_lines(orders, windows)
    customers = (
        _aggregate_monthly_history(observed_orders, windows)
        .join(_aggregate_order_gaps(observed_orders, windows), "customer_id", "left")
        .join(
            _count_distinct_products(filter_observed_lines(lines, windows), windows),
            "customer_id",
            "left",
        )
        .join(_aggregate_countries_and_labels(orders, windows), "customer_id", "left")
    )
    base_features = explode_by_window(customers, windows).select(
        *CUSTOMER_WINDOW_KEY,
        "n_months",
        *aliased_columns(
            revenue_seq="array_append(slice(month_revenues, 1, n_months - 1), final_revenues[slot])",
            frequency_seq="array_append(slice(month_invoices, 1, n_months - 1), final_invoices[slot])",
            recency=full_days_between("last_times[slot]", "as_of"),
            frequency="invoices[slot]",
            monetary="revenues[slot]",
            tenure=full_days_between("first_time", "as_of"),
            active_months="bigint(size(array_remove(frequency_seq, 0L)))",
            product_diversity="products[slot]",
            avg_order_value="monetary / frequency",
            avg_days_between_orders="coalesce(try_divide(gap_sums[slot], frequency - 1), 0D)",
            gap_variance="try_divide((frequency - 1) * gap_squares[slot] - gap_sums[slot] * gap_sums[slot], "
            "(frequency - 1D) * (frequency - 2))",
            regularity="if(avg_days_between_orders = 0, 0D, sqrt(gap_variance) / avg_days_between_orders)",
            country=f"coalesce(countries[slot], '{UNKNOWN_COUNTRY}')",
            is_uk=f"int(country = '{HOME_COUNTRY}')",
            purchase_span=full_days_between("first_time", "last_times[slot]"),
            actual_clv="labels[slot]",
        ),
    )
    return base_features.drop("gap_variance").select(
        "*",
        *aliased_columns(**INTERACTIONS, **SMOOTHED_INTERACTIONS, **SEQUENCE_FEATURES),
    )


def filter_observed_lines(lines: DataFrame, windows: Windows) -> DataFrame:
    """Return the lines that fall within at least one window's observation period."""
    return _filter_lines_before(
        lines, windows, max(window.observed_end for window in windows)
    )


def explode_by_window(df: DataFrame, windows: Windows) -> DataFrame:
    """Explode each pre-aggregated row into one row per window whose observation period includes its ``first_time``.

    The added ``slot`` column is the window's index into the per-window arrays.
    """
    window_fields = ("window_id", "as_of", "observed_end", "n_months")
    window_structs = [
        {"slot": index} | {name: getattr(window, name) for name in window_fields}
        for index, window in enumerate(windows)
    ]
    return df.selectExpr("*", f"inline({literal(window_structs)})").filter(
        "first_time < observed_end"
    )


def per_window_array_expr(
    windows: Windows, aggregate_fn: Callable[[BacktestWindow], str]
) -> str:
    """Return an array expression with one aggregate per window, indexed by ``slot`` after ``explode_by_window``."""
    return array_of(map(aggregate_fn, windows))


def _filter_lines_before(
    lines: DataFrame, windows: Windows, end: datetime
) -> DataFrame:
    start_dates = {window.start for window in windows}
    if len(start_dates) != 1:
        raise ValueError("windows that are built together must start on the same day")
    return lines.filter(
        f"invoice_date >= {literal(start_dates.pop())} AND invoice_date < {literal(end)}"
    )


def _observed_aggregate(aggregate: str) -> Callable[[BacktestWindow], str]:
    return (
        lambda window: f"{aggregate} FILTER (WHERE since < {literal(window.observed_end)})"
    )


def _label_revenue_expr(window: BacktestWindow) -> str:
    in_label_period = f"invoice_date >= {literal(window.cutoff)} AND invoice_date < {literal(window.label_end)}"
    return f"sum(total_price) FILTER (WHERE {in_label_period})"


def _rounded_revenue_expr(revenue: str) -> str:
    return round_to_cents(f"coalesce({revenue}, 0D)")


def _preaggregate_orders(lines: DataFrame, windows: Windows) -> DataFrame:
    """Select order-level columns, rolling up and materializing large inputs because three aggregations read them."""
    filtered_lines = _filter_lines_before(
        lines, windows, max(window.label_end for window in windows)
    )
    order_key_cols = ("customer_id", "invoice", "country", "invoice_date")
    if exceeds_rescan_limit(filtered_lines):
        return materialize(
            filtered_lines.groupBy(*order_key_cols).agg(
                *aliased_columns(total_price="sum(total_price)", n_lines="count(*)")
            )
        )
    return filtered_lines.selectExpr(*order_key_cols, "total_price", "1L AS n_lines")


def _aggregate_monthly_history(
    observed_orders: DataFrame, windows: Windows
) -> DataFrame:
    """Aggregate each customer's orders into monthly and per-window arrays.

    If any window ends at midnight, each month also gets ``early_`` aggregates through 00:00 on its last day.
    """
    start = windows[0].start
    month_indices = range(max(window.n_months for window in windows) - 1)
    month_no = f"12 * (year({_DAY}) - {start.year}) + month({_DAY}) - {start.month}"
    aggregates = {
        "revenue": "sum(total_price)",
        "invoices": "count(DISTINCT invoice)",
        "until": "max(invoice_date)",
    }
    if _any_ends_at_midnight(windows):
        within_midnight_cutoff = (
            f"invoice_date <= cast(last_day({_DAY}) AS timestamp_ntz)"
        )
        aggregates |= {
            f"early_{name}": f"{aggregate} FILTER (WHERE {within_midnight_cutoff})"
            for name, aggregate in aggregates.items()
        }
    monthly_totals = observed_orders.groupBy(
        "customer_id", *aliased_columns(month_no=month_no)
    ).agg(*aliased_columns(**aggregates, since="min(invoice_date)"))

    def last_month_expr(metric: str, window: BacktestWindow, otherwise: str) -> str:
        """Return SQL for the observed value of ``metric`` in the window's last month and ``otherwise`` elsewhere."""
        observed_col = metric if window.end_inclusive_day else f"early_{metric}"
        return f"if(month_no = {window.n_months - 1}, {observed_col}, {otherwise})"

    return (
        monthly_totals.selectExpr("*", f"{round_to_cents('revenue')} AS rounded")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                first_time="min(since)",
                last_times=per_window_array_expr(
                    windows,
                    lambda w: _observed_aggregate(
                        f"max({last_month_expr('until', w, 'until')})"
                    )(w),
                ),
                revenues=per_window_array_expr(
                    windows,
                    lambda w: round_to_cents(
                        _observed_aggregate(
                            f"sum({last_month_expr('revenue', w, 'revenue')})"
                        )(w)
                    ),
                ),
                month_revenues=array_of(
                    f"max(if(month_no = {month}, rounded, 0D))"
                    for month in month_indices
                ),
                month_invoices=array_of(
                    f"max(if(month_no = {month}, invoices, 0L))"
                    for month in month_indices
                ),
                final_revenues=per_window_array_expr(
                    windows,
                    lambda w: _rounded_revenue_expr(
                        f"max({last_month_expr('revenue', w, 'NULL')})"
                    ),
                ),
                final_invoices=per_window_array_expr(
                    windows, lambda w: f"max({last_month_expr('invoices', w, '0L')})"
                ),
            )
        )
    )


def _any_ends_at_midnight(windows: Windows) -> bool:
    return not all(window.end_inclusive_day for window in windows)


def _aggregate_order_gaps(observed_orders: DataFrame, windows: Windows) -> DataFrame:
    """Compute invoice counts and the sum and sum of squares of the gaps between consecutive invoices.

    Same-day gaps are 0 whole days, so invoices are first aggregated by day. This bounds each customer's ``lag``
    partition to one row per calendar day, or two when invoices at exactly 00:00 must be kept separate.
    """
    invoices = observed_orders.groupBy("customer_id", "invoice").agg(
        *aliased_columns(placed="min(invoice_date)")
    )
    is_after_midnight = (
        "placed > cast(cast(placed AS date) AS timestamp_ntz)"
        if _any_ends_at_midnight(windows)
        else "false"
    )
    daily_totals = invoices.groupBy(
        "customer_id",
        *aliased_columns(day="cast(placed AS date)", later=is_after_midnight),
    ).agg(
        *aliased_columns(
            n_invoices="count(*)", since="min(placed)", until="max(placed)"
        )
    )
    gaps = daily_totals.selectExpr(
        "*", "lag(until) OVER (PARTITION BY customer_id ORDER BY since) AS previous"
    ).selectExpr("*", f"double({full_days_between('previous', 'since')}) AS gap")
    return gaps.groupBy("customer_id").agg(
        *aliased_columns(
            invoices=per_window_array_expr(
                windows, _observed_aggregate("sum(n_invoices)")
            ),
            gap_sums=per_window_array_expr(windows, _observed_aggregate("sum(gap)")),
            gap_squares=per_window_array_expr(
                windows, _observed_aggregate("sum(gap * gap)")
            ),
        )
    )


def _count_distinct_products(observed_lines: DataFrame, windows: Windows) -> DataFrame:
    first_purchases = observed_lines.groupBy("customer_id", "stock_code").agg(
        *aliased_columns(since="min(invoice_date)")
    )
    return first_purchases.groupBy("customer_id").agg(
        *aliased_columns(
            products=per_window_array_expr(windows, _observed_aggregate("count(*)"))
        )
    )


def _aggregate_countries_and_labels(orders: DataFrame, windows: Windows) -> DataFrame:
    line_counts = {
        f"lines_{w.window_id}": f"sum(n_lines) FILTER (WHERE invoice_date < {literal(w.observed_end)})"
        for w in windows
    }
    label_revenues = {f"later_{w.window_id}": _label_revenue_expr(w) for w in windows}
    country_totals = orders.groupBy("customer_id", "country").agg(
        *aliased_columns(**line_counts, **label_revenues)
    )
    return country_totals.groupBy("customer_id").agg(
        *aliased_columns(
            countries=per_window_array_expr(
                windows, lambda w: leader("country", f"lines_{w.window_id}")
            ),
            labels=per_window_array_expr(
                windows, lambda w: _rounded_revenue_expr(f"sum(later_{w.window_id})")
            ),
        )
    )
