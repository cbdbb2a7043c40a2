"""Recency, frequency and monetary (RFM) metrics per customer, with derived scores, tiers and segments."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from patronage.functions.expressions import (
    round_to_cents,
    explode_values,
    case_when,
    leader,
    literal,
    aliased_columns,
    unpivot_expressions,
    full_days_between,
)
from patronage.operators.ordering import (
    quantile_position,
    ntile_bucket,
    quantile_bucket,
    quantiles,
    with_ranks,
    with_running_totals,
    top_n_per_group,
)
from patronage.runtime import materialize

REPORT_DATE = datetime.date(2011, 12, 10)
RFM_MEASURES = ("recency", "frequency", "monetary")
SCORES = (1, 2, 3, 4, 5)

# Minimum total RFM score for each segment; customers below every threshold are classified as new.
SEGMENT_MIN_SCORES = {"Champion": 13, "Loyal": 10, "At-Risk": 7, "Lost": 5}
LOWEST_SEGMENT = "New"

# Days of inactivity after which a customer is a churn candidate, and the maximum days for each stage before 'Lost'.
CHURN_DAYS = 90
CHURN_STAGES = {"At-Risk": 180, "Lapsed": 365}
LAST_CHURN_STAGE = "Lost"
MONETARY_TIERS = ("Q1_Low", "Q2_MidLow", "Q3_MidHigh", "Q4_High")


def recency_on(report_date: datetime.date | str) -> str:
    return f"cast(datediff({literal(report_date)}, last_purchase) AS bigint)"


def segment_for_score(score: str) -> str:
    return case_when(
        {
            name: f"{score} >= {min_score}"
            for name, min_score in SEGMENT_MIN_SCORES.items()
        },
        LOWEST_SEGMENT,
    )


def customer_totals(line_items: DataFrame) -> DataFrame:
    """Aggregate cleaned line items into each customer's invoice count, revenue and first and last purchase time."""
    return line_items.groupBy("customer_id").agg(
        *aliased_columns(
            frequency="count(DISTINCT invoice)",
            monetary=round_to_cents("sum(total_price)"),
            first_time="min(invoice_date)",
            last_time="max(invoice_date)",
        )
    )


def customer_measures(
    line_items: DataFrame, report_date: datetime.date | str = REPORT_DATE
) -> DataFrame:
    """Return only the recency, frequency and monetary value of each customer."""
    totals = customer_totals(line_items).withColumn(
        "last_purchase", col("last_time").cast("date")
    )
    return totals.selectExpr(
        "customer_id", f"{recency_on(report_date)} AS recency", "frequency", "monetary"
    )


def customer_metrics(
    line_items: DataFrame, report_date: datetime.date | str = REPORT_DATE
) -> DataFrame:
    """Return each customer's RFM measures, average order value, purchase dates and most frequent country.

    Grouping sets aggregate each customer's line items by invoice and by country in a single scan, avoiding a join.
    This relies on ``invoice`` never being null.
    """
    grouping_sets = [["customer_id", "invoice"], ["customer_id", "country"]]
    subtotals = line_items.groupingSets(
        grouping_sets, "customer_id", "invoice", "country"
    ).agg(
        *aliased_columns(
            n_lines="count(*)",
            revenue="sum(total_price)",
            since="min(invoice_date)",
            until="max(invoice_date)",
        )
    )
    by_country = subtotals.groupBy("customer_id", "country").agg(
        *aliased_columns(
            n_lines="sum(n_lines)",
            invoices="count(invoice)",
            revenue="sum(revenue) FILTER (WHERE invoice IS NOT NULL)",
            since="min(since)",
            until="max(until)",
        )
    )
    customers = by_country.groupBy("customer_id").agg(
        *aliased_columns(
            frequency="sum(invoices)",
            monetary=round_to_cents("sum(revenue)"),
            first_purchase="cast(min(since) AS date)",
            last_purchase="cast(max(until) AS date)",
            country=leader("country", "n_lines"),
        )
    )
    return customers.selectExpr(
        "customer_id",
        f"{recency_on(report_date)} AS recency",
        "frequency",
        "monetary",
        "monetary / frequency AS avg_order_value",
        "first_purchase",
        "last_purchase",
        "country",
    )


def with_segments(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a quintile score for each RFM measure (5 is best), the total score and the corresponding segment."""
    ranked = with_ranks(
        customers,
        {f"by_{measure}": [measure, "customer_id"] for measure in RFM_MEASURES},
        by,
    )
    return ranked.select(
        *customers.columns,
        *aliased_columns(
            r_score=f"6 - {ntile_bucket('by_recency', 5)}",
            f_score=ntile_bucket("by_frequency", 5),
            m_score=ntile_bucket("by_monetary", 5),
            rfm_score="r_score + f_score + m_score",
            rfm_segment=segment_for_score("rfm_score"),
        ),
    )


def segment_report(customers: DataFrame) -> DataFrame:
    """Build the segment report from the output of ``customer_metrics``."""
    return with_segments(customers.drop("first_purchase", "last_purchase"))


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Return the customer count and mean and total revenue per segment, sorted by total revenue descending."""
    agg_exprs = aliased_columns(
        n_customers="count(*)",
        mean_monetary="avg(monetary)",
        total_monetary=round_to_cents("sum(monetary)"),
    )
    return (
        segmented.groupBy("rfm_segment")
        .agg(*agg_exprs)
        .orderBy(desc("total_monetary"), "rfm_segment")
    )


def top_customers(customers: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top customers by revenue, with their individual and cumulative share of total revenue."""
    order_by = [desc("monetary"), "customer_id"]
    ranked = with_running_totals(
        customers.orderBy(*order_by).limit(top_n),
        order_by,
        {"position": "1", "revenue_so_far": "monetary"},
    )
    return ranked.withColumn(
        "all_revenue", customers.agg(F.sum("monetary")).scalar()
    ).selectExpr(
        "cast(position AS int) AS customer_rank",
        "customer_id",
        "monetary AS total_revenue",
        "frequency AS n_invoices",
        "first_purchase",
        "last_purchase",
        "country",
        "try_divide(100 * monetary, all_revenue) AS pct_of_total_revenue",
        "try_divide(100 * revenue_so_far, all_revenue) AS cumulative_pct",
    )


def churn_candidates(customers: DataFrame) -> DataFrame:
    """Return inactive customers with their churn stage and their monetary quartile among all customers."""
    stage_conditions = {
        name: f"recency <= {days}" for name, days in CHURN_STAGES.items()
    }
    ranked = with_ranks(
        customers.select("customer_id", *RFM_MEASURES),
        {"position": ["monetary", "customer_id"]},
    )
    return ranked.filter(f"recency > {CHURN_DAYS}").selectExpr(
        "customer_id",
        "recency AS recency_days",
        "frequency",
        "monetary",
        f"element_at({literal(MONETARY_TIERS)}, {ntile_bucket('position', len(MONETARY_TIERS))}) AS monetary_tier",
        f"{case_when(stage_conditions, LAST_CHURN_STAGE)} AS churn_segment",
    )


def churn_crosstab(candidates: DataFrame) -> DataFrame:
    """Count churn candidates by stage and monetary tier, filling empty cells with 0."""
    agg_exprs = {tier: f"count_if(monetary_tier = '{tier}')" for tier in MONETARY_TIERS}
    return _aggregate_dense_grid(
        candidates, "churn_segment", [*CHURN_STAGES, LAST_CHURN_STAGE], agg_exprs
    )


def grid_cells(segmented: DataFrame) -> DataFrame:
    """Return the customer count and mean revenue per non-empty recency-frequency grid cell (at most 25 rows)."""
    agg_exprs = aliased_columns(
        cell_customers="count(*)", cell_mean_monetary="avg(monetary)"
    )
    return segmented.groupBy("r_score", "f_score").agg(*agg_exprs)


def pivot_grid(cell_metrics: DataFrame, metric: str) -> DataFrame:
    """Pivot one metric from ``grid_cells`` into a 5x5 table, filling empty cells with 0."""
    pivot_exprs = {
        f"f_{score}": f"coalesce(max({metric}) FILTER (WHERE f_score = {score}), 0)"
        for score in SCORES
    }
    return _aggregate_dense_grid(cell_metrics, "r_score", SCORES, pivot_exprs)


def grid_drilldown(
    segmented: DataFrame, cell_metrics: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the top customers by revenue in each grid cell, joined with the cell's metrics."""
    cell_keys = ["r_score", "f_score"]
    top_per_cell = top_n_per_group(
        segmented, cell_keys, [desc("monetary"), "customer_id"], top_n, "cell_rank"
    )
    return top_per_cell.select(
        *cell_keys, "cell_rank", "customer_id", *RFM_MEASURES, "rfm_segment"
    ).join(broadcast(cell_metrics), cell_keys)


def quartiles(line_items: DataFrame) -> DataFrame:
    """Assign RFM quartiles as of the latest purchase.

    Recency and monetary are bucketed by value. Frequency is bucketed by rank because it has many ties.
    """
    totals = materialize(customer_totals(line_items))
    customers = totals.withColumn(
        "latest", totals.agg(F.max("last_time")).scalar()
    ).selectExpr(
        "customer_id",
        f"1 + {full_days_between('last_time', 'latest')} AS recency",
        "frequency",
        "monetary",
    )
    unpivoted = customers.select(
        unpivot_expressions(
            "measure", "value", {"recency": "double(recency)", "monetary": "monetary"}
        )
    )
    quantile_values = quantiles(
        unpivoted,
        "value",
        {f"q{i}": quantile_position(i / 4) for i in range(4)},
        ["measure"],
    )
    bucket_edges = {
        row.measure: sorted({row.q1, row.q2, row.q3} - {row.q0})
        for row in quantile_values.collect()
    }

    def bucket_by_value(measure: str) -> str:
        return " + ".join(
            [
                "1",
                *(
                    f"int({measure} > {literal(edge)})"
                    for edge in bucket_edges.get(measure, ())
                ),
            ]
        )

    return with_ranks(customers, {"position": ["frequency", "customer_id"]}).select(
        *customers.columns,
        *aliased_columns(
            r_quartile=bucket_by_value("recency"),
            f_quartile=quantile_bucket("position", 4),
            m_quartile=bucket_by_value("monetary"),
        ),
    )


def systematic_sample(customers: DataFrame, size: int = 1500) -> DataFrame:
    """Sample customers at even intervals in ID order, numbered from 0. Return all if there are at most ``size``."""
    sample_size_expr = f"least(n, {size})"
    ranked = with_ranks(customers, {"position": ["customer_id"]}).withColumn(
        "sample_no",
        expr(f"cast(((position - 1) * {sample_size_expr} + n - 1) div n AS int)"),
    )
    return ranked.filter(
        f"(sample_no * n) div {sample_size_expr} = position - 1"
    ).select("sample_no", *customers.columns)


def _aggregate_dense_grid(
    df: DataFrame, key: str, key_values: Sequence, agg_exprs: dict[str, str]
) -> DataFrame:
    """Aggregate by ``key``, adding a placeholder row per key value so that keys without data still appear."""
    placeholders = df.sparkSession.sql(f"SELECT {explode_values(key_values)} AS {key}")
    return (
        df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(key)
        .agg(*aliased_columns(**agg_exprs))
        .orderBy(key)
    )
