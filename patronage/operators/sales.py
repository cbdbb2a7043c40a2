"""Sales aggregations by cohort, month and country, computed exactly or estimated from mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from patronage.functions.expressions import (
    round_to_cents,
    literal,
    month_start,
    aliased_columns,
)
from patronage.operators.ordering import with_ranks
from patronage.runtime import materialize

HOME_COUNTRY = "United Kingdom"
HOME_MARKET, FOREIGN_MARKET = "UK", "Non-UK"
UNKNOWN_COUNTRY = "Unknown"

# 2^14 registers keep the standard error of a distinct count below 1%.
_SKETCH_PRECISION = 14
_SKETCH_COLUMNS = {
    "customers": "customer_id",
    "invoices": "invoice",
    "products": "stock_code",
}


def cohort_retention(line_items: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase cohort."""
    customer_months = line_items.select(
        "customer_id", *aliased_columns(obs_month=month_start("invoice_date"))
    ).distinct()
    # In both windows, a partition has at most one row per calendar month.
    cohorts = customer_months.selectExpr(
        "min(obs_month) OVER (PARTITION BY customer_id) AS cohort_month", "obs_month"
    )
    return (
        cohorts.groupBy("cohort_month", "obs_month")
        .count()
        .selectExpr(
            "cohort_month",
            "obs_month",
            "12 * (year(obs_month) - year(cohort_month)) + month(obs_month) - month(cohort_month) AS month_offset",
            "count AS active_customers",
            "100 * count / max(count) OVER (PARTITION BY cohort_month) AS retention_pct",
        )
    )


def retention_matrix(retention: DataFrame, max_offset: int = 12) -> DataFrame:
    """Pivot retention percentages to one row per cohort and one column per month since first purchase."""
    pivot_exprs = {
        f"month_{offset}": f"max(retention_pct) FILTER (WHERE month_offset = {offset})"
        for offset in range(max_offset + 1)
    }
    return (
        retention.groupBy("cohort_month")
        .agg(*aliased_columns(**pivot_exprs))
        .orderBy("cohort_month")
    )


def monthly_activity(line_items: DataFrame) -> DataFrame:
    """Compute distinct customers, distinct invoices and revenue per calendar month."""
    return line_items.groupBy(
        *aliased_columns(year_month=month_start("invoice_date"))
    ).agg(
        *aliased_columns(
            active_customers="count(DISTINCT customer_id)",
            n_invoices="count(DISTINCT invoice)",
            revenue=round_to_cents("sum(total_price)"),
            revenue_per_active="revenue / active_customers",
        )
    )


def revenue_by_country(line_items: DataFrame) -> DataFrame:
    """Compute activity and revenue per country, joined with the totals for its market (domestic or foreign)."""
    countries = materialize(
        line_items.groupBy("country").agg(
            *aliased_columns(
                n_lines="count(*)",
                n_customers="count(DISTINCT customer_id)",
                n_invoices="count(DISTINCT invoice)",
                revenue="sum(total_price)",
                total_revenue=round_to_cents("revenue"),
                market=f"if(country = '{HOME_COUNTRY}', '{HOME_MARKET}', '{FOREIGN_MARKET}')",
            )
        )
    )
    market_totals = countries.groupBy("market").agg(
        *aliased_columns(
            market_customers="sum(n_customers)",
            market_revenue=round_to_cents("sum(total_revenue)"),
        )
    )
    joined = countries.join(broadcast(market_totals), "market")
    return joined.withColumn(
        "all_revenue", countries.agg(F.sum("revenue")).scalar()
    ).selectExpr(
        "country",
        "n_lines",
        "n_customers",
        "n_invoices",
        "total_revenue",
        "total_revenue / n_customers AS revenue_per_customer",
        "100 * revenue / all_revenue AS pct_of_revenue",
        "market",
        "market_customers",
        "market_revenue",
    )


def market_rollup(countries: DataFrame) -> DataFrame:
    """Roll up ``revenue_by_country`` by market. A customer is counted once for each country they purchased in."""
    return countries.groupBy("market").agg(
        *aliased_columns(
            n_countries="count(*)",
            n_customers="sum(n_customers)",
            revenue=round_to_cents("sum(total_revenue)"),
            revenue_per_customer="revenue / sum(n_customers)",
        )
    )


def top_countries(countries: DataFrame, top_n: int) -> DataFrame:
    """Return the non-null countries from ``revenue_by_country`` in the top N by revenue or by line item count."""
    non_null_countries = countries.filter("country IS NOT NULL").select(
        "country", "n_lines", "total_revenue", "pct_of_revenue"
    )
    orderings = {
        "revenue_rank": [desc("total_revenue"), "country"],
        "lines_rank": [desc("n_lines"), "country"],
    }
    return (
        with_ranks(non_null_countries, orderings)
        .filter(f"least(revenue_rank, lines_rank) <= {top_n}")
        .drop("n")
    )


def activity_sketches(line_items: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches per month and country. Values are hashed first, as sketches ignore empty strings."""
    group_cols = aliased_columns(
        year_month=month_start("invoice_date"),
        country=f"coalesce(country, '{UNKNOWN_COUNTRY}')",
    )
    sketch_exprs = {
        name: f"hll_sketch_agg(xxhash64({key}), {_SKETCH_PRECISION})"
        for name, key in _SKETCH_COLUMNS.items()
    }
    return line_items.groupBy(*group_cols).agg(
        *aliased_columns(n_lines="count(*)", **sketch_exprs)
    )


def activity_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts at month-country, month, country and total grain, using only the sketches."""
    grains = literal(["month_country", "month", "country", "total"])
    estimates = {
        f"approx_{name}": f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _SKETCH_COLUMNS
    }
    cube = sketches.cube("year_month", "country").agg(
        *aliased_columns(
            grain=f"{grains}[int(grouping_id())]", n_lines="sum(n_lines)", **estimates
        )
    )
    return cube.select("grain", "year_month", "country", "n_lines", *estimates)
