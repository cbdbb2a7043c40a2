"""Descriptive reports on the web shop's customers and sales. Recency is measured as of ``report_date``."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.expressions import round_to_cents, aliased_columns
from patronage.operators import profiling, rfm, sales
from patronage.operators.combine import unpivot_metrics, combine_summaries
from patronage.operators.rfm import REPORT_DATE
from patronage.plans.ingest import CLEAN_LINES
from patronage.plans.inputs import load_shop_lines
from patronage.runtime import run_concurrently, materialize
from patronage.sources.outputs import OutputFolder
from patronage.sources.schemas import CLEAN_LINE

# The exported reports, and the columns read back from each to compute the headline metrics.
_REPORT_SCHEMAS = {
    "rfm_metrics": {
        "recency": "bigint",
        "monetary": "double",
        "avg_order_value": "double",
    },
    "cohort_retention": {"cohort_month": "date"},
    "top_customers_monetary": {"cumulative_pct": "double"},
    "revenue_by_country": {"country": "string"},
    "churn_candidates": {"customer_id": "bigint"},
    "monthly_active_customers": {"year_month": "date", "n_invoices": "bigint"},
    "rfm_segments": {"rfm_segment": "string"},
}


def rfm_metrics(
    spark: SparkSession, data_dir: str, report_date: date | str = REPORT_DATE
) -> DataFrame:
    """Compute recency, frequency and monetary value for every customer."""
    return rfm.customer_metrics(load_shop_lines(spark, data_dir), report_date)


def cohort_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention per first-purchase cohort, and publish the first-year retention matrix."""
    retention = materialize(sales.cohort_retention(load_shop_lines(spark, data_dir)))
    OutputFolder(spark, output_dir).write_csv(
        retention_matrix=sales.retention_matrix(retention)
    )
    return retention


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention percentages with one row per cohort and one column per month of its first year."""
    return sales.retention_matrix(
        sales.cohort_retention(load_shop_lines(spark, data_dir))
    )


def top_customers_monetary(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top customers by revenue, with their share of total revenue."""
    return rfm.top_customers(materialize(rfm_metrics(spark, data_dir)), count)


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, invoices and revenue per country, rolled up into domestic and international markets."""
    return sales.revenue_by_country(load_shop_lines(spark, data_dir))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customers, revenue and revenue per customer between the domestic and international markets."""
    return sales.market_rollup(revenue_by_country(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top countries by revenue or by order line count."""
    return sales.top_countries(revenue_by_country(spark, data_dir), count)


def churn_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date | str = REPORT_DATE,
) -> DataFrame:
    """Return customers inactive for more than 90 days, classified by value tier and churn stage."""
    candidates = rfm.churn_candidates(
        rfm.customer_measures(load_shop_lines(spark, data_dir), report_date)
    )
    OutputFolder(spark, output_dir).write_csv(
        churn_crosstab=rfm.churn_crosstab(candidates)
    )
    return candidates


def churn_crosstab(
    spark: SparkSession, data_dir: str, report_date: date | str = REPORT_DATE
) -> DataFrame:
    """Count inactive customers by churn stage and value tier."""
    return rfm.churn_crosstab(
        rfm.churn_candidates(
            rfm.customer_measures(load_shop_lines(spark, data_dir), report_date)
        )
    )


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active customers, invoices and revenue per calendar month."""
    return sales.monthly_activity(load_shop_lines(spark, data_dir))


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date | str = REPORT_DATE,
) -> DataFrame:
    """Score every customer by RFM quintiles and assign a segment."""
    segmented = materialize(
        rfm.segment_report(rfm_metrics(spark, data_dir, report_date))
    )
    OutputFolder(spark, output_dir).write_csv(
        segment_summary=rfm.segment_summary(segmented)
    )
    return segmented


def segment_summary(
    spark: SparkSession, data_dir: str, report_date: date | str = REPORT_DATE
) -> DataFrame:
    """Compute the size, mean value and total value of each RFM segment."""
    return rfm.segment_summary(
        rfm.with_segments(
            rfm.customer_measures(load_shop_lines(spark, data_dir), report_date)
        )
    )


def rfm_grid_drilldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date | str = REPORT_DATE,
) -> DataFrame:
    """Build the recency-by-frequency grid with the 20 highest-value customers in each cell."""
    segmented = materialize(
        rfm.with_segments(
            rfm.customer_measures(load_shop_lines(spark, data_dir), report_date)
        )
    )
    cells = rfm.grid_cells(segmented)
    OutputFolder(spark, output_dir).write_csv(
        grid_customers=rfm.pivot_grid(cells, "cell_customers"),
        grid_mean_monetary=rfm.pivot_grid(cells, "cell_mean_monetary"),
    )
    return rfm.grid_drilldown(segmented, cells)


def rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to recency, frequency and monetary quartiles as of the latest purchase."""
    return rfm.quartiles(load_shop_lines(spark, data_dir))


def customer_spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of spend per customer on linear and logarithmic scales."""
    return profiling.spend_histogram(load_shop_lines(spark, data_dir))


def customer_systematic_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 1500,
    report_date: date | str = REPORT_DATE,
) -> DataFrame:
    """Return a systematic sample of segmented customers, small enough for a scatter plot."""
    segmented = rfm.with_segments(
        rfm.customer_measures(load_shop_lines(spark, data_dir), report_date)
    )
    return rfm.systematic_sample(
        segmented.select("customer_id", *rfm.RFM_MEASURES, "rfm_segment"), size
    )


def retail_dataset_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the clean order lines at line, invoice and customer level."""
    statistics = materialize(
        profiling.dataset_statistics(load_shop_lines(spark, data_dir))
    )
    OutputFolder(spark, output_dir).write_csv(
        dataset_statistics=unpivot_metrics(statistics)
    )
    return statistics


def approx_distinct_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers, invoices and products at four grains, from stored mergeable sketches."""
    sketches = sales.activity_sketches(load_shop_lines(spark, data_dir))
    return sales.activity_estimates(
        OutputFolder(spark, output_dir).write_table("activity_sketches", sketches)
    )


def retail_report_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean lines, export the seven customer reports from them, and return the headline metrics."""
    out = OutputFolder(spark, output_dir)
    out.write_table(CLEAN_LINES, load_shop_lines(spark, data_dir))
    export_reports(out)
    return compute_headline_metrics(out)


def export_reports(out: OutputFolder) -> None:
    """Write the seven reports as CSV from the clean lines in ``out``; four of them share one customer table."""
    lines = out.read_table(CLEAN_LINES, CLEAN_LINE)

    def write_customer_reports() -> None:
        customers = materialize(rfm.customer_metrics(lines))
        out.write_csv(
            rfm_metrics=customers,
            top_customers_monetary=rfm.top_customers(customers),
            churn_candidates=rfm.churn_candidates(customers),
            rfm_segments=rfm.segment_report(customers),
        )

    run_concurrently(
        out.spark,
        write_customer_reports,
        lambda: out.write_csv(cohort_retention=sales.cohort_retention(lines)),
        lambda: out.write_csv(revenue_by_country=sales.revenue_by_country(lines)),
        lambda: out.write_csv(monthly_active_customers=sales.monthly_activity(lines)),
    )


def compute_headline_metrics(out: OutputFolder) -> DataFrame:
    """Compute one summary row from the exported reports, so it always matches them. Errors name a missing report."""
    report_dfs = run_concurrently(
        out.spark,
        *(
            partial(out.read_csv, name, columns)
            for name, columns in _REPORT_SCHEMAS.items()
        ),
    )
    reports = dict(zip(_REPORT_SCHEMAS, report_dfs))
    metrics = combine_summaries(
        reports["rfm_metrics"].agg(
            *aliased_columns(
                total_revenue=round_to_cents("sum(monetary)"),
                total_customers="count(*)",
                avg_order_value="avg(avg_order_value)",
                retention_90d=f"100 * avg(int(recency <= {rfm.CHURN_DAYS}))",
            )
        ),
        reports["churn_candidates"].agg(
            *aliased_columns(n_churn_candidates="count(customer_id)")
        ),
        reports["top_customers_monetary"].agg(
            *aliased_columns(top100_pct="max(cumulative_pct)")
        ),
        reports["monthly_active_customers"].agg(
            *aliased_columns(
                total_invoices="coalesce(sum(n_invoices), 0)",
                month_min="min(year_month)",
                month_max="max(year_month)",
            )
        ),
    )
    return metrics.select(
        "total_revenue",
        "total_customers",
        "total_invoices",
        "avg_order_value",
        "retention_90d",
        "n_churn_candidates",
        "top100_pct",
        "month_min",
        "month_max",
    )
