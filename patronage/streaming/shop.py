"""Streaming jobs for the web shop's order lines.

Each call processes all available files and returns the stored result. Calling a job again with the same
``output_dir`` resumes from its checkpoint, without dropping or duplicating lines.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from patronage.functions.expressions import (
    round_to_cents,
    literal,
    month_start,
    aliased_columns,
)
from patronage.operators import cleaning, rfm
from patronage.operators.combine import union_by_name
from patronage.runtime import run_concurrently, materialize
from patronage.sources.outputs import OutputFolder
from patronage.streaming.arrivals import (
    append_to_table,
    read_table_stream,
    deduplicate_stream,
    foreach_update_batch,
)
from patronage.streaming.upserts import UpsertTable

_LAST_PURCHASE_SCHEMA = {"customer_id": "bigint", "last_purchase": "date"}
_ALERT_SCHEMA = {**_LAST_PURCHASE_SCHEMA, "returned_on": "date", "is_open": "boolean"}


def stream_clean_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid lines to the clean table and the rest, with a reason, to the rejects table. Return daily totals."""
    out = OutputFolder(spark, output_dir)
    lines = read_table_stream(spark, data_dir, "invoice_lines")
    valid_lines, rejected_lines = run_concurrently(
        spark,
        lambda: append_to_table(
            out, "streamed_clean_lines", cleaning.clean_lines(lines)
        ),
        lambda: append_to_table(
            out,
            "rejected_lines",
            cleaning.with_cleaning_outcome(lines).filter(
                f"outcome != '{cleaning.KEPT}'"
            ),
        ),
    )
    ingested_lines = union_by_name(
        [valid_lines.withColumn("outcome", lit(cleaning.KEPT)), rejected_lines]
    )
    return ingested_lines.groupBy(
        *aliased_columns(sale_date="cast(invoice_date AS date)"), "outcome"
    ).agg(
        *aliased_columns(n_lines="count(*)", revenue=round_to_cents("sum(total_price)"))
    )


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's recency, frequency and monetary value."""
    lines = _read_clean_line_stream(spark, data_dir)
    amounts = lines.selectExpr(
        "customer_id", "total_price", "cast(invoice_date AS date) AS day"
    )
    totals = (
        union_by_name(
            [amounts, deduplicate_stream(lines.select("customer_id", "invoice"))]
        )
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                frequency="count(invoice)",
                monetary=round_to_cents("sum(total_price)"),
                first_purchase="min(day)",
                last_purchase="max(day)",
            )
        )
    )
    customer_rfm = totals.selectExpr(
        "customer_id",
        f"{rfm.recency_on(rfm.REPORT_DATE)} AS recency",
        "* EXCEPT (customer_id)",
    )
    return _upsert_aggregates(
        OutputFolder(spark, output_dir), "customer_rfm", "customer_id", customer_rfm
    )


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly customer counts, invoice counts and revenue. Late lines update past months."""
    lines = _read_clean_line_stream(spark, data_dir).withColumn(
        "year_month", expr(month_start("invoice_date"))
    )
    distinct_streams = (
        deduplicate_stream(lines.select("year_month", column))
        for column in ("customer_id", "invoice")
    )
    monthly_totals = (
        union_by_name([lines.select("year_month", "total_price"), *distinct_streams])
        .groupBy("year_month")
        .agg(
            *aliased_columns(
                active_customers="count(customer_id)",
                n_invoices="count(invoice)",
                revenue=round_to_cents("sum(total_price)"),
                revenue_per_active="revenue / active_customers",
            )
        )
    )
    return _upsert_aggregates(
        OutputFolder(spark, output_dir),
        "monthly_activity",
        "year_month",
        monthly_totals,
    )


def stream_churn_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Open an alert after over 90 inactive days, close it on the next purchase, and retract it if late data fills the gap.

    Each batch rebuilds the alerts of updated customers from their keyed state. Only the first batch of a new
    day reads the stored last purchases, to find customers who have reached their 91st inactive day.
    """
    out = OutputFolder(spark, output_dir)
    last_purchases_table = UpsertTable(
        out, "last_purchases", ["customer_id"], _LAST_PURCHASE_SCHEMA
    )
    latest_sale_table = UpsertTable(
        out, "latest_sales", ["shop"], {"shop": "int", "last_purchase": "date"}
    )
    alerts_table = UpsertTable(
        out, "churn_alerts", ["customer_id", "is_open"], _ALERT_SCHEMA
    )

    def get_as_of_date(*sales: DataFrame) -> date | None:
        return (
            union_by_name(sales)
            .selectExpr("date_add(max(last_purchase), 1)")
            .first()[0]
        )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        last_purchases = batch_df.selectExpr(
            "customer_id", "array_max(days) AS last_purchase"
        )
        previous_as_of_date = get_as_of_date(latest_sale_table.read(batch_id))
        as_of_date = get_as_of_date(latest_sale_table.read(batch_id), last_purchases)
        purchase_gaps = batch_df.selectExpr(
            "customer_id", "days", "posexplode(days) AS (at, last_purchase)"
        ).selectExpr(*_LAST_PURCHASE_SCHEMA, "get(days, at + 1) AS returned_on")
        if previous_as_of_date and previous_as_of_date < as_of_date:
            previous_cutoff, cutoff = (
                f"date_sub({literal(day)}, {rfm.CHURN_DAYS})"
                for day in (previous_as_of_date, as_of_date)
            )
            churn_candidates = last_purchases_table.read(batch_id).filter(
                f"last_purchase >= {previous_cutoff} AND last_purchase < {cutoff}"
            )
            purchase_gaps = union_by_name(
                [
                    purchase_gaps,
                    churn_candidates.join(batch_df, "customer_id", "left_anti"),
                ]
            )
        alerts = purchase_gaps.filter(
            f"{_inactive_days_expr(as_of_date)} > {rfm.CHURN_DAYS}"
        ).withColumn("is_open", isnull("returned_on"))
        stale_alert_keys = batch_df.selectExpr(
            "customer_id", "explode(array(true, false)) AS is_open"
        )
        latest_sale = spark.range(1).selectExpr(
            "0 AS shop", f"date_sub({literal(as_of_date)}, 1) AS last_purchase"
        )
        run_concurrently(
            spark,
            lambda: last_purchases_table.upsert(last_purchases, batch_id),
            lambda: latest_sale_table.upsert(latest_sale, batch_id),
            lambda: alerts_table.upsert(alerts, batch_id, withdrawn=stale_alert_keys),
        )

    # State holds only distinct purchase dates, so it is bounded at one entry per customer per day.
    purchase_dates_agg = aliased_columns(
        days="sort_array(collect_set(cast(invoice_date AS date)))"
    )
    foreach_update_batch(
        out,
        alerts_table.name,
        _read_clean_line_stream(spark, data_dir)
        .groupBy("customer_id")
        .agg(*purchase_dates_agg),
        update_alerts,
    )
    return alerts_table.read().selectExpr(
        *_LAST_PURCHASE_SCHEMA,
        f"date_add(last_purchase, {rfm.CHURN_DAYS + 1}) AS alert_date",
        "returned_on",
        f"{_inactive_days_expr(get_as_of_date(latest_sale_table.read()))} AS silent_days",
    )


def _inactive_days_expr(as_of_date: date | None) -> str:
    return (
        f"bigint(datediff(coalesce(returned_on, {literal(as_of_date)}), last_purchase))"
    )


def _read_clean_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(read_table_stream(spark, data_dir, "invoice_lines"))


def _upsert_aggregates(
    out: OutputFolder, name: str, key_column: str, aggregates: DataFrame
) -> DataFrame:
    table = UpsertTable(out, name, [key_column], dict(aggregates.dtypes))
    foreach_update_batch(out, name, aggregates, table.upsert)
    return table.read()
