"""Order line validation, deduplication and mapping to the common retail and grocery transaction schema."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patronage.functions.expressions import (
    array_of,
    case_when,
    literal,
    aliased_columns,
    ratio_or_zero,
    struct_of,
)
from patronage.sources.schemas import ORDER_LINE

# Ordered validation rules: rejection reason -> SQL predicate that a valid line must satisfy.
CLEANING_STEPS = {
    "missing_customer": "customer_id IS NOT NULL",
    "invalid_quantity_or_price": "quantity > 0 AND price > 0",
}
KEPT = "kept"
CANCELLATION_PREFIX = "C"

# The grocery dataset has day numbers instead of dates; this reference date represents day 0.
GROCERY_DAY_ZERO = datetime.date(2000, 1, 1)


def clean_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter to lines that pass every cleaning step and add revenue as ``total_price``. Duplicates are retained."""
    valid_lines = lines.filter(" AND ".join(CLEANING_STEPS.values()))
    return valid_lines.selectExpr(
        *ORDER_LINE, "quantity * price AS total_price", *extra_columns
    )


def with_cleaning_outcome(lines: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with the first cleaning step each line fails, or ``KEPT`` if it passes them all."""
    failures = {
        reason: f"({condition}) IS NOT TRUE"
        for reason, condition in CLEANING_STEPS.items()
    }
    return lines.withColumn("outcome", expr(case_when(failures, KEPT)))


def cleaning_report(lines: DataFrame) -> DataFrame:
    """Count the lines removed and remaining at each cleaning step, in a single pass."""
    removed_exprs = {"raw": "0L"} | {
        reason: f"count_if(outcome = '{reason}')" for reason in CLEANING_STEPS
    }
    counts = with_cleaning_outcome(lines).agg(
        *aliased_columns(n_raw="count(*)", **removed_exprs)
    )
    step_names = list(removed_exprs)
    step_structs = (
        struct_of(
            step_no=str(index),
            step_name=literal(name),
            n_removed=name,
            so_far=" + ".join(step_names[: index + 1]),
        )
        for index, name in enumerate(step_names)
    )
    return counts.selectExpr("n_raw", f"inline({array_of(step_structs)})").select(
        "step_no",
        "step_name",
        "n_removed",
        *aliased_columns(
            n_remaining="n_raw - so_far",
            removed_pct=ratio_or_zero("100 * so_far", "n_raw"),
        ),
    )


def mergeable_lines(lines: DataFrame) -> DataFrame:
    """Return cleaned lines, excluding cancelled invoices, with the source sheet name as ``first_sheet``."""
    uncancelled = lines.filter(f"NOT startswith(invoice, '{CANCELLATION_PREFIX}')")
    return clean_lines(uncancelled, "sheet_name AS first_sheet")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate the output of ``mergeable_lines``, keeping the minimum ``first_sheet`` for each distinct line."""
    return lines.groupBy(*ORDER_LINE, "total_price").agg(
        *aliased_columns(first_sheet="min(first_sheet)")
    )


def retail_transactions(lines: DataFrame) -> DataFrame:
    """Clean retail lines and map them to the common transaction schema."""
    return clean_lines(lines).selectExpr(
        "'retail' AS context",
        "customer_id",
        "invoice AS basket_id",
        "invoice_date AS purchase_time",
        "stock_code AS product_id",
        "cast(quantity AS double) AS quantity",
        "total_price AS revenue",
    )


def grocery_transactions(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Map grocery lines with a non-null household and day to the common transaction schema, keeping product returns."""
    return lines.filter("household_key IS NOT NULL AND day_no IS NOT NULL").selectExpr(
        "'grocery' AS context",
        "household_key AS customer_id",
        "cast(basket_id AS string) AS basket_id",
        f"cast(date_add({literal(GROCERY_DAY_ZERO)}, day_no) AS timestamp_ntz) AS purchase_time",
        "cast(product_id AS string) AS product_id",
        "cast(quantity AS double) AS quantity",
        "sales_value AS revenue",
        *extra_columns,
    )
