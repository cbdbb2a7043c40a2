"""Jobs that ingest source files into cleaned, stored tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, xxhash64

from patronage.functions.expressions import month_start, aliased_columns
from patronage.operators import cleaning, loyalty
from patronage.operators.combine import join_lookup
from patronage.operators.profiling import LINE_TOTALS
from patronage.runtime import run_concurrently, materialize
from patronage.sources import sequence_text
from patronage.sources.files import find
from patronage.sources.outputs import OutputFolder
from patronage.sources.schemas import CLEAN_LINE, ORDER_LINE, RECEIPT_LINE, to_ddl
from patronage.sources.tables import (
    conform_to_schema,
    read_validated,
    read_csv,
    read_sheets,
    read_table,
)
from patronage.sources.workbooks import read_workbooks

CLEAN_LINES = "clean_lines"
LANDED_LINES = "landed_lines"
MERGED_LINES = "merged_lines"

_MERGED_SCHEMA = to_ddl({**CLEAN_LINE, "first_sheet": "string"})
_MONTH_EXPR = f"string({month_start('invoice_date')})"
_ORDERS_SCHEMA = {
    name: dtype for name, dtype in ORDER_LINE.items() if name != "line_no"
}


def ingest_order_sheets(
    spark: SparkSession, sheets_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union and clean the CSV order sheets in a folder, and write the cleaned lines with their metadata."""
    output = OutputFolder(spark, output_dir)
    raw_observation = Observation()
    raw_df = read_sheets(spark, sheets_dir).observe(
        raw_observation, *aliased_columns(n_lines="count(*)")
    )
    lines_df = output.write_table(CLEAN_LINES, cleaning.clean_lines(raw_df))
    output.write_json(
        "clean_lines_metadata",
        lines_df.agg(
            *aliased_columns(
                n_raw_lines=f"{raw_observation.get['n_lines']}L", **LINE_TOTALS
            )
        ),
    )
    return lines_df


def land_workbooks(
    spark: SparkSession, workbooks_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load every worksheet of one or more .xlsx workbooks into a typed landing table of raw order lines.

    If a sheet has no ``line_no`` column, each invoice's lines are numbered in row order. A corrupt workbook, or a sheet
    missing any other column, fails the job with an error naming it, and nothing is written. Also exports row counts
    per sheet, plus a grand total with a null sheet name.
    """
    output = OutputFolder(spark, output_dir)
    raw_df, sheets_df = read_workbooks(
        spark, workbooks_path, ORDER_LINE, optional=["line_no"]
    )
    unnumbered_sheets_df = sheets_df.filter("NOT array_contains(columns, 'line_no')")
    if not unnumbered_sheets_df.isEmpty():
        row_number_expr = (
            "row_number() OVER (PARTITION BY book, sheet_name, invoice ORDER BY row_no)"
        )
        sheet_flags_df = unnumbered_sheets_df.selectExpr(
            "book", "sheet_name", "true AS unnumbered"
        )
        flagged_df = join_lookup(raw_df, sheet_flags_df, ["book", "sheet_name"], "left")
        raw_df = flagged_df.withColumn(
            "line_no", expr(f"if(unnumbered, {row_number_expr}, line_no)")
        )
    lines_df = output.write_table(
        LANDED_LINES, raw_df.select(*ORDER_LINE, "sheet_name")
    )
    row_indicators_df = lines_df.selectExpr("sheet_name", "1 AS n_rows").union(
        sheets_df.selectExpr("sheet_name", "0")
    )
    sheet_counts_df = materialize(
        row_indicators_df.groupBy("sheet_name").agg(
            *aliased_columns(n_rows="sum(n_rows)")
        )
    )
    output.write_csv(
        landed_rows=sheet_counts_df.union(
            sheet_counts_df.selectExpr("NULL", "coalesce(sum(n_rows), 0)")
        )
    )
    return lines_df


def retail_sheet_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert overlapping order sheets into a table, one batch per sheet, dropping duplicates and cancellations."""
    output = OutputFolder(spark, output_dir)
    lines_df = cleaning.mergeable_lines(read_table(spark, data_dir, "invoice_lines"))
    # Stage the lines partitioned by sheet so the source is read only once, regardless of the number of batches.
    staging = OutputFolder(spark)
    keyed_df = lines_df.withColumn("sheet", xxhash64("first_sheet"))
    staging.write_partitions("sheets", keyed_df, "sheet")
    staged_df = spark.read.schema(keyed_df.schema).parquet(staging.current("sheets"))
    batches_df = (
        staged_df.groupBy("sheet")
        .agg(collect_set(expr(_MONTH_EXPR)))
        .orderBy(F.min("first_sheet"))
    )
    for sheet_hash, months in batches_df.toLocalIterator():
        _upsert_month_partitions(
            output,
            staged_df.filter(col("sheet") == sheet_hash).drop("sheet"),
            set(months),
        )
    return merged_lines(output)


def merge_sheet(output: OutputFolder, sheet_df: DataFrame) -> None:
    """Upsert one sheet. Only the affected month partitions are rewritten, and they are committed atomically."""
    incoming_df = cleaning.mergeable_lines(sheet_df)
    _upsert_month_partitions(
        output,
        incoming_df,
        {
            month
            for (month,) in incoming_df.selectExpr(_MONTH_EXPR).distinct().collect()
        },
    )


def _upsert_month_partitions(
    output: OutputFolder, incoming_df: DataFrame, months: set[str]
) -> None:
    merged_df = cleaning.deduplicate_lines(
        incoming_df.unionByName(merged_lines(output, months))
    )
    output.write_partitions(
        MERGED_LINES,
        merged_df.withColumn("month", expr(_MONTH_EXPR)).hint("rebalance", "month"),
        "month",
    )


def merged_lines(output: OutputFolder, months: set[str] | None = None) -> DataFrame:
    """Read the merged lines from all committed batches, optionally limited to the given month partitions."""
    partition_paths = [
        path
        for month, path in output.partitions(MERGED_LINES).items()
        if months is None or month in months
    ]
    return output.spark.read.schema(_MERGED_SCHEMA).parquet(*partition_paths)


def open_orders(
    spark: SparkSession, cleaned_path: str, output_dir: str | None = None
) -> DataFrame:
    """Register cleaned lines (CSV or Parquet) as the temp view ``orders``, and write its line and customer counts."""
    if cleaned_path.rstrip("/").endswith(".parquet") or find(
        spark, cleaned_path, "*.parquet"
    ):
        orders_df = conform_to_schema(
            spark.read.parquet(cleaned_path), _ORDERS_SCHEMA, cleaned_path
        )
    else:
        orders_df = read_csv(spark, cleaned_path, _ORDERS_SCHEMA)
    orders_df.createOrReplaceTempView("orders")
    counts_df = orders_df.agg(
        *aliased_columns(n_lines="count(*)", n_customers="count(DISTINCT customer_id)")
    )
    OutputFolder(spark, output_dir).write_json("orders_counts", counts_df)
    return spark.table("orders")


def query_orders(
    spark: SparkSession, cleaned_path: str, sql_file: str, output_dir: str | None = None
) -> DataFrame:
    """Run the Spark SQL statement in ``sql_file`` with the cleaned lines registered as the temp view ``orders``."""
    open_orders(spark, cleaned_path, output_dir)
    return spark.sql(spark.read.text(sql_file, wholetext=True).first().value)


def retail_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many order lines each cleaning step removes."""
    return cleaning.cleaning_report(read_table(spark, data_dir, "invoice_lines"))


def normalized_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise retail and grocery lines to a common schema so that they can share feature code."""
    retail_df = cleaning.retail_transactions(
        read_table(spark, data_dir, "invoice_lines")
    )
    grocery_df = cleaning.grocery_transactions(
        read_validated(spark, data_dir, "grocery_lines", optional=["week_no"])
    )
    return retail_df.union(grocery_df)


def land_receipts(
    spark: SparkSession, delivery_path: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per receipt from plain or compressed CSV lines; nothing is written if a file is truncated."""
    receipts_df = loyalty.receipts(read_csv(spark, delivery_path, RECEIPT_LINE))
    return OutputFolder(spark, output_dir).write_table("receipts", receipts_df)


def sequence_export_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse text-serialised monthly sequences into arrays, and report their lengths."""
    output = OutputFolder(spark, output_dir)
    cells_df = materialize(
        sequence_text.parse_cells(read_table(spark, data_dir, "sequence_exports"))
    )
    sequences_df, _ = run_concurrently(
        spark,
        lambda: output.write_table("sequences", sequence_text.sequences(cells_df)),
        lambda: output.write_csv(
            sequence_lengths=sequence_text.count_sequence_lengths(cells_df)
        ),
    )
    return sequences_df
