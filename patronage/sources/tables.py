"""Read input tables from Parquet or (compressed) CSV and conform them to their declared schemas."""

import hashlib
import re
from collections.abc import Collection
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.expressions import finite_or_null, literal, aliased_columns
from patronage.runtime import exceeds_rescan_limit
from patronage.sources.files import list_files, find, get_modification_time
from patronage.sources.schemas import (
    FREE_TEXT_COLUMNS,
    HEADER_ALIASES,
    ORDER_LINE,
    TABLES,
    Schema,
    to_ddl,
)

HEADER_PADDING = r"[\s_]"

# RFC 4180 CSV. The null sentinel never occurs in the data, so an unquoted empty field is null and "" is an empty string.
# Every file's header is validated, and a truncated file fails the read even if the session ignores corrupt files.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": chr(0xFFFF) * 4,
    "enforceSchema": False,
    "ignoreCorruptFiles": False,
}
# Spreadsheets export integers with a zero fraction, e.g. 13085.0.
_ZERO_FRACTION_PATTERN = r"\.0+ *\z"


class MissingInputError(LookupError):
    """Raised when a required table, column or upstream output is missing."""


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of a table's file or directory, preferring Parquet, or None if it does not exist."""
    matches = find(spark, data_dir, name + ".{csv,csv.gz,parquet}")
    return matches[-1] if matches else None


def fingerprint(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Hash the names, sizes and modification times of a table's data files. Return None if the table is missing."""
    table_path = find_table_path(spark, data_dir, name)
    if table_path is None:
        return None
    files = (
        (path.removeprefix(table_path), *metadata)
        for path, *metadata in list_files(spark, table_path)
    )
    return hashlib.sha256(
        repr(sorted(file for file in files if not re.search("/[_.]", file[0]))).encode()
    ).hexdigest()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, renaming and casting columns where the files differ."""
    path = find_table_path(spark, data_dir, name)
    if (
        path
        and path.endswith(".parquet")
        and matches_declared_schema(spark, path, name)
    ):
        return spark.read.schema(to_ddl(TABLES[name])).parquet(path)
    return read_validated(spark, data_dir, name)


def matches_declared_schema(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether a Parquet table contains every declared column with the expected name and type."""
    return TABLES[name].items() <= _read_parquet_schema(
        spark, path, get_modification_time(spark, path)
    )


def read_validated(
    spark: SparkSession, data_dir: str, name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read a table from untrusted files, resolving, validating and casting its columns."""
    path = find_table_path(spark, data_dir, name)
    if path is None:
        raise MissingInputError(f"table {name} is missing from {data_dir}")
    if path.endswith(".parquet"):
        return conform_to_schema(spark.read.parquet(path), TABLES[name], path, optional)
    return read_csv(spark, path, TABLES[name], optional)


def read_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read an optional table, or return None if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if find_table_path(spark, data_dir, name)
        else None
    )


def read_csv(
    spark: SparkSession, path: str, schema: Schema, optional: Collection[str] = ()
) -> DataFrame:
    """Read the declared columns from plain or gzip-compressed CSV files that have the same header.

    A file is splittable unless it is compressed or has free-text columns, which may contain line breaks.
    A large input with too few non-splittable files to use every core is repartitioned before further processing.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    files = raw_df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if FREE_TEXT_COLUMNS.isdisjoint(schema) and not any(
        file.endswith(".gz") for file in files
    ):
        raw_df = spark.read.options(**_CSV_OPTIONS).schema(raw_df.schema).csv(path)
    elif len(files) < parallelism and exceeds_rescan_limit(raw_df):
        raw_df = raw_df.repartition(parallelism)
    return conform_to_schema(raw_df, schema, path, optional)


def read_sheets(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Read and union order sheets. Each directory entry is a sheet: one or more CSV files with their own header."""
    sheets = [
        read_csv(spark, path, ORDER_LINE, optional=["line_no"])
        for path in find(spark, sheets_dir, "[^_.]*")
    ]
    if not sheets:
        raise MissingInputError(f"no order sheets in {sheets_dir}")
    return reduce(DataFrame.unionByName, sheets)


def conform_to_schema(
    df: DataFrame, schema: Schema, source: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the declared columns. Values that cannot be cast become null.

    Header matching ignores case, whitespace and underscores, so 'Customer ID' matches ``customer_id``.
    """
    headers = [header_key(header) for header in df.columns]
    cast_exprs = {}
    for name, dtype in schema.items():
        matched_keys = [
            key
            for key in map(header_key, (name, HEADER_ALIASES.get(name, name)))
            if key in headers
        ]
        if matched_keys:
            position = headers.index(matched_keys[0])
            cast_exprs[name] = _cast_expr(f"_{position}", df.dtypes[position][1], dtype)
    missing_cols = [
        name for name in schema if name not in cast_exprs and name not in optional
    ]
    if missing_cols:
        raise MissingInputError(
            f"{source} lacks the column(s) {', '.join(missing_cols)}"
        )
    positional_df = df.toDF(*(f"_{position}" for position in range(len(headers))))
    return positional_df.select(
        *aliased_columns(
            **{
                name: cast_exprs.get(name, f"NULL::{dtype}")
                for name, dtype in schema.items()
            }
        )
    )


@lru_cache(maxsize=256)
def _read_parquet_schema(
    spark: SparkSession, path: str, modified_at: int
) -> set[tuple[str, str]]:
    """Return a table's column names and types. This runs a Spark job, so it is cached by modification time."""
    return set(spark.read.parquet(path).dtypes)


def header_key(header: str) -> str:
    return re.sub(HEADER_PADDING, "", header).lower()


def _cast_expr(expr: str, source_type: str, target_type: str) -> str:
    if source_type == "string" and target_type in ("int", "bigint"):
        expr = f"regexp_replace({expr}, {literal(_ZERO_FRACTION_PATTERN)}, '')"
    typed_expr = f"try_cast({expr} AS {target_type})"
    return finite_or_null(typed_expr) if target_type == "double" else typed_expr
