"""Helpers for building small tables and comparing results. All rows built by the tests are synthetic."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronage.plans.sql import build_statement
from patronage.sources.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def job(*names: str):
    """Parametrize a test by job name, so ``result`` and ``output`` come from each job run on the module's ``tables``."""
    return pytest.mark.parametrize("name", names)


def order_line(customer_id, invoice, timestamp, price=1.0, **overrides) -> dict:
    defaults = {
        "line_no": 1,
        "stock_code": "A",
        "quantity": 1,
        "country": "France",
        "sheet_name": "year_1",
    }
    fields = {
        "customer_id": customer_id,
        "invoice": invoice,
        "invoice_date": datetime.fromisoformat(timestamp),
        "price": price,
    }
    return defaults | fields | overrides


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
        ),
    )


def write_input_file(data_dir: Path, name: str, rows: list[dict] | pa.Table) -> str:
    """Append a Parquet part file to the named table in ``data_dir`` and return ``data_dir`` as a string."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows.select(list(TABLES[name]))
        if isinstance(rows, pa.Table)
        else arrow_table(name, rows)
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def to_pandas(df, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols)).reset_index(drop=True) if sort_cols else pdf


def read_published(output_dir, name: str) -> pd.DataFrame:
    """Read the latest version of a published output without Spark."""
    readers = {
        ".csv": pd.read_csv,
        ".parquet": pd.read_parquet,
        ".json": lambda path: pd.read_json(path, lines=True),
    }
    part_files = sorted(max(Path(output_dir, name).iterdir()).rglob("part-*"))
    pdfs = [readers[part.suffix](part) for part in part_files if part.stat().st_size]
    return pd.concat([pdf for pdf in pdfs if len(pdf)] or pdfs, ignore_index=True)


def run_jobs_concurrently(actions: dict) -> dict[str, Future]:
    """Run jobs in a thread pool, since small Spark jobs mostly wait. Each future raises its own job's exception."""
    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


def run_sql(data_dir, sql: str) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    cursor = connection.execute(sql)
    return [column[0] for column in cursor.description], cursor.fetchall()


def run_named_query(data_dir, name: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, build_statement(name))
    return pd.DataFrame(rows, columns=columns)


def assert_matches_sql(result: pa.Table, data_dir, sql: str) -> None:
    columns, expected_rows = run_sql(data_dir, sql)
    assert result.column_names == columns
    assert result.num_rows == len(expected_rows)
    sort_indices = sorted(
        range(len(columns)), key=lambda i: "double" in str(result.schema.types[i])
    )

    def sort_key(row):
        return [(row[i] is None, row[i]) for i in sort_indices]

    actual_rows = zip(*(column.to_pylist() for column in result.columns))
    for actual, expected in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert _is_close(
            actual, expected
        ), f"{dict(zip(columns, actual))} differs from {expected}"


def rank_correlation(left, right) -> float:
    return np.corrcoef(pd.Series(left).rank(), pd.Series(right).rank())[0, 1]


def norm_gini(pdf: pd.DataFrame, forecast_col: str, actual_col: str) -> float:
    def gini(score_col: str) -> float:
        values = pdf.sort_values([score_col, "customer_id"], ascending=[False, True])[
            actual_col
        ].to_numpy()
        return (
            values @ np.arange(1, len(values) + 1) / (len(values) * values.sum()) - 0.5
        )

    return gini(forecast_col) / gini(actual_col)


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-8)
    return got == wanted
