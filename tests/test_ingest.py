import gzip

import pytest

from patronage.plans import ingest, reports, uploads
from patronage.plans.sql import build_statement
from patronage.runtime import RESCAN_BYTES
from patronage.sources.outputs import CSV_OPTIONS, OutputFolder
from patronage.sources.schemas import RECEIPT_LINE, TABLES, to_ddl
from patronage.sources.tables import MissingInputError, read_csv
from tests.support import (
    arrow_table,
    assert_matches_sql,
    write_input_file,
    order_line,
    read_published,
)

# Synthetic descriptions that CSV readers and writers often corrupt.
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "\\N",
    "null",
    "茶碗",
    '"',
]


def make_sheet_df(spark, lines):
    return spark.createDataFrame(
        arrow_table("invoice_lines", lines), to_ddl(TABLES["invoice_lines"])
    )


def test_csv_round_trip_preserves_sheet_values(spark, tmp_path):
    lines = [
        order_line(
            1,
            "007",
            "2010-10-17 00:30:00.000123",
            0.1,
            line_no=i,
            description=text,
            sheet_name=f"s{i % 2}",
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    source_df = make_sheet_df(spark, [*lines, order_line(None, "guest", "2010-01-01")])
    raw_headers_df = source_df.withColumnsRenamed(
        {"customer_id": "Customer ID", "price": " Price "}
    )
    raw_headers_df.write.options(**CSV_OPTIONS).partitionBy("sheet_name").csv(
        str(tmp_path / "sheets")
    )

    for _ in range(2):
        ingested = (
            ingest.ingest_order_sheets(
                spark, str(tmp_path / "sheets"), tmp_path / "out"
            )
            .orderBy("line_no")
            .collect()
        )
        assert [line.description for line in ingested] == EDGE_CASE_TEXTS
    assert {
        (line.invoice, line.invoice_date, line.total_price) for line in ingested
    } == {("007", lines[0]["invoice_date"], 0.1)}
    metadata = read_published(tmp_path / "out", "clean_lines_metadata").iloc[0]
    assert (metadata.n_raw_lines, metadata.n_lines, metadata.n_customers) == (
        len(lines) + 1,
        len(lines),
        1,
    )


def test_ingest_accepts_reordered_columns_and_decimal_formatted_ids(spark, tmp_path):
    header = [
        "Invoice",
        "StockCode",
        "Description",
        "Quantity",
        "InvoiceDate",
        "Price",
        "Customer ID",
        "Country",
    ]
    for name, customer_id, step in (
        ("first", "13085.0", 1),
        ("second", "13086", -1),
        ("third", "13087.5", 1),
    ):
        line = ["1", "A", "", "2", "2010-01-01 08:00:00", "1.5", customer_id, "France"]
        (tmp_path / f"{name}.csv").write_text(
            "".join(",".join(fields[::step]) + "\r\n" for fields in (header, line))
        )
    lines_df = ingest.ingest_order_sheets(spark, str(tmp_path)).select(
        "customer_id", "country", "total_price"
    )
    assert sorted(lines_df.collect()) == [(13085, "France", 3), (13086, "France", 3)]


def test_rejects_sheet_missing_required_columns(spark, tmp_path):
    (tmp_path / "year.csv").write_text(
        "invoice,line_no,stock_code,description,quantity,invoice_date,country\n"
    )
    with pytest.raises(MissingInputError, match="price, customer_id"):
        ingest.ingest_order_sheets(spark, str(tmp_path))


def test_parquet_read_normalizes_column_names_and_raises_on_missing_column(
    spark, tmp_path
):
    lines_df = make_sheet_df(spark, [order_line(7, "1", "2011-12-01")])
    lines_df.withColumnRenamed("customer_id", "CustomerID").write.parquet(
        f"{tmp_path}/renamed/invoice_lines.parquet"
    )
    lines_df.drop("customer_id").write.parquet(
        f"{tmp_path}/lacking/invoice_lines.parquet"
    )
    assert reports.rfm_metrics(spark, f"{tmp_path}/renamed").first().customer_id == 7
    with pytest.raises(MissingInputError, match="customer_id"):
        reports.rfm_metrics(spark, f"{tmp_path}/lacking")


def test_large_csv_is_split_into_multiple_partitions(spark, tmp_path, set_limit):
    set_limit(RESCAN_BYTES, 1000)
    compressed = make_receipt_csv_gz(
        f"{i},{i * 7919},,,,,,1,1,s" for i in range(300_000)
    )
    for name, content in (
        ("lines.csv.gz", compressed),
        ("lines.csv", gzip.decompress(compressed)),
    ):
        (tmp_path / name).write_bytes(content)
        lines_df = read_csv(spark, str(tmp_path / name), RECEIPT_LINE).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        n_lines, n_partitions = lines_df.selectExpr(
            "sum(purchase_sum)", "count(DISTINCT task)"
        ).first()
        assert n_lines == 300_000 and n_partitions > 1


def test_merge_ignores_load_order_duplicates_and_partial_writes(spark, tmp_path):
    shared_lines = [
        order_line(1, "1", "2010-12-01", country=None),
        order_line(1, "C2", "2010-12-02"),
    ]
    first_sheet = [order_line(2, "3", "2010-01-05"), *shared_lines, *shared_lines]
    second_sheet = [
        line | {"sheet_name": "year_2"}
        for line in [*shared_lines, order_line(3, "4", "2011-03-01")]
    ]
    out = OutputFolder(spark, tmp_path / "out")
    partial_write_dir = (
        tmp_path / "out" / ingest.MERGED_LINES / "v000001" / "month=2010-12-01"
    )
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-0.parquet").write_text("half a file")
    for sheet in (second_sheet, first_sheet, second_sheet):
        ingest.merge_sheet(out, make_sheet_df(spark, sheet))
    input_dir = write_input_file(tmp_path, "invoice_lines", first_sheet + second_sheet)
    assert_matches_sql(
        ingest.merged_lines(out).toArrow(),
        input_dir,
        build_statement("retail_sheet_merge"),
    )


def make_receipt_csv_gz(lines):
    return gzip.compress(
        "\n".join([",".join([*RECEIPT_LINE, "store_id"]), *lines]).encode()
    )


def test_receipt_ingest_keeps_string_ids_and_nulls_unparseable_values(spark, tmp_path):
    lines = [
        "007,1e3,yesterday,NaN,,,,12.5,two,s",
        "007,1e3,2021-03-01 10:00:00,,,,,10,3,s",
    ]
    (tmp_path / "lines.csv.gz").write_bytes(make_receipt_csv_gz(lines))
    (receipt,) = ingest.land_receipts(spark, str(tmp_path / "lines.csv.gz")).collect()
    assert (
        receipt.client_id,
        receipt.transaction_id,
        str(receipt.receipt_time),
    ) == ("007", "1e3", "2021-03-01 10:00:00")
    assert (
        receipt.purchase_sum,
        receipt.regular_points_received,
        receipt.total_quantity,
    ) == (12.5, None, 3)


@pytest.mark.parametrize("lost_bytes", [4, 2000])
def test_truncated_gzip_fails_without_publishing_receipts(spark, tmp_path, lost_bytes):
    compressed = make_receipt_csv_gz(
        f"{i},{i * 7919},,,,,,1,1,s" for i in range(100_000)
    )
    (tmp_path / "lines.csv.gz").write_bytes(compressed[:-lost_bytes])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest.land_receipts(spark, str(tmp_path / "lines.csv.gz"), tmp_path / "out")
    assert not OutputFolder(spark, tmp_path / "out").has("receipts")


def test_rejected_upload_reports_reason_without_blocking_others(spark, tmp_path):
    files = {
        1: ["customer,qty,price,date", "a,1,2,2020-01-01"],
        2: ["qty,date", "1,2020-01-01"],
        3: ["customer,qty,price,date"],
    }
    lines = [
        {"upload_id": key, "line_no": i, "line_text": text}
        for key in files
        for i, text in enumerate(files[key])
    ]
    input_dir = write_input_file(
        tmp_path,
        "order_uploads",
        [*lines, {"upload_id": 4, "line_no": 1, "line_text": "a"}],
    )
    assert [
        line.upload_id
        for line in uploads.order_upload_ingest(
            spark, input_dir, tmp_path / "out"
        ).collect()
    ] == [1]
    report = read_published(tmp_path / "out", "order_upload_report").sort_values(
        "upload_id"
    )
    assert report.reason.fillna("").tolist() == [
        "",
        "missing columns: price, customer",
        "no valid lines",
        "no header line",
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    out = OutputFolder(spark, tmp_path)
    out.write_table("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        out.write_table(
            "numbers",
            spark.range(5).selectExpr(
                "if(id = 4, raise_error('stopped midway'), id) AS id"
            ),
        )
    assert out.read_table("numbers").count() == 3
    out.write_table("numbers", spark.range(7))
    assert out.read_table("numbers").count() == 7


def test_headline_metrics_raise_on_missing_report(spark, tmp_path):
    with pytest.raises(MissingInputError, match="rfm_metrics"):
        reports.compute_headline_metrics(OutputFolder(spark, tmp_path))
