from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from patronage.runtime import Limit
from patronage.sources.outputs import OutputFolder
from patronage.sources.tables import MissingInputError
from patronage.streaming import loyalty, shop
from patronage.streaming.upserts import UpsertTable
from tests.support import write_input_file, order_line

STREAMS = {
    shop.stream_clean_ingest: "invoice_lines",
    shop.stream_customer_rfm: "invoice_lines",
    shop.stream_monthly_activity: "invoice_lines",
    shop.stream_churn_alerts: "invoice_lines",
    loyalty.stream_basket_history: "loyalty_purchases",
    loyalty.stream_campaign_response: "campaign_outcomes",
}


def test_churn_alerts_are_raised_closed_and_retracted_despite_crash(
    spark, tmp_path, monkeypatch
):
    def ingest_and_collect_alerts(*purchases):
        input_dir = write_input_file(
            tmp_path,
            "invoice_lines",
            [order_line(customer_id, "1", day) for customer_id, day in purchases],
        )
        rows = shop.stream_churn_alerts(spark, input_dir, tmp_path / "out").collect()
        return sorted(
            (row.customer_id, str(row.returned_on), row.silent_days) for row in rows
        )

    assert (
        ingest_and_collect_alerts(
            (1, "2011-01-01"), (2, "2011-01-01"), (3, "2011-03-31")
        )
        == []
    )
    assert ingest_and_collect_alerts((3, "2011-04-01")) == [
        (1, "None", 91),
        (2, "None", 91),
    ]

    def upsert_then_crash(table, *args, original_upsert=UpsertTable.upsert, **kwargs):
        original_upsert(table, *args, **kwargs)
        if table.name == "churn_alerts":
            raise ConnectionError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_crash)
        ingest_and_collect_alerts((1, "2011-04-11"), (2, "2011-02-15"))
    assert ingest_and_collect_alerts() == [(1, "2011-04-11", 100)]


def test_upsert_keeps_latest_row_across_compactions(spark, tmp_path):
    table = UpsertTable(
        OutputFolder(spark, tmp_path),
        "numbers",
        ["id"],
        {"id": "bigint", "batch": "int"},
    )

    def make_batch(batch_id, start, end):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"{batch_id} AS batch"
        )

    table.upsert(make_batch(0, 0, 4), 0)
    table.upsert(make_batch(1, 2, 5), 1, withdrawn=make_batch(1, 0, 1))
    table.upsert(make_batch(2, 4, 6), 2, withdrawn=make_batch(2, 2, 3))
    assert dict(table.read().collect()) == {1: 0, 3: 1, 4: 2, 5: 2}
    assert dict(table.read(before=2).collect()) == {1: 0, 2: 1, 3: 1, 4: 1}


def test_compaction_merges_small_batches_without_rewriting_large_table(spark, tmp_path):
    table = UpsertTable(
        OutputFolder(spark, tmp_path), "numbers", ["id"], {"id": "bigint"}
    )
    table.upsert(spark.range(100_000), 0)
    for batch_id in range(1, 12):
        table.upsert(
            spark.range(-batch_id, 1 - batch_id, 1, 1),
            batch_id,
            withdrawn=spark.range(batch_id, batch_id + 1, 1, 1),
        )
    row_counts = [
        pq.read_table(tmp_path / f"numbers/{batch_id}/v000001").num_rows
        for batch_id in range(1, 12)
    ]
    assert (
        min(row_counts[2:]) == 2
        and max(row_counts) <= 22
        and len({file.split("/")[-3] for file in table.read().inputFiles()}) <= 4
    )
    assert tuple(
        table.read()
        .selectExpr("count(*)", "min(id)", "count_if(id BETWEEN 1 AND 11)")
        .first()
    ) == (100_000, -11, 0)


def receipt_line(client_id, transaction_id, day=None, amount=None) -> dict:
    timestamp = day and datetime(2021, 3, day)
    return {
        "client_id": str(client_id),
        "transaction_id": transaction_id,
        "transaction_datetime": timestamp,
        "purchase_sum": amount,
    }


def test_batch_after_restart_reads_state_only_for_updated_clients(
    spark, tmp_path, set_limit, monkeypatch
):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    set_limit(Limit("spark.sql.streaming.stateStore.providerClass", 0), provider)
    input_dir = write_input_file(
        tmp_path,
        "loyalty_purchases",
        [receipt_line(client_id, "a", 1, 1.0) for client_id in range(12_000)],
    )
    loyalty.stream_basket_history(spark, input_dir, tmp_path / "out")

    state_operators = []
    original_stop = StreamingQuery.stop

    def record_metrics_and_stop(query):
        state_operators.extend(
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_metrics_and_stop)
    write_input_file(
        tmp_path,
        "loyalty_purchases",
        [receipt_line(client_id, "b", 2, 2.0) for client_id in range(1000)],
    )
    history_df = loyalty.stream_basket_history(spark, input_dir, tmp_path / "out")
    assert [
        (operator.numRowsUpdated, operator.numRowsTotal) for operator in state_operators
    ] == [
        (1000, 13_000),
        (1000, 12_000),
    ]
    assert all(
        operator.customMetrics["rocksdbGetCount"] <= 4000
        for operator in state_operators
    )
    assert pq.read_table(tmp_path / "out/basket_history/1/v000001").num_rows == 1000
    assert dict(history_df.groupBy("total_purchase_sum").count().collect()) == {
        1: 11_000,
        3: 1000,
    }


def test_late_lines_update_receipts_in_same_state_shard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loyalty, "SHARES_PER_CLIENT", 2)

    def ingest_and_collect_history(*lines):
        input_dir = write_input_file(
            tmp_path, "loyalty_purchases", [receipt_line(1, *line) for line in lines]
        )
        return [
            (*row[1:4], *(timestamp and timestamp.day for timestamp in row[5:]))
            for row in loyalty.stream_basket_history(
                spark, input_dir, tmp_path / "out"
            ).collect()
        ]

    assert ingest_and_collect_history() == []
    assert ingest_and_collect_history(("a",), ("a",)) == [(1, 0, 2, None, None)]
    assert ingest_and_collect_history(
        ("a", 9, -5.0), ("b", 5, 1.0), ("c", 7, 2.0), ("d", None, 4.0)
    ) == [(4, 2, 6, 5, 9)]
    assert ingest_and_collect_history(("a", 3, 8.0), ("c", 8, 1.5)) == [
        (4, 15, 8, 3, 7)
    ]


def test_client_shards_are_passed_to_python_as_one_column_without_precision_loss(
    spark, tmp_path, monkeypatch
):
    original_client_totals = loyalty._client_totals

    def checked_client_totals(key, pdf_iter, state):
        pdfs = list(pdf_iter)
        if any(len(pdf.columns) > 2 for pdf in pdfs):
            raise ValueError("every column is converted once per client")
        return original_client_totals(key, pdfs, state)

    monkeypatch.setattr(loyalty, "_client_totals", checked_client_totals)
    first_ts = datetime(1900, 1, 1, 0, 0, 0, 1)
    last_ts = datetime(9000, 1, 1, 0, 0, 0, 999_999)
    lines = [
        receipt_line(1, "a", amount=1e13)
        | {"transaction_datetime": first_ts, "product_quantity": 1e-9 / 3},
        receipt_line(1, "b", amount=-0.25) | {"transaction_datetime": last_ts},
    ]
    history_df = loyalty.stream_basket_history(
        spark, write_input_file(tmp_path, "loyalty_purchases", lines), tmp_path / "out"
    )
    assert list(map(tuple, history_df.collect())) == [
        ("1", 2, 1e13 - 0.25, 2, 1e-9 / 3, first_ts, last_ts)
    ]


def test_stream_rejects_source_with_invalid_format_or_schema(spark, tmp_path):
    (tmp_path / "invoice_lines.csv").write_text("invoice\n1\n")
    with pytest.raises(MissingInputError, match="Parquet"):
        shop.stream_customer_rfm(spark, str(tmp_path))
    spark.range(1).toDF("CustomerID").write.parquet(
        str(tmp_path / "invoice_lines.parquet")
    )
    with pytest.raises(MissingInputError, match="customer_id"):
        shop.stream_customer_rfm(spark, str(tmp_path))
