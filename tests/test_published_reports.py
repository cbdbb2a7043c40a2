"""Tests for the side outputs that jobs publish, using inputs small enough to verify by hand."""

import pytest
from patronage.plans import backtests, evaluation, ingest, reports, uploads
from patronage.plans.inputs import load_shop_lines
from patronage.sources.outputs import OutputFolder
from tests.support import write_input_file, order_line, read_published


def test_rfm_grid_has_all_25_cells(spark, tmp_path):
    input_dir = write_input_file(
        tmp_path, "invoice_lines", [order_line(1, "1", "2011-12-01", 8.0)]
    )
    reports.rfm_grid_drilldown(spark, input_dir, tmp_path / "out")
    grid = read_published(tmp_path / "out", "grid_mean_monetary").set_index("r_score")
    assert grid.shape == (5, 5) and grid.f_1[5] == grid.to_numpy().sum() == 8


def test_recency_is_relative_to_report_date(spark, tmp_path):
    input_dir = write_input_file(
        tmp_path, "invoice_lines", [order_line(1, "1", "2011-12-01 23:59:00")]
    )
    assert (
        reports.rfm_metrics(spark, input_dir, report_date="2012-01-01").first().recency
        == 31
    )


@pytest.mark.parametrize("form", ["csv", "parquet"])
def test_query_orders_runs_sql_file_on_clean_lines(spark, tmp_path, form):
    lines = [
        order_line(customer_id, "007", "2011-12-01", 2.5, line_no=i)
        for i, customer_id in enumerate([1, 1, None])
    ]
    clean_df = load_shop_lines(
        spark, write_input_file(tmp_path, "invoice_lines", lines)
    )
    output = OutputFolder(spark, tmp_path / "out")
    output.write_csv(csv=clean_df)
    output.write_table("parquet", clean_df)
    sql_path = tmp_path / "revenue.sql"
    sql_path.write_text(
        "-- By invoice\nSELECT invoice, sum(quantity * price)\nFROM orders GROUP BY 1;\n"
    )
    assert ingest.query_orders(
        spark, output.current(form), str(sql_path), output.path
    ).collect() == [("007", 5)]
    assert read_published(output.path, "orders_counts").to_dict("records") == [
        {"n_lines": 2, "n_customers": 1}
    ]


def test_order_upload_publishes_summary_tables(spark, tmp_path):
    csv_lines = [
        "customer,qty,price,date,country",
        "a,1,2,2020-01-01,X",
        "a,2,3,2020-02-01,Y",
        "b,1,5,2020-02-09,X",
    ]
    upload_rows = [
        {"upload_id": 1, "line_no": i, "line_text": text}
        for i, text in enumerate(csv_lines)
    ]
    uploads.order_upload_segments(
        spark,
        write_input_file(tmp_path, "order_uploads", upload_rows),
        tmp_path / "out",
    )

    def read_rows(name, *columns):
        return sorted(
            read_published(tmp_path / "out", name)[list(columns)].itertuples(
                index=False, name=None
            )
        )

    assert read_rows(
        "upload_totals", "n_lines", "n_customers", "n_countries", "revenue"
    ) == [(3, 2, 2, 13)]
    months = read_rows("upload_months", "year_month", "active_customers", "revenue")
    assert months == [("2020-01-01", 1, 2), ("2020-02-01", 2, 11)]
    countries = read_rows(
        "upload_top_countries", "country_rank", "country", "n_customers", "revenue"
    )
    assert countries == [(1, "X", 2, 7), (2, "Y", 1, 6)]
    assert read_rows(
        "upload_top_customers", "customer_rank", "customer_ref", "monetary"
    ) == [(1, "a", 8), (2, "b", 5)]


def test_sequence_export_publishes_length_counts(spark, tmp_path):
    rows = [
        {"customer_id": i, "revenue_text": text}
        for i, text in enumerate(["[1, 2]", "[3, 4]", "[5]", "[6,"])
    ]
    ingest.sequence_export_parse(
        spark, write_input_file(tmp_path, "sequence_exports", rows), tmp_path / "out"
    )
    lengths = (
        read_published(tmp_path / "out", "sequence_lengths")
        .query("measure == 'revenue'")
        .fillna(-1)
    )
    assert dict(zip(lengths.length, lengths.n_lists)) == {2: 2, 1: 1, -1: 1}


def test_evaluation_publishes_forecast_pairs_and_interval_rankings(spark, tmp_path):
    # The lower bounds rank the test customers perfectly; the midpoints rank them in reverse.
    columns = ("fold", "later_spend", "forecast", "raw_low", "raw_high")
    values = [
        ("calibration", 5.0, 5.0, 5.0, 9.0),
        ("test", 0.0, 2.0, 1.0, 90.0),
        ("test", 20_000.0, 9.0, 2.0, 3.0),
    ]
    rows = [
        dict(zip(columns, row), customer_id=i, window_id=1, model_name="m")
        for i, row in enumerate(values)
    ]
    input_dir = write_input_file(tmp_path, "backtest_forecasts", rows)
    evaluation.forecast_error_metrics(spark, input_dir, tmp_path / "out")
    evaluation.interval_coverage(spark, input_dir, tmp_path / "out")
    (pair,) = read_published(tmp_path / "out", "forecast_pairs").itertuples()
    assert (
        pair.log_forecast,
        pair.capped_forecast,
        pair.capped_actual,
    ) == pytest.approx((2.302585, 9, 10_000))
    rankings = read_published(tmp_path / "out", "interval_rankings").query(
        "method == 'raw'"
    )
    assert dict(zip(rankings.ranked_by, rankings.capture_10)) == {
        "lower_end": 100,
        "midpoint": 0,
    }


def test_example_customers_are_selected_by_future_value(spark, tmp_path):
    lines = [
        order_line(i, "1", day, float(i))
        for i in range(1, 31)
        for day in ("2011-06-30", "2011-07-01")
    ]
    backtests.vip_feature_contrast(
        spark, write_input_file(tmp_path, "invoice_lines", lines), tmp_path / "out"
    )
    example_ids = (
        read_published(tmp_path / "out", "example_customers")
        .set_index("profile")
        .customer_id
    )
    assert example_ids.to_dict() == {"top_vip": 30, "middle_vip": 29, "top_non_vip": 27}
    backtests.retail_snapshot_dataset(spark, str(tmp_path), tmp_path / "out")
    (label_stats,) = read_published(tmp_path / "out", "snapshot_labels").itertuples()
    assert (label_stats.n_customers, label_stats.mean_clv, label_stats.median_clv) == (
        30,
        15.5,
        15.5,
    )


def test_trial_upload_selects_policy_that_targets_persuadables(spark, tmp_path):
    # The first four rows have the highest uplift scores and convert only if treated; the last four have the highest CLV.
    csv_lines = [
        f"{i % 2},{int(i < 4 and i % 2)},{500 + i},{(i < 4) + i / 1000}"
        for i in range(20)
    ]
    upload_rows = [
        {"upload_id": 1, "line_no": i, "line_text": text}
        for i, text in enumerate(["w,y,clv,tau", *csv_lines])
    ]
    uploads.trial_upload_evaluation(
        spark,
        write_input_file(tmp_path, "trial_uploads", upload_rows),
        tmp_path / "out",
    )
    (verdict,) = read_published(tmp_path / "out", "trial_upload_verdicts").itertuples()
    assert (verdict.best_policy, verdict.best_profit, verdict.value_uplift_overlap) == (
        "uplift",
        4 * 502 - 400,
        0,
    )
