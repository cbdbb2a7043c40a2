"""Test job results against hand-calculated values."""

import math
from datetime import datetime

import pytest
from patronage.plans import evaluation, reports
from tests.support import write_input_file, order_line


def collect_by_key(df, key: str, *columns: str) -> dict:
    return {
        row[0]: tuple(row[1:])
        for row in df.select(key, *(columns or df.drop(key).columns)).collect()
    }


def forecast(customer_id, fold, later_spend, **extra_fields) -> dict:
    return {
        "customer_id": customer_id,
        "window_id": 1,
        "model_name": "m",
        "fold": fold,
        "later_spend": later_spend,
    } | extra_fields


def test_revenue_by_country(spark, tmp_path):
    sales = [(1, "a", 10, "United Kingdom")] * 2 + [
        (1, "b", 5, "France"),
        (2, "c", 15, "France"),
        (2, "d", 10, None),
    ]
    lines = [
        order_line(customer_id, invoice, "2011-01-01", price, country=country)
        for customer_id, invoice, price, country in sales
    ]
    input_dir = write_input_file(
        tmp_path, "invoice_lines", [*lines, order_line(None, "guest", "2011-01-01", 99)]
    )
    assert collect_by_key(reports.revenue_by_country(spark, input_dir), "country") == {
        "United Kingdom": (2, 1, 1, 20, 20, 40, "UK", 1, 20),
        "France": (2, 2, 2, 20, 10, 40, "Non-UK", 3, 30),
        None: (1, 1, 1, 10, 10, 20, "Non-UK", 3, 30),
    }


def test_rfm_quartiles(spark, tmp_path):
    lines = [
        order_line(i, str(i), f"2011-01-{20 - i}", price)
        for i, price in enumerate([1, 1, 1, 5, 9])
    ]
    quartiles_df = reports.rfm_quartiles(
        spark, write_input_file(tmp_path, "invoice_lines", lines)
    )
    assert collect_by_key(
        quartiles_df, "customer_id", "recency", "r_quartile", "f_quartile", "m_quartile"
    ) == dict(
        enumerate(
            [(1, 1, 1, 1), (2, 1, 1, 1), (3, 2, 2, 1), (4, 3, 3, 1), (5, 4, 4, 2)]
        )
    )


def test_conformal_calibration(spark, tmp_path):
    rows = [
        forecast(residual, "calibration", 10 + residual, raw_low=0, raw_high=10)
        for residual in range(1, 41)
    ]
    test_customers = {
        101: (99.025, 50, 60, 7),
        102: (46, 5, 6, 9),
        103: (None, 0, 1, None),
    }
    for customer_id, (spend, low, high, point_forecast) in test_customers.items():
        rows.append(
            forecast(
                customer_id,
                "test",
                spend,
                raw_low=low,
                raw_high=high,
                forecast=point_forecast,
            )
        )
    intervals_df = evaluation.conformal_calibration(
        spark, write_input_file(tmp_path, "backtest_forecasts", [*rows, rows[0]])
    )
    assert collect_by_key(
        intervals_df,
        "customer_id",
        "forecast_rank",
        "lower_bound",
        "upper_bound",
        "covered",
    ) == {
        101: (2, 10.975, 99.025, True),
        102: (1, 0, 45.025, False),
        103: (3, 0, 40.025, None),
    }


def test_forecast_decile_calibration(spark, tmp_path):
    rows = [forecast(i, "test", 2 * i, forecast=i) for i in range(11)]
    calibration_df = evaluation.forecast_decile_calibration(
        spark, write_input_file(tmp_path, "backtest_forecasts", rows)
    )
    deciles = collect_by_key(calibration_df.drop("window_id", "model_name"), "decile")
    assert len(deciles) == 10 and deciles[1] == pytest.approx(
        (2, 0.5, 0, 1, 1, 2, 110, 200 / 110, 100, 0.5)
    )
    assert deciles[9] == pytest.approx(
        (1, 9, 9, 9, 18, 18, 38, 1800 / 110, 3800 / 110, 0.5)
    )
