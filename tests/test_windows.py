"""Tests for the two backtest window boundary rules: inclusive end day and midnight cutoff."""

from dataclasses import replace

import pandas as pd

from patronage.functions.expressions import literal
from patronage.operators.walkforward import (
    WINDOWS,
    build_window_features,
    build_window_labels,
)
from patronage.plans.backtests import window_boundary_audit
from patronage.plans.inputs import load_shop_lines
from tests.support import write_input_file, order_line, to_pandas, read_published

MIDNIGHT_WINDOWS = [replace(window, end_inclusive_day=False) for window in WINDOWS]
LINES = [
    order_line(1, "a", "2010-11-20 12:00", 1),
    order_line(1, "b", "2010-11-30 00:00", 2),
    order_line(1, "b", "2010-11-30 00:01", 4, stock_code="B", country="United Kingdom"),
    *(
        order_line(1, "c", "2010-11-30 12:00", 4, country="United Kingdom")
        for _ in range(2)
    ),
    order_line(1, "d", "2011-02-28 00:00", 16),
    order_line(1, "e", "2011-02-28 12:00", 32),
    order_line(2, "f", "2010-11-30 12:00", 5),
    order_line(3, "g", "2010-01-01", 7),
    order_line(3, "h", "2011-01-01", 20),
]


def test_noon_on_last_day_is_counted_only_with_inclusive_end_day(spark, tmp_path):
    lines_df = load_shop_lines(
        spark, write_input_file(tmp_path, "invoice_lines", LINES)
    )
    windows = [WINDOWS[0], replace(MIDNIGHT_WINDOWS[0], window_id=6)]
    customers = to_pandas(build_window_features(lines_df, windows)).set_index(
        ["window_id", "customer_id"]
    )
    metric_cols = [
        "frequency",
        "monetary",
        "recency",
        "tenure",
        "product_diversity",
        "is_uk",
        "actual_clv",
    ]
    assert customers.loc[(1, 1), metric_cols].tolist() == [3, 15, 0, 10, 2, 1, 48]
    assert customers.loc[(6, 1), metric_cols].tolist() == [2, 3, 0, 9, 1, 0, 16]
    assert (1, 2) in customers.index and (6, 2) not in customers.index
    assert {
        row[:2]: row[2] for row in build_window_labels(lines_df, windows).collect()
    } == customers.actual_clv.to_dict()


def test_multi_window_features_match_single_window_builds_on_filtered_lines(
    spark, tmp_path
):
    lines_df = load_shop_lines(
        spark, write_input_file(tmp_path, "invoice_lines", LINES)
    )
    all_features = to_pandas(
        build_window_features(lines_df, MIDNIGHT_WINDOWS), "customer_id"
    )
    end_dependent_cols = [
        "recency",
        "tenure",
        "m_per_t",
        "active_ratio",
        *all_features.filter(like="smooth"),
    ]
    for inclusive_window, midnight_window in zip(WINDOWS[:2], MIDNIGHT_WINDOWS):
        as_of_sql = literal(midnight_window.as_of)
        label_range_sql = f"{literal(midnight_window.cutoff)} AND {literal(midnight_window.last_label_day)}"
        window_lines_df = lines_df.where(
            f"invoice_date <= {as_of_sql} OR invoice_date BETWEEN {label_range_sql}"
        )
        expected, actual = (
            to_pandas(
                build_window_features(window_lines_df, [inclusive_window]),
                "customer_id",
            ),
            all_features[all_features.window_id == inclusive_window.window_id],
        )
        pd.testing.assert_frame_equal(
            *(
                pdf.drop(columns=end_dependent_cols).reset_index(drop=True)
                for pdf in (actual, expected)
            )
        )


def test_boundary_audit_reports_midnight_cutoff_differences(spark, tmp_path):
    audit_df = window_boundary_audit(
        spark, write_input_file(tmp_path, "invoice_lines", LINES), tmp_path / "out"
    )
    assert tuple(audit_df.where("window_id = 1").first()) == (
        1,
        3,
        1,
        1,
        1,
        2,
        12,
        32,
        333 / 2,
        19.6,
    )
    published = read_published(tmp_path / "out", "midnight_windows").set_index(
        ["window_id", "customer_id"]
    )
    assert published.revenue_seq[1, 1][-1] == 3 and published.revenue_seq[2, 1][
        -4:
    ].tolist() == [15, 0, 0, 16]
