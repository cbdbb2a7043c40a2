"""Synthetic rows for edge cases that typical data rarely covers. Malformed strings are intentional."""

from datetime import datetime

from tests.support import order_line


def _grocery_line(household, basket, day, value, week=None, product=1):
    line = {
        "household_key": household,
        "basket_id": basket,
        "day_no": day,
        "sales_value": value,
        "product_id": product,
    }
    return line | {"week_no": week or (day + 6) // 7}


def _forecasts(model, pairs, fold="test", first_id=1, **extra_fields):
    common_fields = {"window_id": 9, "model_name": model, "fold": fold, **extra_fields}
    return [
        common_fields | {"customer_id": i, "forecast": f, "later_spend": y}
        for i, (f, y) in enumerate(pairs, first_id)
    ]


def _upload_lines(upload_id, *lines):
    return [
        {"upload_id": upload_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines)
    ]


EDGE_CASE_ROWS = {
    "invoice_lines": [
        # Boundary timestamps: just before a cutoff, at the cutoff, and on both sides of a label period's end.
        order_line(1, "T1", "2010-11-30 23:59:59.999999"),
        order_line(1, "T2", "2010-12-01 00:00:00"),
        order_line(1, "T3", "2011-02-28 23:59:59"),
        order_line(1, "T4", "2011-03-01 00:00:00"),
        # Rounding: a total ending in half a cent, and a total that rounds to zero.
        *[order_line(2, "H1", "2010-03-01 10:00:00", 0.335)] * 3,
        order_line(3, "H2", "2010-03-01 10:00:00", 0.001, country=None),
        # An invoice spanning months and shared by two customers; a tie between countries; a gap of just under a day.
        order_line(4, "S1", "2010-01-31 23:00:00", country="Spain"),
        order_line(4, "S1", "2010-02-01 01:00:00", country="Éire"),
        order_line(5, "S1", "2010-10-16 00:30:00"),
        order_line(5, "S2", "2010-10-17 00:29:59"),
        # Before all windows, and after the report date.
        order_line(6, "c1", "2009-11-30 12:00:00", stock_code=""),
        order_line(6, "C2", "2011-12-31 12:00:00", sheet_name="Year_0"),
        # A pair of products bought together only before the windows start.
        *[
            order_line(6, f"E{no}", "2009-11-29 09:00:00", stock_code=code)
            for no in range(5)
            for code in "XY"
        ],
        order_line(None, "N1", "2010-05-05 12:00:00", None),
        order_line(7, "N2", "2010-05-05 12:00:00", quantity=None),
    ],
    "grocery_lines": [
        # The first half of the panel sums to -1, a basket spans two months, and later weeks contain only a return.
        _grocery_line(-1, -1, 300, -1.0),
        _grocery_line(-1, -2, 486, 4.0),
        _grocery_line(-1, -2, 485, None),
        _grocery_line(-1, -3, 560, -2.5),
        _grocery_line(-2, -4, None, 3.0, week=3),
        _grocery_line(None, -5, 20, 3.0),
    ],
    "loyalty_members": [
        {
            "client_id": "007",
            "first_issue_date": datetime(2021, 1, 2),
            "first_redeem_date": datetime(2021, 1, 1, 23),
        },
    ],
    "loyalty_purchases": [{"client_id": "007", "transaction_id": "1e3"}] * 2,
    "campaign_outcomes": [
        {"client_id": name, "treatment_flg": 1, "target_flg": 0}
        for name in ("007", "7")
    ],
    "trial_scores": [
        {"client_id": name, "treatment_flg": 1, "target_flg": 1}
        | dict.fromkeys(("score_a", "score_b", "score_c", "score_response"), zero)
        for name, zero in (("plus zero", 0.0), ("minus zero", -0.0))
    ],
    "backtest_forecasts": [
        *_forecasts("alone", [(3.0, 5.0)] * 1, buy_chance=0.0),
        *_forecasts(
            "nobody buys", [(float(no), 0.0) for no in range(11)], buy_chance=0.2
        ),
        *_forecasts("all buy the same", [(0.1, 0.1)] * 7, buy_chance=0.5),
        *_forecasts(
            "Hurdle",
            [(float(no % 4), float(no % 3)) for no in range(25)],
            raw_low=0.0,
            raw_high=2.0,
        ),
        *_forecasts(
            "Hurdle", [(1.0, 50.0)], "calibration", 100, raw_low=0.0, raw_high=100.0
        ),
    ],
    "sequence_exports": [
        {
            "customer_id": -number,
            "revenue_text": text,
            "frequency_text": text,
            "aov_text": "[1]",
        }
        for number, text in enumerate(
            [
                "[]",
                " [ 1.9 , -2.9e0 ] ",
                "[np.float64(1.5)]",
                "[NP.FLOAT64(1)]",
                "[1e30]",
                "[1e999]",
                "[1,]",
                "[1 2]",
            ]
        )
    ],
    "order_uploads": _upload_lines(
        -1,
        '"Customer", qty ,PRICE,date,"a, b",Country',
        '" x, ""y"" ",2,1.50,2018-11-04T00:30:00,"",',
        "5.0.0,1,1,1/2/2020 3:04",
        "6,1,1,2021-02-29",
        "6,1.,1,2020-02-29",
        "6,-1,1,2020-02-29",
        "6,1,1,2020-2-9",
    ),
    "trial_uploads": _upload_lines(
        -1, 'now,"Y",my spend', '1,1," 1,200.5"', "1.0,-1,1e3", "2,1,1", ",", ""
    ),
}
