import itertools

import numpy as np
import pandas as pd
import pytest

from patronage.functions.draws import poisson_bootstrap_weights
from patronage.operators.resampling import ROWS_PER_RUN
from patronage.plans import backtests, reports
from tests.support import norm_gini, to_pandas, run_named_query


def test_bootstrap_weights_are_poisson_and_independent():
    weights = poisson_bootstrap_weights(np.arange(-2000, 2000) * 7919, 200)
    assert (weights.mean(), weights.var(), (weights == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.01
    )
    assert np.abs(np.corrcoef(weights) - np.eye(200)).max() < 0.09


def expand_resamples(df, key, n_resamples):
    """Build explicit bootstrap resamples by repeating rows by weight; the operators never materialize these."""
    pdf = to_pandas(df.selectExpr("*", f"xxhash64({key}) AS seed"))
    return [
        pdf.loc[pdf.index.repeat(weights.astype(int))]
        for weights in poisson_bootstrap_weights(pdf.seed.to_numpy(), n_resamples)
    ]


@pytest.fixture
def forecasts(spark, set_limit):
    set_limit(ROWS_PER_RUN, 13)
    rng = np.random.default_rng(15)
    actual = rng.integers(0, 2, 150) * rng.lognormal(3, 1, 150).round()
    columns = {
        "customer_id": range(150),
        "window_id": 1,
        "actual": actual,
        "forecast": (actual / 30).round() + 1,
    }
    return spark.createDataFrame(pd.DataFrame(columns))


@pytest.fixture
def trial(spark, set_limit):
    set_limit(ROWS_PER_RUN, 13)
    rng = np.random.default_rng(16)
    flags = dict(
        zip(("treatment_flg", "target_flg", "coarse"), rng.integers(0, 2, (3, 120)))
    )
    return spark.createDataFrame(
        pd.DataFrame(
            {"client_id": range(120), **flags, "fine": rng.integers(0, 60, 120)}
        )
    )


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, data_root):
    lines = run_named_query(data_root / "sf0.01", "clean_lines").fillna(
        {"country": "Unknown"}
    )
    result = to_pandas(
        reports.approx_distinct_activity(spark, str(data_root / "sf0.01"))
    )
    grains = {
        "month_country": ["year_month", "country"],
        "month": ["year_month"],
        "country": ["country"],
        "total": [],
    }
    for grain, keys in grains.items():
        groups = lines.assign(grain=grain).groupby(["grain", *keys])
        estimates = result[result.grain == grain].sort_values(keys)
        assert estimates.n_lines.tolist() == groups.size().tolist()
        for name, column in (
            ("customers", "customer_id"),
            ("invoices", "invoice"),
            ("products", "stock_code"),
        ):
            assert estimates[f"approx_{name}"].tolist() == pytest.approx(
                groups[column].nunique().tolist(), rel=0.03
            )


def test_approx_cut_points_are_within_rank_tolerance(spark, data_root):
    input_dir = data_root / "sf0.001"
    customers = run_named_query(input_dir, "walkforward_features").merge(
        run_named_query(input_dir, "walkforward_labels")
    )
    cut_points = backtests.approx_rfm_cut_points(spark, str(input_dir)).collect()
    assert len(cut_points) == 5 * 4 * 5
    for row in cut_points:
        values = customers[customers.window_id == row.window_id][row.measure]
        assert row.n_customers == len(values) and row.cut_point in set(values)
        assert (
            (values < row.cut_point).sum() - 1
            <= row.pct / 100 * len(values)
            <= (values <= row.cut_point).sum() + 1
        )
