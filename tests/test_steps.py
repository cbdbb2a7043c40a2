import pytest

from patronage import cli
from patronage.operators.walkforward import WINDOWS
from patronage.plans import backtests
from patronage.plans.inputs import load_shop_lines
from patronage.sources.outputs import OutputFolder
from tests.support import write_input_file, order_line, read_published


def failing_step(*inputs):
    raise ArithmeticError("broken on purpose")


def collect_step_statuses(report_df):
    return [
        (row.step_name, row.status, row.run_no, row.n_rows)
        for row in report_df.collect()
    ]


def test_upsert_windows_preserves_unmatched_rows(spark, tmp_path):
    output = OutputFolder(spark, tmp_path / "out")
    for customer_id, windows in ((1, WINDOWS[:2]), (2, WINDOWS[1:2])):
        input_dir = write_input_file(
            tmp_path, "invoice_lines", [order_line(customer_id, "1", "2010-05-05")]
        )
        backtests.upsert_windows(output, load_shop_lines(spark, input_dir), windows)
    assert sorted(
        backtests.read_window_store(output).select("window_id", "customer_id").collect()
    ) == [(1, 1), (2, 1), (2, 2)]


def test_cli_runs_job_with_parameters(spark, data_root, tmp_path):
    args = [
        "top_customers_monetary",
        str(data_root / "sf0.001"),
        "--output",
        str(tmp_path),
    ]
    assert cli.main([*args, "--set", "count=3"]) == 0
    assert sorted(
        read_published(tmp_path, "jobs/top_customers_monetary").customer_rank
    ) == [1, 2, 3]
    with pytest.raises(SystemExit):
        cli.main([*args, "--set", "colour=red"])
