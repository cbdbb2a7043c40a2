import inspect
import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from patronage.cli import jobs
from tests.support import to_pandas, read_published, run_jobs_concurrently


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", tmp_path_factory.mktemp("warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A zone with daylight saving time shows that no result depends on it.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def set_limit(spark):
    """Lowers a size limit for one test, so that a few rows take the path meant for very many."""
    changed = []

    def lower(limit, value):
        spark.conf.set(limit.key, str(value))
        changed.append(limit.key)

    yield lower
    for key in changed:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def results(spark, tables, outputs, request):
    """Every job that the module's selected tests ask for, run once and several at a time."""
    selected = (
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in selected]

    def run(function):
        publishes = "output_dir" in inspect.signature(function).parameters
        return to_pandas(
            function(
                spark,
                str(tables),
                *([outputs / function.__name__] if publishes else [])
            )
        )

    # The longest jobs are tested last, so starting from the end keeps the threads busy.
    return run_jobs_concurrently(
        {name: partial(run, jobs()[name]) for name in reversed(names)}
    )


@pytest.fixture
def result(name, results):
    return results[name].result()


@pytest.fixture
def output(name, outputs, result):
    return lambda table: read_published(outputs / name, table)
