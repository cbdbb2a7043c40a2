"""Command line: ``python -m patronage JOB INPUT [--output FOLDER] [--set NAME=VALUE ...]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from patronage import plans, streaming
from patronage.plans.results import job_output
from patronage.sources.outputs import OutputFolder

_HELPER_MODULES = ("inputs", "results", "arrivals")
_LIST_PARAMETERS = {"contexts", "cutoffs", "groups", "only", "stock_codes"}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all customer analytics jobs, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            if module_info.name not in _HELPER_MODULES:
                jobs_by_name |= discover_jobs(
                    importlib.import_module(f"{package.__name__}.{module_info.name}")
                )
    return jobs_by_name


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def main(
    argv: Sequence[str] | None = None,
    available: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> int:
    available = available or jobs()
    parser = argparse.ArgumentParser(
        prog="patronage",
        description="Run a job and store its result as Parquet.",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
            for name, job in available.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available, metavar="JOB")
    parser.add_argument(
        "input",
        metavar="INPUT",
        help="the folder of input tables, or the delivery to ingest",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where to publish; default: a new folder under spark.checkpoint.dir",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a job parameter; lists are separated by commas",
    )
    args = parser.parse_args(argv)

    job = available[args.job]
    settings = dict(args.set)
    parameters = list(inspect.signature(job).parameters)[2:]
    unknown_settings = settings.keys() - set(parameters)
    if unknown_settings:
        parser.error(
            f"{args.job} has no parameter {', '.join(sorted(unknown_settings))}"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"patronage {args.job}").getOrCreate()
    out = OutputFolder(spark, args.output)
    if "output_dir" in parameters:
        settings["output_dir"] = out.path
    df = job(spark, args.input, **settings)
    name = job_output(args.job)
    is_written = (
        out.has(name)
        and df.inputFiles()
        and set(df.inputFiles()) == set(out.read_table(name).inputFiles())
    )
    (df if is_written else out.write_table(name, df)).show(truncate=40)
    return 0


def _setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    if name in _LIST_PARAMETERS and not value.startswith("["):
        return name, value.split(",")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
