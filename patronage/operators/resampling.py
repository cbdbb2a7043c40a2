"""Poisson bootstrap for rank-based statistics.

A row's weight in each resample depends only on its key. Weights are therefore deterministic across rankings, task
retries and partitionings, and resamples never need to be materialized as rows. Rows are ranked once and split into
runs of consecutive ranks. The first pass sums each run for all resamples at once, a window function turns those sums
into per-run offsets, and the second pass computes each run's contribution to the statistic.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.functions.draws import poisson_bootstrap_weights
from patronage.functions.expressions import aliased_columns
from patronage.runtime import ROWS_PER_TASK, Limit, store

ROWS_PER_RUN = Limit("spark.patronage.bootstrapRunRows", 2048)


class Run(NamedTuple):
    """A block of consecutively ranked rows in one group. Arrays have shape (resamples, ranks) or broadcast to it."""

    columns: Mapping[str, np.ndarray]
    copies: np.ndarray
    before: Mapping[str, np.ndarray]
    total: Mapping[str, np.ndarray]

    def through(self, name: str) -> np.ndarray:
        """Return a column's weighted cumulative sum per resample, from the group's first rank through each row."""
        return self.before[name] + np.cumsum(self.copies * self.columns[name], axis=1)

    def in_top(self, pct: int, min_count: int = 1) -> np.ndarray:
        """Return how much of each row's bootstrap weight falls within the top ``pct`` percent of each resample."""
        remaining_slots = (
            np.maximum(self.total["one"] * pct // 100, min_count) - self.before["one"]
        )
        if remaining_slots.max() <= 0:
            return np.zeros_like(self.copies)
        return np.clip(
            remaining_slots - (np.cumsum(self.copies, axis=1) - self.copies),
            0,
            self.copies,
        )


def bootstrap_runs(
    ranked: DataFrame,
    by: Sequence[str],
    key: str,
    sum_exprs: Mapping[str, str],
    passthrough_exprs: Mapping[str, str],
    kernel: Callable[[Run], Mapping[str, np.ndarray]],
    output_cols: Sequence[str],
    n_resamples: int,
) -> DataFrame:
    """Apply ``kernel`` to each run and return its ``output_cols``, with one row per group, run and resample.

    ``ranked`` must have a 1-based ``position`` within each group. The kernel receives the ``sum_exprs`` columns with
    their offsets and totals, the ``passthrough_exprs`` columns, and the constant column ``one``. The totals are also
    returned as ``<name>_total``.
    """
    spark = ranked.sparkSession
    sum_exprs = {"one": "1", **sum_exprs}
    run_keys = [*by, "run"]
    columns = {
        name: f"double({expr})"
        for name, expr in {**sum_exprs, **passthrough_exprs}.items()
    }
    checkpoint = store(
        ranked.select(
            *by,
            "position",
            *aliased_columns(
                run=f"(position - 1) div {ROWS_PER_RUN.of(spark)}",
                seed=f"xxhash64({key})",
                **columns,
            ),
        )
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        checkpoint.n_rows // (4 * ROWS_PER_TASK.of(spark)),
    )
    partitioned = checkpoint.rows.repartition(num_partitions, *run_keys)
    run_schema = f"{partitioned.select(*run_keys).schema.toDDL()}, resample bigint"

    def build_resample_table(
        table: pa.Table, metrics: Mapping[str, np.ndarray]
    ) -> pa.Table:
        ids = {name: pa.repeat(table[name][0], n_resamples) for name in run_keys}
        values = {
            name: pa.array(value, pa.float64(), from_pandas=True)
            for name, value in metrics.items()
        }
        return pa.table({**ids, "resample": np.arange(n_resamples), **values})

    def compute_run_sums(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        weights = poisson_bootstrap_weights(table["seed"].to_numpy(), n_resamples)
        return build_resample_table(
            table, {name: weights @ table[name].to_numpy() for name in sum_exprs}
        )

    def apply_kernel(table: pa.Table, offsets: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        offsets = offsets.sort_by("resample")
        preceding_sums, totals = (
            {
                name: offsets[f"{name}_{suffix}"].to_numpy()[:, None]
                for name in sum_exprs
            }
            for suffix in ("before", "total")
        )
        weights = poisson_bootstrap_weights(table["seed"].to_numpy(), n_resamples)
        kernel_output = kernel(
            Run(
                {name: table[name].to_numpy() for name in columns},
                weights,
                preceding_sums,
                totals,
            )
        )
        return build_resample_table(
            table,
            {
                **kernel_output,
                **{f"{name}_total": totals[name][:, 0] for name in sum_exprs},
            },
        )

    def build_output_schema(names) -> str:
        return ", ".join(
            [run_schema.replace(" NOT NULL", ""), *(f"{name} double" for name in names)]
        )

    resample_window = f"PARTITION BY {', '.join([*by, 'resample'])}"
    preceding_window = f"{resample_window} ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        partitioned.groupBy(*run_keys)
        .applyInArrow(compute_run_sums, build_output_schema(sum_exprs))
        .selectExpr(
            *run_keys,
            "resample",
            *(
                f"coalesce(sum({name}) OVER ({preceding_window}), 0D) AS {name}_before"
                for name in sum_exprs
            ),
            *(
                f"sum({name}) OVER ({resample_window}) AS {name}_total"
                for name in sum_exprs
            ),
        )
    )
    cogrouped = partitioned.groupBy(*run_keys).cogroup(
        offsets.repartition(num_partitions, *run_keys).groupBy(*run_keys)
    )
    return cogrouped.applyInArrow(
        apply_kernel,
        build_output_schema([*output_cols, *(f"{name}_total" for name in sum_exprs)]),
    )
