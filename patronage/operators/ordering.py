"""Scalable ranks, running totals and exact quantiles that never process a large group in a single task.

A plain window function puts each group, or the whole table, in one task. Instead, rows are counted and then
range-partitioned by group and sort keys into partitions of bounded size. Each partition computes local results and
offsets them by the totals of the preceding partitions. The partitions are checkpointed, so their sampled boundaries
stay fixed if an executor is lost.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from patronage.functions.expressions import aliased_columns, unpivot_expressions
from patronage.operators.combine import join_lookup
from patronage.runtime import ROWS_PER_TASK, SizedCheckpoint, materialize, store

Order = Sequence[Column | str]

# Once every core has a partition, partitions grow up to this multiple of ROWS_PER_TASK before more are added.
_MAX_PARTITION_GROWTH = 20


def with_ranks(
    rows: DataFrame,
    orderings: Mapping[str, Order],
    by: Sequence[str] = (),
    ties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group for every named ordering, and the group size as ``n``.

    Each ordering must end in a unique key. ``ties`` maps an ordering's name to its leading column and adds
    ``last_<name>`` and ``mid_<name>``, the maximum and average rank of the rows tied on that column.
    """
    checkpoint = store(rows)
    num_partitions = _num_range_partitions(checkpoint)
    result = checkpoint.rows
    for name, order_by in orderings.items():
        result = _with_row_numbers(result.drop("n"), num_partitions, by, order_by, name)
        if ties and name in ties:
            result = _with_tie_ranks(result, num_partitions, [*by, ties[name]], name)
    return result


def with_running_totals(
    rows: DataFrame,
    order_by: Order,
    sum_exprs: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total ``<name>`` and group total ``<name>_total`` for each entry of ``sum_exprs``."""
    checkpoint = store(rows)
    num_partitions = _num_range_partitions(checkpoint)
    partitioned = _pieces(checkpoint.rows, num_partitions, by, order_by)
    running_sums = {
        name: F.expr(f"sum({expr})").over(
            _partition_window(order_by, Window.currentRow)
        )
        for name, expr in sum_exprs.items()
    }
    if num_partitions == 1:
        totals = {
            f"{name}_total": F.expr(f"sum({expr})").over(_partition_window(order_by))
            for name, expr in sum_exprs.items()
        }
        return partitioned.withColumns(running_sums | totals).drop("_piece")
    return partitioned.join(
        _partition_offsets(partitioned, by, sum_exprs), "_piece"
    ).select(
        *rows.columns,
        *(
            (col(f"{name}_before") + local_sum).alias(name)
            for name, local_sum in running_sums.items()
        ),
        *(f"{name}_total" for name in sum_exprs),
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Order, count: int, rank: str
) -> DataFrame:
    """Return the first ``count`` rows of each group.

    Up to its window group limit threshold, Spark applies the limit before the shuffle, so skewed groups stay small.
    """
    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_ranks(rows, {rank: order_by}, by).filter(f"{rank} <= {count}")
        return ranked.select(*rows.columns, col(rank).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(f"{rank} <= {count}")


def quantile_position(probability: float) -> str:
    """Return SQL for the position of a linearly interpolated quantile, using exact decimal arithmetic."""
    return f"{probability} * (n - 1)"


MEDIAN = quantile_position(0.5)


def quantiles(
    rows: DataFrame, value: str, positions: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact order statistics of the non-null values in each group.

    Positions are 0-based SQL expressions over ``n``, the number of values. Fractional positions are linearly
    interpolated.
    """
    counts = (
        rows.groupBy(*by, *aliased_columns(_value=f"cast({value} AS double)"))
        .count()
        .filter("_value IS NOT NULL")
    )
    cumulative_counts = with_running_totals(
        counts, ["_value"], {"_through": "count"}, by
    ).withColumnRenamed("_through_total", "n")

    def interpolate(position: str) -> str:
        lower = f"min(_value) FILTER (WHERE _through > floor({position}))"
        upper = f"min(_value) FILTER (WHERE _through > ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * max(cast({position} - floor({position}) AS double))"

    return cumulative_counts.groupBy(*by).agg(
        *aliased_columns(
            **{name: interpolate(position) for name, position in positions.items()}
        )
    )


def column_quantiles(
    rows: DataFrame,
    values: Mapping[str, str],
    position: str = MEDIAN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same order statistic for several expressions in a single sort, returning one column for each."""
    unpivoted = rows.select(
        *by,
        unpivot_expressions(
            "_column",
            "_number",
            {name: f"double({expr})" for name, expr in values.items()},
        ),
    )
    quantile_values = quantiles(
        unpivoted, "_number", {"_cut": position}, [*by, "_column"]
    )
    return quantile_values.groupBy(*by).agg(
        *aliased_columns(
            **{name: f"max(_cut) FILTER (WHERE _column = '{name}')" for name in values}
        )
    )


def ntile_bucket(rank: str, groups: int) -> str:
    """Return SQL that computes NTILE from a rank and ``n``: near-equal buckets, with the larger ones first."""
    bucket_size = f"(n div {groups})"
    remainder = f"(n % {groups})"
    in_larger_bucket = f"{rank} <= {remainder} * ({bucket_size} + 1)"
    return f"cast(1 + if({in_larger_bucket}, ({rank} - 1) div ({bucket_size} + 1), ({rank} - 1 - {remainder}) div {bucket_size}) AS int)"


def quantile_bucket(rank: str, groups: int) -> str:
    """Return SQL that buckets a rank by the interpolated quantiles of 1 to ``n``, with inclusive upper bounds."""
    return (
        f"cast(if({rank} = 1, 1, ({groups} * ({rank} - 1) + n - 2) div (n - 1)) AS int)"
    )


def _num_range_partitions(checkpoint: SizedCheckpoint) -> int:
    spark = checkpoint.rows.sparkSession
    target_partitions = max(1, math.ceil(checkpoint.n_rows / ROWS_PER_TASK.of(spark)))
    return max(
        min(target_partitions, spark.sparkContext.defaultParallelism),
        math.ceil(target_partitions / _MAX_PARTITION_GROWTH),
    )


def _pieces(
    rows: DataFrame, num_partitions: int, by: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition the rows and add ``_piece``, a (partition, group) key. Using a struct makes joins null-safe."""
    partition_group_key = struct("_slice", *by).alias("_piece")
    if num_partitions == 1:
        return (
            rows.coalesce(num_partitions)
            .withColumn("_slice", spark_partition_id())
            .select(*rows.columns, partition_group_key)
        )
    ordered = rows.repartitionByRange(
        num_partitions, *by, *order_by
    ).sortWithinPartitions(*by, *order_by)
    indexed = ordered.withColumns(
        {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    )
    return materialize(indexed).select(*rows.columns, "_row", partition_group_key)


def _partition_window(
    order_by: Order, end: int = Window.unboundedFollowing
) -> WindowSpec:
    return (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )


def _partition_offsets(
    pieces: DataFrame,
    by: Sequence[str],
    sum_exprs: Mapping[str, str],
    **extra_aggs: str,
) -> DataFrame:
    """For each (partition, group), compute the group's sums over preceding partitions and over all partitions.

    The windows stay small because each group is first aggregated to one row per partition.
    """
    group_window = Window.partitionBy(*(f"_piece.{key}" for key in by))
    preceding_window = group_window.orderBy("_piece._slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = pieces.groupBy("_piece").agg(
        *aliased_columns(
            **{name: f"sum({expr})" for name, expr in sum_exprs.items()}, **extra_aggs
        )
    )
    return totals.select(
        "_piece",
        *extra_aggs,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"{name}_before")
            for name in sum_exprs
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_exprs),
    )


def _with_row_numbers(
    rows: DataFrame, num_partitions: int, by: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Add row numbers and the group size ``n``. Reusing the sorted partitions' row IDs avoids a second shuffle."""
    partitioned = _pieces(rows, num_partitions, by, order_by)
    if num_partitions == 1:
        rank, group_size = (
            F.count("*").over(_partition_window(order_by, end))
            for end in (Window.currentRow, Window.unboundedFollowing)
        )
        return partitioned.select(
            *rows.columns, rank.alias(name), group_size.alias("n")
        )
    with_offsets = join_lookup(
        partitioned,
        _partition_offsets(partitioned, by, {"_size": "1L"}, _first_row="min(_row)"),
        ["_piece"],
    )
    return with_offsets.selectExpr(
        *rows.columns,
        f"_size_before + _row - _first_row + 1 AS {name}",
        "_size_total AS n",
    )


def _with_tie_ranks(
    ranked: DataFrame, num_partitions: int, tie_cols: Sequence[str], name: str
) -> DataFrame:
    """Add the maximum and average rank of tied rows. With multiple partitions, only duplicate values are looked up."""
    keyed = ranked.withColumn("_tie", struct(*tie_cols))
    if num_partitions == 1:
        tie_window = Window.partitionBy("_tie")
        with_bounds = keyed.withColumns(
            {
                "_first": F.min(name).over(tie_window),
                "_last": F.max(name).over(tie_window),
            }
        )
    else:
        tie_bounds = (
            keyed.groupBy("_tie")
            .agg(*aliased_columns(_first=f"min({name})", _last=f"max({name})"))
            .filter("_first < _last")
        )
        with_bounds = join_lookup(keyed, tie_bounds, ["_tie"], "left")
    return with_bounds.selectExpr(
        *ranked.columns,
        f"coalesce(_last, {name}) AS last_{name}",
        f"coalesce((_first + _last) / 2, {name}) AS mid_{name}",
    )
