"""Per-group standardisation and imputation of feature columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.functions.expressions import (
    has_variation,
    aliased_columns,
    ratio_or_zero,
    struct_of,
)
from patronage.operators.combine import join_lookup
from patronage.operators.ordering import MEDIAN, column_quantiles


def with_z_scores(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), sample: bool = False
) -> DataFrame:
    """Add z-scores as ``z_<column>``, using the population or sample standard deviation. Constant columns get 0."""
    stddev_func = "stddev_samp" if sample else "stddev_pop"
    moments = struct_of(
        **{
            name: f"array(avg({name}), if({has_variation(name)}, {stddev_func}({name}), 0D))"
            for name in columns
        }
    )
    group_stats = df.groupBy(*by).agg(*aliased_columns(moments=moments))
    joined = (
        join_lookup(df, group_stats, by)
        if by
        else df.withColumn("moments", group_stats.scalar())
    )
    z_scores = {
        f"z_{name}": ratio_or_zero(f"{name} - moments.{name}[0]", f"moments.{name}[1]")
        for name in columns
    }
    return joined.select(*df.columns, *aliased_columns(**z_scores))


def impute_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], fit_condition: str
) -> DataFrame:
    """Impute nulls with the exact median of the group's rows matching ``fit_condition``, falling back to 0."""
    medians = column_quantiles(
        df.filter(fit_condition), {f"fill_{name}": name for name in columns}, MEDIAN, by
    )
    select_exprs = [
        f"coalesce({name}, fill_{name}, 0D) AS {name}" if name in columns else name
        for name in df.columns
    ]
    return join_lookup(df, medians, by, "left").selectExpr(*select_exprs)
