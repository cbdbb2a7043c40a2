"""Helpers for combining DataFrames: skew-safe lookup joins, unions and single-row summaries."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from patronage.functions.expressions import (
    literal,
    aliased_columns,
    unpivot_expressions,
)
from patronage.runtime import BROADCAST_BYTES, ROWS_PER_TASK, SizedCheckpoint, store

_MAX_PUSHDOWN_KEYS = 2000


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | SizedCheckpoint,
    keys: Sequence[str],
    how: str = "inner",
    weight: str = "1",
) -> DataFrame:
    """Inner or left join distinct fact rows to a lookup table, handling skewed join keys.

    The lookup is broadcast if its measured size is small enough. Otherwise each hot key is salted in proportion to
    its row count, and only the lookup rows for hot keys are replicated. Each fact row counts as ``weight`` rows.
    """
    spark, keys = facts.sparkSession, list(keys)
    lookup = lookup if isinstance(lookup, SizedCheckpoint) else store(lookup)
    if lookup.n_bytes <= BROADCAST_BYTES.of(spark):
        return facts.join(broadcast(lookup.rows), keys, how)
    salt_counts = facts.groupBy(*keys).agg(
        *aliased_columns(_salts=f"ceil(sum({weight}) / {ROWS_PER_TASK.of(spark)})")
    )
    hot_keys = store(salt_counts.where("_salts > 1"))
    # Floating-point sums may differ in their last bits after a retry, so exclude them to keep the salt deterministic.
    hash_columns = [
        field.name
        for field in facts.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    ]
    row_hash = xxhash64(*hash_columns)
    salt = pmod(xxhash64(row_hash), expr("coalesce(_salts, 1)"))
    all_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    if hot_keys.n_bytes <= BROADCAST_BYTES.of(spark):
        facts, lookup = (
            df.join(broadcast(hot_keys.rows), keys, "left")
            for df in (facts, lookup.rows)
        )
    else:
        # There are too many hot keys to broadcast, but few enough to replicate once per shuffle partition.
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        replicated_keys = hot_keys.rows.withColumn(
            "_lane", expr(f"explode(sequence(0L, {n_partitions - 1}))")
        )
        facts = facts.withColumn("_lane", pmod(row_hash, lit(n_partitions))).join(
            replicated_keys, [*keys, "_lane"], "left"
        )
        lookup = lookup.rows.join(hot_keys.rows, keys, "left")
    salted_facts = facts.withColumn("_salt", salt).drop("_salts", "_lane")
    return salted_facts.join(
        lookup.withColumn("_salt", all_salts).drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``keys_df``. Small key sets use an IN filter for partition pruning and pushdown."""
    distinct_keys = keys_df.select(key).distinct()
    key_values = [value for (value,) in distinct_keys.take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) > _MAX_PUSHDOWN_KEYS:
        return df.join(distinct_keys, key, "left_semi")
    return df.where(
        f"`{key}` IN ({', '.join(map(literal, key_values))})" if key_values else "false"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several summaries into one row. Each summary must have at most one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(
        *aliased_columns(**{name: f"max(`{name}`)" for name in unioned.columns})
    )


def unpivot_metrics(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot a summary into ``metric`` and ``value`` string columns, sorted by metric."""
    metric_exprs = {
        name: f"cast(`{name}` AS string)"
        for name in sorted(summary.columns)
        if name not in by
    }
    return summary.select(*by, unpivot_expressions("metric", "value", metric_exprs))


def transpose_summary(
    summary: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Transpose a summary to one row per metric and one column per value of ``column``."""
    metrics = unpivot_metrics(summary, [column]).groupBy("metric")
    return metrics.pivot(column, list(values)).agg(F.max("value")).orderBy("metric")


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a bounded number of records, such as fitted parameters or step reports."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
