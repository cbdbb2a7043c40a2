"""Mix sources to target weights using balanced sampling.

A source's target divided by its size is the expected number of copies of each of its documents. The integer part is
always included. The fractional part is sampled with the cube method, so each source's word and document totals match
their expected values in every sample, not just on average.

Each source is hash-partitioned into bounded-size buckets that run the flight phase in parallel. The few documents left
undecided in a bucket are merged with those from other buckets for another flight phase. The source's first bucket is
held back so that it can offset the last undecided documents in the landing phase. Only narrow rows are shuffled, and
neither documents nor sources are collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
)

from patronage.functions.expressions import (
    SEED,
    finite_or_null,
    literal,
    aliased_columns,
)
from patronage.llm import cube
from patronage.llm.execution import (
    column,
    row_identity,
    settle,
    temp_column_name,
    sanitize_text,
)
from patronage.operators.combine import join_lookup, union_by_name
from patronage.operators.ordering import with_ranks, with_running_totals
from patronage.runtime import materialize, store

BUCKET_DOCUMENTS = 2048

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IS_DECIDED = "chance IN (0, 1)"


class ColumnMapping(NamedTuple):
    """Input column names. If no size column (such as a token count) is given, a document's size is its word count."""

    id: str = "doc_id"
    source: str = "source"
    text: str = "text"
    size: str | None = None

    def identity(self) -> Column:
        return row_identity(
            self.id, column(self.source), column(self.size or self.text)
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    total_share: float = 1.0,
    max_copies: int = 3,
    balance: Sequence[Column] = (),
    columns: ColumnMapping = ColumnMapping(),
    seed: int = SEED,
    bucket_documents: int = BUCKET_DOCUMENTS,
) -> DataFrame:
    """Build a sampling plan with each document's number of ``copies`` and ``taken`` (``copies`` times ``size``).

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a list cycled over the sorted sources, nulls last. The
    budget, ``total_share`` of the total size, is allocated by weight. Each ``target`` is capped at ``max_copies`` times
    its ``source_size``, and the excess is redistributed to the other sources. ``balance`` lists additional balancing
    variables, such as a quality score or a language flag, whose per-source totals should also be preserved.

    A source misses its target by about the size of one of its shortest documents, unless one document is too long for
    the others to offset. The result depends only on the rows and the seed, not on row order or partitioning.

    Every row is a separate document, including duplicates and rows with null ids, and null is a valid source. Null and
    empty texts have size 0, and texts are never truncated. Null or negative sizes and weights, missing weights and null
    balancing values are treated as 0; multiple weights for a source are summed. Other columns are neither read nor
    returned, and empty input returns an empty plan.
    """
    n_variables = 2 + len(balance)
    if bucket_documents < 2 * n_variables or max_copies < 1 or total_share < 0:
        raise ValueError(
            "buckets need two documents per balanced total, and the limits must not be negative"
        )
    size = (
        column(columns.size)
        if columns.size
        else regexp_count(sanitize_text(columns.text), lit(_WORD_PATTERN))
    )
    projected = docs.select(
        columns.identity().alias("document"),
        struct(column(columns.source).alias("source")).alias("origin"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        array(*(variable.cast("double") for variable in balance))
        .cast("array<double>")
        .alias("numbers"),
    )
    doc_metrics = materialize(projected)
    totals = doc_metrics.groupBy("origin").agg(
        *aliased_columns(
            source_size="sum(size)", buckets=f"ceil(count(*) / {bucket_documents})"
        )
    )
    targets = _with_targets(_with_weights(totals, weights), total_share, max_copies)
    sources = store(targets.withColumn("source_no", monotonically_increasing_id()))
    undecided = join_lookup(doc_metrics, sources, ["origin"]).select(
        "*",
        *aliased_columns(
            expected_copies=f"least(coalesce(try_divide(target, source_size), 0D), {max_copies})",
            chance="expected_copies % 1",
            lot=f"xxhash64(document, {seed})",
            bucket="pmod(xxhash64(lot), buckets)",
            variables=f"concat(array(double(size), 1D), transform(numbers, x -> coalesce({finite_or_null('x')}, 0D)))",
        ),
    )

    decided = []
    max_buckets = sources.rows.agg(F.max("buckets")).first()[0] or 1
    merge_factor = bucket_documents // n_variables
    while max_buckets > 1:
        flight_result = settle(
            _apply_per_bucket(cube.fly, undecided.filter("bucket > 0"))
        )
        decided.append(flight_result.filter(_IS_DECIDED))
        remaining = flight_result.filter(f"NOT {_IS_DECIDED}").withColumn(
            "bucket", expr(f"bucket div {merge_factor}")
        )
        undecided = undecided.filter("bucket = 0").unionByName(remaining)
        max_buckets = -(-max_buckets // merge_factor)
    return union_by_name([*decided, _apply_per_bucket(cube.land, undecided)]).select(
        col("document.id").alias(columns.id),
        col("origin.source").alias(columns.source),
        *("size", "source_size", "target", "expected_copies"),
        *aliased_columns(
            copies="int(floor(expected_copies) + chance)", taken="copies * size"
        ),
        "document",
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, columns: ColumnMapping = ColumnMapping()
) -> DataFrame:
    """Replicate each document according to the plan, keeping all its columns and adding a 1-based ``copy_no``.

    Rows are deduplicated on id, source and text before replication. An existing ``copy_no`` column is overwritten.
    """
    key_col = temp_column_name()
    count_col = temp_column_name()
    copy_counts = (
        plan.groupBy(col("document").alias(key_col))
        .agg(F.sum("copies").alias(count_col))
        .filter(col(count_col) > 0)
    )
    sampled = (
        docs.withColumn(key_col, columns.identity())
        .dropDuplicates([key_col])
        .join(copy_counts, key_col)
    )
    return sampled.withColumn("copy_no", explode(sequence(lit(1), count_col))).drop(
        key_col, count_col
    )


def _with_weights(totals: DataFrame, weights: DataFrame | Sequence[float]) -> DataFrame:
    if isinstance(weights, DataFrame):
        origin = struct("source").cast(totals.schema["origin"].dataType).alias("origin")
        weighted = totals.join(
            weights.groupBy(origin).agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
    else:
        ranked = with_ranks(totals, {"turn": [col("origin.source").asc_nulls_last()]})
        weighted = ranked.selectExpr(
            *totals.columns,
            f"{literal(weights)}[(turn - 1) % {len(weights)}] AS weight",
        )
    return weighted.withColumn("weight", expr("greatest(double(weight), 0D)"))


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add each source's capped ``target`` by water-filling, solving directly for the level (size per unit weight).

    Sources reach their cap in order of size-to-weight ratio. Assuming that all sources before a given one are capped
    yields a candidate level for the rest, and the final level is the maximum of these candidates.
    """
    order = [expr("source_size / weight"), "origin"]
    running_totals = with_running_totals(
        sources.filter("weight > 0"),
        order,
        {"sizes": "source_size", "weights": "cast(weight AS decimal(38, 18))"},
    )
    remaining_budget = f"{literal(float(total_share))} * all_sizes - {max_copies} * (sizes - source_size)"
    candidates = running_totals.withColumn(
        "all_sizes", sources.agg(F.sum("source_size")).scalar()
    )
    level = candidates.agg(
        expr(f"max(({remaining_budget}) / (double(weights_total - weights) + weight))")
    ).first()[0]
    return sources.selectExpr(
        "*",
        f"least(weight * {literal(level or 0.0)}, {max_copies} * source_size) AS target",
    )


def _apply_per_bucket(phase: Callable[..., np.ndarray], df: DataFrame) -> DataFrame:
    def update_probabilities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            variables = (
                batch["variables"].flatten().to_numpy().reshape(batch.num_rows, -1).T
            )
            probs = phase(
                _bucket_numbers(batch),
                batch["lot"].to_numpy(),
                batch["chance"].to_numpy(),
                variables,
            )
            yield batch.set_column(
                batch.schema.get_field_index("chance"),
                batch.schema.field("chance"),
                pa.array(probs),
            )

    bucket_keys = ("source_no", "bucket")
    sorted_df = df.repartition(*bucket_keys).sortWithinPartitions(
        *bucket_keys, desc("size"), "lot", "variables"
    )
    return sorted_df.mapInArrow(update_probabilities, df.schema)


def _bucket_numbers(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.array([batch["source_no"], batch["bucket"]])
    return np.diff(keys, prepend=keys[:, :1]).any(axis=0).cumsum()


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        bucket_ids = _bucket_numbers(combined)
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        if last_bucket_start:
            yield combined[:last_bucket_start]
        pending = [combined[last_bucket_start:]]
    yield from pending
