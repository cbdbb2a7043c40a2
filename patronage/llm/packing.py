"""Pack document chunks into training sequences using minimum bin slack bin packing (Gupta and Ho, 1999).

Chunks of equal length are interchangeable, so bins are planned from the length histogram, whose size depends on the
sequence length rather than the corpus size. Spark then ranks the chunks of each length and joins them to the plan.
The plan is global, which avoids underfilled bins at partition boundaries.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from patronage.llm.execution import column
from patronage.operators.combine import create_small_dataframe
from patronage.operators.ordering import with_ranks
from patronage.runtime import materialize


def pack_pieces(
    chunks: DataFrame, max_tokens: int = 2048, length_column: str = "length"
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``. Sequences are filled contiguously from offset 0.

    Chunks of equal length are ordered by a hash of their atomic columns, and duplicate rows are placed separately.
    Raises ValueError if a length is null or outside 1 to ``max_tokens``. Empty input returns an empty result.
    Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    atomic_columns = [
        column(field.name)
        for field in chunks.schema
        if isinstance(field.dataType, AtomicType)
    ]
    keyed = chunks.select(
        struct("*"), column(length_column).cast("bigint"), xxhash64(*atomic_columns)
    )
    materialized = materialize(keyed.toDF("piece", "length", "tie"))
    valid_length = when(col("length").between(1, max_tokens), col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} piece(s) have no length between 1 and {max_tokens}"
        )

    schema = "size bigint, first bigint, last bigint, per_bin bigint, first_bin bigint, first_offset bigint"
    placements = broadcast(
        create_small_dataframe(
            chunks.sparkSession, _plan_placements(length_counts, max_tokens), schema
        )
    )
    ranked = with_ranks(materialized, {"rank": ["tie"]}, ["length"])
    packed = ranked.join(
        placements, expr("length = size AND rank BETWEEN first AND last")
    )
    input_columns = [
        col("piece")[name].alias(name)
        for name in chunks.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return packed.select(
        *input_columns,
        expr("first_bin + (rank - first) div per_bin AS sequence_id"),
        expr("first_offset + (rank - first) % per_bin * size AS offset"),
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate packed chunks into one row per sequence: concatenated ``ids``, and ``pieces`` for attention masks."""
    chunk = struct("offset", "length", column(id_column).alias("id"), "ids")
    sequences = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(chunk)).alias("pieces")
    )
    bounds = transform("pieces", lambda chunk: chunk.dropFields("ids"))
    return sequences.select(
        "sequence_id", flatten("pieces.ids").alias("ids"), bounds.alias("pieces")
    )


def fill_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Greedily fill bins from a length histogram, yielding each packing pattern and the number of bins that use it.

    Each bin is seeded with the longest remaining chunk, so hard-to-fit chunks are placed while short ones are still
    available to fill the slack (Fleszar and Hindi, 2002).
    """
    length_counts, lengths = dict(length_counts), sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        length_counts[longest] -= 1
        pattern = _solve_subset_sum(length_counts, lengths, capacity - longest)
        length_counts[longest] += 1
        pattern[longest] += 1
        n_bins = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= n_bins * count
            if not length_counts[length]:
                lengths.remove(length)
        yield pattern, n_bins


def _solve_subset_sum(
    length_counts: Mapping[int, int], lengths: list[int], capacity: int
) -> Counter:
    """Solve subset sum with a bitset, longest chunks first. Bit ``s`` is set if the sum ``s`` is reachable so far."""
    reachable = 1
    steps = []
    capacity_mask = (2 << capacity) - 1
    for length, count in _binary_split_counts(length_counts, lengths, capacity):
        steps.append((length, count, reachable))
        reachable |= reachable << length * count & capacity_mask
        if reachable >> capacity:
            break
    pattern = Counter()
    total = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            pattern[length] += count
            total -= length * count
    return pattern


def _binary_split_counts(
    length_counts: Mapping[int, int], lengths: list[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split the count of each length that fits into groups of 1, 2, 4, ..., so any smaller count is a subset sum."""
    for index in range(bisect_right(lengths, capacity) - 1, -1, -1):
        length, group_size = lengths[index], 1
        remaining = min(length_counts[length], capacity // length)
        while remaining > 0:
            yield length, min(group_size, remaining)
            remaining = remaining - group_size
            group_size = 2 * group_size


def _plan_placements(length_counts: Mapping[int, int], capacity: int) -> Iterator[dict]:
    """Yield the chunk rank range, starting bin and starting offset for each length in each packing pattern."""
    assigned_counts, first_bin = Counter(), 0
    for pattern, n_bins in fill_bins(length_counts, capacity):
        offset = 0
        for size, per_bin in sorted(pattern.items(), reverse=True):
            ranks = {
                "first": assigned_counts[size] + 1,
                "last": assigned_counts[size] + n_bins * per_bin,
            }
            yield {
                "size": size,
                "per_bin": per_bin,
                "first_bin": first_bin,
                "first_offset": offset,
            } | ranks
            assigned_counts[size], offset = ranks["last"], offset + size * per_bin
        first_bin += n_bins
