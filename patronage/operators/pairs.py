"""Co-occurrence counts for pairs of nodes in the same basket.

Most pairs occur only once or twice, so with one row per pair they would be hashed, shuffled and hashed again only to
be filtered out. Instead, each pair is encoded as a 64-bit key. Tasks pre-aggregate bounded chunks of keys by sorting,
and Spark shuffles each chunk's partial counts as one binary-packed row per hash bucket. A hot pair adds just one
entry per chunk, regardless of how many baskets contain it.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patronage.functions.draws import splitmix64
from patronage.functions.expressions import map_lookup, aliased_columns
from patronage.runtime import Limit

PAIRS_PER_BUCKET = Limit("spark.patronage.bucketPairs", 1 << 20)


def count_pairs(baskets: DataFrame, by: str, at_least: int = 1) -> DataFrame:
    """Return the exact ``co_count`` per scope of pairs ``node_a`` < ``node_b`` with ``at_least`` or more occurrences.

    Each input row is a basket whose ``nodes`` are distinct and sorted ascending. The input is scanned twice.
    """
    agg_exprs = aliased_columns(
        n_pairs="sum(size(nodes) * (size(nodes) - 1L) div 2)",
        last_node="max(array_max(nodes))",
    )
    scope_stats = baskets.groupBy(by).agg(*agg_exprs).collect()
    scopes_by_id = dict(enumerate(row[0] for row in scope_stats))
    width = max((row.last_node for row in scope_stats), default=0) + 1
    pairs_per_bucket = PAIRS_PER_BUCKET.of(baskets.sparkSession)
    n_buckets = sum(row.n_pairs for row in scope_stats) // pairs_per_bucket + 1

    scope_id_expr = map_lookup(
        by, {scope: scope_id for scope_id, scope in scopes_by_id.items()}, "0"
    )
    encoded_baskets = baskets.selectExpr(f"bigint({scope_id_expr}) AS place", "nodes")
    partial_counts = encoded_baskets.mapInArrow(
        partial(_partial_pair_counts, width, pairs_per_bucket, n_buckets),
        "bucket int, keys binary, counts binary",
    )
    totals = partial_counts.repartitionById(n_buckets, "bucket").mapInArrow(
        partial(_merge_bucket_counts, width, at_least),
        "place bigint, node_a int, node_b int, co_count bigint",
    )
    scope_col = expr(map_lookup("place", scopes_by_id)).cast(
        baskets.schema[by].dataType
    )
    return totals.select(scope_col.alias(by), "node_a", "node_b", "co_count")


def _keys(baskets: pa.RecordBatch, width: int, most: int) -> Iterator[np.ndarray]:
    """Yield the encoded keys of all pairs in the baskets, in chunks of roughly ``most`` keys."""
    lengths = baskets["nodes"].value_lengths().to_numpy()
    nodes = baskets["nodes"].flatten().to_numpy()
    key_prefixes = (baskets["place"].to_numpy().repeat(lengths) * width + nodes) * width
    indices = np.arange(len(nodes))
    n_following = np.cumsum(lengths).repeat(lengths) - indices - 1
    for left_indices in np.split(
        indices, np.flatnonzero(np.diff(np.cumsum(n_following) // most)) + 1
    ):
        counts = n_following[left_indices]
        right_indices = np.arange(counts.sum()) + (
            left_indices + 1 + counts - np.cumsum(counts)
        ).repeat(counts)
        yield key_prefixes[left_indices].repeat(counts) + nodes[right_indices]


def _partial_pair_counts(
    width: int, most: int, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_buffer = []
    for keys in (
        keys
        for batch in batches
        for keys in _keys(batch, width, most // 4 + 1)
        if len(keys)
    ):
        key_buffer.append(keys)
        if sum(map(len, key_buffer)) >= most:
            yield _count_keys_by_bucket(np.concatenate(key_buffer), n_buckets)
            key_buffer = []
    if key_buffer:
        yield _count_keys_by_bucket(np.concatenate(key_buffer), n_buckets)


def _count_keys_by_bucket(keys: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    buckets = (splitmix64(keys.view(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    sort_indices = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(bucket_sizes)

    def serialize_by_bucket(values: np.ndarray) -> list[bytes]:
        return [
            chunk.tobytes()
            for chunk in np.split(
                values[sort_indices], np.cumsum(bucket_sizes[nonempty_buckets])[:-1]
            )
        ]

    return pa.record_batch(
        {
            "bucket": np.int32(nonempty_buckets),
            "keys": serialize_by_bucket(keys),
            "counts": serialize_by_bucket(np.int32(counts)),
        }
    )


def _merge_bucket_counts(
    width: int, at_least: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one bucket's partial counts and decode the pairs that meet the ``at_least`` threshold."""
    partial_counts = [row for batch in batches for row in batch.to_pylist()]
    keys = np.frombuffer(b"".join(row.pop("keys") for row in partial_counts), np.int64)
    counts = np.frombuffer(
        b"".join(row.pop("counts") for row in partial_counts), np.int32
    )
    sort_indices = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[sort_indices], prepend=-1))
    totals = np.add.reduceat(counts[sort_indices], group_starts, dtype=np.int64)
    is_frequent = totals >= at_least
    key_prefixes, node_b = np.divmod(
        keys[sort_indices[group_starts[is_frequent]]], width
    )
    scope_ids, node_a = np.divmod(key_prefixes, width)
    node_columns = {"node_a": np.int32(node_a), "node_b": np.int32(node_b)}
    yield pa.record_batch(
        {"place": scope_ids, **node_columns, "co_count": totals[is_frequent]}
    )
