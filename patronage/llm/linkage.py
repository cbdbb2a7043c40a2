"""Cluster similar rows without materializing the matching pairs.

Exact duplicates are collapsed into one equivalence class. Each task compares the classes within bounded-size tiles and
reduces the verified pairs to a link count per class and a spanning forest. The forests are then merged into connected
components.

Joins that may have hot keys read checkpoints on both sides, so adaptive query execution can split skewed partitions.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
)

from patronage.functions.expressions import aliased_columns
from patronage.llm.execution import (
    consecutive_groups,
    enumerate_runs,
    run_bounds,
    settle,
)
from patronage.operators.combine import union_by_name
from patronage.runtime import ROWS_PER_TASK, release_checkpoint

Pairs = tuple[np.ndarray, np.ndarray]
NO_KEY = np.iinfo(np.int32).max


def collapse_exact_duplicates(members: DataFrame, *content: str) -> DataFrame:
    """Return one row per non-null ``fingerprint`` with its minimum ``node``, ``copies`` count and content columns."""
    content_aggs = (any_value(name).alias(name) for name in content)
    linkable = members.filter("fingerprint IS NOT NULL")
    return linkable.groupBy("fingerprint").agg(
        *aliased_columns(node="min(node)", copies="count(*)"), *content_aggs
    )


def link_tiles(
    placed: DataFrame, verified_pairs: Callable[[pa.RecordBatch], Pairs]
) -> DataFrame:
    """Find matching pairs within each ``tile`` and return each linked class's per-tile ``n_links`` and ``parent``.

    ``verified_pairs`` returns row indices within the tile. It must report each pair exactly once across all tiles.
    """

    def summarize_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in consecutive_groups(batches, "tile"):
            size = tile.num_rows
            left, right = verified_pairs(tile) if size > 1 else ((), ())
            if len(left):
                copies = tile["copies"].to_numpy()
                link_counts = np.bincount(left, copies[right], size) + np.bincount(
                    right, copies[left], size
                )
                parents = tile["node"].take(_find_component_roots(left, right, size))
                summary = {
                    "node": tile["node"],
                    "parent": parents,
                    "n_links": link_counts.astype(np.int64),
                }
                yield pa.record_batch(summary).filter(link_counts > 0)

    schema = placed.selectExpr("node", "node AS parent", "copies AS n_links").schema
    return settle(
        placed.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(summarize_tiles, schema)
    )


def label_members(
    members: DataFrame, classes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add each member's ``n_links`` (including exact duplicates) and ``leader`` (the minimum node in its component)."""
    combined = union_by_name(
        [
            classes.selectExpr(
                "node", "node AS parent", "copies - 1 AS n_links", "fingerprint"
            ),
            links.select("node", "n_links"),
            connected_components(links),
        ]
    )
    labels = combined.groupBy("node").agg(
        *aliased_columns(
            fingerprint="max(fingerprint)", n_links="sum(n_links)", leader="min(parent)"
        )
    )
    singletons = members.filter("fingerprint IS NULL").selectExpr(
        "*", "0L AS n_links", "node AS leader"
    )
    return members.join(labels.drop("node"), "fingerprint").unionByName(singletons)


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``node`` to ``parent``, map each non-root node to its root, the minimum node in its component.

    Each iteration repoints a node to its minimum parent's minimum parent and links its other parents to the minimum
    one. Path lengths halve and the edge count never grows (Liu and Tarjan, 2019). An iteration costs several shuffles
    regardless of graph size, and the driver retains metadata for all their tasks, so a graph that fits in one task is
    processed in a single task instead.
    """
    edges = _orient_edges(edges.withColumn("moved", lit(True)), "node", "parent")
    stale_checkpoints = []
    if edges.count() <= ROWS_PER_TASK.of(edges.sparkSession):
        return settle(_single_task_components(edges))
    while True:
        min_parents = settle(edges.groupBy("node").agg(F.min("parent")))
        joined = edges.join(min_parents.toDF("node", "lowest"), "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        flagged = joined.withColumn(
            "moved", expr("parent != lowest OR above IS NOT NULL")
        )
        updated_edges = _orient_edges(
            flagged, "if(parent = lowest, node, lowest)", "coalesce(above, parent)"
        )
        observation = Observation()
        distinct_edges = updated_edges.groupBy("node", "parent").agg(
            *aliased_columns(moved="any(moved)")
        )
        edges = settle(
            distinct_edges.observe(observation, *aliased_columns(moved="any(moved)"))
        )
        for checkpoint in (min_parents, *stale_checkpoints):
            release_checkpoint(checkpoint)
        if not observation.get["moved"]:
            return edges.drop("moved")
        stale_checkpoints = [edges]


def first_shared_key(
    row_ids: np.ndarray, keys: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Return a matrix of the smallest key shared by each (left, right) row pair in a tile, or ``NO_KEY`` if none."""
    order = np.lexsort((row_ids, keys))
    keys = keys[order]
    row_ids = row_ids[order].astype(np.int32)
    postings, packed = {}, row_ids.tobytes()
    for start, stop in pairwise(run_bounds(keys)):
        if stop - start > 1:
            postings.setdefault(
                packed[row_ids.itemsize * start : row_ids.itemsize * stop], start
            )
    min_keys = np.full((is_left.sum(), is_right.sum()), NO_KEY, np.int32)
    left_index = np.cumsum(is_left) - 1
    right_index = np.cumsum(is_right) - 1
    for posting, start in reversed(postings.items()):
        rows = np.frombuffer(posting, np.int32)
        min_keys[
            np.ix_(left_index[rows[is_left[rows]]], right_index[rows[is_right[rows]]])
        ] = keys[start]
    return min_keys


def _orient_edges(rows: DataFrame, one: str, other: str) -> DataFrame:
    endpoints = rows.selectExpr(f"{one} AS one", f"{other} AS other", "moved").filter(
        "one != other"
    )
    return endpoints.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent", "moved"
    )


def _single_task_components(edges: DataFrame) -> DataFrame:
    """Compute connected components of a small graph in one task. Spark sorts the nodes, so any orderable type works."""

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            nodes, incident_edges = pa.concat_batches(all_batches).columns
            node_indices, _ = enumerate_runs(incident_edges.value_lengths().to_numpy())
            left, right = (
                node_indices[np.argsort(incident_edges.flatten().to_numpy())]
                .reshape(-1, 2)
                .T
            )
            roots = _find_component_roots(left, right, len(nodes))
            yield pa.record_batch({"node": nodes, "parent": nodes.take(roots)}).filter(
                roots != np.arange(len(nodes))
            )

    edges_with_ids = edges.repartition(1).withColumn(
        "edge", monotonically_increasing_id()
    )
    endpoints = edges_with_ids.selectExpr(
        "explode(array(node, parent)) AS node", "edge"
    )
    nodes = (
        endpoints.groupBy("node").agg(collect_list("edge")).sortWithinPartitions("node")
    )
    return nodes.mapInArrow(
        find_components, nodes.selectExpr("node", "node AS parent").schema
    )


def _find_component_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root
