"""Exact nearest-neighbour search over unit vectors, using a pivot tree that can be persisted (Brin, 1995).

An oversized node is split by sampling pivots and assigning each vector to the nearest one, until all vectors are in
*cells* (leaves) of bounded size. A search first descends via the nearest pivots to get a lower bound on the cosine
similarity of each query's neighbours. It then visits every child that could meet that bound, pruning by the child's
radius and by the hyperplane between its pivot and the sibling pivot nearest to the query.

Vectors are packed into bounded batches (``parties``), one per row. A batch's vectors (``guests``) are compared with
a node's contents (``hosts``) by an equi-join and a matrix product. Queries from the same cell are batched together,
so they are all pruned against a node at once.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_list, desc, struct, xxhash64
from pyspark.sql.types import StructType

from patronage.functions.draws import splitmix64
from patronage.functions.expressions import aliased_columns
from patronage.models.blocks import lists_to_matrix
from patronage.operators.combine import join_lookup, filter_by_keys, union_by_name
from patronage.operators.ordering import top_n_per_group
from patronage.runtime import (
    BROADCAST_BYTES,
    Limit,
    SizedCheckpoint,
    materialize,
    store,
)
from patronage.sources.outputs import OutputFolder

VECTORS_PER_CELL = Limit("spark.patronage.cellVectors", 1024)
PIVOTS_PER_NODE = Limit("spark.patronage.nodePivots", 64)

_ROOT = "0L AS node"
_INITIAL_PROBE_CELLS = 3
_NODE_BUCKET = "pmod(node, 256)"
_ANGLE_TOLERANCE = 1e-6
# Round cosines to this many decimals so that identical vectors tie exactly across different matrix products.
_DECIMALS = 12

# Takes a batch of query vectors and a node's contents, and returns output rows as a dict of columns.
NodeKernel = Callable[[pa.StructArray, pa.StructArray], dict]


class NeighbourIndex(NamedTuple):
    """A pivot tree. ``forks`` has each internal node's children and ``cells`` each leaf's vectors, as ``hosts`` arrays."""

    forks: SizedCheckpoint
    cells: DataFrame
    depth: int
    most_neighbours: int

    def search(self, queries: DataFrame, count: int) -> DataFrame:
        """Find the ``count`` nearest other ids by cosine for each ``id`` and unit ``vector``; smaller ids win ties."""
        if not 1 <= count <= self.most_neighbours:
            raise ValueError(f"this index finds 1 to {self.most_neighbours} neighbours")
        queries = materialize(queries.select("id", "vector"))
        unbounded_queries = queries.selectExpr(_ROOT, "*", "-1D AS least_cosine")
        candidates = self._found(
            _batch_queries_by_node(unbounded_queries),
            partial(_nearest_children, count),
            count,
        )
        bounds = candidates.groupBy("id").agg(
            *aliased_columns(
                home="min_by(node, neighbour_rank)",
                least_cosine=f"if(count(*) = {count}, min(cosine), -1D)",
            )
        )
        bounded_queries = (
            queries.join(bounds, "id")
            .hint("rebalance", "home")
            .withColumnRenamed("home", "node")
        )
        return self._found(
            _batch_queries_by_node(bounded_queries).selectExpr(_ROOT, "guests"),
            _children_within_radius,
            count,
        ).drop("node")

    def save(self, out: OutputFolder, name: str) -> dict:
        """Write the index and return the metadata that ``load`` needs to read this version."""
        out.write_partitions(
            f"{name}/cells",
            self.cells.hint("rebalance", "shelf").sortWithinPartitions("shelf", "node"),
            "shelf",
        )
        out.write_table(f"{name}/forks", self.forks.rows)
        versions = {
            table: out.version(f"{name}/{table}") for table in ("cells", "forks")
        }
        sizes = {
            "depth": self.depth,
            "most_neighbours": self.most_neighbours,
            "fork_sizes": self.forks[1:],
        }
        return versions | sizes | {"cell_columns": self.cells.schema.toDDL()}

    @classmethod
    def load(cls, out: OutputFolder, name: str, metadata: dict) -> "NeighbourIndex":
        forks = SizedCheckpoint(
            out.read_version(f"{name}/forks", metadata["forks"]),
            *metadata["fork_sizes"],
        )
        cells = out.spark.read.schema(metadata["cell_columns"]).parquet(
            f"{out.path}/{name}/cells/{metadata['cells']}"
        )
        return cls(forks, cells, metadata["depth"], metadata["most_neighbours"])

    def _found(
        self, parties: DataFrame, select_children: Callable[..., np.ndarray], count: int
    ) -> DataFrame:
        """Traverse the tree using ``select_children`` and return the top neighbours. Only visited cells are read."""
        for _ in range(self.depth):
            parties = _route_to_children(parties, self.forks, select_children).select(
                "node", "guests"
            )
        routed_batches = materialize(parties.hint("rebalance"))
        cell_keys = routed_batches.selectExpr("node", f"{_NODE_BUCKET} AS shelf")
        cells = store(
            filter_by_keys(
                filter_by_keys(self.cells, cell_keys, "shelf"), cell_keys, "node"
            ).drop("shelf")
        )
        output_template = routed_batches.selectExpr(
            "node",
            "guests[0].id AS id",
            "guests[0].id AS neighbour",
            "double(NULL) AS cosine",
        )
        candidates = _met(
            routed_batches,
            cells,
            partial(_top_k_in_cell, count),
            output_template.schema,
        )
        return top_n_per_group(
            candidates, ["id"], [desc("cosine"), "neighbour"], count, "neighbour_rank"
        )


def build_index(vectors: DataFrame, most_neighbours: int) -> NeighbourIndex:
    """Index each ``id`` and unit ``vector``. Only the first ``most_neighbours + 1`` copies of a vector are needed."""
    spark = vectors.sparkSession
    capped_vectors = top_n_per_group(
        vectors, ["vector"], ["id"], most_neighbours + 1, "copy_no"
    )
    cell_size = VECTORS_PER_CELL.of(spark)
    max_pivots = max(2, PIVOTS_PER_NODE.of(spark))
    pending, n_pending, _ = store(
        capped_vectors.selectExpr(_ROOT, "id", "vector", "xxhash64(id) AS lot")
    )
    internal_nodes = []
    cells = []
    node_sizes = spark.range(1).selectExpr(_ROOT, f"{n_pending}L AS size")
    for depth in itertools.count(1):
        sampled = top_n_per_group(
            pending, ["node"], [xxhash64("lot", "node")], max_pivots, "place"
        ).join(node_sizes, "node")
        pivots = materialize(
            sampled.filter(f"place <= ceil(2 * size / {cell_size})").selectExpr(
                "node AS parent", "xxhash64(node, place) AS node", "vector"
            )
        )
        assigned = materialize(
            _route_to_children(
                _batch_queries_by_node(pending),
                store(_collect_node_members(pivots, "parent")),
                _nearest_pivot,
            )
        )
        node_stats = assigned.groupBy("node").agg(
            *aliased_columns(size="sum(size(guests))", radius="max(radius)")
        )
        children = materialize(
            pivots.join(node_stats, "node").selectExpr(
                "*", f"size <= {cell_size} AS is_cell"
            )
        )
        members = join_lookup(
            assigned, children.select("node", "is_cell"), ["node"]
        ).selectExpr("node", "is_cell", "inline(guests)")
        internal_nodes.append(_collect_node_members(children, "parent"))
        cells.append(members.filter("is_cell").select("node", "id", "vector"))
        pending = members.filter("NOT is_cell").drop("is_cell")
        node_sizes = children.filter("NOT is_cell").select("node", "size")
        if node_sizes.isEmpty():
            bucketed_cells = _collect_node_members(
                union_by_name(cells), "node"
            ).selectExpr("*", f"{_NODE_BUCKET} AS shelf")
            return NeighbourIndex(
                store(union_by_name(internal_nodes)),
                materialize(bucketed_cells),
                depth,
                most_neighbours,
            )


def nearest_neighbours(vectors: DataFrame, count: int = 5) -> DataFrame:
    """Find the ``count`` nearest other ids by cosine for each ``id`` and unit ``vector``; smaller ids win ties."""
    return build_index(vectors, count).search(vectors, count)


def _collect_node_members(rows: DataFrame, node: str) -> DataFrame:
    member = struct(*(name for name in rows.columns if name != node))
    return (
        rows.groupBy(node).agg(array_sort(collect_list(member))).toDF("node", "hosts")
    )


def _batch_queries_by_node(rows: DataFrame) -> DataFrame:
    """Batch each partition's rows by ``node`` into ``guests`` arrays of bounded size."""
    batch_size = VECTORS_PER_CELL.of(rows.sparkSession)

    def pack_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            offsets = np.flatnonzero(
                (np.arange(len(nodes)) - np.searchsorted(nodes, nodes)) % batch_size
                == 0
            )
            query_batches = pa.ListArray.from_arrays(
                np.append(offsets, len(nodes)), batch["guest"]
            )
            yield pa.record_batch({"node": nodes[offsets], "guests": query_batches})

    sorted_rows = rows.select(
        "node", struct(*rows.drop("node").columns).alias("guest")
    ).sortWithinPartitions("node")
    return sorted_rows.mapInArrow(
        pack_queries,
        sorted_rows.selectExpr("node", "array(guest) AS guests").schema.toNullable(),
    )


def _met(
    parties: DataFrame, nodes: SizedCheckpoint, meeting: NodeKernel, schema: StructType
) -> DataFrame:
    """Join each query batch to its node and apply the ``meeting`` kernel. Unmatched batches pass through unchanged."""

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, queries, members in zip(
                batch["node"], batch["guests"], batch["hosts"]
            ):
                result = (
                    meeting(queries.values, members.values)
                    if members.is_valid
                    else {
                        "guests": [queries],
                        "radius": [0.0],
                    }
                )
                node_ids = pa.repeat(node, len(next(iter(result.values()))))
                yield pa.record_batch({"node": node_ids} | result)

    keyed_batches = parties.selectExpr("*", "xxhash64(guests[0].id) AS party")
    if nodes.n_bytes > BROADCAST_BYTES.of(parties.sparkSession):
        keyed_batches = materialize(keyed_batches)
    joined = join_lookup(keyed_batches, nodes, ["node"], "left", weight="size(guests)")
    return joined.mapInArrow(apply_kernel, schema.toNullable())


def _route_to_children(
    parties: DataFrame,
    internal_nodes: SizedCheckpoint,
    select_children: Callable[..., np.ndarray],
) -> DataFrame:
    """Split each query batch among its selected children. ``radius`` is a sub-batch's maximum angle to the pivot."""

    def split_batch(guests: pa.StructArray, children: pa.StructArray) -> dict:
        cosines = np.clip(
            lists_to_matrix(guests.field("vector"))
            @ lists_to_matrix(children.field("vector")).T,
            -1,
            1,
        )
        child_idx, query_idx = np.nonzero(select_children(guests, children, cosines).T)
        unique_child_idx, offsets = np.unique(child_idx, return_index=True)
        return {
            "node": children.field("node").take(unique_child_idx),
            "guests": pa.ListArray.from_arrays(
                np.append(offsets, len(query_idx)), guests.take(query_idx)
            ),
            "radius": np.arccos(
                np.minimum.reduceat(cosines[query_idx, child_idx], offsets)
            ),
        }

    return _met(
        parties,
        internal_nodes,
        split_batch,
        parties.selectExpr("node", "guests", "0D AS radius").schema,
    )


def _nearest_pivot(
    guests: pa.StructArray, children: pa.StructArray, cosines: np.ndarray
) -> np.ndarray:
    """Select each vector's nearest pivot. Ties are broken by hash so that equidistant vectors still split evenly."""
    tie_seeds = (
        guests.field("lot").to_numpy()[:, None] ^ children.field("node").to_numpy()
    )
    is_nearest = cosines >= cosines.max(axis=1, keepdims=True) - 10.0 ** -(
        _DECIMALS + 2
    )
    return (
        np.arange(len(children))
        == (is_nearest * splitmix64(tie_seeds.view(np.uint64))).argmax(axis=1)[:, None]
    )


def _nearest_children(
    count: int, guests: pa.StructArray, children: pa.StructArray, cosines: np.ndarray
) -> np.ndarray:
    """Select the nearest child with over ``count`` vectors (all children if none), plus cells among the nearest few."""
    is_large_enough = children.field("size").to_numpy() > count
    ranks = (-cosines).argsort(axis=1).argsort(axis=1)
    is_required = (
        ranks == ranks[:, is_large_enough].min(axis=1, keepdims=True)
        if is_large_enough.any()
        else True
    )
    return is_required | (ranks < _INITIAL_PROBE_CELLS) & children.field(
        "is_cell"
    ).to_numpy(zero_copy_only=False)


def _children_within_radius(
    guests: pa.StructArray, children: pa.StructArray, cosines: np.ndarray
) -> np.ndarray:
    pivots = lists_to_matrix(children.field("vector"))
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, _ANGLE_TOLERANCE))[
        cosines.argmax(axis=1)
    ]
    angle_to_plane = np.arcsin(
        np.minimum((cosines.max(axis=1, keepdims=True) - cosines) / pivot_distances, 1)
    )
    angle_to_ball = np.arccos(cosines) - children.field("radius").to_numpy()
    search_radius = np.arccos(
        np.clip(guests.field("least_cosine").to_numpy() - 10.0**-_DECIMALS, -1, 1)
    )
    return (
        np.maximum(angle_to_plane, angle_to_ball)
        <= search_radius[:, None] + _ANGLE_TOLERANCE
    )


def _top_k_in_cell(count: int, guests: pa.StructArray, members: pa.StructArray) -> dict:
    """Return each query's top ``count`` neighbours in a cell. ``members`` must be sorted by id.

    The returned cosines are recomputed per pair so that they do not depend on how queries were batched.
    """
    query_vectors = lists_to_matrix(guests.field("vector"))
    cell_vectors = lists_to_matrix(members.field("vector"))
    cosines = (query_vectors @ cell_vectors.T).round(_DECIMALS)
    self_idx = (
        pc.index_in(guests.field("id"), members.field("id")).fill_null(-1).to_numpy()
    )
    cosines[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
    kth_cosine = np.partition(cosines, -min(count, len(cell_vectors)), axis=1)[
        :, -min(count, len(cell_vectors))
    ]
    min_cosine = np.maximum(
        kth_cosine, guests.field("least_cosine").to_numpy() - 10.0 ** (1 - _DECIMALS)
    )
    rows, columns = np.nonzero(cosines >= min_cosine[:, None])
    order = np.lexsort((columns, -cosines[rows, columns], rows))
    top_k_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
    rows = rows[top_k_idx]
    columns = columns[top_k_idx]
    return {
        "id": guests.field("id").take(rows),
        "neighbour": members.field("id").take(columns),
        "cosine": (query_vectors[rows] * cell_vectors[columns])
        .sum(axis=1)
        .round(_DECIMALS)
        + 0.0,
    }
