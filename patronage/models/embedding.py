"""Product embeddings: the leading singular vectors of a PPMI graph, L2-normalized by row (Levy and Goldberg, 2014).

They are computed with LOBPCG (Knyazev, 2001) in about ten passes over the edges, for all scopes at once. Products are
assigned round-robin to partitions of bounded size, and the edges are grouped once into a tile per pair of partitions.
In each pass, a partition sends the others only the vectors their tiles need. The solver needs only inner products, so
only those are collected to the driver.

Tile size grows with graph density, up to the square of the partition size, so tiles are stored and multiplied in chunks.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from patronage.functions.draws import uniforms
from patronage.functions.expressions import map_lookup, aliased_columns, norm
from patronage.models.blocks import matrix_to_lists
from patronage.models.convergence import ConvergenceError
from patronage.operators.combine import union_by_name
from patronage.operators.graph import Graph
from patronage.runtime import Limit, materialize, release_checkpoint

PRODUCTS_PER_PARTITION = Limit("spark.patronage.partProducts", 8192)
EDGES_PER_CHUNK = Limit("spark.patronage.pieceEdges", 1 << 18)

DIMENSIONS = 32
MIN_NORM = 1e-6

# Oversampling beyond the requested dimensions speeds up convergence when singular values are clustered.
_WIDTH = 2 * DIMENSIONS
_TOLERANCE = 1e-3
_MAX_PASSES = 200
# Below this size, scheduling overhead outweighs the gain from parallelism.
_MIN_PRODUCTS_PER_PARTITION = 768
_COLLECTED_SUMS = 32

# The solver state has one row per product. Its columns are the estimates, previous steps and new search directions,
# followed by the adjacency matrix times each of them.
_BASIS = slice(0, 3 * _WIDTH)
_DIRECTIONS = slice(2 * _WIDTH, 3 * _WIDTH)
_IMAGE = slice(3 * _WIDTH, 6 * _WIDTH)
_STATE_SCHEMA = "part int, routes array<struct<other: int, rows: array<int>>>, matrix binary, products binary"


class Embedding(NamedTuple):
    """``vectors`` has product_id, n_baskets, embedding and singular_values; ``width`` is SQL for a scope's dimension."""

    by: str
    vectors: DataFrame
    width: str


def embed(graph: Graph) -> Embedding:
    """Embed each scope's vocabulary. Products outside the support of the leading singular vectors get a zero vector."""
    by = graph.by
    sizes = dict(graph.vocabulary.groupBy(by).count().collect())
    coordinates, steps = _solve_eigenvectors(graph.edges.filter("ppmi > 0"), by, sizes)
    singular_values = {
        scope: (
            np.abs(steps[scope].values)
            if scope in steps
            else np.zeros(_embedding_rank(n))
        )
        for scope, n in sizes.items()
    }
    width = map_lookup(
        by, {scope: _embedding_rank(size) for scope, size in sizes.items()}, "0"
    )
    raw_vectors = graph.vocabulary.join(coordinates, [by, "node"], "left").selectExpr(
        "*", f"{norm('vector')} AS length"
    )
    vectors = raw_vectors.selectExpr(
        by,
        "product_id",
        "n_baskets",
        f"if(length >= {MIN_NORM}, transform(vector, x -> x / length), array_repeat(0D, {width})) AS embedding",
        f"{map_lookup(by, singular_values, 'cast(array() AS array<double>)')} AS singular_values",
    )
    return Embedding(by, vectors, width)


class _SolverStep(NamedTuple):
    """The result of one pass: the leading eigenvalues and the matrix that maps the current state to the next."""

    values: np.ndarray
    mixture: np.ndarray
    settled: bool

    def next_state(self, state: np.ndarray) -> np.ndarray:
        """Return the next state, excluding the product of the adjacency matrix and the new search directions."""
        return state @ self.mixture

    def coordinates(self, state: np.ndarray) -> np.ndarray:
        """Return the scaled singular vectors. Residual-dominated rows lie outside their support and are zeroed."""
        estimates, images = (
            state @ self.mixture[:, columns][:, : len(self.values)]
            for columns in (_BASIS, _IMAGE)
        )
        in_support = np.linalg.norm(images, axis=1) > 10 * np.linalg.norm(
            images - estimates * self.values, axis=1
        )
        scaled = estimates * np.sqrt(np.abs(self.values)) * in_support[:, None]
        return _pad_columns(scaled, DIMENSIONS)


def _rayleigh_ritz_step(
    gram: np.ndarray, sign_reference: np.ndarray, rank: int
) -> _SolverStep:
    """Run a Rayleigh-Ritz step. Vectors are coefficients of the state's columns, whose Gram matrix is ``gram``.

    ``sign_reference`` holds the columns' inner products with a fixed vector, which determines each estimate's sign.
    """
    whitener = _whitening_matrix(gram[_BASIS, _BASIS])
    basis = np.vstack([whitener, 0 * whitener])
    image = np.vstack([0 * whitener, whitener])
    eigvals, eigvecs = np.linalg.eigh(basis.T @ gram @ image)
    leading = np.argsort(-np.abs(eigvals))[:_WIDTH]
    eigvals = eigvals[leading]
    ritz_vectors = eigvecs[:, leading] * np.copysign(
        1, sign_reference @ basis @ eigvecs[:, leading]
    )

    residuals = image @ ritz_vectors - basis @ ritz_vectors * eigvals
    residual_norms = np.sqrt(np.abs((residuals * (gram @ residuals)).sum(axis=0)))
    top_eigvals = _pad_columns(eigvals[None, :rank], rank)[0]
    tolerance = _TOLERANCE * max(abs(top_eigvals[-1]), 0.01 * abs(top_eigvals[0]))
    is_active = residual_norms > tolerance / 10
    directions = residuals[:, is_active] / residual_norms[is_active]

    prev_estimates = basis.T @ gram[:, :_WIDTH]
    prev_steps = np.linalg.qr(np.hstack([ritz_vectors, prev_estimates]))[0][
        :, ritz_vectors.shape[1] :
    ][:, :_WIDTH]
    column_blocks = (
        basis @ ritz_vectors,
        basis @ prev_steps,
        directions,
        image @ ritz_vectors,
        image @ prev_steps,
    )
    return _SolverStep(
        top_eigvals,
        np.hstack([_pad_columns(block, _WIDTH) for block in column_blocks]),
        residual_norms[:rank].max() <= tolerance,
    )


class _NodePartition(NamedTuple):
    """A partition holding every ``step``-th node of a scope. Their state rows are stored together."""

    scope: Hashable
    first: int
    size: int
    step: int

    @property
    def nodes(self) -> np.ndarray:
        return np.arange(self.first, self.size, self.step, dtype=np.int32)

    def noise(self, count: int, start: int = 0) -> np.ndarray:
        """Return deterministic random columns, seeded only by the node IDs."""
        return uniforms(self.nodes, count, start).T - 0.5


def _solve_eigenvectors(
    edges: DataFrame, by: str, sizes: Mapping[Hashable, int]
) -> tuple[DataFrame, dict[Hashable, _SolverStep]]:
    """Return the coordinates of every node, and the final solver step of every scope that has edges."""
    parts, tiles = _build_edge_tiles(edges, by, sizes)
    linked_rows = tiles.groupBy("part", "other").agg(
        *aliased_columns(rows="flatten(collect_list(array_distinct(rows)))")
    )
    routes = aliased_columns(
        routes="collect_list(struct(other, array_sort(array_distinct(rows)) AS rows))"
    )
    states = (
        linked_rows.groupBy("part")
        .agg(*routes)
        .selectExpr("*", "binary(NULL) AS matrix")
    )
    steps, converged_states, prev_checkpoint = {}, [], None
    for _ in range(_MAX_PASSES):
        messages = states.mapInArrow(
            partial(_send_messages, parts, steps),
            "part int, other int, rows array<int>, matrix binary",
        )
        copartitioned = union_by_name([tiles, messages]).repartitionById(
            max(len(parts), 1), "part"
        )
        sorted_inputs = copartitioned.sortWithinPartitions(
            "other", col("matrix").isNull()
        )
        states = materialize(
            sorted_inputs.mapInArrow(partial(_multiply, parts), _STATE_SCHEMA)
        )
        if prev_checkpoint is not None:
            release_checkpoint(prev_checkpoint)
        gram_matrices, prev_checkpoint = _aggregate_gram_matrices(states, parts), states
        steps = steps | {
            scope: _rayleigh_ritz_step(
                gram[:-1], gram[-1], _embedding_rank(sizes[scope])
            )
            for scope, gram in gram_matrices.items()
        }
        if all(step.settled for step in steps.values()):
            break
        if converged_scopes := {
            scope for scope in gram_matrices if steps[scope].settled
        }:
            is_converged = col("part").isin(
                [
                    part_id
                    for part_id, part in enumerate(parts)
                    if part.scope in converged_scopes
                ]
            )
            converged_states.append(states.filter(is_converged))
            states = states.filter(~is_converged)
            tiles = tiles.filter(~is_converged)
            prev_checkpoint = None
    else:
        raise ConvergenceError("the embedding", _MAX_PASSES)
    schema = "part int, node int, vector array<double>"
    coordinates = union_by_name([*converged_states, states]).mapInArrow(
        partial(_compute_coordinates, parts, steps), schema
    )
    scope = expr(
        map_lookup(
            "part",
            {
                part_id: part.scope
                for part_id, part in enumerate(parts)
                if part.first == 0
            },
        )
    )
    return (
        coordinates.select(
            scope.cast(edges.schema[by].dataType).alias(by), "node", "vector"
        ),
        steps,
    )


def _build_edge_tiles(
    edges: DataFrame, by: str, sizes: Mapping[Hashable, int]
) -> tuple[list[_NodePartition], DataFrame]:
    """Return the partitions and their chunked tiles: edges from one partition's ``rows`` to ``other``'s ``columns``."""
    spark = edges.sparkSession
    parts = []
    part_counts = {}
    part_offsets = {}
    products_per_core = max(
        sum(sizes.values()) / spark.sparkContext.defaultParallelism,
        _MIN_PRODUCTS_PER_PARTITION,
    )
    for scope, size in sorted(sizes.items()):
        part_offsets[scope], part_counts[scope] = len(parts), max(
            math.ceil(size / PRODUCTS_PER_PARTITION.of(spark)),
            int(size / products_per_core),
        )
        parts += [
            _NodePartition(scope, first_node, size, part_counts[scope])
            for first_node in range(part_counts[scope])
        ]
    offset = map_lookup(by, part_offsets, "0")
    n_parts = map_lookup(by, part_counts, "1")
    tile_keys = aliased_columns(
        part=f"int({offset} + node_a % {n_parts})",
        other=f"int({offset} + node_b % {n_parts})",
    )
    entry = f"struct(int(node_a div {n_parts}) AS rows, int(node_b div {n_parts}) AS columns, ppmi AS weights)"
    tiles = edges.groupBy(*tile_keys).agg(
        *aliased_columns(entries=f"collect_list({entry})")
    )
    chunk_size = EDGES_PER_CHUNK.of(spark)
    chunk_expr = f"explode(transform(sequence(1, size(entries), {chunk_size}), start -> slice(entries, start, {chunk_size}))) AS piece"
    chunks = tiles.selectExpr("part", "other", chunk_expr)
    return parts, materialize(
        chunks.select("part", "other", "piece.rows", "piece.columns", "piece.weights")
    )


def _send_messages(
    parts: Sequence[_NodePartition], steps: Mapping, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Advance each partition, sending its state to itself (``other`` = -1) and search directions to its neighbours."""
    for state in _iter_records(batches):
        part_id = state["part"].as_py()
        if state["matrix"].is_valid:
            partial_state = steps[parts[part_id].scope].next_state(
                _decode_matrix(state["matrix"], 6 * _WIDTH)
            )
        else:
            linked_rows = np.unique(state["routes"].values.field("rows").flatten())
            partial_state = np.zeros((len(parts[part_id].nodes), 5 * _WIDTH))
            partial_state[linked_rows, _DIRECTIONS] = parts[part_id].noise(_WIDTH)[
                linked_rows
            ]
        yield _build_message(part_id, -1, np.zeros(0, np.int32), partial_state)
        for route in state["routes"].values:
            rows = route["rows"].values.to_numpy()
            yield _build_message(
                route["other"].as_py(), part_id, rows, partial_state[rows, _DIRECTIONS]
            )


def _multiply(
    parts: Sequence[_NodePartition], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Complete a partition's state by multiplying its tiles by the search directions it received.

    The input must start with the partition's own state, followed by each neighbour's directions and then its tile.
    """
    records = _iter_records(batches)
    for state_record in records:
        part_id = state_record["part"].as_py()
        partial_state = _decode_matrix(state_record["matrix"], 5 * _WIDTH)
        routes = []
        image = np.zeros((_WIDTH, len(partial_state)))
        for sender, sender_records in groupby(
            records, lambda record: record["other"].as_py()
        ):
            message = next(sender_records)
            is_linked = np.zeros(len(partial_state), bool)
            directions = np.ascontiguousarray(
                _decode_matrix(message["matrix"], _WIDTH).T
            )
            position_lookup = (
                np.cumsum(np.bincount(message["rows"].values.to_numpy())) - 1
            )
            for chunk in sender_records:
                rows, columns, weights = (
                    chunk[name].values.to_numpy()
                    for name in ("rows", "columns", "weights")
                )
                positions = position_lookup[columns]
                rows = rows.astype(np.intp)
                for total, direction in zip(image, directions):
                    total += np.bincount(
                        rows, weights * direction.take(positions), len(partial_state)
                    )
                is_linked[rows] = True
            routes.append(
                {
                    "other": np.int32(sender),
                    "rows": np.flatnonzero(is_linked).astype(np.int32),
                }
            )
        state = np.hstack([partial_state, image.T])
        inner_products = np.vstack(
            [state.T @ state, parts[part_id].noise(1, _WIDTH).T @ state]
        )
        matrices = {"matrix": [state.tobytes()], "products": [inner_products.tobytes()]}
        yield pa.record_batch(
            {"part": np.int32([part_id]), "routes": [routes]} | matrices
        )


def _aggregate_gram_matrices(
    states: DataFrame, parts: Sequence[_NodePartition]
) -> dict[Hashable, np.ndarray]:
    """Sum the inner products per scope, pre-aggregating on the executors when there are many partitions."""

    def sum_by_scope(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for state in _iter_records(batches):
            part_id = state["part"].as_py()
            totals[part_id - parts[part_id].first] += _decode_matrix(
                state["products"], 6 * _WIDTH
            )
        return (
            pa.record_batch({"part": np.int32([offset]), "products": [total.tobytes()]})
            for offset, total in totals.items()
        )

    inner_products = states.select("part", "products")
    if len(parts) > _COLLECTED_SUMS:
        inner_products = inner_products.coalesce(_COLLECTED_SUMS).mapInArrow(
            sum_by_scope, inner_products.schema
        )
    totals = _iter_records(sum_by_scope(inner_products.toArrow().to_batches()))
    return {
        parts[total["part"].as_py()].scope: _decode_matrix(
            total["products"], 6 * _WIDTH
        )
        for total in totals
    }


def _compute_coordinates(
    parts: Sequence[_NodePartition], steps: Mapping, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for state in _iter_records(batches):
        part_id = state["part"].as_py()
        part = parts[part_id]
        step = steps[parts[part_id].scope]
        vectors = matrix_to_lists(
            step.coordinates(_decode_matrix(state["matrix"], 6 * _WIDTH))[
                :, : len(step.values)
            ]
        )
        scope_offset = np.full_like(part.nodes, part_id - part.first)
        yield pa.record_batch(
            {"part": scope_offset, "node": part.nodes, "vector": vectors}
        )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (record for batch in batches for record in batch.to_struct_array())


def _build_message(
    part: int, sender: int, rows: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    payload = {
        "rows": pa.array([rows], pa.list_(pa.int32())),
        "matrix": [matrix.tobytes()],
    }
    return pa.record_batch(
        {"part": np.int32([part]), "other": np.int32([sender])} | payload
    )


def _decode_matrix(blob: pa.BinaryScalar, width: int) -> np.ndarray:
    return np.frombuffer(blob.as_buffer()).reshape(-1, width)


def _embedding_rank(size: int) -> int:
    return min(DIMENSIONS, size - 1)


def _pad_columns(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes vectors with this Gram matrix, dropping linearly dependent directions."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_independent = eigvals > 1e-8 * eigvals[-1]
    return eigvecs[:, is_independent] / np.sqrt(eigvals[is_independent])
