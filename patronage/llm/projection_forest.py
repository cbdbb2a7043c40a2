"""Detect near-duplicate vectors with a forest of random-projection spill trees (Liu, Moore, Gray and Yang, 2004).

Trees are built over all vectors, a few levels per pass. Each cell uses its key to seed random directions and is split
where its projection histogram minimizes the remaining candidate pairs. Vectors in a narrow band at the split go to
both children, so near neighbors are rarely separated, and splits avoid dense clusters. All pairs in a leaf are compared
exactly, in tiles for large leaves. Each pair is emitted only from the first leaf its vectors share.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from patronage.functions.draws import splitmix64
from patronage.functions.expressions import SEED, aliased_columns
from patronage.llm import linkage
from patronage.llm.execution import (
    annotate,
    column,
    enumerate_runs,
    counts_to_offsets,
    row_identity,
    settle,
)
from patronage.operators.combine import union_by_name

_LEVELS_PER_PASS = 4
# Split a cell only if at most this fraction of its candidate pairs remains afterwards.
_MAX_REMAINING_PAIR_RATIO = 0.75
_MIN_BAND_WIDTH = 0.01


def near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    group_column: str | None = None,
    n_trees: int = 10,
    leaf_size: int = 1024,
    spill_ratio: float = 0.5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors of the same group and dimension whose float64 cosine similarity is at least ``threshold``.

    Returns each input row's id, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``
    (whether its id equals ``component_id``). There are no false positives. A pair is missed only if every tree
    separates it. To improve recall, increase ``n_trees`` or ``spill_ratio``, the band width relative to the maximum
    distance between linked vectors.

    Vectors that are null, empty or all zero, contain null or non-finite values, or have a null group are never linked.
    Duplicate rows link to each other, rows that only share an id are separate vectors, and null ids sort last.
    Other columns are ignored. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or n_trees < 1 or leaf_size < 2:
        raise ValueError(
            "expected a threshold above 0 and up to 1, a tree, and room for two vectors in a leaf"
        )
    group = column(group_column) if group_column else lit(0)
    vector = column(vector_column)
    is_valid = (
        "grp IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
        " AND exists(vector, x -> x != 0)"
    )
    members = (
        df.select(row_identity(id_column, group, vector), group, vector)
        .toDF("node", "grp", "vector")
        .selectExpr(
            "node",
            "vector",
            "xxhash64(grp, size(vector)) AS root",
            f"if({is_valid}, struct(xxhash64(grp, vector), xxhash64(vector, grp)), NULL) AS fingerprint",
        )
    )
    points = settle(linkage.collapse_exact_duplicates(members, "root", "vector"))
    band_width = max(spill_ratio * math.sqrt(2 - 2 * threshold), _MIN_BAND_WIDTH)
    tiles = _build_tiles(
        points, _assign_leaves(points, n_trees, leaf_size, band_width), leaf_size
    )
    links = linkage.link_tiles(tiles, partial(_find_similar_pairs, threshold=threshold))
    return linkage.label_members(
        members.select("node", "fingerprint"), points, links
    ).select(
        col("node.id").alias(id_column),
        "n_links",
        *aliased_columns(component_id="leader.id", kept="node.id <=> leader.id"),
    )


def _assign_leaves(
    points: DataFrame, n_trees: int, leaf_size: int, band: float
) -> DataFrame:
    """Return one row per node and assigned leaf ``cell`` across all trees, with the cell's ``size``."""
    roots = f"explode(transform(sequence(1, {n_trees}), tree -> xxhash64(root, tree, {SEED}))) AS cell"
    sides = "filter(array(-1, 1), side -> side * (bands[cut.level] - cut.band) >= 0)"
    child_keys = f"flatten(transform(cells, above -> transform({sides}, side -> xxhash64(above, side))))"
    children = (
        f"explode(aggregate(cuts, array(cell), (cells, cut) -> {child_keys})) AS cell"
    )
    assignments = points.selectExpr("node", "vector", roots)
    leaves = []
    while True:
        projected = annotate(
            assignments,
            "bands array<int>",
            partial(_project_to_bands, band=band),
            col("vector"),
            col("cell"),
        )
        projected = settle(projected.drop("vector"))
        cell_splits = settle(_find_best_splits(projected, leaf_size))
        with_splits = projected.join(cell_splits, "cell")
        leaves.append(
            with_splits.filter("size(cuts) = 0").select("node", "cell", "size")
        )
        if cell_splits.filter("size(cuts) > 0").isEmpty():
            return union_by_name(leaves)
        assignments = (
            with_splits.filter("size(cuts) > 0")
            .selectExpr("node", children)
            .join(points["node", "vector"], "node")
        )


def _project_to_bands(vectors: pa.Array, cells: pa.Array, band: float) -> dict:
    """Project each normalized vector onto its cell's random sign directions and quantize the results into bands."""
    values, offsets = _rescale_vectors(vectors)
    row_indices, dim_indices = enumerate_runs(np.diff(offsets))
    random_bits = splitmix64(
        cells.to_numpy().view(np.uint64)[row_indices], dim_indices
    ).view(np.int64)
    signed_values = (
        np.where(random_bits << level < 0, -values, values)
        for level in range(_LEVELS_PER_PASS)
    )
    projections = np.array(
        [np.add.reduceat(terms, offsets[:-1]) for terms in signed_values]
    )
    bands = np.rint(
        projections / (band * np.sqrt(np.add.reduceat(values * values, offsets[:-1])))
    )
    return {
        "bands": pa.FixedSizeListArray.from_arrays(
            bands.T.ravel().astype(np.int32), _LEVELS_PER_PASS
        )
    }


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat float64 values and offsets, scaling each vector exactly by a power of two so no square overflows."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().cast(pa.float64(), safe=False).to_numpy()
    offsets = counts_to_offsets(lengths)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return np.ldexp(values, -np.repeat(exponents, lengths)), offsets


def _find_best_splits(projected: DataFrame, leaf_size: int) -> DataFrame:
    """Return each cell's ``size`` and best eligible splits (``cuts``), as many as its size needs; none for a leaf."""
    histogram = projected.selectExpr(
        "cell", "posexplode(bands) AS (level, band)"
    ).groupBy("cell", "level", "band")
    running_window = Window.partitionBy("cell", "level").orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = histogram.count().withColumns(
        {
            "up_to": F.sum("count").over(running_window),
            "size": F.sum("count").over(full_window),
        }
    )
    remaining_pair_ratio = (
        "pow(up_to / size, 2) + pow((size - up_to + count) / size, 2)"
    )
    best_splits = counts.groupBy("cell", "level", "size").agg(
        *aliased_columns(
            cut=f"min(struct({remaining_pair_ratio} AS cost, level, band))"
        )
    )
    eligible_splits = f"array_sort(collect_list(cut) FILTER (WHERE cut.cost <= {_MAX_REMAINING_PAIR_RATIO}))"
    max_splits = f"int(greatest(0, ceil(log2(size / {leaf_size}))))"
    return best_splits.groupBy("cell", "size").agg(
        *aliased_columns(cuts=f"slice({eligible_splits}, 1, {max_splits})")
    )


def _build_tiles(points: DataFrame, leaves: DataFrame, leaf_size: int) -> DataFrame:
    """Hash-partition oversized leaves into blocks and build one comparison tile per pair of blocks."""
    leaves_by_node = leaves.groupBy("node").agg(
        *aliased_columns(leaves="array_sort(collect_list(struct(cell, size)))")
    )
    memberships = points.join(leaves_by_node, "node").selectExpr(
        "*", "posexplode(leaves) AS (place, leaf)"
    )
    n_blocks = f"ceil(leaf.size / {leaf_size})"
    block_pairs = memberships.selectExpr(
        "*",
        f"pmod(xxhash64(node), {n_blocks}) AS own",
        f"explode(sequence(0L, {n_blocks} - 1)) AS other",
    )
    return block_pairs.select(
        "node",
        "copies",
        "vector",
        *aliased_columns(
            tile="xxhash64(leaf.cell, least(own, other), greatest(own, other))",
            side="int(sign(own - other))",
            earlier="slice(leaves.cell, 1, place)",
        ),
    )


def _find_similar_pairs(tile: pa.RecordBatch, threshold: float) -> linkage.Pairs:
    vectors = _rescale_vectors(tile["vector"])[0].reshape(tile.num_rows, -1)
    side = tile["side"].to_numpy()
    squared_norms, left, right = (
        (vectors * vectors).sum(axis=1),
        np.flatnonzero(side <= 0),
        np.flatnonzero(side >= 0),
    )

    # Prefilter candidates in float32, with a tolerance for rounding error, then verify them in float64.
    normalized = (vectors / np.sqrt(squared_norms)[:, None]).astype(np.float32)
    is_similar = (
        normalized[left] @ normalized[right].T
        >= threshold - 2 * (normalized.shape[1] + 2) * np.finfo(np.float32).eps
    )
    is_similar &= (side[left, None] < 0) | (left[:, None] < right)
    left_mask = is_similar.any(axis=1)
    right_mask = is_similar.any(axis=0)
    is_similar, left, right = (
        is_similar[np.ix_(left_mask, right_mask)],
        left[left_mask],
        right[right_mask],
    )
    is_similar &= (
        vectors[left]
        @ vectors[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        >= threshold
    )

    is_left, is_right = (
        np.isin(np.arange(tile.num_rows), rows) for rows in (left, right)
    )
    row_indices = enumerate_runs(tile["earlier"].value_lengths().to_numpy())[0]
    is_candidate = (is_left | is_right)[row_indices]
    earlier_leaves = np.unique(
        tile["earlier"].flatten().to_numpy()[is_candidate], return_inverse=True
    )[1]
    already_compared = (
        linkage.first_shared_key(
            row_indices[is_candidate], earlier_leaves, is_left, is_right
        )
        != linkage.NO_KEY
    )
    x, y = np.nonzero(is_similar & ~already_compared)
    return left[x], right[y]
