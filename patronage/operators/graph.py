"""Product co-purchase graphs weighted by positive pointwise mutual information (PPMI).

Input *items* have one row per scope, ``basket_id`` and ``product_id``. Each scope (a window or a context) gets its
own graph, and all graphs are built together. Products are encoded as integer *node* ids for pair counting.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc

from patronage.functions.expressions import aliased_columns
from patronage.operators.combine import join_lookup, union_by_name
from patronage.operators.ordering import with_ranks, top_n_per_group
from patronage.operators.pairs import count_pairs
from patronage.runtime import Limit, SizedCheckpoint, materialize, store

MIN_BASKETS = 5
MIN_SHARED_BASKETS = 3
BASKET_LIMIT = 60

# Maximum number of products paired from a single array; larger baskets are split into tiles of this size.
PRODUCTS_PER_TILE = Limit("spark.patronage.tileProducts", 256)


class Graph(NamedTuple):
    """A co-purchase graph. ``vocabulary`` has product_id, n_baskets and node; ``edges`` has each pair in both directions.

    With a basket limit, ``losses`` reports each scope's total (``n_items``) and truncated (``n_dropped``) item counts.
    """

    by: str
    vocabulary: DataFrame
    edges: DataFrame
    losses: DataFrame | None = None


def frequent_products(
    items: DataFrame, by: str, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    return (
        items.groupBy(by, "product_id")
        .agg(*aliased_columns(n_baskets="count(*)"))
        .filter(f"n_baskets >= {min_baskets}")
    )


def basket_graph(
    items: DataFrame,
    by: str,
    limit: int | None = BASKET_LIMIT,
    min_baskets: int = MIN_BASKETS,
) -> Graph:
    """Build a PPMI graph using each product's basket count as its marginal.

    Each basket is truncated to its first ``limit`` vocabulary products by ``line_no``, so that wholesale orders
    do not make the graph fully connected. If ``limit`` is None, baskets are not truncated.
    """
    vocabulary = _vocabulary(items, by, min_baskets)
    basket_items = join_lookup(items, vocabulary, [by, "product_id"])
    if limit is None:
        basket_items = materialize(basket_items.select(by, "basket_id", "node"))
        first_nodes = basket_items.groupBy(by, "basket_id").agg(
            *aliased_columns(node="min(node)", place="0")
        )
        grouped_by_node = union_by_name([basket_items, first_nodes]).groupBy(by, "node")
        marginals = grouped_by_node.agg(
            *aliased_columns(
                weight="count_if(place IS NULL)", share_of_total="count(place)"
            )
        )
        pairs = count_shared_baskets(basket_items, by)
    else:
        # Spark sorts by a prefix of the first key, so put the highest-cardinality column first.
        basket_key = ["basket_id", by]
        truncated_items = top_n_per_group(
            basket_items, basket_key, ["line_no", "node"], limit, "place"
        )
        baskets = materialize(
            _node_arrays(truncated_items, *basket_key).drop("basket_id")
        )
        grouped_by_node = baskets.selectExpr(
            by, "posexplode(nodes) AS (place, node)"
        ).groupBy(by, "node")
        marginals = grouped_by_node.agg(
            *aliased_columns(weight="count(*)", share_of_total="count_if(place = 0)")
        )
        pairs = count_pairs(baskets, by, MIN_SHARED_BASKETS)
    nodes = store(marginals.join(vocabulary.rows, [by, "node"]))
    edges = _with_marginals(_symmetrize_pairs(pairs, by), nodes, by)
    count_exprs = aliased_columns(
        n_items="sum(n_baskets)", n_dropped="n_items - sum(weight)"
    )
    truncation_stats = (
        union_by_name([vocabulary.rows, nodes.rows.select(by, "weight")])
        .groupBy(by)
        .agg(*count_exprs)
    )
    return Graph(
        by,
        vocabulary.rows,
        edges.selectExpr("*", "greatest(0D, ln(lift + 1e-9)) AS ppmi"),
        truncation_stats,
    )


def pair_mass_graph(items: DataFrame, by: str, min_baskets: int = MIN_BASKETS) -> Graph:
    """Build a PPMI graph using each product's share of all counted pairs as its marginal. Baskets are not truncated."""
    vocabulary = _vocabulary(items, by, min_baskets)
    basket_items = materialize(
        join_lookup(items, vocabulary, [by, "product_id"]).select(
            by, "basket_id", "node"
        )
    )
    pairs = _symmetrize_pairs(materialize(count_shared_baskets(basket_items, by)), by)
    marginals = pairs.groupBy(by, col("node_a").alias("node")).agg(
        *aliased_columns(weight="sum(co_count)", share_of_total="weight")
    )
    edges = _with_marginals(
        pairs, store(marginals.join(vocabulary.rows, [by, "node"])), by
    )
    return Graph(
        by,
        vocabulary.rows,
        edges.filter("lift > 1").selectExpr("*", "ln(lift) AS ppmi"),
    )


def count_shared_baskets(
    basket_items: DataFrame, by: str, at_least: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return the exact ``co_count`` of node pairs sharing ``at_least`` baskets, without expanding the largest baskets.

    A qualifying pair must share a basket outside the ``at_least - 1`` largest of either product (the prefix filter
    of Chaudhuri, Ganti and Kaushik, 2006). That many large baskets are therefore deferred per product. Candidate
    pairs are generated from the rest, and the deferred baskets are only checked for those candidates.
    """
    tile_size = PRODUCTS_PER_TILE.of(basket_items.sparkSession)
    basket_key = ["basket_id", by]
    large_baskets = store(
        basket_items.groupBy(*basket_key)
        .agg(*aliased_columns(size="count(*)"))
        .filter(f"size > {tile_size}")
    )
    is_frequent = f"co_count >= {at_least}"

    def to_node_arrays(df: DataFrame) -> DataFrame:
        return materialize(
            _node_arrays(df.repartition(*basket_key), *basket_key).drop("basket_id")
        )

    if not large_baskets.n_rows:
        return count_pairs(to_node_arrays(basket_items), by, at_least)

    sized_items = join_lookup(basket_items, large_baskets, basket_key, "left")
    large_basket_items = materialize(sized_items.filter("size IS NOT NULL"))
    deferred_items = top_n_per_group(
        large_basket_items,
        [by, "node"],
        [desc("size"), "basket_id"],
        at_least - 1,
        "place",
    )
    tiled_pairs = _pairs_by_tile(
        large_basket_items.join(deferred_items, [*basket_key, "node"], "left_anti"),
        by,
        tile_size,
    )
    small_baskets = to_node_arrays(sized_items.filter("size IS NULL"))
    pair_counts = count_pairs(
        union_by_name(
            [
                small_baskets,
                tiled_pairs.selectExpr(by, "array(node_a, node_b) AS nodes"),
            ]
        ),
        by,
    )
    deferred_baskets = store(
        deferred_items.groupBy(by, "node").agg(collect_list("basket_id"))
    )

    def with_deferred_baskets(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            side_lookup = deferred_baskets._replace(
                rows=deferred_baskets.rows.toDF(by, f"node_{side}", side)
            )
            pairs = join_lookup(pairs, side_lookup, [by, f"node_{side}"], "left")
        return pairs

    # A pair can share a large basket only if both products have deferred baskets.
    candidates = materialize(
        with_deferred_baskets(pair_counts)
        .filter(f"{is_frequent} OR (a IS NOT NULL AND b IS NOT NULL)")
        .drop("a", "b")
    )
    deferred_matches = with_deferred_baskets(candidates).selectExpr(
        *candidates.columns, "explode(array_union(a, b)) AS basket_id"
    )
    for side in "ab":
        deferred_matches = join_lookup(
            deferred_matches,
            large_basket_items.selectExpr(*basket_key, f"node AS node_{side}"),
            [*basket_key, f"node_{side}"],
        )
    counts = union_by_name([candidates.filter(is_frequent), deferred_matches])
    totals = counts.groupBy(by, "node_a", "node_b").agg(
        *aliased_columns(co_count="max(co_count) + count(basket_id)")
    )
    return totals.filter(is_frequent)


def _vocabulary(items: DataFrame, by: str, min_baskets: int) -> SizedCheckpoint:
    ranked = with_ranks(
        frequent_products(items, by, min_baskets), {"position": ["product_id"]}, [by]
    )
    return store(
        ranked.selectExpr(by, "product_id", "n_baskets", "int(position - 1) AS node")
    )


def _node_arrays(basket_items: DataFrame, *key: str) -> DataFrame:
    """Collect a sorted array of nodes per key. Callers must first bound the groups by basket limit or tile size."""
    return basket_items.groupBy(*key).agg(
        *aliased_columns(nodes="sort_array(collect_list(node))")
    )


def _pairs_by_tile(basket_items: DataFrame, by: str, tile: int) -> DataFrame:
    """Generate node pairs for large baskets. Each tile pair has its own join key to distribute work across tasks."""
    basket_key = [by, "basket_id"]
    tiled_items = with_ranks(
        basket_items, {"position": ["node"]}, basket_key
    ).selectExpr(
        *basket_key,
        "node",
        f"(position - 1) div {tile} AS tile",
        f"(n - 1) div {tile} AS last_tile",
    )
    tiles = _node_arrays(tiled_items, *basket_key, "tile", "last_tile")
    lower_tiles = tiles.selectExpr(
        *basket_key,
        "nodes AS lows",
        "tile AS low",
        "explode(sequence(tile, last_tile)) AS high",
    )
    upper_tiles = tiles.selectExpr(
        *basket_key,
        "nodes AS highs",
        "tile AS high",
        "explode(sequence(0L, tile)) AS low",
    )
    join_keys = [*basket_key, "low", "high"]
    tile_pairs = lower_tiles.repartition(
        basket_items.sparkSession.sparkContext.defaultParallelism, *join_keys
    ).join(upper_tiles, join_keys)
    exploded = tile_pairs.selectExpr(by, "highs", "explode(lows) AS node_a")
    return exploded.selectExpr(by, "node_a", "explode(highs) AS node_b").filter(
        "node_a < node_b"
    )


def _symmetrize_pairs(pairs: DataFrame, by: str) -> DataFrame:
    return pairs.selectExpr(
        by,
        "co_count",
        "inline(array(struct(node_a, node_b), struct(node_b AS node_a, node_a AS node_b)))",
    )


def _with_marginals(pairs: DataFrame, nodes: SizedCheckpoint, by: str) -> DataFrame:
    """Add both product ids, their weights and ``lift``: the pair count over its expected count under independence."""
    edges = join_lookup(
        pairs,
        nodes.rows.groupBy(by).agg(*aliased_columns(total="sum(share_of_total)")),
        [by],
    )
    for side in "ab":
        endpoints = nodes.rows.selectExpr(
            by,
            f"node AS node_{side}",
            f"product_id AS product_{side}",
            f"weight AS weight_{side}",
        )
        edges = join_lookup(edges, nodes._replace(rows=endpoints), [by, f"node_{side}"])
    return edges.selectExpr(
        "*", "double(co_count) * total / (double(weight_a) * weight_b) AS lift"
    )
