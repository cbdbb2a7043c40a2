"""Co-purchase jobs: product graphs, embeddings, similarity search and customer taste profiles.

A shop basket is an invoice's first ``basket_limit`` products, or all of them if that is None. Every job that uses
these baskets reports what the limit excluded in ``basket_losses``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from patronage.functions.expressions import literal, map_lookup, aliased_columns
from patronage.models.embedding import Embedding, embed
from patronage.operators import clusters, rfm, taste
from patronage.operators.combine import (
    join_lookup,
    filter_by_keys,
    create_small_dataframe,
    union_by_name,
)
from patronage.operators.graph import BASKET_LIMIT, Graph
from patronage.operators.neighbours import (
    NeighbourIndex,
    build_index,
    nearest_neighbours,
)
from patronage.operators.significance import labeling_agreement
from patronage.operators.walkforward import (
    LONG_WINDOW,
    WINDOWS,
    Windows,
    filter_observed_lines,
)
from patronage.plans.inputs import (
    load_context_lines,
    build_labelled_customers,
    load_shop_lines,
)
from patronage.runtime import SizedCheckpoint, run_concurrently, materialize, store
from patronage.sources.outputs import OutputFolder
from patronage.sources.tables import read_table

PRODUCT_INDEX = "product_index"
MAX_NEIGHBOURS = 20

_INDEXED_PRODUCTS = f"{PRODUCT_INDEX}/products"


def filter_graph_lines(lines: DataFrame) -> DataFrame:
    """Return the input lines for the shop's product graph: the full history before the longest label period."""
    return lines.filter(f"invoice_date < {literal(LONG_WINDOW.cutoff)}")


def product_copurchase_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    basket_limit: int | None = BASKET_LIMIT,
) -> DataFrame:
    """Build the shop's co-purchase graph through May 2011, weighted by positive pointwise mutual information."""
    graph = taste.order_graph(
        filter_graph_lines(load_shop_lines(spark, data_dir)), basket_limit
    )
    OutputFolder(spark, output_dir).write_csv(basket_losses=graph.losses)
    return graph.edges.selectExpr(
        "product_a",
        "product_b",
        "co_count",
        "weight_a AS baskets_a",
        "weight_b AS baskets_b",
        "ppmi",
    )


def grocery_copurchase_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grocery co-purchase graph from untruncated baskets, normalised by pair mass."""
    return taste.snapshot_graph(
        load_context_lines(spark, data_dir, ["grocery"]), "context"
    ).edges.selectExpr(
        "bigint(product_a) AS product_a",
        "bigint(product_b) AS product_b",
        "co_count",
        "weight_a AS mass_a",
        "weight_b AS mass_b",
        "ppmi",
    )


def product_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    basket_limit: int | None = BASKET_LIMIT,
) -> DataFrame:
    """Embed the shop's products as unit vectors from their co-purchase graph, and publish them."""
    out = OutputFolder(spark, output_dir)
    graph = taste.order_graph(
        filter_graph_lines(load_shop_lines(spark, data_dir)), basket_limit
    )
    return out.write_table(
        "product_embeddings", to_embedding_table(embed_baskets(out, graph))
    )


def embed_baskets(out: OutputFolder, graph: Graph) -> Embedding:
    """Embed a graph of shop baskets and write its ``basket_losses`` report concurrently."""
    return run_concurrently(
        out.spark,
        lambda: embed(graph),
        lambda: out.write_csv(basket_losses=graph.losses),
    )[0]


def build_window_taste_profiles(
    out: OutputFolder, lines: DataFrame, windows: Windows, basket_limit: int | None
) -> DataFrame:
    """Build each window's taste profiles from the co-purchase graph of its observation period."""
    return taste.window_profiles(
        lines,
        windows,
        embed_baskets(out, taste.window_graph(lines, windows, basket_limit)),
    )


def to_embedding_table(embedding: Embedding) -> DataFrame:
    return embedding.vectors.selectExpr(
        "product_id AS stock_code",
        "n_baskets AS n_invoices",
        "embedding",
        "singular_values",
    )


def build_profiles_reusing_embedding(
    out: OutputFolder,
    embedding_df: DataFrame,
    lines: DataFrame,
    basket_limit: int | None,
) -> DataFrame:
    """Build taste profiles for all windows, reusing a ``to_embedding_table`` result where the input lines match."""
    if not lines.filter(f"invoice_date < {literal(LONG_WINDOW.start)}").isEmpty():
        return build_window_taste_profiles(out, lines, WINDOWS, basket_limit)
    short_windows = [window for window in WINDOWS if window != LONG_WINDOW]
    short_embedding = embed_baskets(
        out, taste.window_graph(lines, short_windows, basket_limit)
    )
    long_vectors = embedding_df.selectExpr(
        f"{LONG_WINDOW.window_id} AS window_id", "stock_code AS product_id", "embedding"
    )
    long_dim = embedding_df.selectExpr("coalesce(max(size(embedding)), 0)").first()[0]
    dim_expr = map_lookup(
        "window_id", {LONG_WINDOW.window_id: long_dim}, short_embedding.width
    )
    return taste.window_profiles(
        lines,
        WINDOWS,
        Embedding(
            "window_id",
            union_by_name([long_vectors, short_embedding.vectors]),
            dim_expr,
        ),
    )


def product_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 5,
    basket_limit: int | None = BASKET_LIMIT,
) -> DataFrame:
    """Return the nearest neighbours of every embedded shop product, with their descriptions."""
    products = materialize(
        _build_product_vectors(spark, data_dir, output_dir, basket_limit)
    )
    return _join_pair_descriptions(
        nearest_neighbours(products, count), store(products.drop("vector"))
    )


def similar_product_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Look up the nearest neighbours of products invoiced on the latest day, building the index if it is missing."""
    out = OutputFolder(spark, output_dir)
    if not out.has(_INDEXED_PRODUCTS):
        index_products(spark, data_dir, out.path)
    lines = read_table(spark, data_dir, "invoice_lines")
    last_day = lines.selectExpr(
        "cast(cast(max(invoice_date) AS date) AS timestamp_ntz)"
    ).scalar()
    return look_up_products(
        spark, out.path, lines.filter(col("invoice_date") >= last_day), count
    )


def index_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_neighbours: int = MAX_NEIGHBOURS,
    basket_limit: int | None = BASKET_LIMIT,
) -> DataFrame:
    """Save product vectors and descriptions with a nearest-neighbour index for use in later sessions."""
    out = OutputFolder(spark, output_dir)
    products = materialize(
        _build_product_vectors(spark, data_dir, out.path, basket_limit)
    )
    index_metadata = build_index(products, max_neighbours).save(out, PRODUCT_INDEX)
    return out.write_table(_INDEXED_PRODUCTS, products.orderBy("id"), index_metadata)


def look_up_products(
    spark: SparkSession,
    index_dir: str,
    stock_codes: Sequence[str] | DataFrame,
    count: int = 5,
) -> DataFrame:
    """Return the nearest neighbours of the given products, reading only the index saved in ``index_dir``.

    ``stock_codes`` is a list or a DataFrame with a ``stock_code`` column. Codes with no results are written to
    ``unanswered_products`` in the same directory.
    """
    out = OutputFolder(spark, index_dir)
    index = NeighbourIndex.load(out, PRODUCT_INDEX, out.record(_INDEXED_PRODUCTS))
    products = out.read_table(_INDEXED_PRODUCTS)
    if not isinstance(stock_codes, DataFrame):
        stock_codes = create_small_dataframe(
            spark,
            ({"stock_code": str(code)} for code in stock_codes),
            "stock_code string",
        )
    query_ids = materialize(stock_codes.selectExpr("stock_code AS id").distinct())
    pairs = materialize(index.search(filter_by_keys(products, query_ids, "id"), count))
    out.write_csv(
        unanswered_products=query_ids.join(pairs, "id", "left_anti").toDF("stock_code")
    )
    descriptions = filter_by_keys(
        products.drop("vector"),
        pairs.selectExpr("explode(array(id, neighbour)) AS id"),
        "id",
    )
    return _join_pair_descriptions(pairs, store(descriptions))


def customer_taste_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    basket_limit: int | None = BASKET_LIMIT,
) -> DataFrame:
    """Publish long-term and recent taste vectors per customer and window, and the drift between them."""
    out = OutputFolder(spark, output_dir)
    profiles = materialize(
        build_window_taste_profiles(
            out, load_shop_lines(spark, data_dir), WINDOWS, basket_limit
        )
    )
    run_concurrently(
        spark,
        lambda: out.write_partitions(
            "taste_profiles", profiles.hint("rebalance", "window_id"), "window_id"
        ),
        lambda: out.write_csv(taste_coverage=taste.profile_coverage(profiles)),
    )
    return profiles


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    basket_limit: int | None = BASKET_LIMIT,
) -> DataFrame:
    """Cluster customers by taste and by RFM; report cluster agreement and test for differences in future value."""
    out = OutputFolder(spark, output_dir)
    clustered = cluster_customers(
        out, load_shop_lines(spark, data_dir), rfm.RFM_MEASURES, basket_limit
    )
    columns = ("customer_id", "taste", "rfm", "taste_cluster", "rfm_cluster")
    assignment, *_ = run_concurrently(
        spark,
        lambda: out.write_table("cluster_assignment", clustered.select(*columns)),
        lambda: out.write_csv(
            cluster_agreement=labeling_agreement(clustered, [], *columns[-2:]).drop(
                "same_share"
            )
        ),
        lambda: out.write_csv(
            cluster_value_tests=clusters.cluster_value_tests(clustered)
        ),
    )
    return assignment


def taste_cluster_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    basket_limit: int | None = BASKET_LIMIT,
) -> DataFrame:
    """Describe each taste cluster by its customers' value and its best-selling products."""
    out = OutputFolder(spark, output_dir)
    lines = load_shop_lines(spark, data_dir)
    clustered = cluster_customers(
        out,
        lines,
        [*rfm.RFM_MEASURES, "active_months", "product_diversity"],
        basket_limit,
    )
    profile, top_products, _ = run_concurrently(
        spark,
        lambda: materialize(clusters.cluster_profile(clustered)),
        lambda: materialize(
            clusters.cluster_top_products(
                clustered, filter_observed_lines(lines, [LONG_WINDOW])
            )
        ),
        lambda: out.write_table(
            "taste_assignment",
            clustered.select("customer_id", "taste", "taste_cluster"),
        ),
    )
    out.write_csv(cluster_profile=profile, cluster_top_products=top_products)
    products_by_cluster = top_products.groupBy("taste_cluster").agg(
        *aliased_columns(
            top="sort_array(collect_list(struct(product_rank, description, spend)))"
        )
    )
    return profile.join(
        broadcast(products_by_cluster), "taste_cluster", "left"
    ).selectExpr(
        *profile.columns,
        "coalesce(top.description, array()) AS top_products",
        "coalesce(top.spend, array()) AS top_spend",
    )


def cluster_customers(
    out: OutputFolder,
    lines: DataFrame,
    columns: Sequence[str],
    basket_limit: int | None,
) -> DataFrame:
    """Return the labelled customers of ``LONG_WINDOW`` with their taste vector, taste cluster and RFM cluster."""
    customers, profiles = run_concurrently(
        lines.sparkSession,
        lambda: build_labelled_customers(lines, [LONG_WINDOW], columns),
        lambda: materialize(
            build_window_taste_profiles(
                out, lines, [LONG_WINDOW], basket_limit
            ).selectExpr("customer_id", "taste_full AS taste")
        ),
    )
    return materialize(clusters.with_clusters(customers.join(profiles, "customer_id")))


def _build_product_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None, basket_limit: int | None
) -> DataFrame:
    """Return the ``id``, ``vector`` and earliest ``description`` of each product with a non-zero embedding."""
    described_lines = filter_graph_lines(load_shop_lines(spark, data_dir)).filter(
        "description IS NOT NULL"
    )
    first_seen = described_lines.groupBy("stock_code", "description").agg(
        *aliased_columns(since="min(invoice_date)")
    )
    earliest_descriptions = first_seen.groupBy("stock_code").agg(
        *aliased_columns(text="min(struct(since, description)).description")
    )
    embeddings, descriptions = run_concurrently(
        spark,
        lambda: product_embeddings(spark, data_dir, output_dir, basket_limit),
        lambda: store(earliest_descriptions),
    )
    products = join_lookup(
        embeddings.filter("exists(embedding, x -> x != 0)"),
        descriptions,
        ["stock_code"],
        "left",
    )
    return products.selectExpr(
        "stock_code AS id",
        "embedding AS vector",
        "coalesce(text, stock_code) AS description",
    )


def _join_pair_descriptions(
    pairs: DataFrame, descriptions: SizedCheckpoint
) -> DataFrame:
    for join_key, description_col in (
        ("id", "description"),
        ("neighbour", "neighbour_description"),
    ):
        pairs = join_lookup(
            pairs,
            descriptions._replace(
                rows=descriptions.rows.toDF(join_key, description_col)
            ),
            [join_key],
        )
    renamed = pairs.withColumnsRenamed(
        {"id": "stock_code", "neighbour": "neighbour_code"}
    )
    return renamed.select(
        "stock_code",
        "neighbour_rank",
        "description",
        "neighbour_code",
        "neighbour_description",
        "cosine",
    )
