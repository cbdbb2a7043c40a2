"""Customer taste profiles built from spend-weighted product embeddings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from patronage.functions.expressions import (
    array_of,
    round_to_cents,
    dot,
    literal,
    aliased_columns,
    norm,
)
from patronage.models.embedding import DIMENSIONS, Embedding, embed
from patronage.operators.combine import join_lookup
from patronage.operators.graph import (
    BASKET_LIMIT,
    MIN_BASKETS,
    Graph,
    basket_graph,
    frequent_products,
    pair_mass_graph,
)
from patronage.operators.ordering import with_ranks
from patronage.operators.snapshots import DAY
from patronage.operators.vector_ranks import rank_correlations
from patronage.operators.walkforward import (
    Windows,
    filter_observed_lines,
    per_window_array_expr,
    explode_by_window,
)
from patronage.runtime import exceeds_rescan_limit, materialize, release_checkpoint

# Lookback for recent taste: the last observed day plus this many preceding days.
RECENT_DAYS = 90

_COSINE_SIMILARITY = f"try_divide({dot('full_sum', 'recent_sum')}, {norm('full_sum')} * {norm('recent_sum')})"
_DRIFT = f"round(1 - {_COSINE_SIMILARITY}, 12)"


def order_graph(lines: DataFrame, basket_limit: int | None = BASKET_LIMIT) -> Graph:
    """Build a single co-purchase graph from all the given cleaned order lines."""
    items = lines.groupBy(
        *aliased_columns(basket_id="invoice", product_id="stock_code")
    ).agg(*aliased_columns(line_no="min(line_no)"))
    reusable_items = materialize(items) if exceeds_rescan_limit(lines) else items
    return basket_graph(
        reusable_items.selectExpr("0 AS scope", "*"), "scope", basket_limit
    )


def window_graph(
    lines: DataFrame, windows: Windows, basket_limit: int | None = BASKET_LIMIT
) -> Graph:
    """Build a co-purchase graph per backtest window, using only the cleaned lines in its observation period."""
    first_lines_expr = per_window_array_expr(
        windows,
        lambda w: f"min(line_no) FILTER (WHERE invoice_date < {literal(w.observed_end)})",
    )
    items = (
        filter_observed_lines(lines, windows)
        .groupBy(*aliased_columns(basket_id="invoice", product_id="stock_code"))
        .agg(
            *aliased_columns(
                first_time="min(invoice_date)", first_lines=first_lines_expr
            )
        )
    )
    reusable_items = materialize(items) if exceeds_rescan_limit(lines) else items
    window_items = explode_by_window(reusable_items, windows).selectExpr(
        "window_id", "basket_id", "product_id", "first_lines[slot] AS line_no"
    )
    return basket_graph(window_items, "window_id", basket_limit)


def window_profiles(
    lines: DataFrame, windows: Windows, embedding: Embedding
) -> DataFrame:
    """Compute unit-length long-term and recent taste vectors, and the drift between them, per window and customer."""

    def revenue_expr(start: datetime, end: datetime) -> str:
        return f"sum(total_price) FILTER (WHERE invoice_date >= {literal(start)} AND invoice_date < {literal(end)})"

    lookback = timedelta(days=RECENT_DAYS + 1)
    totals = (
        filter_observed_lines(lines, windows)
        .groupBy("customer_id", *aliased_columns(product_id="stock_code"))
        .agg(
            *aliased_columns(
                first_time="min(invoice_date)",
                overall=per_window_array_expr(
                    windows,
                    lambda window: revenue_expr(window.start, window.observed_end),
                ),
                lately=per_window_array_expr(
                    windows,
                    lambda window: revenue_expr(
                        window.as_of - lookback, window.observed_end
                    ),
                ),
            )
        )
    )
    spend = explode_by_window(_repartition_by_customer(totals), windows).selectExpr(
        "window_id",
        "customer_id",
        "product_id",
        "overall[slot] AS full",
        "lately[slot] AS recent",
    )
    weighted_sums = _weighted_sums(spend, embedding).select(
        "*",
        *aliased_columns(full_norm=norm("full_sum"), recent_norm=norm("recent_sum")),
    )
    return weighted_sums.select(
        "window_id",
        "customer_id",
        *aliased_columns(
            taste_full=_safe_divide_vector("full_sum", "full_norm"),
            taste_recent=_safe_divide_vector("recent_sum", "recent_norm"),
        ),
        "full_count",
        "recent_count",
        *aliased_columns(drift=f"coalesce({_DRIFT}, 1D)"),
    )


def snapshot_graph(
    scoped_lines: DataFrame, scope_col: str, min_baskets: int = MIN_BASKETS
) -> Graph:
    """Build a co-purchase graph per scope from its observed baskets, with no basket size limit."""
    items = _snapshot_items(scoped_lines, scope_col)
    return pair_mass_graph(
        materialize(items) if exceeds_rescan_limit(scoped_lines) else items,
        scope_col,
        min_baskets,
    )


def snapshot_profiles(
    scoped_lines: DataFrame, scope_col: str, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Compute the spend-weighted mean ``taste`` vector, taste drift and spend diversity per scope and customer."""
    embedding = embed(snapshot_graph(scoped_lines, scope_col, min_baskets))
    weighted_sums = _weighted_sums(
        _repartition_by_customer(_snapshot_spend(scoped_lines, scope_col)),
        embedding,
        **_diversity("if(embedding IS NULL, NULL, full)"),
    )
    return weighted_sums.select(
        scope_col,
        "customer_id",
        "taste_diversity",
        *aliased_columns(
            taste_drift=_DRIFT, taste=_safe_divide_vector("full_sum", "full_weight")
        ),
    )


def snapshot_diversity(
    scoped_lines: DataFrame, scope_col: str, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Compute each customer's spend diversity as the effective number of in-vocabulary products."""
    vocabulary = frequent_products(
        _snapshot_items(scoped_lines, scope_col), scope_col, min_baskets
    )
    spend = join_lookup(
        _snapshot_spend(scoped_lines, scope_col),
        vocabulary,
        [scope_col, "product_id"],
        "left",
    )
    return spend.groupBy(scope_col, "customer_id").agg(
        *aliased_columns(**_diversity("if(n_baskets IS NULL, NULL, full)"))
    )


def profile_coverage(profiles: DataFrame) -> DataFrame:
    """Return, per window, the share of customers with each profile and the mean and standard deviation of drift."""
    return profiles.groupBy("window_id").agg(
        *aliased_columns(
            n_customers="count(*)",
            full_share="avg(int(full_count > 0))",
            recent_share="avg(int(recent_count > 0))",
            drift_mean="avg(drift)",
            drift_std="stddev_pop(drift)",
        )
    )


def dimension_columns(vector_col: str) -> dict[str, str]:
    """Return a feature expression per dimension (``<vector_col>_0``, ...), zero-padding vectors from small graphs."""
    return {
        f"{vector_col}_{dim}": f"coalesce(get({vector_col}, {dim}), 0D)"
        for dim in range(DIMENSIONS)
    }


def informative_dimensions(
    customers: DataFrame, group_col: str, top_n: int
) -> DataFrame:
    """Select each group's top ``full_dims`` and ``recent_dims`` by absolute rank correlation with ``actual_clv``."""
    key_cols = [group_col, "customer_id", "actual_clv"]
    ranked = with_ranks(
        customers.select(*key_cols),
        {"label": ["actual_clv", "customer_id"]},
        [group_col],
        {"label": "actual_clv"},
    )
    join_key = struct(*key_cols).alias("whose")
    label_ranks = (
        ranked.select(join_key, *aliased_columns(label="mid_label - (n + 1) / 2"))
        .distinct()
        .hint("merge")
    )

    def compute_abs_correlations(vector_col: str, is_recent: bool) -> DataFrame:
        labelled_vectors = materialize(
            customers.select(join_key, group_col, vector_col)
            .join(label_ranks, "whose")
            .drop("whose")
        )
        correlations = materialize(
            rank_correlations(labelled_vectors, group_col, vector_col, "label")
        )
        release_checkpoint(labelled_vectors)
        return correlations.select(
            group_col,
            "dim",
            *aliased_columns(
                recent=literal(is_recent), strength="round(abs(correlation), 12)"
            ),
        )

    abs_correlations = compute_abs_correlations("taste_full", False).union(
        compute_abs_correlations("taste_recent", True)
    )

    def top_dimensions_expr(condition: str) -> str:
        candidates = f"collect_list(struct(-strength, bigint(dim) AS dim)) FILTER (WHERE {condition})"
        return f"slice(sort_array({candidates}).dim, 1, {top_n})"

    return abs_correlations.groupBy(group_col).agg(
        *aliased_columns(
            full_dims=top_dimensions_expr("NOT recent"),
            recent_dims=top_dimensions_expr("recent"),
        )
    )


def _safe_divide_vector(vector: str, divisor: str) -> str:
    return f"transform({vector}, x -> if({divisor} > 0, x / {divisor}, 0D))"


def _diversity(spend: str) -> dict[str, str]:
    """Return single-pass aggregate expressions for the product count and exp(entropy) of non-null spend shares."""
    effective_count = f"sum({spend}) * exp(-sum({spend} * ln({spend})) / sum({spend}))"
    return {
        "n_products": f"count({spend})",
        "taste_diversity": f"least(greatest({effective_count}, 1D), n_products)",
    }


def _snapshot_items(scoped_lines: DataFrame, scope_col: str) -> DataFrame:
    return (
        scoped_lines.filter("observed")
        .select(scope_col, "basket_id", "product_id")
        .distinct()
    )


def _snapshot_spend(scoped_lines: DataFrame, scope_col: str) -> DataFrame:
    """Aggregate overall and recent net spend per customer and product; non-positive totals become null."""
    is_recent = f"datediff(snapshot_date, {DAY}) <= {RECENT_DAYS}"
    totals = (
        scoped_lines.filter("observed")
        .groupBy(scope_col, "customer_id", "product_id")
        .agg(
            *aliased_columns(
                overall=round_to_cents("sum(revenue)"),
                lately=round_to_cents(f"sum(revenue) FILTER (WHERE {is_recent})"),
            )
        )
    )
    return totals.selectExpr(
        scope_col,
        "customer_id",
        "product_id",
        "if(overall > 0, overall, NULL) AS full",
        "if(lately > 0, lately, NULL) AS recent",
    )


def _repartition_by_customer(spend: DataFrame) -> DataFrame:
    """Co-locate each customer's narrow rows so that fewer wide partial aggregates are shuffled.

    Range partitioning limits skew by splitting a hot customer key across partitions.
    """
    return spend.repartitionByRange("customer_id", "product_id")


def _weighted_sums(
    spend: DataFrame, embedding: Embedding, **extra_aggregates: str
) -> DataFrame:
    """Sum product embeddings per customer, weighted separately by ``full`` and ``recent`` spend."""
    scope_col, aggregates = embedding.by, {}
    for period in ("full", "recent"):
        dimension_sums = array_of(
            f"coalesce(sum({period} * get(embedding, {dim})), 0D)"
            for dim in range(DIMENSIONS)
        )
        aggregates[f"{period}_sum"] = f"slice({dimension_sums}, 1, {embedding.width})"
        aggregates[f"{period}_count"] = (
            f"count({period}) FILTER (WHERE embedding IS NOT NULL)"
        )
        aggregates[f"{period}_weight"] = (
            f"sum({period}) FILTER (WHERE embedding IS NOT NULL)"
        )
    vectors = embedding.vectors.select(scope_col, "product_id", "embedding")
    spend_with_vectors = join_lookup(spend, vectors, [scope_col, "product_id"], "left")
    return spend_with_vectors.groupBy(scope_col, "customer_id").agg(
        *aliased_columns(**aggregates, **extra_aggregates)
    )
