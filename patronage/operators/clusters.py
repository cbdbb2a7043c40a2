"""Customer clustering on taste vectors and RFM values, with cluster profiles and significance tests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from patronage.functions.expressions import (
    array_of,
    round_to_cents,
    aliased_columns,
    unpivot_expressions,
)
from patronage.models.blocks import GLOBAL_GROUP, Blocks, with_predictions
from patronage.models.kmeans import WORKING_COLUMNS, fit_kmeans
from patronage.operators.combine import join_lookup
from patronage.operators.ordering import MEDIAN, quantiles, top_n_per_group
from patronage.operators.rfm import RFM_MEASURES
from patronage.operators.scaling import with_z_scores
from patronage.operators.significance import group_difference_tests
from patronage.operators.taste import dimension_columns
from patronage.runtime import materialize

N_CLUSTERS = 6
TOP_PRODUCTS = 5
_PROFILE_COLUMNS = (*RFM_MEASURES, "active_months", "product_diversity")


def with_clusters(customers: DataFrame) -> DataFrame:
    """Add the standardised ``rfm`` vector and k-means cluster assignments for the ``rfm`` and ``taste`` vectors."""
    z_score_columns = [f"z_{measure}" for measure in RFM_MEASURES]
    scaled_customers = materialize(with_z_scores(customers, RFM_MEASURES))
    feature_sets = {
        "taste_cluster": list(dimension_columns("taste").values()),
        "rfm_cluster": z_score_columns,
    }
    columns = [name for feature_set in feature_sets.values() for name in feature_set]
    with Blocks(
        scaled_customers, GLOBAL_GROUP, "customer_id", columns, WORKING_COLUMNS
    ) as blocks:
        clustered = with_predictions(
            scaled_customers, GLOBAL_GROUP, fit_kmeans(blocks, feature_sets, N_CLUSTERS)
        )
    return clustered.select(
        *customers.columns,
        *aliased_columns(
            rfm=array_of(z_score_columns),
            **{name: f"int({name})" for name in feature_sets},
        ),
    )


def cluster_value_tests(clustered: DataFrame) -> DataFrame:
    """Test whether actual CLV differs between clusters, separately for the taste and RFM clusterings."""
    unpivoted = clustered.select(
        "*",
        unpivot_expressions(
            "clustering", "cluster", {"taste": "taste_cluster", "rfm": "rfm_cluster"}
        ),
    )
    return group_difference_tests(unpivoted, ["clustering"], "cluster", "actual_clv")


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Summarise the size, purchase behaviour and actual CLV of each taste cluster."""
    mean_exprs = {f"mean_{name}": f"avg({name})" for name in _PROFILE_COLUMNS} | {
        "mean_clv": "avg(actual_clv)"
    }
    pct_exprs = {
        "zero_pct": "100 * avg(int(actual_clv = 0))",
        "vip_pct": "100 * avg(is_vip)",
    }
    stats = clustered.groupBy("taste_cluster").agg(
        *aliased_columns(n_customers="count(*)", **mean_exprs, **pct_exprs)
    )
    medians = quantiles(
        clustered, "actual_clv", {"median_clv": MEDIAN}, ["taste_cluster"]
    )
    return stats.join(medians, "taste_cluster").select(
        "taste_cluster", "n_customers", *mean_exprs, "median_clv", *pct_exprs
    )


def cluster_top_products(
    clustered: DataFrame, lines: DataFrame, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``count`` product descriptions by revenue for each taste cluster."""
    grouped_lines = lines.filter("description IS NOT NULL").groupBy(
        "customer_id", "description"
    )
    assignments = clustered.select("customer_id", "taste_cluster")
    customer_spend = join_lookup(
        grouped_lines.agg(*aliased_columns(revenue="sum(total_price)")),
        assignments,
        ["customer_id"],
    )
    cluster_spend = customer_spend.groupBy("taste_cluster", "description").agg(
        *aliased_columns(spend=round_to_cents("sum(revenue)"))
    )
    return top_n_per_group(
        cluster_spend,
        ["taste_cluster"],
        [desc("spend"), "description"],
        count,
        "product_rank",
    )
