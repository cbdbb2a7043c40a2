"""Revenue capture and profit of campaigns that target the top-scoring customers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from patronage.functions.expressions import (
    round_to_cents,
    literal,
    aliased_columns,
    ratio_or_zero,
    seeded_digest,
    unpivot_expressions,
    top_count,
)
from patronage.operators.combine import join_lookup
from patronage.operators.metrics import order_by_score_desc, capture, cumulative_capture
from patronage.operators.ordering import with_ranks
from patronage.runtime import materialize

CONTACT_PCT = 10
MARGIN_GRID = (10, 20, 30)
COST_GRID = (1, 3, 5)
ALL_CLUSTERS = -1


def campaign_size(contact_pct: float) -> str:
    """Return SQL for ``contact_pct`` percent of ``n`` customers, rounded half to even with a minimum of one."""
    return f"greatest(1, bround(n * cast({contact_pct} AS decimal(9, 4)) / 100))"


def compare_strategies(
    customers: DataFrame, scores: Mapping[str, str], contact_pct: int = CONTACT_PCT
) -> DataFrame:
    """Compare the future revenue captured by each score against random and oracle baselines."""
    strategies = {**scores, "oracle": "actual_clv", "random": "0"}
    unpivoted = customers.select(
        "customer_id",
        "actual_clv",
        unpivot_expressions(
            "strategy",
            "score",
            {name: f"double({score})" for name, score in strategies.items()},
        ),
    ).selectExpr(
        "*", f"if(strategy = 'random', {seeded_digest('customer_id')}, '') AS lot"
    )
    ranked = with_ranks(
        unpivoted,
        {"position": [desc("score"), desc("lot"), "customer_id"]},
        ["strategy"],
    )
    is_targeted = f"position <= {top_count(contact_pct)}"
    return (
        ranked.withColumnRenamed("actual_clv", "actual")
        .groupBy("strategy")
        .agg(
            *aliased_columns(
                n_targeted=f"count_if({is_targeted})",
                revenue=round_to_cents(f"sum(actual) FILTER (WHERE {is_targeted})"),
                capture_pct=capture("position", contact_pct),
                lift=f"capture_pct / {contact_pct}",
            )
        )
    )


def target_list(
    forecasts: DataFrame,
    group_cols: Sequence[str],
    contact_pct: float,
    margin_pct: float,
    contact_cost: float,
) -> DataFrame:
    """Return the customers to contact, with cumulative campaign revenue and profit at each rank."""
    return (
        cumulative_capture(forecasts, group_cols)
        .filter(f"position <= {campaign_size(contact_pct)}")
        .selectExpr(
            *group_cols,
            "position AS target_rank",
            "customer_id",
            "country",
            "forecast",
            "actual AS later_spend",
            "captured",
            "capture_pct",
            "rank_pct",
            f"captured * {literal(margin_pct)} / 100 - {literal(contact_cost)} * position AS profit",
        )
    )


def profit_grid(
    forecasts: DataFrame,
    group_cols: Sequence[str],
    margins: Sequence[int] = MARGIN_GRID,
    costs: Sequence[int] = COST_GRID,
) -> DataFrame:
    """Compute the profit and ROI of contacting each forecast's top decile, for every margin and contact cost."""
    is_contacted = f"position <= {top_count(CONTACT_PCT, at_least=0)}"
    ranked = with_ranks(
        forecasts.select(*group_cols, "customer_id", "forecast", "actual"),
        {"position": order_by_score_desc("forecast")},
        group_cols,
    )
    campaign_totals = ranked.groupBy(*group_cols).agg(
        *aliased_columns(
            n_contacted=f"count_if({is_contacted})",
            captured=f"sum(if({is_contacted}, actual, 0D))",
        )
    )
    grid = [
        {"margin_pct": margin, "contact_cost": cost}
        for margin in margins
        for cost in costs
    ]
    return campaign_totals.selectExpr(
        *group_cols, f"inline({literal(grid)})", "n_contacted", "captured"
    ).select(
        "*",
        *aliased_columns(
            net_profit="captured * margin_pct / 100 - contact_cost * n_contacted",
            roi_pct="try_divide(100 * net_profit, contact_cost * n_contacted)",
        ),
    )


def with_cluster_campaign(
    customers: DataFrame, contact_pct: float = CONTACT_PCT
) -> DataFrame:
    """Flag the top customers by ``predicted_clv`` as targeted and add their taste cluster's campaign totals."""
    ranked = with_ranks(customers, {"position": order_by_score_desc("predicted_clv")})
    flagged = materialize(
        ranked.selectExpr(
            *customers.columns, f"position <= {campaign_size(contact_pct)} AS targeted"
        )
    )
    cluster_totals = flagged.groupBy("taste_cluster").agg(
        *aliased_columns(
            cluster_contacts="count_if(targeted)",
            cluster_revenue=round_to_cents("sum(if(targeted, actual_clv, 0D))"),
        )
    )
    return join_lookup(flagged, cluster_totals, ["taste_cluster"]).select(
        *flagged.columns, "cluster_contacts", "cluster_revenue"
    )


def audience_ranks(customers: DataFrame) -> DataFrame:
    """Rank each customer by predicted CLV within their cluster and overall, returning one row per ``audience``."""
    exploded = customers.selectExpr(
        "*", f"explode(array(taste_cluster, {ALL_CLUSTERS})) AS audience"
    )
    return with_ranks(
        exploded, {"position": order_by_score_desc("predicted_clv")}, ["audience"]
    )


def campaign_outcomes(
    audiences: DataFrame,
    contact_pcts: Sequence[float],
    margin_pct: float,
    contact_cost: float,
) -> DataFrame:
    """Compute captured revenue, lift and profit at each contact percentage from ``audience_ranks`` output.

    Customers are pre-aggregated into bands between consecutive percentages, so each is summed only once per audience.
    """
    contact_pcts = sorted(contact_pcts)
    band_expr = f"get(filter({literal(contact_pcts)}, rate -> position <= {campaign_size('rate')}), 0)"
    band_totals = audiences.groupBy("audience", *aliased_columns(band=band_expr)).agg(
        *aliased_columns(size="count(*)", value="sum(actual_clv)")
    )
    exploded = band_totals.selectExpr("*", f"explode({literal(contact_pcts)}) AS k_pct")
    return exploded.groupBy(col("audience").alias("taste_cluster"), "k_pct").agg(
        *aliased_columns(
            margin_pct=literal(margin_pct),
            contact_cost=literal(float(contact_cost)),
            n_customers="sum(size)",
            n_targeted="sum(size) FILTER (WHERE band <= k_pct)",
            captured="sum(value) FILTER (WHERE band <= k_pct)",
            capture_pct=ratio_or_zero("100 * captured", "sum(value)"),
            lift="capture_pct / k_pct",
            profit="captured * margin_pct / 100 - contact_cost * n_targeted",
        )
    )
