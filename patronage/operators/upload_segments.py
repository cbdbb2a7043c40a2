"""Customer segments and summary reports for a batch of uploaded order files, computed independently per upload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from patronage.functions.expressions import (
    month_start,
    aliased_columns,
    unpivot_expressions,
    full_days_between,
)
from patronage.operators.combine import join_lookup
from patronage.operators.ordering import quantiles, top_n_per_group
from patronage.operators.rfm import RFM_MEASURES, segment_for_score
from patronage.runtime import materialize

_UPLOAD_KEY = ["upload_id"]


def value_segments(lines: DataFrame) -> DataFrame:
    """Assign RFM scores and segments using each upload's quintile cut points, so tied values get the same score."""
    customer_totals = materialize(
        lines.groupBy("upload_id", "customer_ref").agg(
            *aliased_columns(
                last_time="max(order_time)",
                frequency="count(DISTINCT invoice)",
                monetary="round(sum(revenue), 6)",
                country="max_by(country, line_no)",
            )
        )
    )
    latest_order_times = customer_totals.groupBy("upload_id").agg(
        *aliased_columns(latest="max(last_time)")
    )
    customers = join_lookup(customer_totals, latest_order_times, _UPLOAD_KEY).select(
        "*", *aliased_columns(recency=f"1 + {full_days_between('last_time', 'latest')}")
    )
    unpivoted = customers.select(
        "upload_id",
        unpivot_expressions(
            "measure", "value", {name: f"double({name})" for name in RFM_MEASURES}
        ),
    )
    cut_positions = {
        f"cut_{quintile}": f"(({quintile} * (n - 1)) div 5)" for quintile in range(1, 5)
    }
    pivot_exprs = {
        f"{name}_cuts": f"max(array({', '.join(cut_positions)})) FILTER (WHERE measure = '{name}')"
        for name in RFM_MEASURES
    }
    cuts_by_measure = quantiles(
        unpivoted, "value", cut_positions, ["upload_id", "measure"]
    )
    cuts_by_upload = cuts_by_measure.groupBy("upload_id").agg(
        *aliased_columns(**pivot_exprs)
    )

    def quintile_expr(measure: str) -> str:
        return f"(1 + size(filter({measure}_cuts, cut -> cut < {measure})))"

    return join_lookup(customers, cuts_by_upload, _UPLOAD_KEY).select(
        "upload_id",
        "customer_ref",
        *RFM_MEASURES,
        "country",
        *aliased_columns(
            r_score=f"6 - {quintile_expr('recency')}",
            f_score=quintile_expr("frequency"),
            m_score=quintile_expr("monetary"),
            segment=segment_for_score("r_score + f_score + m_score"),
        ),
    )


def upload_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("upload_id").agg(
        *aliased_columns(
            n_lines="count(*)",
            n_customers="count(DISTINCT customer_ref)",
            n_countries="count(DISTINCT country)",
            revenue="sum(revenue)",
        )
    )


def upload_months(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        "upload_id", *aliased_columns(year_month=month_start("order_time"))
    ).agg(
        *aliased_columns(
            active_customers="count(DISTINCT customer_ref)", revenue="sum(revenue)"
        )
    )


def upload_top_countries(lines: DataFrame, top_n: int = 15) -> DataFrame:
    country_totals = lines.groupBy("upload_id", "country").agg(
        *aliased_columns(
            n_customers="count(DISTINCT customer_ref)", revenue="round(sum(revenue), 6)"
        )
    )
    return top_n_per_group(
        country_totals, _UPLOAD_KEY, [desc("revenue"), "country"], top_n, "country_rank"
    )


def upload_top_customers(segmented_customers: DataFrame, top_n: int = 20) -> DataFrame:
    return top_n_per_group(
        segmented_customers,
        _UPLOAD_KEY,
        [desc("monetary"), "customer_ref"],
        top_n,
        "customer_rank",
    )
