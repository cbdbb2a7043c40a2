"""Jobs that build and profile the web shop's backtest windows and its single snapshot."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.expressions import (
    array_of,
    round_to_cents,
    aliased_columns,
    struct_of,
)
from patronage.operators import profiling, rfm, significance, splits
from patronage.operators.walkforward import (
    BASE_FEATURES,
    INTERACTIONS,
    CUSTOMER_WINDOW_KEY,
    MAIN_WINDOWS,
    SEQUENCE_FEATURES,
    SEQUENCES,
    SMOOTHED_INTERACTIONS,
    SNAPSHOT,
    WINDOWS,
    Windows,
    build_window_features,
    build_window_labels,
)
from patronage.plans.inputs import WINDOW_KEY, build_labelled_customers, load_shop_lines
from patronage.runtime import run_concurrently
from patronage.sources.outputs import OutputFolder

WINDOW_STORE = "window_store"

_FEATURES = (*BASE_FEATURES, "purchase_span")
_SEQUENCES = (*SEQUENCES, *SEQUENCE_FEATURES)


def walkforward_labels(
    spark: SparkSession, data_dir: str, windows: Windows = WINDOWS
) -> DataFrame:
    """Return the actual CLV and VIP flag of every existing customer in each backtest window."""
    return splits.with_vip_flag(
        build_window_labels(load_shop_lines(spark, data_dir), windows), WINDOW_KEY
    )


def walkforward_features(
    spark: SparkSession, data_dir: str, windows: Windows = WINDOWS
) -> DataFrame:
    """Return point-in-time customer features as of each backtest cutoff."""
    return build_window_features(load_shop_lines(spark, data_dir), windows).select(
        *CUSTOMER_WINDOW_KEY, *_FEATURES
    )


def walkforward_sequences(
    spark: SparkSession, data_dir: str, windows: Windows = WINDOWS
) -> DataFrame:
    """Return monthly revenue and order sequences per customer and window, with their summary features."""
    return build_window_features(load_shop_lines(spark, data_dir), windows).select(
        *CUSTOMER_WINDOW_KEY, *_SEQUENCES
    )


def walkforward_interactions(
    spark: SparkSession, data_dir: str, windows: Windows = WINDOWS
) -> DataFrame:
    """Return log and ratio features per customer and window."""
    return build_window_features(load_shop_lines(spark, data_dir), windows).select(
        *CUSTOMER_WINDOW_KEY, *INTERACTIONS, *SMOOTHED_INTERACTIONS
    )


def walkforward_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each window's customers to deterministic folds in two ways: stratified by VIP flag and by position."""
    folds_df = splits.with_folds(
        walkforward_labels(spark, data_dir).select(*CUSTOMER_WINDOW_KEY, "is_vip"),
        WINDOW_KEY,
    )
    return splits.with_positional_fold(
        folds_df.select(*CUSTOMER_WINDOW_KEY, "is_vip", "fold"), WINDOW_KEY
    )


def walkforward_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three main windows to the window store, upsert the other two, and summarise the result."""
    output = OutputFolder(spark, output_dir)
    lines_df = load_shop_lines(spark, data_dir)
    upsert_windows(output, lines_df, MAIN_WINDOWS)
    upsert_windows(output, lines_df, WINDOWS[len(MAIN_WINDOWS) :])
    summary_df = profiling.label_summary(
        read_window_store(output),
        WINDOW_KEY,
        n_months="max(size(revenue_seq))",
        observed_revenue=round_to_cents("sum(monetary)"),
    )
    return summary_df.drop("n_non_buyers", "min_clv")


def window_boundary_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write windows whose periods end at midnight, and compare them with windows that include the full last day.

    All metrics after ``n_dropped`` cover only the customers present under both boundary rules.
    """
    output = OutputFolder(spark, output_dir)
    lines_df = load_shop_lines(spark, data_dir)
    midnight_windows = [replace(window, end_inclusive_day=False) for window in WINDOWS]
    full_day_df, midnight_df = run_concurrently(
        spark,
        lambda: build_labelled_customers(lines_df, WINDOWS, ["monetary"]),
        lambda: output.write_table(
            "midnight_windows", build_window_store_rows(lines_df, midnight_windows)
        ),
    )
    joined_df = full_day_df.alias("usual").join(
        midnight_df.alias("midnight"), list(CUSTOMER_WINDOW_KEY), "left"
    )
    compared_columns = {"monetary": "monetary", "clv": "actual_clv", "vip": "is_vip"}
    diff_exprs = {
        name: f"usual.{column} - midnight.{column}"
        for name, column in compared_columns.items()
    }
    return joined_df.groupBy("window_id").agg(
        *aliased_columns(
            n_customers="count(*)",
            n_dropped="count_if(midnight.monetary IS NULL)",
            **{
                f"n_{name}_changed": f"count_if({round_to_cents(diff_expr)} != 0)"
                for name, diff_expr in diff_exprs.items()
            },
            **{
                f"{name}_lost": round_to_cents(f"coalesce(sum({diff_exprs[name]}), 0D)")
                for name in ("monetary", "clv")
            },
            mean_recency="avg(midnight.recency)",
            vip_threshold="max(midnight.vip_threshold)",
        )
    )


def build_window_store_rows(
    lines_df: DataFrame, windows: Windows = WINDOWS
) -> DataFrame:
    """Build the features, sequences and labels for the window store."""
    return build_labelled_customers(lines_df, windows, [*_FEATURES, *_SEQUENCES])


def upsert_windows(output: OutputFolder, lines_df: DataFrame, windows: Windows) -> None:
    """Build the given windows together and overwrite each one's table, leaving other windows unchanged."""
    store_df = build_window_store_rows(lines_df, windows)
    window_ids = [window.window_id for window in windows]
    run_concurrently(
        output.spark,
        *(
            partial(
                output.write_table,
                f"{WINDOW_STORE}/{i}",
                store_df.filter(f"window_id = {i}"),
            )
            for i in window_ids
        ),
    )


def read_window_store(output: OutputFolder) -> DataFrame:
    return output.read_tables(output.names(WINDOW_STORE) or [WINDOW_STORE])


def retail_snapshot_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the single-snapshot modelling table (features, monthly sequences and labels) and its label statistics."""
    output = OutputFolder(spark, output_dir)
    columns = [*BASE_FEATURES, "country", *SEQUENCES]
    customers_df = build_labelled_customers(
        load_shop_lines(spark, data_dir), [SNAPSHOT], columns
    )
    snapshot_df = customers_df.selectExpr(
        "customer_id",
        *BASE_FEATURES,
        "country",
        "revenue_seq AS monthly_revenue",
        "frequency_seq AS monthly_frequency",
        "zip_with(revenue_seq, frequency_seq, (revenue, orders) -> revenue / greatest(orders, 1)) AS monthly_aov",
        "actual_clv",
        "is_vip",
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: output.write_table("snapshot_dataset", snapshot_df),
        lambda: output.write_csv(
            snapshot_labels=profiling.label_summary(customers_df, WINDOW_KEY).drop(
                "window_id"
            )
        ),
    )
    return stored_df


def vip_feature_contrast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the snapshot features of future VIPs and other customers, and export three example customers."""
    customers_df = build_labelled_customers(
        load_shop_lines(spark, data_dir), [SNAPSHOT], profiling.CONTRAST_FEATURES
    )
    OutputFolder(spark, output_dir).write_csv(
        example_customers=profiling.example_customers(customers_df.drop("window_id"))
    )
    return profiling.vip_contrast(customers_df)


def segment_future_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of actual CLV per backtest window and RFM segment."""
    segmented_df = rfm.with_segments(
        build_labelled_customers(
            load_shop_lines(spark, data_dir), WINDOWS, rfm.RFM_MEASURES
        ),
        WINDOW_KEY,
    )
    return profiling.value_distribution(segmented_df, ["window_id", "rfm_segment"])


def segment_value_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether actual CLV differs between RFM segments in each window."""
    segmented_df = rfm.with_segments(
        _load_rfm_measures(spark, data_dir, "actual_clv"), WINDOW_KEY
    )
    return significance.group_difference_tests(
        segmented_df, WINDOW_KEY, "rfm_segment", "actual_clv"
    )


def segmentation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement of RFM segment assignments for each pair of backtest windows."""
    window_ids = sorted(window.window_id for window in WINDOWS)
    segmented_df = rfm.with_segments(
        _load_rfm_measures(spark, data_dir), WINDOW_KEY
    ).selectExpr(*CUSTOMER_WINDOW_KEY, "rfm_segment")
    pivoted_df = segmented_df.groupBy("customer_id").agg(
        *aliased_columns(
            **{
                f"in_{i}": f"max(if(window_id = {i}, rfm_segment, NULL))"
                for i in window_ids
            }
        )
    )
    pair_exprs = (
        struct_of(window_a=str(a), window_b=str(b), a=f"in_{a}", b=f"in_{b}")
        for a in window_ids
        for b in window_ids
        if a < b
    )
    pairs_df = pivoted_df.selectExpr(f"inline({array_of(pair_exprs)})").filter(
        "a IS NOT NULL AND b IS NOT NULL"
    )
    return significance.labeling_agreement(pairs_df, ["window_a", "window_b"], "a", "b")


def approx_rfm_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quintile cut points and VIP thresholds for scoring customers without a full ranking."""
    return profiling.approximate_cut_points(
        _load_rfm_measures(spark, data_dir, "actual_clv"),
        WINDOW_KEY,
        [*rfm.RFM_MEASURES, "actual_clv"],
    )


def _load_rfm_measures(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return build_window_features(load_shop_lines(spark, data_dir)).select(
        *CUSTOMER_WINDOW_KEY, *rfm.RFM_MEASURES, *extra_columns
    )
