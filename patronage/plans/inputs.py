"""Input loading and preparation shared by several jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import cleaning, loyalty, snapshots, taste
from patronage.operators.combine import union_by_name
from patronage.operators.splits import with_folds, with_vip_flag
from patronage.operators.walkforward import Windows, build_window_features
from patronage.runtime import run_concurrently, materialize
from patronage.sources.tables import read_if_present, read_table

# Maps each business context to its transaction line table.
CONTEXT_TABLES = {"retail": "invoice_lines", "grocery": "grocery_lines"}
CONTEXTS = tuple(CONTEXT_TABLES)
# Source tables for features: per context, for both contexts, and for campaign clients.
FEATURE_TABLES = {
    "retail": ("invoice_lines",),
    "grocery": ("grocery_lines", "grocery_products"),
}
ALL_FEATURE_TABLES = sum(FEATURE_TABLES.values(), ())
CAMPAIGN_TABLES = ("campaign_outcomes", "loyalty_members", "loyalty_purchases")

WINDOW_KEY = ["window_id"]


def load_shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the web shop's order lines."""
    return cleaning.clean_lines(read_table(spark, data_dir, "invoice_lines"))


def build_labelled_customers(
    lines_df: DataFrame, windows: Windows, columns: Sequence[str]
) -> DataFrame:
    """Build the selected columns per window and customer, with ``actual_clv`` and the VIP flag."""
    return with_vip_flag(
        build_window_features(lines_df, windows).select(
            "window_id", "customer_id", *columns, "actual_clv"
        ),
        WINDOW_KEY,
    )


def build_backtest_customers(
    lines_df: DataFrame, windows: Windows, columns: Sequence[str]
) -> DataFrame:
    """Add folds to ``build_labelled_customers`` and materialize for training. Fold assignment ranks only the keys."""
    customers_df = build_labelled_customers(lines_df, windows, columns)
    join_keys = [*WINDOW_KEY, "customer_id"]
    folds_df = with_folds(customers_df.select(*join_keys, "is_vip"), WINDOW_KEY).drop(
        "is_vip"
    )
    return materialize(customers_df.join(folds_df, join_keys))


def load_context_lines(
    spark: SparkSession, data_dir: str, contexts: Sequence[str] = CONTEXTS
) -> DataFrame:
    """Load the selected contexts' lines in the common schema, scoping each context to its own snapshot."""

    def load_scoped_lines(context: str) -> DataFrame:
        lines_df = read_table(spark, data_dir, CONTEXT_TABLES[context])
        if context == "retail":
            transactions_df = cleaning.retail_transactions(lines_df)
            return snapshots.scope_to_snapshot(
                transactions_df,
                snapshots.RETAIL_SNAPSHOT,
                snapshots.RETAIL_HORIZON_DAYS,
            )
        transactions_df = cleaning.grocery_transactions(lines_df)
        return snapshots.scope_to_relative_snapshot(
            transactions_df,
            snapshots.GROCERY_OBSERVED_DAYS,
            snapshots.GROCERY_HORIZON_DAYS,
        )

    if not contexts or set(contexts) - set(CONTEXTS):
        raise ValueError(f"choose contexts among {', '.join(CONTEXTS)}")
    return union_by_name(map(load_scoped_lines, contexts))


def build_context_features(
    spark: SparkSession, data_dir: str, scoped_lines_df: DataFrame
) -> DataFrame:
    """Build features from ``load_context_lines`` output, taking grocery categories from the catalogue if present."""
    catalogue_df = read_if_present(spark, data_dir, "grocery_products")
    if catalogue_df is None:
        return snapshots.customer_features(scoped_lines_df, "context")
    categories_df = catalogue_df.selectExpr(
        "string(product_id) AS product_id", "commodity_desc AS category"
    )
    features_df = snapshots.customer_features(scoped_lines_df, "context", categories_df)
    diversity_expr = "if(context = 'grocery', category_diversity, product_diversity) AS category_diversity"
    return features_df.selectExpr(
        *(
            diversity_expr if name == "category_diversity" else name
            for name in features_df.columns
        )
    )


def load_context_customers(
    spark: SparkSession, data_dir: str, contexts: Sequence[str] = CONTEXTS
) -> DataFrame:
    """Load the selected contexts' customers with all features, the taste profile, the label and the VIP flag."""
    scoped_lines_df = load_context_lines(spark, data_dir, contexts)
    features_df, profiles_df = run_concurrently(
        spark,
        lambda: with_vip_flag(
            build_context_features(spark, data_dir, scoped_lines_df), ["context"]
        ),
        lambda: taste.snapshot_profiles(scoped_lines_df, "context"),
    )
    return features_df.join(profiles_df, ["context", "customer_id"])


def load_grocery_lines_with_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the grocery lines in the common schema, keeping ``week_no``."""
    return cleaning.grocery_transactions(
        read_table(spark, data_dir, "grocery_lines"), "week_no"
    )


def load_loyalty_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.receipts(read_table(spark, data_dir, "loyalty_purchases"))


def with_client_features(
    spark: SparkSession, data_dir: str, clients_df: DataFrame
) -> DataFrame:
    return loyalty.client_features(
        clients_df,
        load_loyalty_receipts(spark, data_dir),
        read_table(spark, data_dir, "loyalty_members"),
    )


def load_campaign_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the campaign clients with their treatment arm, outcome and features."""
    return with_client_features(
        spark, data_dir, read_table(spark, data_dir, "campaign_outcomes")
    )
