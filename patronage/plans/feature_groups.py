"""Jobs that store the shop's feature groups separately and train Spark ML pipelines on selected groups."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from patronage.models.estimators import (
    FeatureGroups,
    HurdleRegressor,
    EmptyTrainingSetError,
)
from patronage.models.feature_sets import SHOP_GROUPS, get_group_features
from patronage.operators.splits import IS_TEST, IS_TRAINING
from patronage.operators.walkforward import (
    CUSTOMER_WINDOW_KEY,
    LONG_WINDOW,
    WINDOWS,
    build_window_features,
)
from patronage.plans.forecasts import publish_forecasts
from patronage.plans.inputs import build_backtest_customers, load_shop_lines
from patronage.runtime import run_concurrently, materialize
from patronage.sources.feature_tables import FeatureTables
from patronage.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

FEATURE_GROUPS = "feature_groups"
PIPELINE = "hurdle_pipeline"
STORED_GROUPS = {"label": ("actual_clv",), **SHOP_GROUPS}


def feature_group_assembly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    groups: Sequence[str] = tuple(STORED_GROUPS),
    rebuild: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Join stored feature groups on window and customer without a shuffle, building any missing groups first.

    ``rebuild`` recomputes the selected groups and leaves the others unchanged. ``buckets`` is fixed when the first
    group is written; a bucket of the widest group should fit in a single task.
    """
    if not groups or set(groups) - STORED_GROUPS.keys():
        raise ValueError(f"choose groups among {', '.join(STORED_GROUPS)}")
    tables = FeatureTables(OutputFolder(spark, output_dir), FEATURE_GROUPS)
    reusable_groups = () if rebuild else tables.groups()
    if groups_to_build := [group for group in groups if group not in reusable_groups]:
        customers_df = build_window_features(load_shop_lines(spark, data_dir), WINDOWS)
        features_df = materialize(
            customers_df.select(
                *CUSTOMER_WINDOW_KEY,
                *get_group_features(STORED_GROUPS, groups_to_build),
            )
        )
        write_tasks = (
            partial(
                tables.write,
                name,
                features_df.select(*CUSTOMER_WINDOW_KEY, *STORED_GROUPS[name]),
                CUSTOMER_WINDOW_KEY,
                buckets,
            )
            for name in groups_to_build
        )
        run_concurrently(spark, *write_tasks)
    return tables.assemble(groups)


def hurdle_pipeline_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    groups: Sequence[str] = tuple(SHOP_GROUPS),
) -> DataFrame:
    """Fit and save the hurdle model as a Spark ML pipeline, then reload it to score the test customers."""
    output = OutputFolder(spark, output_dir)
    customers_df = build_backtest_customers(
        load_shop_lines(spark, data_dir),
        [LONG_WINDOW],
        get_group_features(SHOP_GROUPS, groups),
    )
    output_columns = {
        "probabilityCol": "buy_probability",
        "predictionCol": "predicted_clv",
    }
    hurdle = HurdleRegressor(
        labelCol="actual_clv", validationIndicatorCol="held_back", **output_columns
    )
    try:
        model = Pipeline(stages=[FeatureGroups(groups=list(groups)), hurdle]).fit(
            customers_df.filter(IS_TRAINING)
        )
    except EmptyTrainingSetError:
        log.warning("there are no buyers to learn from, so nothing is forecast")
        return customers_df.filter(IS_TEST).selectExpr(
            *CUSTOMER_WINDOW_KEY,
            "actual_clv",
            *(f"double(NULL) {name}" for name in output_columns.values()),
        )
    loaded_model = PipelineModel.load(output.publish(PIPELINE, model.save))
    forecasts_df = loaded_model.transform(customers_df.filter(IS_TEST)).select(
        *CUSTOMER_WINDOW_KEY, "actual_clv", *output_columns.values()
    )
    return publish_forecasts(forecasts_df, output.path, PIPELINE)
