"""Tests for bucketed feature tables and for tree models used as Spark ML pipeline stages."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator

from patronage.models.estimators import (
    BoostedRegressor,
    FeatureGroups,
    HurdleRegressor,
    EmptyTrainingSetError,
)
from patronage.models.hurdle import fit_hurdle
from patronage.plans import feature_groups
from patronage.runtime import materialize
from patronage.sources.feature_tables import FeatureTables
from patronage.sources.outputs import OutputFolder
from tests.support import to_pandas, rank_correlation

RFM = ["recency", "frequency", "monetary"]


def test_stored_groups_join_without_shuffle_after_catalog_reset(
    spark, data_root, tmp_path
):
    feature_groups.feature_group_assembly(
        spark, str(data_root / "sf0.001"), tmp_path, buckets=4
    )
    for table in spark.catalog.listTables(pattern="features_*"):
        spark.sql(f"DROP TABLE {table.name}")
    joined_df = feature_groups.feature_group_assembly(
        spark, "no tables are needed", tmp_path, ["rfm", "sequence", "label"]
    )
    assert (
        len(joined_df.collect()) > 100
        and joined_df.columns[2:5] == RFM
        and joined_df.columns[-1] == "actual_clv"
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan and "SortMergeJoin" in plan and "Bucketed: true" in plan
    )
    assert len(list(tmp_path.glob("feature_groups/rfm/v*/part-*"))) == 4


def test_write_overwrites_single_group_and_rejects_bucket_mismatch(spark, tmp_path):
    tables = FeatureTables(OutputFolder(spark, tmp_path / "with space"), "groups")
    tables.write("a", spark.range(3).selectExpr("id", "id AS a"), ["id"], buckets=2)
    tables.write("b", spark.range(3).selectExpr("id", "0 AS b"), ["id"])
    tables.write("b", spark.range(2).selectExpr("id", "array(id) AS renamed"), ["id"])
    assert sorted(map(tuple, tables.assemble(["a", "b"]).collect())) == [
        (0, 0, [0]),
        (1, 1, [1]),
        (2, 2, None),
    ]
    with pytest.raises(ValueError, match="2 buckets"):
        tables.write("c", spark.range(3), ["id"], buckets=3)


@pytest.fixture(scope="module")
def customers(spark):
    rng = np.random.default_rng(51)
    pdf = pd.DataFrame(rng.random((1500, 3)), columns=RFM).reset_index(
        names="customer_id"
    )
    pdf["actual_clv"] = (rng.random(1500) > pdf.recency) * np.exp(
        3 * pdf.monetary + rng.normal(0, 0.4, 1500)
    )
    split_exprs = (
        "if(customer_id < 300, 'test', 'fit') AS fold",
        "customer_id >= 1300 AS held_back",
        "1 AS shop",
    )
    return materialize(spark.createDataFrame(pdf).selectExpr("*", *split_exprs))


def test_hurdle_pipeline_predictions_match_after_save_and_load(customers, tmp_path):
    hurdle = HurdleRegressor(labelCol="actual_clv", validationIndicatorCol="held_back")
    Pipeline(stages=[FeatureGroups(groups=["rfm"]), hurdle]).save(
        str(tmp_path / "unfitted")
    )
    model = Pipeline.load(str(tmp_path / "unfitted")).fit(
        customers.where("fold != 'test'")
    )
    model.save(str(tmp_path / "fitted"))
    fitted_pdf, reloaded_pdf = (
        to_pandas(
            pipeline_model.transform(customers.where("fold = 'test'")).drop("features"),
            "customer_id",
        )
        for pipeline_model in (model, PipelineModel.load(str(tmp_path / "fitted")))
    )
    assert reloaded_pdf.equals(fitted_pdf) and list(fitted_pdf) == [
        *customers.columns,
        "probability",
        "prediction",
    ]
    expected_pdf = to_pandas(
        fit_hurdle(customers, "shop", {"rfm": RFM}).forecasts(customers), "customer_id"
    )
    assert np.allclose(
        fitted_pdf[["probability", "prediction"]],
        expected_pdf[["buy_probability", "predicted_clv"]],
    )


def test_cross_validator_tunes_boosted_regressor(customers):
    regressor = BoostedRegressor(labelCol="actual_clv", maxTrees=20)
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=RFM, outputCol="features"), regressor]
    )
    param_grid = [{regressor.learningRate: rate} for rate in (0.001, 0.2)]
    evaluator = RegressionEvaluator(labelCol="actual_clv")
    cv_model = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=param_grid,
        evaluator=evaluator,
        numFolds=2,
    ).fit(customers)
    assert cv_model.bestModel.stages[-1].getOrDefault("learningRate") == 0.2
    assert cv_model.avgMetrics[1] < 0.9 * cv_model.avgMetrics[0]


def test_hurdle_fit_raises_without_buyers(customers):
    with pytest.raises(EmptyTrainingSetError):
        HurdleRegressor(labelCol="actual_clv").fit(
            FeatureGroups(groups=["rfm"]).transform(customers.where("actual_clv = 0"))
        )


def test_saved_pipeline_forecasts_unseen_customers(spark, data_root, tmp_path):
    forecasts = to_pandas(
        feature_groups.hurdle_pipeline_forecast(
            spark, str(data_root / "sf0.01"), tmp_path
        )
    )
    assert (
        len(forecasts) > 100
        and rank_correlation(forecasts.predicted_clv, forecasts.actual_clv) > 0.5
    )
    assert (
        len(
            PipelineModel.load(
                OutputFolder(spark, tmp_path).current(feature_groups.PIPELINE)
            ).stages
        )
        == 2
    )
