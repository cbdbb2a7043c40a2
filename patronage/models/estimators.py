"""Spark ML stages for the tree models, which can be used in and saved with a ``Pipeline`` or ``CrossValidator``."""

import math
from collections.abc import Mapping
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from patronage.functions.expressions import array_of, literal
from patronage.models.blocks import GLOBAL_GROUP, GroupedModels, with_predictions
from patronage.models.boosting import (
    MODEL_COLUMNS,
    BoostedTrees,
    BoostingParams,
    Target,
    fit_boosted,
)
from patronage.models.feature_sets import (
    CONTEXT_GROUPS,
    SHOP_GROUPS,
    get_group_features,
)
from patronage.models.hurdle import IS_BUYER, SHIFTED_LOG, build_stage_targets
from patronage.operators.combine import create_small_dataframe
from patronage.operators.splits import holdout_by_key
from patronage.runtime import materialize

FEATURE_SETS = {"shop": SHOP_GROUPS, "context": CONTEXT_GROUPS}

_GLOBAL_GROUP = "everyone"
_FEATURE_VALUES_COL = "_feature_values"


class EmptyTrainingSetError(ValueError):
    """Raised when an estimator has no usable training rows."""


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(map(str.title, rest))


class FeatureGroups(
    Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Assembles named groups of the library's customer features into one vector, replacing nulls with 0."""

    featureSet = _param(
        "featureSet", "whose groups are meant: shop or context", TypeConverters.toString
    )
    groups = _param(
        "groups", "the names of the groups, by default all", TypeConverters.toListString
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(featureSet="shop", groups=None, outputCol="features")._set(
            **params
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = get_group_features(
            FEATURE_SETS[self.getOrDefault("featureSet")], self.getOrDefault("groups")
        )
        values = expr(array_of(f"coalesce(double({name}), 0D)" for name in features))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(values))


class _TreeParams(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Exposes ``boosting.BoostingParams`` as Spark ML params."""

    keyCol = _param(
        "keyCol",
        "a unique key, whose hash draws the rows of each tree",
        TypeConverters.toString,
    )
    validationIndicatorCol = _param(
        "validationIndicatorCol",
        "marks the rows to stop early on; by default 15% of keys",
        TypeConverters.toString,
    )
    maxTrees = _param("maxTrees", "the most trees to grow", TypeConverters.toInt)
    learningRate = _param(
        "learningRate",
        "the share of each tree's step that is taken",
        TypeConverters.toFloat,
    )
    maxLeaves = _param("maxLeaves", "the most leaves of a tree", TypeConverters.toInt)
    maxDepth = _param(
        "maxDepth", "the most splits above a leaf; 0 for no limit", TypeConverters.toInt
    )
    minLeafRows = _param(
        "minLeafRows", "the fewest sampled rows in a leaf", TypeConverters.toInt
    )
    featureShare = _param(
        "featureShare",
        "the share of the features that a tree draws",
        TypeConverters.toFloat,
    )
    rowShare = _param(
        "rowShare", "the share of the rows in a sample", TypeConverters.toFloat
    )
    resampleEvery = _param(
        "resampleEvery", "the trees that share a sample of rows", TypeConverters.toInt
    )
    l1Penalty = _param(
        "l1Penalty", "the L1 penalty on leaf values", TypeConverters.toFloat
    )
    l2Penalty = _param(
        "l2Penalty", "the L2 penalty on leaf values, in rows", TypeConverters.toFloat
    )
    bins = _param("bins", "histogram bins per node and feature", TypeConverters.toInt)
    patience = _param(
        "patience", "the trees without gain that end the growth", TypeConverters.toInt
    )
    minTrees = _param(
        "minTrees",
        "the trees that are kept whatever validation says",
        TypeConverters.toInt,
    )
    seed = _param("seed", "the seed of all draws", TypeConverters.toInt)

    def __init__(self, **params: Any):
        super().__init__()
        defaults = {
            _camel_case(name): value
            for name, value in BoostingParams()._asdict().items()
        }
        self._setDefault(keyCol="customer_id", **defaults)._set(**params)

    def _settings(self) -> BoostingParams:
        return BoostingParams(
            *(self.getOrDefault(_camel_case(name)) for name in BoostingParams._fields)
        )

    def _training_rows(self, dataset: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows with the column names the fitting functions expect, and one SQL expression per feature."""
        key = self.getOrDefault("keyCol")
        has_validation_col = self.isSet("validationIndicatorCol")
        is_validation = (
            col(self.getOrDefault("validationIndicatorCol"))
            if has_validation_col
            else expr(holdout_by_key(f"`{key}`"))
        )
        selected_df = dataset.select(
            key,
            self.getLabelCol(),
            is_validation,
            vector_to_array(col(self.getFeaturesCol())),
        )
        rows = materialize(
            selected_df.toDF(
                "customer_id", "actual_clv", "held_back", _FEATURE_VALUES_COL
            ).dropna(subset="actual_clv")
        )
        min_size, max_size = rows.agg(
            F.min(size(_FEATURE_VALUES_COL)), F.max(size(_FEATURE_VALUES_COL))
        ).first()
        if not max_size:
            raise EmptyTrainingSetError("no row has a label and features")
        if min_size != max_size:
            raise ValueError("all feature vectors must have the same length")
        return rows, [f"{_FEATURE_VALUES_COL}[{index}]" for index in range(max_size)]


class _TreeModel(Model, _TreeParams):
    """Holds the fitted ``stages`` by name. They are saved alongside the params as a Parquet table of plain values."""

    stages: Mapping[str, GroupedModels]

    def write(self) -> DefaultParamsWriter:
        return _TreeWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TreeReader(cls)

    def _with_outputs(
        self, dataset: DataFrame, outputs: Mapping[str, str]
    ) -> DataFrame:
        """Add output columns, each defined by a SQL expression over the stages' margins."""
        features_df = dataset.withColumn(
            _FEATURE_VALUES_COL, vector_to_array(col(self.getFeaturesCol()))
        )
        margins_df = with_predictions(features_df, GLOBAL_GROUP, self.stages)
        return margins_df.withColumns(
            {name: expr(sql) for name, sql in outputs.items()}
        ).drop(_FEATURE_VALUES_COL, *self.stages)


class _TreeWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        stages = self.instance.stages.items()
        records = (
            {"stage": name} | stage.models[_GLOBAL_GROUP].record(stage.features)
            for name, stage in stages
        )
        create_small_dataframe(
            self.sparkSession, records, f"stage string, {MODEL_COLUMNS}"
        ).write.parquet(f"{path}/data")
        super().saveImpl(path)


class _TreeReader(DefaultParamsReader):
    def load(self, path: str) -> _TreeModel:
        model = super().load(path)
        stage_rows = self.sparkSession.read.parquet(f"{path}/data").collect()
        model.stages = {
            row.stage: GroupedModels(
                row.features, {_GLOBAL_GROUP: BoostedTrees.of(row)}
            )
            for row in stage_rows
        }
        return model


class BoostedRegressionModel(_TreeModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_outputs(dataset, {self.getPredictionCol(): "_mean"})


class BoostedRegressor(Estimator, _TreeParams):
    """Gradient-boosted trees that predict the conditional mean of the label."""

    def _fit(self, dataset: DataFrame) -> BoostedRegressionModel:
        rows, features = self._training_rows(dataset)
        model = BoostedRegressionModel()
        target = Target(features, "actual_clv", settings=self._settings())
        model.stages = _fitted(rows, {"_mean": target})
        return self._copyValues(model)


class HurdleModel(_TreeModel, HasProbabilityCol):
    """Adds the probability of a positive label and the forecast: that probability times the expected positive amount."""

    correction = _param(
        "correction",
        "the factor that undoes the bias of learning logarithms",
        TypeConverters.toFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = "1 / (1 + exp(-_hurdle_buy))"
        forecast = f"{probability} * greatest(0D, expm1(_hurdle_spend)) * {literal(self.getOrDefault('correction'))}"
        return self._with_outputs(
            dataset,
            {self.getProbabilityCol(): probability, self.getPredictionCol(): forecast},
        )


class HurdleRegressor(Estimator, _TreeParams, HasProbabilityCol):
    """Two-stage model for zero-inflated amounts: a classifier for a positive amount and a regressor for its log."""

    def _fit(self, dataset: DataFrame) -> HurdleModel:
        rows, features = self._training_rows(dataset)
        stages = _fitted(
            rows,
            build_stage_targets({"_hurdle": features}, SHIFTED_LOG, self._settings()),
        )
        buyers = with_predictions(
            rows.filter(f"{IS_BUYER} AND {SHIFTED_LOG.residuals_of}"),
            GLOBAL_GROUP,
            stages,
        )
        variance = buyers.selectExpr(
            f"var_pop({SHIFTED_LOG.label} - _hurdle_spend)"
        ).first()[0]
        model = HurdleModel(correction=math.exp((variance or 0) / 2))
        model.stages = stages
        return self._copyValues(model)


def _fitted(rows: DataFrame, targets: Mapping[str, Target]) -> dict[str, GroupedModels]:
    stages = fit_boosted(rows, GLOBAL_GROUP, "customer_id", targets)
    if not all(stage.models for stage in stages.values()):
        raise EmptyTrainingSetError(
            "no row is left to train on, or none has a positive label"
        )
    return stages
