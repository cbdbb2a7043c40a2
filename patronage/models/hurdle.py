"""Two-stage hurdle model of customer value: repeat purchase probability times expected spend given a purchase."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from patronage.functions.expressions import aliased_columns, unpivot_expressions
from patronage.models.blocks import GroupedModels, with_predictions
from patronage.models.boosting import BoostingParams, Target, fit_boosted
from patronage.models.losses import LogLoss
from patronage.operators.combine import join_lookup
from patronage.operators.splits import IS_TEST, IS_TRAINING
from patronage.runtime import materialize

IS_BUYER = "actual_clv > 0"
STAGES = ("buy", "spend")


class SpendTransform(NamedTuple):
    """The spend stage's log transform, its inverse, and the filter for residuals used in the lognormal correction."""

    label: str
    amount: str
    residuals_of: str

    @property
    def forecast(self) -> str:
        return f"buy_probability * greatest(0D, {self.amount}) * correction"


SHIFTED_LOG = SpendTransform("log1p(actual_clv)", "expm1(mu)", "held_back")
PLAIN_LOG = SpendTransform("ln(actual_clv)", "exp(mu)", IS_TRAINING)


class Hurdle(NamedTuple):
    """The ``<variant>_buy`` and ``<variant>_spend`` stages of each variant, fitted per ``by`` group."""

    by: str
    variants: Sequence[str]
    scale: SpendTransform
    stages: Mapping[str, GroupedModels]

    def stage_outputs(self, customers: DataFrame, *keep_columns: str) -> DataFrame:
        """Return ``buy_probability`` and ``mu`` per customer and variant; both are null unless both stages were fitted."""
        outputs = {name: f"array({name}_buy, {name}_spend)" for name in self.variants}
        unpivoted = with_predictions(customers, self.by, self.stages).select(
            *keep_columns, unpivot_expressions("variant", "outputs", outputs)
        )
        return unpivoted.selectExpr(
            *keep_columns,
            "variant",
            "if(outputs[1] IS NULL, NULL, 1 / (1 + exp(-outputs[0]))) AS buy_probability",
            "if(outputs[0] IS NULL, NULL, outputs[1]) AS mu",
        )

    def forecasts(self, customers: DataFrame) -> DataFrame:
        """Return both stage outputs, the bias correction and ``predicted_clv`` per test customer and variant."""
        customers_to_score = customers.filter(
            f"{IS_TEST} OR ({IS_BUYER} AND {self.scale.residuals_of})"
        )
        scored = materialize(
            self.stage_outputs(
                customers_to_score, self.by, "customer_id", "actual_clv", "fold"
            )
        )
        variance = f"var_pop({self.scale.label} - mu) FILTER (WHERE {IS_TRAINING})"
        corrections = scored.groupBy(self.by, "variant").agg(
            *aliased_columns(
                correction=f"if(count(mu) = 0, NULL, exp(coalesce({variance}, 0D) / 2))"
            )
        )
        return join_lookup(
            scored.filter(IS_TEST).drop("fold"), corrections, [self.by, "variant"]
        ).selectExpr("*", f"{self.scale.forecast} AS predicted_clv")


def build_stage_targets(
    variants: Mapping[str, Sequence[str]],
    spend_transform: SpendTransform,
    params: BoostingParams = BoostingParams(),
) -> dict[str, Target]:
    targets = {}
    for name, features in variants.items():
        targets[f"{name}_buy"] = Target(features, IS_BUYER, LogLoss(), settings=params)
        targets[f"{name}_spend"] = Target(
            features, spend_transform.label, among=IS_BUYER, settings=params
        )
    return targets


def fit_hurdle(
    customers: DataFrame,
    by: str,
    variants: Mapping[str, Sequence[str]],
    spend_transform: SpendTransform = SHIFTED_LOG,
    params: BoostingParams = BoostingParams(),
) -> Hurdle:
    """Fit both stages on the training customers, for all feature set variants at once."""
    stages = fit_boosted(
        customers.filter(IS_TRAINING),
        by,
        "customer_id",
        build_stage_targets(variants, spend_transform, params),
    )
    return Hurdle(by, list(variants), spend_transform, stages)
