"""Named groups of model features used by forecasts, ablations and explanations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from patronage.functions.expressions import aliased_columns
from patronage.models.suite import with_gaps_filled
from patronage.operators.rfm import RFM_MEASURES
from patronage.operators.snapshots import (
    BEHAVIOUR_FEATURES,
    RFM_FEATURES,
    TREND_FEATURES,
)
from patronage.operators.splits import with_folds
from patronage.operators.taste import dimension_columns
from patronage.operators.walkforward import (
    BASE_FEATURES,
    INTERACTIONS,
    LOG_FEATURES,
    SEQUENCE_FEATURES,
)
from patronage.runtime import materialize

FeatureGroupMap = Mapping[str, Sequence[str]]


def get_group_features(
    groups: FeatureGroupMap, names: Iterable[str] | None = None
) -> tuple[str, ...]:
    """Return the features of the named groups, or of all groups if ``names`` is None."""
    return tuple(
        feature
        for name in (groups if names is None else names)
        for feature in groups[name]
    )


SHOP_GROUPS: FeatureGroupMap = {
    "rfm": RFM_MEASURES,
    "behaviour": BASE_FEATURES[len(RFM_MEASURES) :],
    "interaction": tuple(INTERACTIONS),
    "sequence": tuple(SEQUENCE_FEATURES),
}
SHOP_FEATURES = get_group_features(SHOP_GROUPS)
TREE_FEATURES = (*BASE_FEATURES, *INTERACTIONS)
TUNED_VARIANTS = {
    "base": TREE_FEATURES,
    "sequence": tuple(
        name for name in SHOP_FEATURES if name not in ("seq_std", "seq_trend")
    ),
}
LOGNORMAL_FEATURES = (*BASE_FEATURES, *LOG_FEATURES)

CONTEXT_GROUPS: FeatureGroupMap = {
    "rfm": RFM_FEATURES,
    "behaviour": BEHAVIOUR_FEATURES,
    "sequence": TREND_FEATURES,
    "taste": ("taste_diversity", "taste_drift", *dimension_columns("taste")),
}
CONTEXT_FEATURES = get_group_features(CONTEXT_GROUPS)


def with_taste_dimensions(customers: DataFrame, vector_col: str = "taste") -> DataFrame:
    """Replace a taste vector with one feature column per dimension."""
    return customers.select(
        "*", *aliased_columns(**dimension_columns(vector_col))
    ).drop(vector_col)


def context_model_table(customers: DataFrame) -> DataFrame:
    """Prepare the context features for training: assign folds, flatten the taste vector and impute missing values."""
    customers_with_folds = materialize(
        with_taste_dimensions(with_folds(customers, ["context"]))
    )
    return with_gaps_filled(customers_with_folds, "context")
