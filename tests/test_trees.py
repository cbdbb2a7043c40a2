"""Test boosting, forests and their search against reference implementations, and check per-pass data transfer."""

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from patronage.models.blocks import GLOBAL_GROUP, Blocks
from patronage.models.boosting import BoostingParams, Target, fit_boosted
from patronage.models.losses import LogLoss, SquaredError, sigmoid
from patronage.models.trees import Splits, is_leaf
from patronage.runtime import ROWS_PER_TASK, materialize, get_checkpoint_dir
from patronage.sources.files import find

UNREGULARIZED_SETTINGS = BoostingParams(
    max_depth=None, feature_share=1.0, l2_penalty=0.0, min_leaf_rows=1
)


def make_training_df(spark, matrix, labels):
    columns = dict(zip("abcd", matrix.T)) | {"y": labels}
    return materialize(
        spark.createDataFrame(pd.DataFrame(columns).reset_index(names="customer_id"))
    )


def boosted(rows, features, **specs):
    """Fit one model per spec on all rows. A spec is a BoostingParams (squared error) or a (loss, params) pair."""
    normalized_specs = {
        name: (SquaredError(), spec) if isinstance(spec, BoostingParams) else spec
        for name, spec in specs.items()
    }
    targets = {
        name: Target(features, "y", loss, "true", "false", params)
        for name, (loss, params) in normalized_specs.items()
    }
    return {
        name: fit.models["everyone"]
        for name, fit in fit_boosted(rows, GLOBAL_GROUP, "customer_id", targets).items()
    }


def reference_booster_margins(matrix, labels, params, logistic=False):
    """Return training margins from a reference booster that grows trees leaf-wise with exact greedy splits."""
    margin = np.full(
        len(labels),
        np.log(labels.mean() / (1 - labels.mean())) if logistic else labels.mean(),
    )
    l2_penalty = params.l2_penalty / (4 if logistic else 1)
    for _ in range(params.max_trees):
        residuals = labels - (sigmoid(margin) if logistic else margin)
        hessians = (
            sigmoid(margin) * (1 - sigmoid(margin))
            if logistic
            else np.ones(len(labels))
        )

        def leaf_value(rows):
            residual_sum = residuals[rows].sum()
            return (
                np.sign(residual_sum)
                * max(abs(residual_sum) - params.l1_penalty, 0)
                / (hessians[rows].sum() + l2_penalty)
            )

        def leaf_score(rows):
            return leaf_value(rows) ** 2 * (hessians[rows].sum() + l2_penalty)

        leaves = [(np.ones(len(labels), bool), 0)]
        while len(leaves) < params.max_leaves:
            candidate_splits = [
                (
                    leaf_score(rows & left_mask)
                    + leaf_score(rows & ~left_mask)
                    - leaf_score(rows),
                    leaf_index,
                    left_mask,
                )
                for leaf_index, (rows, depth) in enumerate(leaves)
                if depth != params.max_depth
                for column in matrix.T
                for left_mask in (
                    column <= threshold for threshold in np.unique(column[rows])
                )
                if min((rows & left_mask).sum(), (rows & ~left_mask).sum())
                >= params.min_leaf_rows
            ]
            gain, leaf_index, left_mask = max(
                candidate_splits, key=lambda split: split[0], default=(0, None, None)
            )
            if gain < 1e-9:
                break
            rows, depth = leaves.pop(leaf_index)
            leaves += [(rows & left_mask, depth + 1), (rows & ~left_mask, depth + 1)]
        margin = margin + sum(
            params.learning_rate * leaf_value(rows) * rows for rows, _ in leaves
        )
    return margin


@pytest.fixture(scope="module")
def small():
    rng = np.random.default_rng(31)
    matrix = np.column_stack(
        [
            rng.integers(0, 12, 300),
            rng.poisson(1.5, 300) ** 3,
            rng.integers(-9, 9, 300) / 7,
        ]
    )
    return matrix, np.sin(matrix[:, 0]) * (matrix[:, 1] > 1) + matrix[
        :, 2
    ] ** 2 + rng.normal(size=300)


@pytest.mark.parametrize("rows_per_task", [100_000, 110])
def test_predictions_match_reference_booster(spark, small, set_limit, rows_per_task):
    set_limit(ROWS_PER_TASK, rows_per_task)
    matrix, labels = small
    variants = {
        "leaves": UNREGULARIZED_SETTINGS._replace(
            max_trees=3, learning_rate=0.3, max_leaves=12, min_leaf_rows=4
        ),
        "depth": UNREGULARIZED_SETTINGS._replace(
            max_trees=4, learning_rate=0.5, max_leaves=6, max_depth=3
        ),
        "penalised": UNREGULARIZED_SETTINGS._replace(
            max_trees=3, max_leaves=9, min_leaf_rows=15, l1_penalty=2.0, l2_penalty=4.0
        ),
    }
    for name, model in boosted(
        make_training_df(spark, matrix, labels), "abc", **variants
    ).items():
        assert model(matrix) == pytest.approx(
            reference_booster_margins(matrix, labels, variants[name]), abs=1e-6
        ), name


def test_log_odds_match_reference_booster(spark, small):
    matrix = small[0]
    labels = (small[1] > 1).astype(float)
    params = UNREGULARIZED_SETTINGS._replace(
        max_trees=6, learning_rate=0.3, max_leaves=4, min_leaf_rows=20, l2_penalty=3.0
    )
    model = boosted(
        make_training_df(spark, matrix, labels), "abc", odds=(LogLoss(), params)
    )["odds"]
    assert model(matrix) == pytest.approx(
        reference_booster_margins(matrix, labels, params, logistic=True), abs=1e-6
    )


def test_boosting_respects_learning_rate_and_max_trees(spark):
    matrix = np.arange(40.0)[:, None] % 2
    slow_params, fast_params = (
        UNREGULARIZED_SETTINGS._replace(max_trees=n_trees, learning_rate=rate)
        for n_trees, rate in ((5, 0.2), (130, 0.5))
    )
    models = boosted(
        make_training_df(spark, matrix, 10 * matrix[:, 0]),
        "a",
        slow=slow_params,
        fast=fast_params,
    )
    assert models["slow"](matrix[:2]) == pytest.approx([5 * 0.8**5, 10 - 5 * 0.8**5])
    assert (
        models["fast"](matrix[:2]) == pytest.approx([0, 10], abs=1e-6)
        and len(models["fast"].trees) == 130
    )


def test_trees_subsample_rows_and_features(spark):
    matrix = np.random.default_rng(32).random((4000, 4))
    params = UNREGULARIZED_SETTINGS._replace(
        max_trees=12, row_share=0.7, resample_every=3, feature_share=0.5
    )
    models = boosted(
        make_training_df(spark, matrix, matrix.sum(axis=1)),
        "abcd",
        one=params,
        other=params._replace(seed=1),
    )
    sample_sizes, reseeded_sizes = (
        np.array([tree["n_rows"][0] for tree in model.trees]).reshape(4, 3)
        for model in models.values()
    )
    assert (
        (sample_sizes == sample_sizes[:, :1]).all()
        and len(set(sample_sizes[:, 0])) > 2
        and (sample_sizes != reseeded_sizes).any()
    )
    assert sample_sizes == pytest.approx(2800, abs=120)
    feature_sets = [
        frozenset(tree["feature"][~is_leaf(tree)]) for tree in models["one"].trees
    ]
    assert max(map(len, feature_sets)) == 2 and len(set(feature_sets)) > 2


def test_splits_preserve_precision_of_large_feature_values(spark):
    matrix = 1.7e9 + np.arange(600.0)[:, None] * 60
    labels = np.arange(600.0) // 451
    params = UNREGULARIZED_SETTINGS._replace(max_trees=1, learning_rate=1.0)
    model = boosted(make_training_df(spark, matrix, labels), "a", only=params)["only"]
    assert model(matrix) == pytest.approx(labels, abs=1e-6)


@pytest.fixture
def passes(monkeypatch):
    """Record the serialized size in bytes and the steps sent to the blocks on each pass over a partitioned group."""
    recorded_passes = []
    original_extend = Blocks.extend

    def record_and_extend(blocks, derive):
        if hasattr(derive, "args"):
            recorded_passes.append(
                (
                    len(cloudpickle.dumps(derive)),
                    [step for _, step in derive.args[0].values()],
                )
            )
        original_extend(blocks, derive)

    monkeypatch.setattr(Blocks, "extend", record_and_extend)
    return recorded_passes


def test_boosting_aggregates_only_smaller_child_and_payload_size_is_stable(
    spark, small, set_limit, passes
):
    set_limit(ROWS_PER_TASK, 200)
    boosted(
        make_training_df(spark, *small),
        "abc",
        only=UNREGULARIZED_SETTINGS._replace(max_trees=4, max_depth=3),
    )
    split_steps = [step for _, (step,) in passes if isinstance(step.news, Splits)]
    assert len(passes) == 13 and len(split_steps) == 8
    for splits, (smaller_child, larger_child) in split_steps:
        assert smaller_child.features.shape == (
            len(splits.nodes),
            3,
        ) and larger_child.features.shape == (len(splits.nodes), 1)
    assert passes[-1][0] < 1.01 * passes[3][0]


def test_fit_recovers_from_cache_eviction_and_cleans_up_checkpoints(
    spark, small, set_limit, monkeypatch
):
    train_df = make_training_df(spark, *small)
    params = UNREGULARIZED_SETTINGS._replace(max_trees=4, max_depth=2, row_share=0.8)
    single_task_model = boosted(train_df, "abc", only=params)["only"]
    checkpoints_before = find(spark, get_checkpoint_dir(spark), "*/rdd-*")
    original_reduce = Blocks.reduce
    monkeypatch.setattr(
        Blocks,
        "reduce",
        lambda *args, **kwargs: spark.catalog.clearCache()
        or original_reduce(*args, **kwargs),
    )
    set_limit(ROWS_PER_TASK, 200)
    distributed_model = boosted(train_df, "abc", only=params)["only"]
    assert (
        all(map(np.array_equal, single_task_model.trees, distributed_model.trees))
        and single_task_model.start == distributed_model.start
    )
    assert find(spark, get_checkpoint_dir(spark), "*/rdd-*") == checkpoints_before


@pytest.mark.parametrize(
    "change",
    [{"learning_rate": 0}, {"row_share": 1.5}, {"max_trees": 0}, {"l1_penalty": -1}],
)
def test_invalid_params_are_rejected(change):
    with pytest.raises(ValueError):
        BoostingParams(**change).check()


@pytest.fixture(scope="module")
def folded(spark, small):
    return make_training_df(spark, *small).selectExpr(
        "*", "1 AS shop", "customer_id AS draw_no", "customer_id < 40 AS held_back"
    )
