"""Stochastic gradient boosting (Friedman, 2002) with best-first trees, for many targets and groups at once.

Trees are added sequentially: each is fitted to the gradients of the current ensemble, on its own sample of the rows
and features. Each row's margin is cached in its block, so the cost per tree does not grow with the ensemble size.
"""

import math
from collections.abc import Collection, Generator, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from patronage.functions.draws import uniforms
from patronage.functions.expressions import SEED
from patronage.models.blocks import Block, GroupedModels
from patronage.models.histograms import (
    BINS,
    Scales,
    get_bin_codes,
    encode,
    quantize,
    compute_value_histograms,
)
from patronage.models.losses import SquaredError
from patronage.models.passes import FitStep, run_fits, tree_blocks
from patronage.models.trees import (
    NODE_DTYPE,
    TreeGrower,
    NodeAssignments,
    GrowthParams,
    Splits,
    column_leaf_values,
    decode_tree,
)

# Schema for storing a model as a single row of plain values, so that any later session can load it.
MODEL_COLUMNS = (
    "features array<string>, start double, trees array<array<"
    "struct<feature: int, threshold: double, child: int, value: double, n_rows: bigint, depth: int>>>"
)


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. After ``min_trees``, training stops if ``patience`` trees don't lower validation error.

    Each tree samples ``feature_share`` of the features, and about ``row_share`` of the rows are resampled every
    ``resample_every`` trees. ``l2_penalty`` is measured in rows. ``bins`` is per node and feature. A ``max_depth`` of
    None means no limit.
    """

    max_trees: int = 500
    learning_rate: float = 0.08
    max_leaves: int = 8
    max_depth: int | None = 3
    min_leaf_rows: int = 10
    feature_share: float = 0.7
    row_share: float = 1.0
    resample_every: int = 1
    l1_penalty: float = 0.0
    l2_penalty: float = 30.0
    bins: int = BINS
    patience: int = 20
    min_trees: int = 1
    seed: int = SEED

    def check(self) -> None:
        fractions = (self.learning_rate, self.feature_share, self.row_share)
        counts = (
            self.max_trees,
            self.max_leaves,
            self.min_leaf_rows,
            self.resample_every,
            self.patience,
        )
        if not all(0 < fraction <= 1 for fraction in fractions):
            raise ValueError(
                f"the learning rate and both shares must lie above 0 and at most at 1: {self}"
            )
        if min(counts) < 1 or min(self.l1_penalty, self.l2_penalty) < 0:
            raise ValueError(
                f"counts must be positive, and penalties not negative: {self}"
            )


@dataclass(frozen=True)
class Target:
    """A training target in SQL. Rows matching ``among`` are split into training and validation (``held_back``) sets.

    Without validation rows for early stopping, all ``max_trees`` are grown. ``groups`` restricts the groups to fit.
    """

    features: Sequence[str]
    label: str
    loss: SquaredError = field(default_factory=SquaredError)
    among: str = "true"
    held_back: str = "held_back"
    settings: BoostingParams = BoostingParams()
    groups: Collection[Hashable] | None = None

    @property
    def roles(self) -> tuple[str, str, str]:
        return self.label, self.among, self.held_back


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble. ``errors`` holds the mean validation error after 0, 1, 2, ... trees, given validation rows."""

    start: float
    trees: tuple[np.ndarray, ...] = ()
    errors: tuple[float, ...] = ()

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(matrix.T, float)
        margin = np.full(len(matrix), self.start)
        for tree in self.trees:
            margin += column_leaf_values(tree, columns)
        return margin

    def record(self, features: Sequence[str]) -> dict:
        """Serialize the model to a record matching ``MODEL_COLUMNS``."""
        return {
            "features": list(features),
            "start": self.start,
            "trees": [tree.tolist() for tree in self.trees],
        }

    @classmethod
    def of(cls, row: Row) -> "BoostedTrees":
        return cls(
            row.start,
            tuple(np.array(list(map(tuple, nodes)), NODE_DTYPE) for nodes in row.trees),
        )


def fit_boosted(
    rows: DataFrame,
    by: str,
    key: str,
    targets: Mapping[Hashable, Target],
    errors_only: Collection[Hashable] = (),
) -> dict[Hashable, GroupedModels]:
    """Fit a model per target and group of the materialized rows, skipping combinations with no training rows.

    Each model is truncated at its lowest validation error. Targets in ``errors_only`` keep the errors but no trees.
    """
    if not targets:
        return {}
    for target in targets.values():
        target.settings.check()
    features = list(
        dict.fromkeys(name for target in targets.values() for name in target.features)
    )
    distinct_roles = list(dict.fromkeys(target.roles for target in targets.values()))
    role_columns = [column for roles in distinct_roles for column in roles]
    bins = max(target.settings.bins for target in targets.values())

    def get_features_and_labels(block: Block) -> dict:
        labels = {
            roles: block.columns[roles[0]][_train_validation_masks(block, roles)[0]]
            for roles in distinct_roles
        }
        return {name: block.columns[name] for name in features} | labels

    with tree_blocks(rows, by, key, [*features, *role_columns]) as blocks:
        histograms_by_group = compute_value_histograms(blocks, get_features_and_labels)
        scales = {
            group: Scales.of([histograms[name] for name in features], bins)
            for group, histograms in histograms_by_group.items()
        }
        encode(blocks, features, scales, role_columns)
        fits = {
            (group, name): _BoostingFit(
                target,
                np.array([features.index(feature) for feature in target.features]),
                scales[group],
                float(target.loss.start(histograms[target.roles])),
                name not in errors_only,
            )
            for group, histograms in histograms_by_group.items()
            for name, target in targets.items()
            if len(histograms[target.roles].values)
            and (target.groups is None or group in target.groups)
        }
        results = run_fits(blocks, fits)
    models_by_target = {
        name: GroupedModels(target.features, {}) for name, target in targets.items()
    }
    for (group, name), fit in fits.items():
        models_by_target[name].models[group] = BoostedTrees(
            fit.start, *results[group, name]
        )
    return models_by_target


class _NextTree(NamedTuple):
    """The tree that was just completed, if any, and the index of the row sample for the next tree."""

    finished: np.ndarray | None
    sample_no: int


class _BoostingFit(NamedTuple):
    """The fit of one target in one group. ``columns`` are the indices of its features in the block's bin codes."""

    target: Target
    columns: np.ndarray
    scales: Scales
    start: float
    keeps_trees: bool

    def rows(self, block: Block, state: dict | None) -> "_BoostedRows":
        return _BoostedRows(self, block, state)

    def condensed(self, sums: list) -> list:
        """Return the sums unchanged, since histogram subtraction at the next level needs them in full."""
        return sums

    def steps(self) -> Generator[FitStep, list, tuple]:
        params = self.target.settings
        loss = self.target.loss
        growth_params = GrowthParams(
            params.max_leaves,
            params.max_depth or math.inf,
            params.min_leaf_rows,
            params.l1_penalty,
            params.l2_penalty * loss.typical_curvature(self.start),
            params.bins,
        )
        rng = np.random.default_rng(params.seed)
        n_sampled_features = math.ceil(
            round(params.feature_share * len(self.columns), 9)
        )
        trees, errors, best_n_trees = [], [], 0
        while True:
            grower = TreeGrower(
                growth_params,
                np.sort(rng.permutation(self.columns)[:n_sampled_features]),
                self.scales,
                rng,
            )
            update = _NextTree(
                trees[-1] if trees else None, len(trees) // params.resample_every
            )
            *histograms, (error_sum, n_validation) = yield FitStep(
                update, grower.probes
            )
            if n_validation:
                errors.append(float(error_sum / n_validation))
            if (
                not errors
                or len(trees) <= params.min_trees
                or errors[-1] < errors[best_n_trees]
            ):
                best_n_trees = len(trees)
            if len(trees) >= min(params.max_trees, best_n_trees + params.patience):
                break
            while splits := grower.split(histograms):
                histograms = yield FitStep(splits, grower.probes)
            trees.append(grower.tree())
            trees[-1]["value"] = params.learning_rate * trees[-1]["value"].clip(
                -loss.largest_step, loss.largest_step
            )
        retained_trees = trees[:best_n_trees] if self.keeps_trees else ()
        return tuple(
            decode_tree(tree, self.scales, self.columns) for tree in retained_trees
        ), tuple(errors[: best_n_trees + 1])


class _BoostedRows(NodeAssignments):
    def __init__(self, fit: _BoostingFit, block: Block, state: dict | None):
        super().__init__(
            block, state or {"margin": np.full(len(block.seeds), fit.start)}
        )
        self._target = fit.target
        self._weights = None
        self._drawn = (None, None)

    def advance(self, update: _NextTree | Splits) -> None:
        if isinstance(update, Splits):
            return self.descend(update)
        if update.finished is not None:
            self.state["margin"] = self.state["margin"] + column_leaf_values(
                update.finished, get_bin_codes(self.block)
            )
            self._weights = None
        self.state["sample_no"] = update.sample_no
        return self.plant()

    def sample(self) -> np.ndarray:
        params = self._target.settings
        sample_no = self.state["sample_no"]
        if params.row_share == 1:
            return self._parts[0]
        if self._drawn[0] != sample_no:
            draws = uniforms(self.block.seeds ^ params.seed, 1, sample_no)[0]
            self._drawn = sample_no, self._parts[0] & (draws < params.row_share)
        return self._drawn[1]

    def measure(self, step: FitStep) -> list:
        """Compute the histograms. At the root, also append the total validation error and the validation row count."""
        loss = self._target.loss
        margin = self.state["margin"]
        if self._weights is None:
            derivatives = loss.derivatives(self._labels, margin)
            self._weights = [
                *(quantize(values) for values in derivatives if values is not None),
                None,
            ]
        sums = [self.histograms(probe, self._weights) for probe in step.probes]
        if isinstance(step.news, _NextTree):
            validation_indices = np.flatnonzero(self._parts[1])
            sums.append(
                (
                    quantize(
                        loss.error(
                            self._labels[validation_indices], margin[validation_indices]
                        )
                    ).sum(),
                    len(validation_indices),
                )
            )
        return sums

    @cached_property
    def _labels(self) -> np.ndarray:
        return np.asarray(self.block.columns[self._target.label], float)

    @cached_property
    def _parts(self) -> tuple[np.ndarray, np.ndarray]:
        return _train_validation_masks(self.block, self._target.roles)


def _train_validation_masks(
    block: Block, roles: tuple[str, str, str]
) -> tuple[np.ndarray, np.ndarray]:
    is_eligible, is_validation = (
        block.columns[condition] != 0 for condition in roles[1:]
    )
    return is_eligible & ~is_validation, is_eligible & is_validation
