"""Tests that the columnar code paths for large blocks match the row-wise paths."""

import tracemalloc

import numpy as np
import pytest

from patronage.functions import draws
from patronage.models import boosting, histograms, passes, trees
from patronage.models.blocks import Block
from patronage.models.losses import LogLoss, PinballLoss

N_ROWS = 20_000


def fit_trees(loss=LogLoss(), **params):
    rng = np.random.default_rng(41)
    codes = rng.integers(0, 1 << 20, (4, N_ROWS), np.int32)
    labels = np.sin(codes[0] / 5e4) + np.cos(codes[1] / 9e4) > rng.normal(size=N_ROWS)
    columns = {"y": labels * 1.0, "true": np.ones(N_ROWS), "false": np.zeros(N_ROWS)}
    target = boosting.Target(
        "abcd",
        "y",
        loss,
        "true",
        "false",
        boosting.BoostingParams(row_share=0.8, **params),
    )
    scales = histograms.Scales(
        np.tile([0.0, 1.0, 1.0], (4, 1)), np.full(4, 1 << 20, np.int32)
    )
    fit = boosting._BoostingFit(target, np.arange(4), scales, 0.0, True)
    block = Block("all", np.arange(N_ROWS), columns | {histograms._CODES_KEY: codes})
    return passes._fit_on_one_block([("only", fit)], block)["only"][0]


@pytest.mark.parametrize("max_leaves", [1, 8, 150, 900])
def test_trees_and_leaf_values_match_across_code_paths(monkeypatch, max_leaves):
    ensembles = []
    for row_threshold in (1, 2 * N_ROWS):
        monkeypatch.setattr(trees, "_FEW_ROWS", row_threshold)
        ensembles.append(
            fit_trees(
                max_trees=3,
                max_leaves=max_leaves,
                max_depth=12,
                min_leaf_rows=2,
                l2_penalty=0.0,
            )
        )
    assert len(ensembles[0]) == 3 and all(map(np.array_equal, *ensembles))
    matrix = np.random.default_rng(42).random((500, 4))
    for tree in ensembles[0]:
        assert np.array_equal(
            trees.column_leaf_values(tree, matrix.T), trees.leaf_values(tree, matrix)
        )


def test_row_sample_is_drawn_once_per_resample_interval(monkeypatch):
    sample_ids = []
    monkeypatch.setattr(
        boosting,
        "uniforms",
        lambda *args: sample_ids.append(args[-1]) or draws.uniforms(*args),
    )
    fit_trees(max_trees=5, resample_every=3)
    assert sample_ids == [0, 1]


def test_bootstrap_weights_match_inverse_poisson_cdf():
    keys = np.arange(-500, N_ROWS)
    expected = np.searchsorted(draws._POISSON_CDF, draws.uniforms(keys, 3, 7))
    assert np.array_equal(draws.poisson_bootstrap_weights(keys, 3, 7), expected)
    assert draws.poisson_bootstrap_weights(keys[:0], 3).shape == (3, 0)


def test_large_blocks_are_aggregated_once_per_feature_pair(monkeypatch):
    scans, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: scans.append(len(args[0])) or original_bincount(*args),
    )
    fit_trees(max_trees=1, max_depth=1, feature_share=1.0)
    n_roots, n_sums, n_pairs = 2, 3, 2
    assert len(scans) == n_roots * n_sums * n_pairs


def test_constant_hessian_skips_per_row_aggregation(monkeypatch):
    class PerRowHessianLoss(PinballLoss):
        def derivatives(self, labels, margin):
            gradient, hessian = super().derivatives(labels, margin)
            return gradient, np.full(len(gradient), hessian)

    scans, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: scans.append(len(args[0])) or original_bincount(*args),
    )
    constant_hessian_trees = fit_trees(PinballLoss(0.9), max_trees=3)
    n_scans = len(scans)
    scans.clear()
    assert all(
        map(
            np.array_equal,
            constant_hessian_trees,
            fit_trees(PerRowHessianLoss(0.9), max_trees=3),
        )
    )
    assert 3 * n_scans == 2 * len(scans)


def test_bootstrap_peak_memory_stays_close_to_output_size():
    keys = np.arange(2048)
    tracemalloc.start()
    weights = draws.poisson_bootstrap_weights(keys, 1000, 5)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1.25 * weights.nbytes
    assert np.array_equal(
        weights, np.searchsorted(draws._POISSON_CDF, draws.uniforms(keys, 1000, 5))
    )
