"""Regression trees grown from histograms aggregated over blocks of rows.

``TreeGrower`` chooses splits using only the aggregated histograms. ``NodeAssignments`` works on a single block: it
assigns each row to a node and computes the requested histograms. At each level, the grower sends its new ``Splits``
to the blocks and receives their histograms.

A tree is an array of ``NODE_DTYPE``, root first. A row goes to ``child + 1`` if its feature exceeds the threshold, and
otherwise to ``child``. A leaf's ``child`` is its own index.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from patronage.models.blocks import Block
from patronage.models.histograms import BINS, Scales, get_bin_codes

NODE_DTYPE = np.dtype(
    [
        ("feature", "i2"),
        ("threshold", "f8"),
        ("child", "i4"),
        ("value", "f8"),
        ("n_rows", "i8"),
        ("depth", "i2"),
    ]
)

# Gains below this fraction of a node's own score are treated as rounding error.
_EPSILON = 1e-12
_MAX_SUMS = 3
# With few splits, one full-column comparison per split is cheaper than a per-row feature lookup.
_SMALL_TREE_MAX_SPLITS = 24
# With few rows, per-call overhead dominates, so all features are aggregated at once.
_FEW_ROWS = 2000
# Minimum rows per cell to aggregate two features into one joint histogram and take its marginals.
_JOINT_CELL_ROWS = 3


class GrowthParams(NamedTuple):
    """Stopping criteria and leaf regularisation. If set, ``node_features`` is how many features each node samples."""

    max_leaves: float = math.inf
    max_depth: float = math.inf
    min_leaf_rows: int = 1
    l1_penalty: float = 0.0
    l2_penalty: float = 0.0
    bins: int = BINS
    node_features: int | None = None

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        """Return the Newton step for the given negative gradient and Hessian sums."""
        return self._pulls(sums) / (sums[1] + (self.l2_penalty + _EPSILON))

    def scores(self, sums: np.ndarray) -> np.ndarray:
        """Return the loss reduction of the Newton step; for squared error, the reduction in the sum of squares."""
        return self._pulls(sums) ** 2 / (sums[1] + (self.l2_penalty + _EPSILON))

    def _pulls(self, sums: np.ndarray) -> np.ndarray:
        return (
            sums[0] - sums[0].clip(-self.l1_penalty, self.l1_penalty)
            if self.l1_penalty
            else sums[0]
        )


class Splits(NamedTuple):
    """The splits at one tree level. Nodes are indexed per level, and split ``i`` has children ``2i`` and ``2i + 1``."""

    width: int
    nodes: np.ndarray
    features: np.ndarray
    last_codes: np.ndarray


class HistogramRequest(NamedTuple):
    """Histograms to compute for a level of ``width`` nodes, with bins of ``2 ** shift`` codes starting at ``low``."""

    width: int
    nodes: np.ndarray
    features: np.ndarray
    low: np.ndarray
    shift: np.ndarray
    bins: int

    @property
    def n_bytes(self) -> int:
        return self.features.size * self.bins * _MAX_SUMS * 8


class Choices(NamedTuple):
    """The best split of each open node, as determined by its histograms. The last axis indexes the nodes.

    ``bounds`` holds the half-open range of bins occupied by the left child, followed by that of the right child.
    """

    totals: np.ndarray
    gains: np.ndarray
    candidates: np.ndarray
    left_sums: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, histograms: np.ndarray, params: GrowthParams) -> "Choices":
        cumulative = histograms.cumsum(axis=-1)
        totals = cumulative[:, :, 0, -1].copy()
        gains, candidates, split_bins = _find_best_splits(cumulative, totals, params)
        nodes = np.arange(len(gains))
        left_sums = cumulative[:, nodes, candidates, split_bins]
        counts = cumulative[-1, nodes, candidates]
        first_bin = (counts == 0).sum(axis=1)
        last_bin = (counts < counts[:, -1:]).sum(axis=1)
        bounds = (
            first_bin,
            split_bins + 1,
            (counts <= left_sums[-1, :, None]).sum(axis=1),
            last_bin + 1,
        )
        return cls(totals, gains, candidates, left_sums, np.array(bounds))


class TreeGrower:
    """Grows one tree best-first (leaf-wise), always splitting the leaf with the largest loss reduction.

    Evaluating one split at a time would cost a pass per leaf. Instead, each level splits every node that best-first
    order could still reach, and splits later displaced by better ones are pruned. This gives the same tree in one pass
    per level. Unless features are sampled per node, histograms are computed only for the smaller child of a split. The
    larger child's come from histogram subtraction, except for the split feature, where both children have finer bins
    than their parent.
    """

    def __init__(
        self,
        params: GrowthParams,
        features: np.ndarray,
        scales: Scales,
        random: np.random.Generator,
    ):
        self._rules = params
        self._features = features
        self._random = random
        self._nodes = np.zeros(0, NODE_DTYPE)
        self._gains = np.zeros(0)
        self._low = np.zeros((1, len(features)), np.int32)
        self._high = scales.sizes[None, features]
        self._parents = None
        self._ask_for(np.arange(1))

    def split(self, aggregates: Sequence[np.ndarray]) -> Splits | None:
        """Split the current level using the histograms requested in ``probes``.

        Return the new splits and update ``probes``, or return None if the tree is complete.
        """
        histograms = self._completed(*aggregates)
        return self.follow(Choices.of(histograms, self._rules), histograms)

    def follow(
        self, choices: Choices, histograms: np.ndarray | None = None
    ) -> Splits | None:
        """Like ``split``, but with precomputed best splits. Per-node feature sampling needs no ``histograms``."""
        params, totals = self._rules, choices.totals
        if not len(self._nodes):
            self._add_leaves(totals, 0)
        node_ids = len(self._nodes) - len(self._low) + self._open
        self._gains[node_ids] = choices.gains
        reachable = np.zeros(len(self._nodes), bool)
        reachable[self._best_first()] = True
        selected = np.flatnonzero(reachable[node_ids])
        if not len(selected):
            return None

        nodes = self._open[selected]
        node_ids = node_ids[selected]
        left_sums = choices.left_sums[:, selected]
        split_columns = self._candidates[selected, choices.candidates[selected]]
        low = self._low[nodes, split_columns]
        high = self._high[nodes, split_columns]
        last_codes, child_ranges = _split_code_ranges(
            choices.bounds[:, selected], low, high, params.bins
        )
        splits = Splits(
            len(self._low), nodes, self._features[split_columns], last_codes
        )

        left_children = 2 * np.arange(len(nodes))
        depth = self._nodes["depth"][-1] + 1
        self._nodes["feature"][node_ids], self._nodes["threshold"][node_ids] = (
            splits.features,
            splits.last_codes,
        )
        self._nodes["child"][node_ids] = len(self._nodes) + left_children
        sums = np.stack([left_sums, totals[:, selected] - left_sums], axis=-1).reshape(
            len(left_sums), -1
        )
        self._add_leaves(sums, depth)
        self._low, self._high = self._low[nodes.repeat(2)], self._high[nodes.repeat(2)]
        for side, (low, high) in enumerate(child_ranges):
            (
                self._low[left_children + side, split_columns],
                self._high[left_children + side, split_columns],
            ) = (low, high)

        splittable = sums[-1] >= 2 * params.min_leaf_rows
        if depth >= params.max_depth or not splittable.any():
            return None
        if params.node_features:
            self._ask_for(np.flatnonzero(splittable))
        else:
            larger_children = left_children + (
                sums[-1, left_children + 1] > sums[-1, left_children]
            )
            active = splittable[larger_children]
            self._ask_for_siblings_of(
                larger_children[active],
                split_columns[active],
                histograms[:, selected[active]],
            )
        return splits

    def tree(self) -> np.ndarray:
        """Return the finished tree, with thresholds expressed as bin codes."""
        split_nodes = self._best_first()
        retained_nodes = np.append(
            0, self._nodes["child"][split_nodes, None] + np.arange(2)
        )
        new_indices = np.empty(len(self._nodes), int)
        new_indices[retained_nodes] = np.arange(len(retained_nodes))
        tree = self._nodes[retained_nodes]
        tree["child"] = np.arange(len(retained_nodes))
        tree["child"][new_indices[split_nodes]] = 1 + 2 * np.arange(len(split_nodes))
        leaves = is_leaf(tree)
        tree["feature"][leaves], tree["threshold"][leaves] = self._features[0], np.inf
        return tree

    def _best_first(self) -> np.ndarray:
        """Return the nodes that best-first growth would split, given the gains known so far."""
        nodes_with_gain = np.flatnonzero(self._gains)
        if len(nodes_with_gain) < self._rules.max_leaves:
            return nodes_with_gain
        gains = self._gains.tolist()
        children = self._nodes["child"].tolist()
        split_nodes, frontier = [], [(-gains[0], 0)]
        while len(split_nodes) + 1 < self._rules.max_leaves:
            _, node = heapq.heappop(frontier)
            split_nodes.append(node)
            for child in (
                (children[node], children[node] + 1) if children[node] != node else ()
            ):
                if gains[child]:
                    heapq.heappush(frontier, (-gains[child], child))
        return np.array(split_nodes, int)

    def _add_leaves(self, sums: np.ndarray, depth: int) -> None:
        n_existing = len(self._nodes)
        nodes = np.zeros(n_existing + sums.shape[1], NODE_DTYPE)
        nodes[:n_existing], leaves = self._nodes, nodes[n_existing:]
        leaves["child"], leaves["depth"] = np.arange(n_existing, len(nodes)), depth
        leaves["value"], leaves["n_rows"] = self._rules.leaf_values(sums), sums[-1]
        self._nodes, self._gains = nodes, np.concatenate(
            [self._gains, np.zeros(len(leaves))]
        )

    def _ask_for(self, nodes: np.ndarray) -> None:
        shape = (len(nodes), len(self._features))
        n_sampled = self._rules.node_features
        self._candidates = (
            self._random.random(shape).argsort()[:, :n_sampled].copy()
            if n_sampled
            else np.indices(shape)[1]
        )
        self._open, self.probes = nodes, [self._probe(nodes, self._candidates)]

    def _ask_for_siblings_of(
        self,
        larger_children: np.ndarray,
        split_columns: np.ndarray,
        parents: np.ndarray,
    ) -> None:
        self._ask_for(larger_children ^ 1)
        self.probes.append(self._probe(larger_children, split_columns[:, None]))
        self._open, self._candidates = np.concatenate(
            [self._open, larger_children]
        ), self._candidates.repeat(2, axis=0)
        self._parents = parents, split_columns

    def _probe(self, nodes: np.ndarray, columns: np.ndarray) -> HistogramRequest:
        low = self._low[nodes[:, None], columns]
        high = self._high[nodes[:, None], columns]
        bins = self._rules.bins
        return HistogramRequest(
            len(self._low),
            nodes,
            self._features[columns],
            low,
            _bin_shifts(low, high, bins),
            bins,
        )

    def _completed(
        self, histograms: np.ndarray, split_feature_histograms: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the histograms of all open nodes, indexed by statistic, node, candidate feature and bin."""
        if split_feature_histograms is None:
            return histograms
        parents, split_columns = self._parents
        sibling_histograms = parents - histograms
        sibling_histograms[:, np.arange(len(split_columns)), split_columns] = (
            split_feature_histograms[:, :, 0]
        )
        return np.concatenate([histograms, sibling_histograms], axis=1)


class NodeAssignments:
    """Assigns one block's rows to the nodes of a growing tree. ``state`` must persist with the block between passes.

    Only the tree's splits are stored. Rows are routed through them lazily, when a histogram is requested.
    """

    def __init__(self, block: Block, state: dict | None):
        self.block, self.state = block, dict(state or {})
        self._nodes, self._depth = None, 0

    def sample(self) -> np.ndarray:
        """Return a boolean mask of the rows in this tree's training sample."""
        raise NotImplementedError

    def plant(self) -> None:
        """Start a new tree."""
        self.state["levels"], self._nodes, self._depth = (), None, 0

    def descend(self, splits: Splits) -> None:
        """Record a level's splits. Rows in the split nodes move to their children; all others have reached a leaf."""
        self.state["levels"] += (tuple(splits),)

    def histograms(
        self, request: HistogramRequest, weights: Sequence[np.ndarray | float | None]
    ) -> np.ndarray:
        """Sum each weight by node, feature and bin; None gives every row a weight of 1.

        The first weight is the negative gradient, the second is the Hessian, and the last counts the rows. For a
        scalar Hessian, the sums are derived from the row counts.
        """
        if isinstance(weights[1], float):
            gradient_sums, counts = self.histograms(request, [weights[0], weights[-1]])
            return np.array([gradient_sums, weights[1] * counts, counts])
        codes, (n_nodes, n_features) = get_bin_codes(self.block), request.features.shape
        row_indices, node = _select_node_rows(self._current_nodes(), request)
        weights = [
            None if weight is None else _take_unchecked(weight, row_indices)
            for weight in weights
        ]
        if len(row_indices) <= _FEW_ROWS:
            bins = codes.take(
                (request.features * codes.shape[1]).take(node, axis=0)
                + row_indices[:, None]
            )
            bins -= request.low.take(node, axis=0)
            bins >>= request.shift.take(node, axis=0)
            n_cells = request.features.size * request.bins
            cells = (
                np.arange(0, n_cells, request.bins)
                .reshape(-1, n_features)
                .take(node, axis=0)
                + bins
            ).ravel()
            repeated_weights = (
                None if weight is None else weight.repeat(n_features)
                for weight in weights
            )
            sums = np.array(
                [np.bincount(cells, weight, n_cells) for weight in repeated_weights],
                float,
            )
            return sums.reshape(len(weights), n_nodes, n_features, request.bins)

        sums = np.empty((len(weights), n_nodes, n_features, request.bins))
        node_offsets = (node * request.bins).astype(np.int32)
        pair_features = len(row_indices) >= _JOINT_CELL_ROWS * n_nodes * request.bins**2
        feature_bins = enumerate(_bins_by_feature(codes, row_indices, node, request))
        for index, cells in feature_bins:
            cells += node_offsets
            if pair_features and index + 1 < n_features:
                cells *= request.bins
                cells += next(feature_bins)[1]
                joint = _weighted_histograms(
                    cells, weights, n_nodes, request.bins, request.bins
                )
                sums[:, :, index], sums[:, :, index + 1] = np.einsum(
                    "wnab->wna", joint
                ), np.einsum("wnab->wnb", joint)
            else:
                sums[:, :, index] = _weighted_histograms(
                    cells, weights, n_nodes, request.bins
                )
        return sums

    def _current_nodes(self) -> np.ndarray:
        """Return each row's 1-based node index in the last level, or 0 if the row is not in that level."""
        if self._nodes is None:
            self._nodes = self.sample().view(np.uint8)
        for level in self.state["levels"][self._depth :]:
            self._nodes, self._depth = (
                _route_to_children(
                    self._nodes, Splits(*level), get_bin_codes(self.block)
                ),
                self._depth + 1,
            )
        return self._nodes


def is_leaf(tree: np.ndarray) -> np.ndarray:
    return tree["child"] == np.arange(len(tree))


def leaf_values(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the predicted leaf value for each row of a row-major matrix."""
    features = tree["feature"].astype(np.intp)
    children = tree["child"].astype(np.intp)
    thresholds = tree["threshold"].copy()
    row_offsets = np.arange(len(matrix)) * matrix.shape[1]
    nodes = np.zeros(len(matrix), np.intp)
    for _ in range(tree["depth"].max()):
        goes_right = matrix.take(row_offsets + features.take(nodes)) > thresholds.take(
            nodes
        )
        nodes = children.take(nodes) + goes_right
    return tree["value"].take(nodes)


def column_leaf_values(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Like ``leaf_values``, for a features x rows matrix. Small trees use one full-column comparison per split."""
    internal_nodes = np.flatnonzero(~is_leaf(tree))
    if len(internal_nodes) > _SMALL_TREE_MAX_SPLITS * tree["depth"].max():
        return leaf_values(tree, np.ascontiguousarray(columns.T))
    nodes = np.zeros(columns.shape[1], np.min_scalar_type(len(tree)))
    splits = tree[internal_nodes]
    child_offsets = (splits["child"] - internal_nodes).astype(nodes.dtype)
    thresholds = splits["threshold"].astype(columns.dtype)
    for node, feature, threshold, offset in zip(
        internal_nodes.tolist(), splits["feature"].tolist(), thresholds, child_offsets
    ):
        nodes += (nodes == node).view(np.uint8) * (
            (columns[feature] > threshold).view(np.uint8) + offset
        )
    return _take_unchecked(tree["value"], nodes)


def decode_tree(tree: np.ndarray, scales: Scales, features: np.ndarray) -> np.ndarray:
    """Convert thresholds from bin codes to feature values, and reindex features by their position in ``features``."""
    decoded = tree.copy()
    is_internal = ~is_leaf(tree)
    feature_positions = np.zeros(len(scales.sizes), int)
    feature_positions[features] = np.arange(len(features))
    decoded["threshold"][is_internal] = scales.thresholds(
        tree["feature"][is_internal], tree["threshold"][is_internal]
    )
    decoded["feature"] = feature_positions[tree["feature"]] * is_internal
    return decoded


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Take values at indices known to be valid; bounds checking would cost more than the lookup."""
    return values.take(places, mode="clip")


def _bins_by_feature(
    codes: np.ndarray,
    row_indices: np.ndarray,
    node: np.ndarray,
    request: HistogramRequest,
) -> Iterator[np.ndarray]:
    """For each requested feature, yield the bin index of every selected row within its node."""
    fields = request.features.T, request.low.T, request.shift.T
    same_across_nodes = zip(
        *((field == field[:, :1]).all(axis=1).tolist() for field in fields)
    )
    for features, low, shift, (same_feature, same_low, same_shift) in zip(
        *fields, same_across_nodes
    ):
        if same_feature:
            bins = _take_unchecked(codes[features[0]], row_indices)
        else:
            bins = _take_unchecked(
                codes, _take_unchecked(features * codes.shape[1], node) + row_indices
            )
        bins -= low[0] if same_low else _take_unchecked(low, node)
        bins >>= shift[0] if same_shift else _take_unchecked(shift, node)
        yield bins


def _weighted_histograms(
    cells: np.ndarray, weights: Sequence[np.ndarray | None], *shape: int
) -> np.ndarray:
    """Sum each weight by flat cell index into a histogram of the given shape."""
    cells = cells.astype(np.intp)
    return np.array(
        [np.bincount(cells, weight, math.prod(shape)) for weight in weights], float
    ).reshape(-1, *shape)


def _select_node_rows(
    nodes: np.ndarray, selection: Splits | HistogramRequest
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows in the selected nodes, and the position of each row's node in ``selection.nodes``."""
    if len(selection.nodes) == 1:
        row_indices = np.flatnonzero(nodes == selection.nodes.item() + 1)
        return row_indices, np.zeros(len(row_indices), np.intp)
    position_by_node = np.full(selection.width + 1, -1)
    position_by_node[selection.nodes + 1] = np.arange(len(selection.nodes))
    positions = _take_unchecked(position_by_node, nodes)
    row_indices = np.flatnonzero(positions >= 0)
    return row_indices, _take_unchecked(positions, row_indices)


def _route_to_children(
    nodes: np.ndarray, splits: Splits, codes: np.ndarray
) -> np.ndarray:
    """Return each row's node index in the next level. Both input and output indices are 1-based."""
    children = np.zeros(len(nodes), np.min_scalar_type(2 * len(splits.nodes)))
    if len(splits.nodes) <= min(_SMALL_TREE_MAX_SPLITS, len(nodes) // _FEW_ROWS):
        for split_index, (node, feature, last_code) in enumerate(
            zip(*(field.tolist() for field in splits[1:]))
        ):
            goes_right = (codes[feature] > last_code).view(np.uint8)
            children += (nodes == node + 1).view(np.uint8) * (
                goes_right + (2 * split_index + 1)
            )
    else:
        row_indices, split_indices = _select_node_rows(nodes, splits)
        row_codes = _take_unchecked(
            codes,
            _take_unchecked(splits.features * codes.shape[1], split_indices)
            + row_indices,
        )
        children[row_indices] = (
            2 * split_indices
            + 1
            + (row_codes > _take_unchecked(splits.last_codes, split_indices))
        )
    return children


def _bin_shifts(low: np.ndarray, high: np.ndarray, bins: int) -> np.ndarray:
    """Return the smallest shifts such that ``bins`` bins of width ``2 ** shift`` cover the codes in ``[low, high)``."""
    return np.frexp((high - low - 1) // bins)[1]


def _split_code_ranges(
    bounds: np.ndarray, low: np.ndarray, high: np.ndarray, bins: int
) -> tuple[np.ndarray, list]:
    """Convert ``Choices.bounds`` to the last code that goes left and the code range of each child.

    If there is a gap between the children, its midpoint is the best threshold estimate for unseen rows.
    """
    left_low, left_high, right_low, right_high = low + (
        bounds << _bin_shifts(low, high, bins)
    )
    return (left_high + right_low) // 2 - 1, [
        (left_low, left_high),
        (right_low, np.minimum(right_high, high)),
    ]


def _find_best_splits(
    left_sums: np.ndarray, totals: np.ndarray, params: GrowthParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best gain (0 if no split helps), its candidate feature and the last bin that goes left."""
    right_sums = totals[:, :, None, None] - left_sums
    scores = params.scores(left_sums)
    scores += params.scores(right_sums)
    scores *= np.minimum(left_sums[-1], right_sums[-1]) >= params.min_leaf_rows
    scores = scores.reshape(len(scores), -1)
    best_indices = scores.argmax(axis=1)
    parent_scores = params.scores(totals)
    gains = scores[np.arange(len(best_indices)), best_indices] - parent_scores
    return gains * (gains > _EPSILON * parent_scores), *np.divmod(
        best_indices, params.bins
    )
