"""Feature binning for histogram-based tree models.

Feature values are encoded as integer bin codes. Group-level quantiles divide the code range into equal intervals, each
mapping values linearly onto about a million codes. A node's bins cover only the codes that can reach it, so bins get
finer as a tree keeps splitting on a feature, and no subset of rows is too small to be split off.

All aggregates merge exactly across blocks, so the fitted model does not depend on how the rows are partitioned.
"""

from collections.abc import Callable, Collection, Hashable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from patronage.models.blocks import Block, Blocks

BINS = 32

_CHUNK_SIZE = 1 << 20
_MAX_BINS = 1024
_SIGNIFICANT_BITS = 11
# Break ties consistently for values at a midpoint, regardless of floating-point error from upstream sums.
_ROUNDING_OFFSET = np.pi * 1e-7
_QUANTIZATION_STEP = 2.0**-24
_CODES_KEY = ("codes",)


class ValueHistogram(NamedTuple):
    """Counts of values rounded to about three significant digits. Its size does not grow with the row count."""

    values: np.ndarray
    counts: np.ndarray
    total: float
    lowest: float
    highest: float

    @property
    def mean(self) -> float:
        return self.total / self.counts.sum()

    def quantile(self, level: float) -> float:
        return self.values[
            np.searchsorted(np.cumsum(self.counts), level * self.counts.sum())
        ]

    def knots(self, bins: int) -> np.ndarray:
        """Return the edges of at most ``bins`` intervals covering all values, one per value if cardinality allows.

        Intervals hold fewer rows in the tails, where a few customers account for much of the value.
        """
        cut_indices = np.arange(len(self.values) - 1)
        if len(self.values) > bins:
            levels = np.sin(np.pi / 2 * np.arange(1, bins) / bins) ** 2
            cdf = np.cumsum(self.counts)[:-1] / self.counts.sum()
            cut_indices = np.unique(np.searchsorted((cdf[:-1] + cdf[1:]) / 2, levels))
        inner_knots = (
            self.values[cut_indices]
            + (0.5 - _ROUNDING_OFFSET) * np.diff(self.values)[cut_indices]
        )
        padding = (
            _ROUNDING_OFFSET
            * max(self.highest - self.lowest, _QUANTIZATION_STEP * abs(self.highest))
            or _QUANTIZATION_STEP
        )
        return np.array(
            [self.lowest - padding, *inner_knots, self.highest + 2 * padding]
        )


class Scales(NamedTuple):
    """Each feature's knots, padded by repeating the last one, and its number of bin codes."""

    knots: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, histograms: Sequence[ValueHistogram], bins: int) -> "Scales":
        if not 2 <= bins <= _MAX_BINS:
            raise ValueError(f"bins must lie between 2 and {_MAX_BINS}")
        feature_knots = [histogram.knots(bins) for histogram in histograms]
        padded = np.array(
            [
                np.pad(knots, (0, bins + 2 - len(knots)), "edge")
                for knots in feature_knots
            ]
        )
        return cls(
            padded,
            np.array(
                [(len(knots) - 1) * _CHUNK_SIZE for knots in feature_knots], np.int32
            ),
        )

    def codes(self, feature: int, values: np.ndarray) -> np.ndarray:
        knot_codes = np.arange(0, self.sizes[feature] + 1, _CHUNK_SIZE)
        return (
            np.ceil(
                np.interp(values, self.knots[feature, : len(knot_codes)], knot_codes)
            ).astype(np.int32)
            - 1
        )

    def thresholds(self, features: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Convert codes to thresholds. A value exceeds its threshold if and only if its code exceeds the given one."""
        interval, offset = np.divmod(codes.astype(np.int64) + 1, _CHUNK_SIZE)
        start = self.knots[features, interval]
        end = self.knots[features, interval + 1]
        return start + (end - start) * offset / _CHUNK_SIZE


def compute_value_histograms(
    blocks: Blocks, get_values: Callable[[Block], Mapping]
) -> dict[Hashable, dict[Hashable, ValueHistogram]]:
    """Compute per-group histograms of the named arrays that ``get_values`` extracts from each block, in one pass."""

    def build_histogram(values: np.ndarray) -> tuple:
        mantissas, exponents = np.frexp(values)
        rounded = np.ldexp(
            np.rint(np.ldexp(mantissas, _SIGNIFICANT_BITS) + _ROUNDING_OFFSET),
            exponents - _SIGNIFICANT_BITS,
        )
        bounds = values.min(initial=np.inf), values.max(initial=-np.inf)
        return *np.unique(rounded, return_counts=True), quantize(values).sum(), *bounds

    def merge_histograms(left: tuple, right: tuple) -> tuple:
        return (
            *merge_value_counts(left[:2], right[:2]),
            left[2] + right[2],
            min(left[3], right[3]),
            max(left[4], right[4]),
        )

    totals = blocks.reduce(
        lambda block: {
            name: build_histogram(values) for name, values in get_values(block).items()
        },
        lambda left, right: {
            name: merge_histograms(left[name], right[name]) for name in left
        },
    )
    return {
        group: {name: ValueHistogram(*stats) for name, stats in group_stats.items()}
        for group, group_stats in totals.items()
    }


def merge_value_counts(
    *value_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge several (distinct values, counts) pairs, summing the counts of equal values."""
    values, counts = map(np.concatenate, zip(*value_counts))
    distinct, inverse = np.unique(values, return_inverse=True)
    return distinct, np.bincount(inverse, counts)


def encode(
    blocks: Blocks,
    features: Sequence[str],
    scales: Mapping[Hashable, Scales],
    keep_columns: Collection[str],
) -> None:
    """Encode the blocks' features as bin codes (see ``get_bin_codes``), dropping raw values not in ``keep_columns``.

    Every pass transfers the whole block to its task, so retained 0/1 columns are downcast to one byte per row.
    """

    def encode_block(block: Block) -> dict:
        codes = [
            scales[block.group].codes(index, block.columns[name])
            for index, name in enumerate(features)
        ]
        raw_columns = {name: block.columns[name] for name in keep_columns}
        flags = {
            name: values.astype(np.uint8)
            for name, values in raw_columns.items()
            if np.isin(values, (0, 1)).all()
        }
        return (
            {name: None for name in features if name not in keep_columns}
            | flags
            | {_CODES_KEY: np.array(codes)}
        )

    blocks.extend(encode_block)


def get_bin_codes(block: Block) -> np.ndarray:
    """Return the features x rows matrix of bin codes shared by all models of a block."""
    return block.columns[_CODES_KEY]


def quantize(values: np.ndarray) -> np.ndarray:
    """Round values to a fixed-point grid of about seven decimals, so that sums do not depend on summation order."""
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
