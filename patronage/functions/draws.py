"""Random draws seeded only by row key, so results are deterministic across task retries and repartitioning."""

import math

import numpy as np

# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
# Bootstrap weights are generated in batches that fit in the CPU cache. About 98% are below _SMALL_WEIGHT_LIMIT.
_WEIGHTS_PER_BATCH = 1 << 15
_SMALL_WEIGHT_LIMIT = 4


def splitmix64(state: np.ndarray, step: np.ndarray | int = 1) -> np.ndarray:
    """Advance a uint64 state by ``step`` increments and mix its bits. Distinct states give distinct outputs."""
    state = state + np.atleast_1d(step).astype(np.uint64) * np.uint64(_GAMMA)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return state


def uniforms(keys: np.ndarray, count: int, start: int = 0) -> np.ndarray:
    """Return uniform draws in (0, 1) from offset ``start`` of each 64-bit key's stream, shaped (count, len(keys))."""
    state = splitmix64(
        keys.astype(np.int64).view(np.uint64),
        np.arange(start + 1, start + count + 1)[:, None],
    )
    return ((state >> np.uint64(12)) + 0.5) / 2.0**52


def poisson_bootstrap_weights(
    keys: np.ndarray, count: int, start: int = 0
) -> np.ndarray:
    """Return each row's weight in each of ``count`` Poisson bootstrap resamples, shaped (count, len(keys))."""
    states = keys.astype(np.int64).view(np.uint64)
    weights = np.zeros((count, len(keys)), np.uint8)
    # For each CDF value, the largest state that ``uniforms`` maps to at most that value.
    bounds = (np.minimum(_POISSON_CDF, 1) * 2.0**52 - 0.5).astype(
        np.uint64
    ) << np.uint64(12) | np.uint64(0xFFF)
    steps = np.arange(start + 1, start + count + 1)[:, None]
    batch_size = _WEIGHTS_PER_BATCH // (len(keys) + 1) + 1
    for batch_start in range(0, count, batch_size):
        batch_slice = slice(batch_start, batch_start + batch_size)
        draws = splitmix64(states, steps[batch_slice]).ravel()
        batch_weights = weights[batch_slice].ravel()
        for bound in bounds[:_SMALL_WEIGHT_LIMIT]:
            batch_weights += (draws > bound).view(np.uint8)
        tail_indices = np.flatnonzero(batch_weights == _SMALL_WEIGHT_LIMIT)
        batch_weights[tail_indices] = np.searchsorted(bounds, draws[tail_indices])
    return weights.astype(float)
