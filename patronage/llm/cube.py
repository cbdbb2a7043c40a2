"""The cube method of balanced sampling (Deville and Tillé, 2004), vectorized over many small populations.

Every unit starts with a fractional inclusion probability. A step moves the probabilities of some units along a
direction in the null space of their balancing variables, until one reaches 0 or 1. The sign of the step is chosen at
random so that every probability is unchanged in expectation. This preserves both the totals of the balancing variables
and each unit's overall inclusion probability.

Units are decided in descending order of size, so those left for the landing phase are the smallest.
"""

import numpy as np

from patronage.functions.draws import splitmix64, uniforms
from patronage.llm.execution import enumerate_runs, run_bounds

_ROUNDING_TOLERANCE = 1e-9
_MAX_ATTEMPTS = 4


def fly(
    populations: np.ndarray,
    lots: np.ndarray,
    chances: np.ndarray,
    variables: np.ndarray,
) -> np.ndarray:
    """Run the flight phase on the inclusion probabilities ``chances`` and return the updated probabilities.

    Each population is left with at most one fractional probability per balancing variable. Units must be sorted by
    population and then by descending size, which is the first variable. All randomness comes from the per-unit seeds
    in ``lots``, so a population's result does not depend on the others.
    """
    flight = _FlightPhase(populations, lots, chances)
    sizes = variables[0]
    for min_size in (
        *(2.0**power for power in range(int(sizes.max()).bit_length() - 1, -1, -1)),
        0,
    ):
        while flight.move_neighbours(sizes >= min_size, variables):
            pass
        while flight.push_largest(sizes >= min_size, variables):
            pass
    return flight.chances


def land(
    populations: np.ndarray,
    lots: np.ndarray,
    chances: np.ndarray,
    variables: np.ndarray,
) -> np.ndarray:
    """Draw a sample: run the flight phase, rerun it balancing only on size, then round the remaining probability.

    In a small population, a large unit can remain undecided after all units that could offset it are decided. If the
    total size is then off by more than half a small unit, the population is resampled and the sample with the lowest
    error is kept. The final attempts balance on size alone.
    """
    sizes = variables[0]
    starts = np.array(run_bounds(populations)[:-1])
    pop_ids = np.searchsorted(populations[starts], populations)
    tolerances = (
        sizes[starts + 3 * np.add.reduceat(sizes > 0, starts) // 4] / 2
        + _ROUNDING_TOLERANCE * sizes[starts]
    )
    sample = chances.copy()
    best_errors = np.full(len(starts), np.inf)
    for attempt, n_variables in enumerate(
        [len(variables)] * _MAX_ATTEMPTS + [1] * _MAX_ATTEMPTS
    ):
        units = np.flatnonzero((best_errors > tolerances)[pop_ids])
        if not len(units):
            break
        flight_seeds, landing_seeds = splitmix64(
            lots[units].astype(np.uint64), np.array([[2 * attempt], [2 * attempt + 1]])
        )
        flight_probs = fly(
            pop_ids[units], flight_seeds, chances[units], variables[:n_variables, units]
        )
        candidate = np.rint(
            fly(pop_ids[units], landing_seeds, flight_probs, variables[:1, units])
        )
        errors = np.abs(
            np.bincount(pop_ids[units], (candidate - chances[units]) * sizes[units])
        )[pop_ids[units]]
        improved = errors < best_errors[pop_ids[units]]
        sample[units[improved]], best_errors[pop_ids[units[improved]]] = (
            candidate[improved],
            errors[improved],
        )
    return sample


class _FlightPhase:
    def __init__(self, populations: np.ndarray, lots: np.ndarray, chances: np.ndarray):
        self.populations = populations
        self.lots = lots.astype(np.uint64)
        self.chances = _snap_probabilities(chances)

    def move_neighbours(self, eligible: np.ndarray, variables: np.ndarray) -> bool:
        """Step each run of eligible units just long enough to have a null space (Chauvet and Tillé, 2006)."""
        units = np.flatnonzero(eligible & self._undecided())
        run_length = len(variables) + 1
        counts = np.diff(run_bounds(self.populations[units]))
        pop_ids, positions = enumerate_runs(counts)
        units = units[positions < (counts - counts % run_length)[pop_ids]]
        return self._step(
            units,
            np.full(len(units) // run_length, run_length),
            self._draws(units) - 0.5,
            variables,
        )

    def push_largest(self, eligible: np.ndarray, variables: np.ndarray) -> bool:
        """Step each population's largest undecided unit, if eligible, offsetting it with all other undecided units."""
        units = np.flatnonzero(self._undecided())
        bounds = np.array(run_bounds(self.populations[units]))
        counts = np.diff(bounds)
        can_step = eligible[units[bounds[:-1]]] & (counts > len(variables))
        units = units[can_step.repeat(counts)]
        counts = counts[can_step]
        # The small random jitter determines the direction if the largest unit cannot move at all.
        return self._step(
            units,
            counts,
            (enumerate_runs(counts)[1] == 0) + 1e-6 * self._draws(units),
            variables,
        )

    def _undecided(self) -> np.ndarray:
        return (self.chances > 0) & (self.chances < 1)

    def _draws(self, units: np.ndarray) -> np.ndarray:
        self.lots[units] = splitmix64(self.lots[units], 2)
        return uniforms(self.lots[units], 1)[0]

    def _step(
        self,
        units: np.ndarray,
        counts: np.ndarray,
        proposal: np.ndarray,
        variables: np.ndarray,
    ) -> bool:
        """Move each run along the projection of ``proposal`` onto its null space. Return False if there are no runs."""
        if not len(units):
            return False
        probs = self.chances[units]
        starts = np.cumsum(counts) - counts
        # Scale by the Bernoulli standard deviation so that probabilities near 0 or 1 move least.
        scale = np.sqrt(probs * (1 - probs))
        direction = scale * _project_onto_null_space(
            proposal, scale * variables[:, units], starts, counts
        )
        with np.errstate(divide="ignore"):
            bounds = np.array([1 - probs, -probs]) / direction
        forwards, backwards = (
            np.minimum.reduceat(limit, starts)
            for limit in (bounds.max(axis=0), -bounds.min(axis=0))
        )
        step_size = np.where(
            self._draws(units[starts]) * (forwards + backwards) < backwards,
            forwards,
            -backwards,
        )
        self.chances[units] = _snap_probabilities(
            probs + step_size.repeat(counts) * direction
        )
        return True


def _project_onto_null_space(
    proposal: np.ndarray, variables: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Orthogonalize ``proposal`` against the balancing variables within each run, using Gram-Schmidt."""

    def inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.add.reduceat(left * right, starts).repeat(counts)

    def orthogonalize(vector: np.ndarray) -> np.ndarray:
        for basis_vector in basis * 2:
            vector = vector - basis_vector * inner_product(basis_vector, vector)
        return vector

    basis = []
    for variable in variables:
        residual = orthogonalize(variable)
        norm = np.sqrt(inner_product(residual, residual))
        is_independent = norm > 1e-12 * np.sqrt(inner_product(variable, variable))
        basis.append(
            np.divide(residual, norm, out=np.zeros(len(residual)), where=is_independent)
        )
    return orthogonalize(proposal)


def _snap_probabilities(chances: np.ndarray) -> np.ndarray:
    return np.where(
        np.abs(chances - np.rint(chances)) < _ROUNDING_TOLERANCE,
        np.rint(chances),
        chances,
    )
