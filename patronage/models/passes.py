"""Fit many tree models over shared blocks of rows.

Each fit runs as a generator. It yields a ``FitStep``, receives that step's condensed aggregates over all blocks in its
group, and finally returns its model. The two execution strategies give identical models because the sums are exact:

* A multi-block group takes one Spark pass per step, shared by a bounded number of concurrent fits. Each fit's per-row
  state stays in the blocks. Checkpointing it costs far more than a step, so it is done only periodically, and the
  passes in between replay the updates since the last checkpoint.
* A single-block group needs no aggregation across tasks. Its fits are distributed round-robin over tasks, each with
  its own copy of the block.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Generator, Hashable, Iterable, Mapping, Sequence
from functools import partial
from operator import getitem
from typing import Any, NamedTuple, Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from patronage.models.blocks import Block, Blocks
from patronage.models.trees import HistogramRequest
from patronage.runtime import Limit

PASS_BYTES = Limit("spark.patronage.treePassBytes", 48 << 20)

_MAX_CONCURRENT_FITS = 32
_COLUMNS_PER_FIT = 2
_TASKS_PER_CORE = 2
_PASSES_PER_CHECKPOINT = 24

# (group, fit name within the group)
FitKey = tuple[Hashable, Hashable]


class FitStep(NamedTuple):
    """The state updates since a fit's previous step (``news``) and its next histogram requests (``probes``)."""

    news: Any
    probes: Sequence[HistogramRequest]

    @property
    def n_bytes(self) -> int:
        return sum(request.n_bytes for request in self.probes)


class BlockView(Protocol):
    """A block together with one fit's state for it."""

    state: dict

    def advance(self, updates: Any) -> None: ...

    def measure(self, step: FitStep) -> Any: ...


class Fit(Protocol):
    def steps(self) -> Generator[FitStep, Any, Any]: ...

    def rows(self, block: Block, state: dict | None) -> BlockView: ...

    def condensed(self, aggregates: Any) -> Any: ...


class _CallOnUnpickle:
    """A deferred function call that unpickles as the function's result."""

    def __init__(self, func: Callable, *args: Any):
        self._call = func, args

    def __reduce__(self):
        return self._call


def tree_blocks(
    df: DataFrame, group_column: str, key_column: str, columns: Iterable[str]
) -> Blocks:
    """Partition rows into blocks, leaving small groups unsplit and reserving memory for per-row fit state."""
    return Blocks(
        df,
        group_column,
        key_column,
        columns,
        _MAX_CONCURRENT_FITS * _COLUMNS_PER_FIT,
        fill_cores=False,
    )


def run_fits(blocks: Blocks, fits: Mapping[FitKey, Fit]) -> dict[FitKey, Any]:
    """Run all fits and return their models by fit key."""
    single_block_fits = defaultdict(list)
    distributed_fits = defaultdict(list)
    for key, fit in fits.items():
        (single_block_fits if blocks.counts[key[0]] == 1 else distributed_fits)[
            key[0]
        ].append((key, fit))
    return _run_single_block_fits(blocks, single_block_fits) | _run_distributed_fits(
        blocks, distributed_fits
    )


def _run_single_block_fits(
    blocks: Blocks, fits: Mapping[Hashable, list[tuple[FitKey, Fit]]]
) -> dict:
    if not fits:
        return {}
    tasks_per_group = math.ceil(
        _TASKS_PER_CORE * blocks.spark.sparkContext.defaultParallelism / len(fits)
    )
    tasks = [
        (group, partial(_fit_on_one_block, group_fits[offset::tasks_per_group]))
        for group, group_fits in fits.items()
        for offset in range(min(tasks_per_group, len(group_fits)))
    ]
    return {
        key: model for models in blocks.share(tasks) for key, model in models.items()
    }


def _fit_on_one_block(fits: Sequence[tuple[FitKey, Fit]], block: Block) -> dict:
    models = {}
    for key, fit in fits:
        view = fit.rows(block, None)
        steps = fit.steps()
        aggregates = None
        while step := _next_step(steps, aggregates, key, models):
            view.advance(step.news)
            aggregates = fit.condensed(view.measure(step))
    return models


def _run_distributed_fits(
    blocks: Blocks, pending: Mapping[Hashable, list[tuple[FitKey, Fit]]]
) -> dict:
    models = {}
    generators = {}
    running = {}
    finished = []
    max_bytes = PASS_BYTES.of(blocks.spark)
    n_passes = 0
    # Serialise the fits once: they include all their code, which is too slow to pickle for each of thousands of passes.
    pickled_fits = _CallOnUnpickle(
        pickle.loads,
        cloudpickle.dumps(
            dict(entry for group_fits in pending.values() for entry in group_fits)
        ),
    )
    while running or any(pending.values()):
        if n_passes % _PASSES_PER_CHECKPOINT == 0:
            blocks.settle()
        n_passes += 1
        for group, queue in pending.items():
            for _ in range(
                min(
                    len(queue),
                    _MAX_CONCURRENT_FITS - sum(key[0] == group for key in running),
                )
            ):
                key, fit = queue.pop()
                generators[key] = fit.steps()
                running[key] = fit, next(generators[key])
        scheduled, n_bytes = {}, 0
        for key, (_, step) in running.items():
            if not scheduled or n_bytes + step.n_bytes <= max_bytes:
                scheduled[key], n_bytes = (
                    _CallOnUnpickle(getitem, pickled_fits, key),
                    step,
                ), n_bytes + step.n_bytes
        blocks.extend(partial(_advance_block_states, scheduled, finished))
        finalisers = {
            key: fit.condensed for key, (fit, _) in running.items() if key in scheduled
        }
        aggregates = blocks.reduce_each(
            partial(_compute_block_histograms, scheduled), finalisers, n_bytes
        )
        finished = []
        for key, (fit_ref, completed_step) in scheduled.items():
            # Drop the histogram requests: passes that replay this step need only its state updates.
            scheduled[key] = fit_ref, completed_step._replace(probes=())
            if step := _next_step(generators[key], aggregates.pop(key), key, models):
                running[key] = running[key][0], step
            else:
                finished.append(key)
                del running[key], generators[key]
    return models


def _next_step(
    steps: Generator, aggregates: Any, key: FitKey, models: dict
) -> FitStep | None:
    """Return a fit's next step. If the fit has finished, store its model in ``models`` and return None."""
    try:
        return steps.send(aggregates)
    except StopIteration as stop:
        models[key] = stop.value
        return None


def _advance_block_states(
    served: Mapping[FitKey, tuple[Fit, FitStep]], ended: Sequence[FitKey], block: Block
) -> dict:
    states = dict.fromkeys(ended)
    for key, (fit, step) in served.items():
        if key[0] == block.group:
            view = fit.rows(block, block.columns.get(key))
            view.advance(step.news)
            states[key] = view.state
    return states


def _compute_block_histograms(
    served: Mapping[FitKey, tuple[Fit, FitStep]], block: Block
) -> dict:
    group_fits = {key: served[key] for key in served if key[0] == block.group}
    return {
        key: fit.rows(block, block.columns[key]).measure(step)
        for key, (fit, step) in group_fits.items()
    }
