"""Spark primitives shared by all models: aggregating statistics for training and scoring rows with fitted models.

Studies fit dozens of models, one per window, feature set, fold and stage. Fitting them separately would scan the
customer data once per model and iteration. Instead, rows are shuffled once into numeric blocks of bounded size, and
each pass computes the statistics for all models together. The data sent from the executors scales with model size
rather than row count.
"""

import gc
import math
import pickle
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from patronage.functions.expressions import array_of, map_lookup, aliased_columns
from patronage.runtime import ROWS_PER_TASK, release_rdd_checkpoint, get_checkpoint_dir

# Constant grouping expression for models fitted on all rows.
GLOBAL_GROUP = "'everyone'"

# Below these sizes, scheduling overhead outweighs the benefit of more blocks. A group's partial results are merged up
# to _FAN_IN at a time, limited by _MAX_MERGE_BYTES per task and _MAX_COLLECT_BYTES on the driver.
_MIN_BLOCK_ROWS = 1000
_MIN_SHARED_BLOCK_ROWS = 20_000
_MAX_VALUES_PER_BLOCK = 1 << 23
_MAX_BLOCKS_PER_TASK = 8
_FAN_IN = 32
_MAX_MERGE_BYTES = 384 << 20
_MAX_COLLECT_BYTES = 32 << 20
# Spark automatically broadcasts much larger closures and only releases them when the driver runs garbage collection.
_MAX_INLINE_BYTES = 512 << 10
# Blocks are stored in chunks because a single large record would be copied in full several times on every pass.
_CHUNK_BYTES = 1 << 20
# Each block is passed from Spark SQL to the RDD as one row with its block ID and serialized content.
_PAYLOAD_SCHEMA = "number int, content binary"


class Block(NamedTuple):
    """A random subset of one group's rows. Columns are keyed by SQL expression; ``seeds`` are hashed row keys."""

    group: Hashable
    seeds: np.ndarray
    columns: Mapping[Hashable, np.ndarray]

    def matrix(self, names: Sequence[str]) -> np.ndarray:
        return np.array([self.columns[name] for name in names]).T


class GroupedModels(NamedTuple):
    """One model per group. Each model maps a rows x features matrix to one value, or ``width`` values, per row."""

    features: Sequence[str]
    models: Mapping[Hashable, Callable[[np.ndarray], np.ndarray]]
    width: int | None = None


class BroadcastModels(Mapping):
    """Large models keyed by group. Each is released from driver memory once broadcast and reloaded on lookup."""

    def __init__(self):
        self.shipped = {}

    def ship(self, spark: SparkSession, models: Mapping[Hashable, Callable]) -> None:
        self.shipped |= {
            group: spark.sparkContext.broadcast(_SelfContainedList([model]))
            for group, model in models.items()
        }

    def __getitem__(self, group: Hashable) -> Callable:
        return self.shipped[group].value[0]

    def __iter__(self) -> Iterator[Hashable]:
        return iter(self.shipped)

    def __len__(self) -> int:
        return len(self.shipped)


def add(left: Any, right: Any) -> Any:
    """Recursively add two identically shaped structures of dicts, lists, tuples and arrays."""
    if isinstance(left, dict):
        return {key: add(value, right[key]) for key, value in left.items()}
    if isinstance(left, (list, tuple)):
        return [add(*pair) for pair in zip(left, right)]
    return left + right


class Blocks:
    """Context manager that evaluates SQL expressions over materialized rows and caches the results as blocks.

    Groups are low-cardinality keys, such as windows, with one model each. Nulls are treated as 0. Rows are assigned
    to blocks deterministically by ``key``, so blocks are recomputed identically after executor loss. Block sizing
    reserves space for ``n_added`` columns from ``extend``.

    With ``fill_cores``, blocks are shrunk below the size limit until every core has one. Otherwise, groups that fit
    in one block are not split, and each task processes several blocks to reduce the number of task waves per pass.
    Larger groups are split to fill those waves.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: str,
        key: str,
        columns: Iterable[str],
        n_added: int = 0,
        fill_cores: bool = True,
    ):
        spark = rows.sparkSession
        names = list(dict.fromkeys(columns))
        n_cores = spark.sparkContext.defaultParallelism
        self.sizes = dict(sorted(rows.groupBy(expr(by)).count().collect()))
        target_block_rows = sum(self.sizes.values()) / (n_cores if fill_cores else 1)
        max_block_rows = min(
            ROWS_PER_TASK.of(spark), _MAX_VALUES_PER_BLOCK // (len(names) + n_added)
        )
        block_counts = {
            group: max(
                math.ceil(size / max_block_rows),
                int(size / max(target_block_rows, _MIN_BLOCK_ROWS)),
            )
            for group, size in self.sizes.items()
        }
        n_blocks = max(sum(block_counts.values()), 1)
        n_waves = math.ceil(n_blocks / (n_cores * _MAX_BLOCKS_PER_TASK))
        blocks_per_task = 1 if fill_cores else math.ceil(n_blocks / (n_cores * n_waves))
        if not fill_cores:
            block_counts = _allocate_extra_blocks(
                block_counts, self.sizes, n_cores * n_waves * blocks_per_task
            )
        block_groups = [
            group for group, count in block_counts.items() for _ in range(count)
        ]
        first_block_sql = map_lookup(
            by, {group: block_groups.index(group) for group in block_counts}, "0"
        )
        block_id_sql = f"{first_block_sql} + int(pmod(xxhash64({key}), {map_lookup(by, block_counts, '1')}))"
        n_tasks = max(math.ceil(len(block_groups) / blocks_per_task), 1)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id, block_batches in groupby(
                _split_batches_by_number(batches), itemgetter(0)
            ):
                table = pa.Table.from_batches(
                    [batch for _, batch in block_batches]
                ).sort_by("seed")
                values = np.ascontiguousarray(lists_to_matrix(table["values"]).T)
                yield _serialize_to_batch(
                    block_id,
                    (
                        block_groups[block_id],
                        table["seed"].to_numpy(),
                        dict(zip(names, values)),
                    ),
                )

        self.spark, self.counts = spark, block_counts
        self._groups = block_groups
        self._per_task = blocks_per_task
        self._pending = []
        self._outdated = []
        keyed = rows.select(
            *aliased_columns(
                number=block_id_sql,
                seed=f"xxhash64({key})",
                values=_double_array_sql(names),
            )
        )
        partitioned = keyed.repartitionById(
            n_tasks, expr(f"int(number div {blocks_per_task})")
        )
        serialized_blocks = (
            partitioned.sortWithinPartitions("number")
            if blocks_per_task > 1
            else partitioned
        ).mapInArrow(build_blocks, _PAYLOAD_SCHEMA)
        # Training takes thousands of passes, so use an RDD to avoid query planning on each one.
        self._stored = serialized_blocks.rdd.flatMap(
            lambda cell: _pieces((cell.number, pickle.loads(cell.content)))
        )

    def __enter__(self) -> "Blocks":
        self._stored.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *exc_info) -> None:
        self._outdated.append((self._stored, self._pending))
        self._drop_outdated()

    def extend(self, transform: Callable[[Block], Mapping]) -> None:
        """Register a transform that adds, replaces or drops columns. A value of None drops the column.

        The transform is recomputed on every pass until ``settle`` is called.
        """
        self._pending.append(transform)

    def settle(self) -> None:
        """Mark the blocks, with all pending extensions applied, to be cached and checkpointed on the next pass."""
        get_checkpoint_dir(self.spark)
        self._outdated.append((self._stored, self._pending))
        self._stored, self._pending = (
            self._current()
            .flatMap(_pieces)
            .persist(StorageLevel.MEMORY_AND_DISK_DESER),
            [],
        )
        self._stored.checkpoint()

    def share(self, tasks: Sequence[tuple[Hashable, Callable[[Block], Any]]]) -> list:
        """Run each function in a separate task on a copy of its group's block. Each group must fit in one block."""
        tasks_by_block = {}
        for task_id, (group, _) in enumerate(tasks):
            tasks_by_block.setdefault(self._groups.index(group), []).append(task_id)
        replicated = self._current().flatMap(
            lambda cell: [
                (task_id, cell[1]) for task_id in tasks_by_block.get(cell[0], ())
            ]
        )
        return (
            replicated.partitionBy(len(tasks), int)
            .map(lambda cell: tasks[cell[0]][1](Block(*cell[1])))
            .collect()
        )

    def reduce(
        self,
        statistic: Callable[[Block], Any],
        combine: Callable = add,
        n_bytes: int = 1,
    ) -> dict:
        """Compute ``statistic`` for every block in one pass and combine the results by group, skipping None.

        ``n_bytes`` is an upper bound on the total result size across groups. Large results are tree-reduced on the
        executors before being collected to the driver.
        """
        fan_in = min(max(_MAX_MERGE_BYTES // max(n_bytes, 1), 2), _FAN_IN)
        collect_limit = min(max(_MAX_COLLECT_BYTES // max(n_bytes, 1), 1), _FAN_IN)
        groups = list(self.counts)
        blocks_per_task = self._per_task
        first_task_ids = {
            group: self._groups.index(group) // blocks_per_task for group in groups
        }

        # Partial results are keyed by (group index, partial index within the group).
        def compute_partials(blocks: Iterable[tuple]) -> Iterator[tuple]:
            for block_id, (group, *content) in blocks:
                value = statistic(Block(group, *content))
                if value is not None:
                    yield (
                        groups.index(group),
                        block_id // blocks_per_task - first_task_ids[group],
                    ), value

        def merge_partition(partials: Iterable[tuple]) -> Iterable[tuple]:
            sorted_partials = sorted(partials, key=itemgetter(0))
            return _merge_partials(
                (
                    ((group_index, partial_index // fan_in), value)
                    for (group_index, partial_index), value in sorted_partials
                ),
                combine,
            ).items()

        with self._pass(
            lambda blocks: _merge_partials(compute_partials(blocks), combine).items()
        ) as partials:
            n_partials = max_partials = self._most_tasks_of_a_group()
            while n_partials > collect_limit:
                n_partials = math.ceil(n_partials / fan_in)
                partitioned = partials.partitionBy(
                    len(groups) * n_partials,
                    lambda key, n=n_partials: key[0] * n + key[1] // fan_in,
                )
                partials = partitioned.mapPartitions(merge_partition)
            sorted_partials = sorted(partials.collect(), key=itemgetter(0))
        if max_partials > collect_limit:
            partials.cleanShuffleDependencies()
        self._drop_outdated()
        return _merge_partials(
            (
                (groups[group_index], value)
                for (group_index, _), value in sorted_partials
            ),
            combine,
        )

    def reduce_each(
        self,
        statistics: Callable[[Block], Mapping],
        reducers: Mapping[Hashable, Callable],
        n_bytes: int,
    ) -> dict:
        """Sum each named statistic over the blocks that produce it in one pass, then apply its reducer.

        The sums must be order-independent. When ``n_bytes`` is large, statistics are partitioned by name and only
        the reducer outputs are collected to the driver.
        """
        if n_bytes * self._most_tasks_of_a_group() <= _MAX_COLLECT_BYTES:
            totals = self.reduce(statistics, n_bytes=n_bytes).values()
            return _sum_and_reduce_partials(
                reducers,
                (entry for group_totals in totals for entry in group_totals.items()),
            )

        def compute_partials(blocks: Iterable[tuple]) -> Iterable[tuple]:
            entries = (
                entry
                for _, content in blocks
                for entry in statistics(Block(*content)).items()
            )
            return (
                (name, _compress(total))
                for name, total in _merge_partials(entries, add).items()
            )

        def reduce_partition(partials: Iterable[tuple]) -> Iterable[tuple]:
            return _sum_and_reduce_partials(
                reducers,
                ((name, _decompress(*compressed)) for name, compressed in partials),
            ).items()

        name_to_index = {name: index for index, name in enumerate(reducers)}
        n_tasks = min(len(name_to_index), self.spark.sparkContext.defaultParallelism)
        with self._pass(compute_partials) as partials:
            partitioned = partials.partitionBy(n_tasks, name_to_index.get)
            results = dict(partitioned.mapPartitions(reduce_partition).collect())
        partitioned.cleanShuffleDependencies()
        self._drop_outdated()
        return results

    @contextmanager
    def _pass(
        self, partition_fn: Callable[[Iterable[tuple]], Iterable]
    ) -> Iterator[RDD]:
        """Yield an RDD that applies ``partition_fn`` to each partition's current blocks.

        Large closures are broadcast, and the broadcast is destroyed on exit.
        """
        extensions = self._pending

        def process_partition(chunks: Iterable) -> Iterable:
            _freeze_gc()
            return partition_fn(
                (block_id, _apply_extensions(extensions, content))
                for block_id, content in _deserialize_chunks(chunks)
            )

        pickled_fn = cloudpickle.dumps(process_partition)
        if len(pickled_fn) <= _MAX_INLINE_BYTES:
            yield self._stored.mapPartitions(
                lambda stored: pickle.loads(pickled_fn)(stored)
            )
            return
        broadcast_fn = self.spark.sparkContext.broadcast(pickled_fn)
        try:
            yield self._stored.mapPartitions(
                lambda stored: pickle.loads(broadcast_fn.value)(stored)
            )
        finally:
            broadcast_fn.destroy()

    def _most_tasks_of_a_group(self) -> int:
        group_task_pairs = {
            (group, block_id // self._per_task)
            for block_id, group in enumerate(self._groups)
        }
        return max(Counter(group for group, _ in group_task_pairs).values(), default=0)

    def _current(self) -> RDD:
        return self._stored.mapPartitions(_deserialize_chunks).mapValues(
            partial(_apply_extensions, self._pending)
        )

    def _drop_outdated(self) -> None:
        while self._outdated:
            rdd, extensions = self._outdated.pop()
            release_rdd_checkpoint(self.spark, rdd.unpersist())
            # Downstream RDDs still reference this list and would otherwise keep its contents in driver memory.
            extensions.clear()


def with_predictions(
    rows: DataFrame, by: str, models_by_column: Mapping[str, GroupedModels]
) -> DataFrame:
    """Add a prediction column for each entry in ``models_by_column``.

    Entries with a ``width`` produce array columns. Predictions are null for groups without a model.
    """
    feature_names = list(
        dict.fromkeys(
            name for grouped in models_by_column.values() for name in grouped.features
        )
    )
    offsets = np.cumsum(
        [0, *(grouped.width or 1 for grouped in models_by_column.values())]
    )
    broadcasts, models_by_group = [], {}
    for grouped, start, end in zip(models_by_column.values(), offsets, offsets[1:]):
        layout = [feature_names.index(name) for name in grouped.features], start, end
        if isinstance(grouped.models, BroadcastModels):
            broadcasts += [
                (key, models, [layout])
                for key, models in grouped.models.shipped.items()
            ]
        else:
            for key, model in grouped.models.items():
                models_by_group.setdefault(key, []).append((model, layout))
    # Broadcast per group so only one group's models are serialized or loaded at a time.
    for key, entries in models_by_group.items():
        models, layouts = zip(*entries)
        broadcasts.append(
            (
                key,
                rows.sparkSession.sparkContext.broadcast(_SelfContainedList(models)),
                layouts,
            )
        )

    @arrow_udf("array<double>")
    def predict(group: pa.Array, values: pa.Array) -> pa.Array:
        groups = group.to_numpy(zero_copy_only=False)
        matrix = lists_to_matrix(values)
        outputs = np.full((len(matrix), offsets[-1]), np.nan)
        for key, models, layouts in broadcasts:
            row_indices = np.flatnonzero(groups == key)
            if len(row_indices):
                for model, (feature_indices, start, end) in zip(models.value, layouts):
                    outputs[row_indices, start:end] = model(
                        matrix[row_indices][:, feature_indices]
                    ).reshape(len(row_indices), -1)
        return matrix_to_lists(outputs)

    output_exprs = {
        name: (
            f"slice(_outputs, {start + 1}, {grouped.width})"
            if grouped.width
            else f"_outputs[{start}]"
        )
        for (name, grouped), start in zip(models_by_column.items(), offsets)
    }
    predictions = rows.withColumn(
        "_outputs", predict(expr(by), expr(_double_array_sql(feature_names)))
    )
    return predictions.select(*rows.columns, *aliased_columns(**output_exprs))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to Arrow lists, mapping NaN to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel(), pa.float64(), from_pandas=True)
    )


class _SelfContainedList(list):
    """A list pickled with its items' class definitions, so they need not be installed on executors.

    Arrays are serialized as out-of-band buffers to avoid an extra copy when broadcasting a large model.
    """

    def __reduce__(self):
        buffers = []
        pickled = cloudpickle.dumps(list(self), buffer_callback=buffers.append)
        return partial(pickle.loads, buffers=buffers), (pickled,)


def _allocate_extra_blocks(
    block_counts: Mapping[Hashable, int],
    group_sizes: Mapping[Hashable, int],
    n_blocks: int,
) -> dict[Hashable, int]:
    """Add blocks up to a total of ``n_blocks``, giving each to the multi-block group whose blocks remain largest."""
    block_counts = dict(block_counts)
    for _ in range(n_blocks - sum(block_counts.values())):
        block_rows = {
            group: group_sizes[group] / (count + 1)
            for group, count in block_counts.items()
            if count > 1
        }
        if max(block_rows.values(), default=0) < _MIN_SHARED_BLOCK_ROWS:
            break
        block_counts[max(block_rows, key=block_rows.get)] += 1
    return block_counts


def _double_array_sql(expressions: Sequence[str]) -> str:
    return array_of(f"coalesce(double({sql}), 0D)" for sql in expressions)


def _serialize_to_batch(block_id: int, content: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "number": pa.array([block_id], pa.int32()),
            "content": pa.array([pickle.dumps(content)]),
        }
    )


def _split_batches_by_number(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the ``number`` column changes. The input must be sorted by that column."""
    for batch in batches:
        block_ids, starts, lengths = np.unique(
            batch["number"].to_numpy(), return_index=True, return_counts=True
        )
        yield from zip(block_ids.tolist(), map(batch.slice, starts, lengths))


def _pieces(cell: tuple) -> Iterator:
    """Serialize a (block ID, content) pair, yielding its pickled metadata and buffer sizes, then the buffer chunks."""
    buffers = []
    metadata = cloudpickle.dumps(
        cell, buffer_callback=lambda buffer: buffers.append(buffer.raw())
    )
    yield metadata, [len(buffer) for buffer in buffers]
    for buffer in buffers:
        yield from (
            bytes(buffer[start : start + _CHUNK_BYTES])
            for start in range(0, len(buffer), _CHUNK_BYTES)
        )


def _deserialize_chunks(stored: Iterable) -> Iterator[tuple]:
    chunks = iter(stored)
    for metadata, sizes in chunks:
        buffers = [np.empty(size, np.uint8) for size in sizes]
        for buffer in buffers:
            for start in range(0, len(buffer), _CHUNK_BYTES):
                buffer.data[start : start + _CHUNK_BYTES] = next(chunks)
        yield pickle.loads(metadata, buffers=buffers)


def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection.

    Python workers run GC after every task, and scanning the imported libraries takes longer than a pass.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def _apply_extensions(
    extensions: Sequence[Callable[[Block], Mapping]], content: tuple
) -> tuple:
    group, seeds, columns = content
    for transform in extensions:
        columns = columns | transform(Block(group, seeds, columns))
        columns = {
            name: values for name, values in columns.items() if values is not None
        }
    return group, seeds, columns


def _compress(value: Any) -> tuple[int, bytes]:
    """Pickle and LZ4-compress a value, returning the uncompressed size and the compressed bytes.

    Deep histograms are mostly zeros, and Spark copies shuffle data several times before compressing it.
    """
    content = pickle.dumps(value)
    return len(content), pa.compress(content, "lz4", asbytes=True)


def _decompress(size: int, content: bytes) -> Any:
    return pickle.loads(pa.decompress(content, size, "lz4"))


def _sum_and_reduce_partials(
    reducers: Mapping[Hashable, Callable], partials: Iterable[tuple[Hashable, Any]]
) -> dict:
    return {
        name: reducers[name](total)
        for name, total in _merge_partials(partials, add).items()
    }


def _merge_partials(
    partials: Iterable[tuple[Hashable, Any]], combine: Callable
) -> dict:
    totals = {}
    for key, value in partials:
        totals[key] = combine(totals[key], value) if key in totals else value
    return totals
