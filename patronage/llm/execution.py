"""Helpers for running NumPy kernels over size-bounded row slices and checkpointing intermediate results."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from patronage.runtime import materialize

# Target number of text bytes or array elements per kernel call. A single larger row is never split.
SLICE_SIZE = 2 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Prepare a text column for the kernels: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def row_identity(id_column: str, *content: Column) -> Column:
    """Build a non-null row key that sorts by id, nulls last, and distinguishes rows sharing an id by content hash."""
    row_id = column(id_column)
    return struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        xxhash64(*content).alias("content"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def annotate(
    rows: DataFrame, schema: str, kernel: Callable[..., Mapping], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to each slice of the input columns.

    The kernel returns a mapping from column name to values. Slice boundaries depend on the size of the first input.
    Only ``inputs`` are serialized to the Python workers.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @arrow_udf(output_schema)
    def apply_kernel(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in slice_by_size(columns[0]):
            outputs = kernel(*(values[row_slice] for values in columns))
            arrays = [pa.array(outputs[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, type=arrow_type))
        return pa.concat_arrays(chunks)

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    result_column = temp_column_name()
    annotated = rows.withColumn(
        result_column, apply_kernel.asNondeterministic()(*inputs)
    )
    return annotated.withColumns(
        {name: col(result_column)[name] for name in output_schema.names}
    ).drop(result_column)


def slice_by_size(values: pa.Array, size: int = SLICE_SIZE) -> list[slice]:
    """Split a text or array column into consecutive row ranges of about ``size`` bytes or elements each."""
    if not len(values):
        return []
    offset_dtype = np.int64 if pa.types.is_large_string(values.type) else np.int32
    starts = np.frombuffer(
        values.buffers()[1], offset_dtype, values.offset + len(values)
    )[values.offset :]
    return [
        slice(start, stop)
        for start, stop in pairwise(run_bounds((starts - starts[0]) // size))
    ]


def consecutive_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per group from a partition that is sorted by an integer key."""
    pending, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise(run_bounds(keys)):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:stop])
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(values: np.ndarray) -> list[int]:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return (
        [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if len(values)
        else [0]
    )


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def enumerate_runs_in_parts(
    counts: np.ndarray, size: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of ``enumerate_runs`` in chunks of at most ``size`` elements, splitting runs as needed."""
    offsets = counts_to_offsets(counts)
    for start in range(0, offsets[-1], size):
        stop = min(start + size, offsets[-1])
        first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
        run_ids = np.repeat(
            np.arange(first, last + 1),
            np.diff(offsets[first : last + 2].clip(start, stop)),
        )
        yield run_ids, np.arange(start, stop) - offsets[run_ids]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class. Each Python worker deserializes it only once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and have Spark clean up its upstream shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING) == "false":
        # A DataFrame captures this setting at creation, so other queries in the session are unaffected.
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        rows = rows.select("*")
        conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
    return materialize(rows)


class _PickleByValue:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
