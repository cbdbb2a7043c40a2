"""Spark runtime utilities: size thresholds, reliable checkpoints and concurrent actions."""

import posixpath
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from patronage.functions.expressions import aliased_columns


class Limit(NamedTuple):
    """A size threshold at which an operator switches strategy. It affects query plans, not exact results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


ROWS_PER_TASK = Limit("spark.patronage.rowsPerTask", 100_000)
BROADCAST_BYTES = Limit("spark.patronage.broadcastBytes", 64 << 20)
RESCAN_BYTES = Limit("spark.patronage.rescanBytes", 256 << 20)


class _CheckpointScope:
    """Tracks the directories written by ``materialize`` within the innermost ``temporary_checkpoints`` block."""

    def __init__(self):
        self.folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)

    def __reduce__(self):
        """Pickle as an empty scope: this module may be serialized with a task, and a ContextVar is not picklable."""
        return _CheckpointScope, ()


_CHECKPOINT_SCOPE = _CheckpointScope()


class SizedCheckpoint(NamedTuple):
    """A checkpointed DataFrame with its row count and approximate size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="patronage-")
    if (
        not active_dir
        or posixpath.normpath(urlparse(checkpoint_dir).path or "/") not in active_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so that it survives executor loss.

    Its shuffle files are cleaned up immediately. Spark would otherwise keep them until driver garbage collection.
    """
    get_checkpoint_dir(rows.sparkSession)
    # Use a separate query plan, so no other action on the same DataFrame can be reading these shuffle files.
    isolated_df = rows.select("*")
    checkpointed_df = isolated_df.checkpoint()
    isolated_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    if (checkpoint_paths := _CHECKPOINT_SCOPE.folders.get()) is not None:
        checkpoint_paths.append(_get_checkpoint_path(checkpointed_df))
    return checkpointed_df


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all checkpoints that ``materialize`` wrote in this block, including via ``run_concurrently``.

    Publish any results that are needed afterwards before the block exits.
    """
    checkpoint_paths = []
    token = _CHECKPOINT_SCOPE.folders.set(checkpoint_paths)
    try:
        yield
    finally:
        _CHECKPOINT_SCOPE.folders.reset(token)
        for path in checkpoint_paths:
            _remove_checkpoint(spark, path)


def release_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete the files that ``materialize`` wrote for this DataFrame. Call once a later checkpoint has replaced it."""
    _remove_checkpoint(
        checkpointed_df.sparkSession, _get_checkpoint_path(checkpointed_df)
    )


def release_rdd_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete an RDD's checkpoint files, if any. Call only when nothing depends on them."""
    if rdd.isCheckpointed():
        _remove_checkpoint(spark, rdd.getCheckpointFile())


def store(rows: DataFrame) -> SizedCheckpoint:
    """Checkpoint the DataFrame, collecting its row count and approximate size in the same pass."""
    row_size_expr = " + ".join(
        _byte_size_expr(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(
            observation,
            *aliased_columns(n_rows="count(*)", n_bytes=f"sum({row_size_expr})"),
        )
    )
    metrics = observation.get
    return SizedCheckpoint(checkpointed_df, metrics["n_rows"], metrics["n_bytes"] or 0)


def exceeds_rescan_limit(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate exceeds ``RESCAN_BYTES``, above which checkpointing a summary is cheaper."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) > RESCAN_BYTES.of(rows.sparkSession)


def repartition_small_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan that is too small to be split across all cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df if exceeds_rescan_limit(df) else df.repartition(parallelism, *unique_key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so that their jobs share the cluster. Return results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _get_checkpoint_path(checkpointed_df: DataFrame) -> str:
    return checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()


def _remove_checkpoint(spark: SparkSession, checkpoint_path: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _byte_size_expr(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _byte_size_expr(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_expr("element", data_type.elementType)
        if element_size == "8L":
            return f"8L + 8L * coalesce(array_size({expr}), 0)"
        return f"coalesce(aggregate({expr}, 8L, (subtotal, element) -> subtotal + {element_size}), 8L)"
    return "8L"
