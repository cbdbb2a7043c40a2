"""Structured Streaming helpers for incrementally processing input tables as new files arrive."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from patronage.runtime import Limit
from patronage.sources.files import as_pattern
from patronage.sources.outputs import OutputFolder
from patronage.sources.schemas import TABLES, Schema, to_ddl
from patronage.sources.tables import (
    MissingInputError,
    matches_declared_schema,
    find_table_path,
)

FILES_PER_BATCH = Limit("spark.patronage.filesPerBatch", 1000)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table as a stream. No watermark is set, so late rows are never dropped."""
    path = find_table_path(spark, data_dir, name)
    if not path or not path.endswith(".parquet"):
        raise MissingInputError(
            f"streams follow Parquet files, and {name}.parquet is missing from {data_dir}"
        )
    if spark.read.schema(to_ddl(TABLES[name])).parquet(
        path
    ).inputFiles() and not matches_declared_schema(spark, path, name):
        raise MissingInputError(
            f"to be followed as a stream, {path} must have the columns {to_ddl(TABLES[name])}"
        )
    # Use a glob so that the path can be either a directory or a single file.
    return _read_file_stream(
        spark,
        f"{data_dir}/{name}.{{parquet}}",
        TABLES[name],
        maxFilesPerTrigger=FILES_PER_BATCH.of(spark),
    )


def stream_changelog(out: OutputFolder, name: str, aggregates: DataFrame) -> DataFrame:
    """Append aggregate updates to a changelog, tagged with ``batch_id``, and return the changelog as a stream.

    This allows stateful operators to be chained. Replaying a batch duplicates its rows in the changelog.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")).write.parquet(
            f"{out.path}/{name}", "append"
        )

    foreach_update_batch(out, name, aggregates, append_batch)
    return _read_file_stream(
        out.spark,
        f"{as_pattern(out.path)}/{{{name}}}",
        dict(aggregates.dtypes, batch_id="bigint"),
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream. Each Arrow batch is deduplicated before the shuffle to limit hot-key skew."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def append_to_table(out: OutputFolder, name: str, df: DataFrame) -> DataFrame:
    """Append all available rows to the Parquet table ``name`` exactly once, and return that table."""
    path = f"{out.path}/{name}"
    _run_available_now(out, name, df.writeStream.format("parquet").option("path", path))
    return out.spark.read.schema(df.schema).parquet(path)


def foreach_update_batch(
    out: OutputFolder,
    name: str,
    aggregates: DataFrame,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` with each micro-batch's updated aggregates and batch ID. A batch may be delivered twice."""
    _run_available_now(
        out, name, aggregates.writeStream.outputMode("update").foreachBatch(handler)
    )


def _read_file_stream(
    spark: SparkSession, pattern: str, schema: Schema, **options: int
) -> DataFrame:
    """Stream Parquet files, with ``maxFileAge`` set high enough that old files are never skipped."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .options(maxFileAge="36500d", **options)
        .parquet(pattern)
    )


def _run_available_now(out: OutputFolder, name: str, writer: DataStreamWriter) -> None:
    """Process all new data since the last checkpoint in this output folder, then stop."""
    query = (
        writer.option("checkpointLocation", f"{out.path}/progress/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
