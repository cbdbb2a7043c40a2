"""Versioned job outputs. Each write adds a version without modifying existing files, and readers use the latest.

An output called ``name`` is stored in ``<folder>/<name>/v000001``, ``v000002`` and so on. A version becomes visible
once it is committed with a ``_SUCCESS`` marker, so a job that fails midway leaves the previous version current. A
version may have a small JSON metadata record (for example, its lineage), which is written before the data.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType

from patronage.runtime import Limit, run_concurrently, get_checkpoint_dir
from patronage.sources.files import find, qualify_path, read_text, write_text
from patronage.sources.schemas import Schema, to_ddl
from patronage.sources.tables import MissingInputError, read_csv

log = logging.getLogger(__name__)

# Quoted values may contain line breaks, so a CSV file is not splittable and must be read by a single task.
CSV_FILE_ROWS = Limit("spark.patronage.csvFileRows", 1_000_000)

# These options preserve whitespace, quotes, line breaks and microseconds on a round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class OutputFolder:
    """Reads and writes the named, versioned outputs of one or more jobs under a root directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(
            path or f"{get_checkpoint_dir(spark)}/outputs-{uuid.uuid4().hex}"
        ).rstrip("/")

    def write_table(
        self, name: str, df: DataFrame, record: Mapping | None = None
    ) -> DataFrame:
        """Write ``df`` as a new Parquet version and return a DataFrame backed by the written files."""
        version_dir = self._next_version(name, record)
        df.write.options(**_MARK_SUCCESS).parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def publish(
        self,
        name: str,
        write_fn: Callable[[str], object],
        record: Mapping | None = None,
    ) -> str:
        """Call ``write_fn`` with a new version directory, commit the version and return its path."""
        version_dir = qualify_path(self.spark, self._next_version(name, record))
        write_fn(version_dir)
        write_text(self.spark, f"{version_dir}/_SUCCESS", "")
        return version_dir

    def write_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Atomically replace the table partitions that are present in ``df``."""
        df.write.options(**_MARK_SUCCESS).partitionBy(partition_col).parquet(
            self._next_version(name)
        )

    def write_csv(self, **reports: DataFrame) -> None:
        """Write each report as CSV with a header, serializing array columns as JSON."""
        run_concurrently(
            self.spark,
            *(partial(self._write_csv, name, df) for name, df in reports.items()),
        )

    def write_json(self, name: str, df: DataFrame) -> None:
        df.write.options(**_MARK_SUCCESS, ignoreNullFields=False).json(
            self._next_version(name)
        )

    def has(self, name: str) -> bool:
        return bool(self._finished(name))

    def names(self, parent: str) -> list[str]:
        """List the committed outputs directly under ``parent``."""
        return sorted(
            {
                f"{parent}/{version_dir.split('/')[-2]}"
                for version_dir in self._finished(f"{parent}/*")
            }
        )

    def current(self, name: str) -> str:
        """Return the directory of an output's latest committed version."""
        version_dirs = self._finished(name)
        if not version_dirs:
            raise MissingInputError(f"output {name} is missing from {self.path}")
        return version_dirs[-1]

    def version(self, name: str) -> str:
        """Return the ID of an output's latest committed version, a stable reference for ``read_version``."""
        return self.current(name).rpartition("/")[2]

    def read_version(self, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}/{version}")

    def record(self, name: str) -> dict | None:
        """Return the metadata record of an output's latest committed version, or None if it has none."""
        text = read_text(
            self.spark, f"{self.path}/{name}/_records/{self.version(name)}.json"
        )
        return None if text is None else json.loads(text)

    def partitions(self, name: str) -> dict[str, str]:
        """Map each partition value written by ``write_partitions`` to its latest directory."""
        partition_dirs = (
            path
            for version_dir in self._finished(name)
            for path in find(self.spark, version_dir, "*=*")
        )
        return {path.rpartition("=")[2]: path for path in partition_dirs}

    def read_table(self, name: str, schema: Schema | None = None) -> DataFrame:
        return self.read_tables([name], schema)

    def read_tables(
        self, names: Iterable[str], schema: Schema | None = None
    ) -> DataFrame:
        """Read the union of tables that share a schema in a single scan."""
        reader = self.spark.read.schema(to_ddl(schema)) if schema else self.spark.read
        return reader.parquet(*map(self.current, names))

    def read_csv(self, name: str, schema: Schema) -> DataFrame:
        return read_csv(self.spark, self.current(name), schema)

    def _write_csv(self, name: str, df: DataFrame) -> None:
        json_cols = {
            field.name: to_json(field.name)
            for field in df.schema
            if isinstance(field.dataType, ArrayType)
        }
        serialized_df = df.withColumns(json_cols) if json_cols else df
        writer = serialized_df.write.options(
            **_MARK_SUCCESS,
            **CSV_OPTIONS,
            maxRecordsPerFile=CSV_FILE_ROWS.of(self.spark),
        )
        writer.csv(self._next_version(name))

    def _finished(self, name: str) -> list[str]:
        return [
            marker.removesuffix("/_SUCCESS")
            for marker in find(self.spark, self.path, f"{name}/v[0-9]*/_SUCCESS")
        ]

    def _next_version(self, name: str, record: Mapping | None = None) -> str:
        existing_versions = [
            int(path.rpartition("/v")[2])
            for path in find(self.spark, self.path, f"{name}/v[0-9]*")
        ]
        version = f"v{max(existing_versions, default=0) + 1:06d}"
        if record is not None:
            write_text(
                self.spark,
                f"{self.path}/{name}/_records/{version}.json",
                json.dumps(record),
            )
        log.info("writing %s/%s/%s", self.path, name, version)
        return f"{self.path}/{name}/{version}"
