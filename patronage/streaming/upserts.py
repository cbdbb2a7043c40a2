"""Streaming upserts into a keyed Parquet table without scanning it, using a log-structured merge (O'Neil et al., 1996)."""

import bisect
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, rank

from patronage.sources.files import get_size_bytes
from patronage.sources.outputs import OutputFolder
from patronage.sources.schemas import Schema

# A run is compacted with all newer runs unless it is more than this many times their combined size.
_COMPACTION_GROWTH_FACTOR = 2


class UpsertTable:
    """An LSM table that resolves each key to the rows from its latest batch. Batch IDs must be consecutive from 0.

    Each batch writes one run with its changes, occasionally compacting smaller preceding runs into it. Run sizes grow
    geometrically with age, so write and read amplification are logarithmic. Each run's metadata records the active
    runs, which avoids listing past batches. A replayed batch overwrites its earlier attempt.
    """

    def __init__(
        self, out: OutputFolder, name: str, key: Sequence[str], schema: Schema
    ):
        self.out = out
        self.name = name
        self.key = list(key)
        self.schema = schema

    def upsert(
        self, changes: DataFrame, batch_id: int, withdrawn: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``changes``, and delete earlier rows for the keys in ``withdrawn``."""
        entries = changes.selectExpr(
            *self.schema, f"{batch_id}L AS _batch", "false AS _withdrawn"
        )
        if withdrawn is not None:
            tombstones = withdrawn.selectExpr(
                *self.key, f"{batch_id}L AS _batch", "true AS _withdrawn"
            )
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        runs = self._runs(batch_id)
        run_sizes = [
            get_size_bytes(self.out.spark, self.out.current(f"{self.name}/{run}"))
            for run in runs
        ]
        compaction_start = next(
            (
                i
                for i, size in enumerate(run_sizes)
                if size <= _COMPACTION_GROWTH_FACTOR * sum(run_sizes[i + 1 :])
            ),
            len(runs),
        )
        if compaction_start < len(runs):
            compacted = self._newest(
                entries.union(self._entries(runs[compaction_start:]))
            )
            entries = (
                compacted if compaction_start else compacted.filter("NOT _withdrawn")
            )
        self.out.write_table(
            f"{self.name}/{batch_id}",
            entries,
            {"runs": [*runs[:compaction_start], batch_id]},
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the table snapshot preceding batch ``before``, or the latest snapshot by default."""
        runs = self._runs(self._n_batches() if before is None else before)
        entries = self._entries(runs)
        return (
            (self._newest(entries) if len(runs) > 1 else entries)
            .filter("NOT _withdrawn")
            .select(*self.schema)
        )

    def _runs(self, before: int) -> list[int]:
        """Return the batch IDs of the runs active before the given batch, oldest first."""
        return self.out.record(f"{self.name}/{before - 1}")["runs"] if before else []

    def _n_batches(self) -> int:
        def is_missing(batch_id: int) -> bool:
            return not self.out.has(f"{self.name}/{batch_id}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(upper_bound), True, key=is_missing)

    def _entries(self, runs: Sequence[int]) -> DataFrame:
        entry_schema = {**self.schema, "_batch": "bigint", "_withdrawn": "boolean"}
        return self.out.read_tables(
            (f"{self.name}/{run}" for run in runs), entry_schema
        )

    def _newest(self, entries: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        return entries.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
