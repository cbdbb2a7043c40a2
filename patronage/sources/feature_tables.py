"""Feature groups stored as separate, identically bucketed tables, so that they join without a shuffle."""

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from patronage.functions.expressions import literal
from patronage.sources.outputs import OutputFolder

BUCKETS = 16


class FeatureTables:
    """Feature groups under one output name. Each is versioned like any output, with one sorted file per bucket.

    Spark reads bucketing metadata only from its catalog. Each version therefore records its layout, and the reading
    session registers it as an external table.
    """

    def __init__(self, out: OutputFolder, name: str):
        self.out, self.name = out, name

    def groups(self) -> list[str]:
        return [name.rpartition("/")[2] for name in self.out.names(self.name)]

    def write(
        self, group: str, df: DataFrame, key: Sequence[str], buckets: int | None = None
    ) -> None:
        """Add or replace a group with one row per key. The key and bucket count must match any other groups."""
        other_layouts = [
            self._layout(other) for other in self.groups() if other != group
        ]
        buckets = buckets or (other_layouts[0]["buckets"] if other_layouts else BUCKETS)
        if any(
            (other["key"], other["buckets"]) != (list(key), buckets)
            for other in other_layouts
        ):
            raise ValueError(
                f"the groups of {self.name} have {other_layouts[0]['buckets']} buckets by {other_layouts[0]['key']}"
            )
        writer = (
            df.repartition(buckets, *key)
            .write.format("parquet")
            .bucketBy(buckets, *key)
            .sortBy(*key)
        )
        layout = {
            "key": list(key),
            "buckets": buckets,
            "columns": df.schema.toNullable().toDDL(),
        }
        self.out.publish(
            f"{self.name}/{group}",
            lambda path: writer.saveAsTable(_catalog_table_name(path), path=path),
            layout,
        )

    def read(self, group: str) -> DataFrame:
        location = self.out.current(f"{self.name}/{group}")
        layout = self._layout(group)
        table = _catalog_table_name(location)
        key = ", ".join(layout["key"])
        self.out.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({layout['columns']}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout['buckets']} BUCKETS LOCATION {literal(location)}"
        )
        return self.out.spark.table(table)

    def assemble(self, groups: Sequence[str]) -> DataFrame:
        """Left join the remaining groups onto the first. A group's features are null for keys it does not contain."""
        join_key = self._layout(groups[0])["key"]
        return reduce(
            lambda left, right: left.join(right.hint("merge"), join_key, "left"),
            map(self.read, groups),
        )

    def _layout(self, group: str) -> dict:
        return self.out.record(f"{self.name}/{group}")


def _catalog_table_name(location: str) -> str:
    return f"features_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
