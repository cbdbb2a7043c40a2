"""Merkle manifest of a dataset: one root for all rows, a subroot per group, and an inclusion proof for any row.

Each row is a leaf, the SHA-256 of its length-prefixed columns. Leaves are ordered by id within each group, using
``bitmap_rank`` to avoid a sort. The concatenated hex digests of every ``fan_out`` consecutive nodes are hashed into a
parent until one node remains. The group subroots, ordered by group with nulls first, are reduced to the root in the
same way.

A node's position determines its tile and its slot within that tile. One shuffle groups the nodes by tile, and three
levels are reduced within each tile, so every shuffle after the first is hundreds of times smaller. Proofs are
propagated from parent to child tiles and expanded per row only in the last step, after all shuffles.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)

from patronage.functions.expressions import (
    array_of,
    evaluate_once,
    aliased_columns,
    struct_of,
)
from patronage.llm.bitmap_rank import with_positions
from patronage.llm.execution import column, settle
from patronage.operators.combine import join_lookup, create_small_dataframe
from patronage.operators.ordering import with_ranks
from patronage.runtime import materialize, store
from patronage.sources.outputs import OutputFolder

_TILE_LEVELS = 3
# Id of the tree built over the group subroots. Per-group trees are numbered from 0.
_TOP_TREE = -1
_EMPTY_PROOF = (
    "cast(array() AS array<struct<left: array<string>, right: array<string>>>)"
)
_HEADER_SCHEMA = "columns array<string>, id_column string, group_column string, fan_out int, leaves string, tiles string"


class ManifestLayout(NamedTuple):
    """Manifest settings: the ordered columns to hash, the integer id column, the group column and the tree fan-out."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "lang"
    fan_out: int = 8

    @property
    def tile_slots(self) -> int:
        return self.fan_out**_TILE_LEVELS

    def leaf(self) -> Column:
        """Return the row's leaf hash, encoding nulls as ``-`` and other values as ``<UTF-8 byte length>:<text>``."""
        texts = [column(name).cast("string") for name in self.columns]
        fields = (
            coalesce(
                concat(octet_length(text).cast("string"), lit(":"), text), lit("-")
            )
            for text in texts
        )
        return sha2(concat(*fields), 256).alias("leaf")


class Manifest(NamedTuple):
    """A Merkle manifest. ``leaves`` holds each row's id, group, leaf, tree and position; ``tiles`` holds proof data."""

    layout: ManifestLayout
    leaves: DataFrame
    tiles: DataFrame

    def root(self) -> str | None:
        """Return the root hash, or None for an empty dataset."""
        return next((row.root for row in self.tiles.select("root").take(1)), None)

    def subroots(self) -> DataFrame:
        """Return each group's leaf count and subroot, along with the overall root."""
        tree_groups = self.leaves.filter("position = 0").select("tree", "group")
        return tree_groups.join(self.tiles.filter("tile = 0"), "tree").selectExpr(
            "group", "n AS n_leaves", "subroot", "root"
        )

    def proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` (left and right siblings per level) to ``leaves`` (default: all)."""
        return _with_proofs(
            self.leaves if leaves is None else leaves, self.tiles, self.layout
        )

    def save(self, out: OutputFolder, name: str) -> None:
        """Publish the manifest. The header is written last and records the versions of both tables."""
        out.write_table(f"{name}/leaves", self.leaves)
        out.write_table(f"{name}/tiles", self.tiles)
        header = self.layout._asdict() | {
            table: out.version(f"{name}/{table}") for table in ("leaves", "tiles")
        }
        out.write_table(
            f"{name}/header",
            create_small_dataframe(out.spark, [header], _HEADER_SCHEMA),
        )

    @classmethod
    def load(cls, out: OutputFolder, name: str) -> "Manifest":
        header = out.read_table(f"{name}/header").first()
        tables = (
            out.read_version(f"{name}/{table}", header[table])
            for table in ("leaves", "tiles")
        )
        return cls(
            ManifestLayout(*(header[field] for field in ManifestLayout._fields)),
            *tables,
        )


def build_manifest(
    df: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Build the Merkle manifest of a DataFrame. The result is independent of row order and partitioning.

    Any column may be null, empty strings hash differently from nulls, and texts are never truncated. Null forms its own
    group, and null ids sort first. Rows with the same id are ordered by leaf hash, and each duplicate row gets its own
    leaf. Columns outside the layout are not read. Empty input has no leaves and no root.
    """
    if layout.fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    scope = struct(column(layout.group_column).alias("group")).alias("scope")
    hashed = materialize(
        df.select(column(layout.id_column).alias("id"), scope, layout.leaf())
    )
    group_counts = with_ranks(hashed.groupBy("scope").count(), {"tree": ["scope"]})
    trees = store(group_counts.selectExpr("scope", "tree - 1 AS tree", "count AS n"))
    indexed = join_lookup(with_positions(hashed, "leaf"), trees, ["scope"])
    leaves = settle(
        indexed.select("id", "scope.group", "leaf", "tree", "position", "n")
    )

    group_tiers = _build_tiers(
        leaves.withColumnRenamed("leaf", "digest"),
        trees.rows.agg(F.max("n")).first()[0] or 0,
        layout,
    )
    subroots = group_tiers[-1].selectExpr(
        f"{_TOP_TREE}L AS tree", "tree AS position", f"{trees.n_rows}L AS n", "digest"
    )
    top_tiers = _build_tiers(subroots, trees.n_rows, layout)

    tiles = top_tiers.pop().select(
        "*", *aliased_columns(subroot="digest", root="digest", proof=_EMPTY_PROOF)
    )
    for tier in reversed([*group_tiers, *top_tiers]):
        if tier is group_tiers[-1]:
            tiles = _with_proofs(
                tier, tiles, layout, f"{_TOP_TREE}L", "tree"
            ).withColumn("subroot", col("digest"))
        else:
            tiles = _with_proofs(tier, tiles, layout, "tree", "tile")
    return Manifest(layout, leaves.drop("n"), settle(tiles.drop("digest")))


def verify(manifest: Manifest, delivered: DataFrame) -> DataFrame:
    """Verify a copy of the dataset, returning each leaf's proof with its ``folded_root`` and a ``verified`` flag.

    The root is recomputed from the delivered row with the same leaf hash, falling back to the smallest leaf hash among
    rows with the same id (null-safe). A leaf with no matching row has a null ``folded_root`` and fails verification.
    """
    hashed = materialize(
        delivered.select(
            column(manifest.layout.id_column).alias("id"), manifest.layout.leaf()
        )
    )
    by_id = hashed.groupBy(struct("id").alias("key")).agg(
        *aliased_columns(other="min(leaf)", several="min(leaf) < max(leaf)")
    )
    by_id = store(by_id)
    id_conflicts = join_lookup(
        hashed.withColumn("key", struct("id")),
        by_id.rows.filter("several").select("key"),
        ["key"],
    )
    matched = join_lookup(
        manifest.leaves.withColumn("key", struct("id")), by_id, ["key"], "left"
    )
    matched = join_lookup(
        matched,
        id_conflicts.selectExpr("leaf", "leaf AS same").distinct(),
        ["leaf"],
        "left",
    )
    proofs = manifest.proofs(
        matched.selectExpr(
            *manifest.leaves.columns, "coalesce(same, other) AS delivered_leaf"
        )
    )
    recomputed = proofs.withColumn(
        "folded_root", fold(col("delivered_leaf"), col("proof"))
    )
    return recomputed.withColumn("verified", expr("folded_root <=> root"))


def find_unlisted_rows(manifest: Manifest, delivered: DataFrame) -> DataFrame:
    """Return the id and leaf hash of each distinct delivered row that is not in the manifest."""
    hashed = delivered.select(
        column(manifest.layout.id_column).alias("id"), manifest.layout.leaf()
    ).distinct()
    return hashed.join(
        manifest.leaves.select("leaf").distinct(), "leaf", "anti"
    ).select("id", "leaf")


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its proof."""

    def hash_parent(node: Column, siblings: Column) -> Column:
        return sha2(
            concat(
                array_join(siblings["left"], ""),
                node,
                array_join(siblings["right"], ""),
            ),
            256,
        )

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, ordered from leaf to root and from left to right within each level."""
    siblings = flatten(
        transform(proof, lambda level: concat(level["left"], level["right"]))
    )
    return sha2(array_join(siblings, ""), 256)


def _build_tiers(
    nodes: DataFrame, max_nodes: int, layout: ManifestLayout
) -> list[DataFrame]:
    """Recursively group nodes into tiers of tiles until each tree is reduced to a single tile.

    Each tile holds the digests of its ``levels`` and its root ``digest``. ``n`` is the tree's node count at the tile's
    base level.
    """
    fan_out, slots = layout.fan_out, layout.tile_slots
    grouped = nodes.groupBy(
        "tree", "n", *aliased_columns(tile=f"position div {slots}")
    ).agg(
        *aliased_columns(
            by_slot=f"map_from_entries(collect_list(struct(int(position % {slots}), digest)))"
        )
    )
    tiles = grouped.select(
        "*",
        evaluate_once(
            level_0="transform(sequence(0, size(by_slot) - 1), slot -> by_slot[slot])"
        ),
    )
    for level in range(_TILE_LEVELS):
        children = f"array_join(slice(level_{level}, first, {fan_out}), '')"
        parents = f"transform(sequence(1, size(level_{level}), {fan_out}), first -> sha2({children}, 256))"
        next_level = {
            f"level_{level + 1}": f"if(n > {fan_out**level}, {parents}, level_{level})"
        }
        tiles = tiles.select("*", evaluate_once(**next_level))
    levels = array_of(f"level_{level}" for level in range(_TILE_LEVELS))
    tier = settle(
        tiles.select(
            "tree",
            "tile",
            "n",
            *aliased_columns(levels=levels, digest=f"level_{_TILE_LEVELS}[0]"),
        )
    )
    if max_nodes <= slots:
        return [tier]
    parents = tier.selectExpr(
        "tree", "tile AS position", f"(n + {slots - 1}) div {slots} AS n", "digest"
    )
    return [tier, *_build_tiers(parents, -(-max_nodes // slots), layout)]


def _with_proofs(
    nodes: DataFrame,
    tiles: DataFrame,
    layout: ManifestLayout,
    tree: str = "tree",
    position: str = "position",
) -> DataFrame:
    """Add each node's proof: its siblings within the tile, followed by the tile's own proof."""
    fan_out, slots = layout.fan_out, layout.tile_slots

    def build_siblings_expr(level: int) -> str:
        index = f"int({position} % {slots} div {fan_out**level})"
        left = f"slice(_levels[{level}], {index} - {index} % {fan_out} + 1, {index} % {fan_out})"
        return struct_of(
            left=left,
            right=f"slice(_levels[{level}], {index} + 2, {fan_out - 1} - {index} % {fan_out})",
        )

    height = " + ".join(f"int(_n > {fan_out**level})" for level in range(_TILE_LEVELS))
    proof = f"concat(slice({array_of(map(build_siblings_expr, range(_TILE_LEVELS)))}, 1, {height}), _proof) AS proof"
    parents = tiles.selectExpr(
        *(f"{name} AS _{name}" for name in ("tree", "tile", "n", "levels", "proof")),
        "subroot",
        "root",
    )
    keyed_nodes = nodes.select(
        "*", *aliased_columns(_tree=tree, _tile=f"{position} div {slots}")
    )
    return keyed_nodes.join(parents, ["_tree", "_tile"]).selectExpr(
        *nodes.columns, "subroot", "root", proof
    )
