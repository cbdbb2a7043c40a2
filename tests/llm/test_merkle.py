import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from patronage.llm import merkle, queries
from patronage.llm.bitmap_rank import with_positions
from patronage.runtime import BROADCAST_BYTES, ROWS_PER_TASK, materialize
from patronage.sources.outputs import OutputFolder
from tests.llm.support import row_multiset, records, table

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each node's inclusion proof (its left and right siblings at every level)."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fan_out
            proof.append((nodes[start:position], nodes[position + 1 : start + fan_out]))
        nodes = [
            digest(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Return a (row, subroot, root, proof) tuple for each row."""
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [reference_tree(list(map(leaf_of, group)), fan_out) for group in groups]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def proof_digest(proof: list) -> str:
    return digest(*(sibling for left, right in proof for sibling in left + right))


def assert_matches_reference(docs, rows, fan_out):
    manifest = merkle.build_manifest(docs, merkle.ManifestLayout(fan_out=fan_out))
    leaf, proof = col("leaf"), col("proof")
    actual_df = manifest.proofs().select(
        "id",
        "leaf",
        "subroot",
        "root",
        merkle.proof_digest(proof),
        merkle.fold(leaf, proof),
    )
    assert row_multiset(actual_df) == Counter(
        (row[0], leaf_of(row), subroot, root, proof_digest(proof), root)
        for row, subroot, root, proof in reference_manifest(rows, fan_out)
    )


def test_bitmap_rank_matches_sort_order_for_dense_and_sparse_ids(spark, set_limit):
    set_limit(BROADCAST_BYTES, 0)
    set_limit(ROWS_PER_TASK, 100)
    rng = random.Random(1)
    ids = [
        *range(-70, 200),
        *(rng.randrange(-(2**63), 2**63) for _ in range(100)),
        -(2**63),
        2**63 - 1,
        None,
        None,
    ]
    rows = [
        (row_id, rng.randrange(2), str(index))
        for index, row_id in enumerate(ids + [5] * 300)
    ]
    ranked_df = with_positions(
        materialize(table(spark, rows, "id bigint, scope int, leaf string")), "leaf"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[2]))
    assert row_multiset(ranked_df) == Counter(
        (*row, rank)
        for scope in (0, 1)
        for rank, row in enumerate(row for row in sorted_rows if row[1] == scope)
    )


def test_manifest_matches_reference_for_boundary_tree_sizes(spark):
    sizes = {
        "one": 1,
        "run": 8,
        "lone last": 9,
        "two levels": 65,
        None: 512,
        "é": 513,
        "\U0001f600": 2,
        chr(0xFFFF): 3,
        "": 4,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    random.Random(2).shuffle(langs)
    rows = [(7 * i, "web", lang, i, f"Text {i}") for i, lang in enumerate(langs)]
    assert_matches_reference(table(spark, rows, SCHEMA).repartition(5), rows, 8)


def test_binary_tree_matches_reference_with_edge_case_rows_and_many_groups(spark):
    rows = [
        (i, None, f"lang{i % 11}" if i % 3 else "hot", None, "") for i in range(240)
    ]
    rows += [
        (None,) * 5,
        (None,) * 5,
        (3, "s", "hot", 1, "ä" * 1_000_000),
        rows[3],
        (None, "-", "hot", -1, None),
    ]
    docs = table(spark, rows, SCHEMA).withColumns(
        {name: lit(1) for name in ("leaf", "id", "scope", "position")}
    )
    assert_matches_reference(docs, rows, 2)


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    row = (1, "a", "en", 1, "x")
    (entry,) = records(merkle.build_manifest(table(spark, [row], SCHEMA)).proofs())
    assert entry["root"] == entry["subroot"] == leaf_of(row) and entry["proof"] == []
    empty_manifest = merkle.build_manifest(table(spark, [], SCHEMA))
    assert (
        empty_manifest.root() is None
        and records(merkle.verify(empty_manifest, table(spark, [row], SCHEMA))) == []
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("manifest")
    rows = [(i, "web", "en" if i % 4 else "de", 1, f"Text {i}") for i in range(30)]
    rows += [(7, "web", "en", 1, "Same id"), (None, "web", "de", 1, "No id")]
    table(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    return (
        data_dir,
        rows,
        records(queries.publish_manifest(spark, str(data_dir), f"{data_dir}/out")),
    )


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, stored):
    data_dir, rows, subroots = stored
    expected = reference_manifest(rows)
    assert {(row["lang"], row["subroot"], row["root"]) for row in subroots} == {
        (row[2], *roots) for row, *roots, _ in expected
    }
    # Deliberately corrupt a copy of the documents.
    changed = [
        (2, "web", "en", 1, "text 2"),
        (3, "web", "de", 1, "Text 3"),
        (7, "web", "en", 1, "Other"),
        (99, *rows[0][1:]),
    ]
    corrupt_df = table(
        spark,
        [row for row in rows if row[0] not in (2, 3, 4) and row[4] != "Same id"]
        + changed,
        SCHEMA,
    )
    corrupt_df.write.parquet(f"{data_dir}/copy/documents.parquet")
    report = records(
        queries.verify_documents(spark, f"{data_dir}/copy", f"{data_dir}/out")
    )
    failed = {row["leaf"]: row["folded_root"] for row in report if not row["verified"]}
    assert len(report) == len(rows) and failed.keys() == {
        leaf_of(row) for row in (*rows[2:5], rows[30])
    }
    assert [leaf for leaf, folded_root in failed.items() if folded_root is None] == [
        leaf_of(rows[4])
    ]
    manifest = merkle.Manifest.load(
        OutputFolder(spark, f"{data_dir}/out"), queries.MANIFEST
    )
    assert row_multiset(merkle.find_unlisted_rows(manifest, corrupt_df)) == Counter(
        (row[0], leaf_of(row)) for row in changed
    )
