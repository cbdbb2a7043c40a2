from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from patronage.llm.projection_forest import near_duplicate_vectors
from tests.llm.support import row_multiset, brute_force_components, records, table

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_links_match_brute_force_with_dense_cluster_and_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(300, 16)))
    cluster = random_vectors_at_cosine(rng, base[[0] * 150], 0.99)
    vectors = np.vstack(
        [
            base,
            cluster,
            random_vectors_at_cosine(rng, base[1:40], 0.97),
            3 * base[[50] * 40],
        ]
    ).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0)) for vec_id, vector in enumerate(vectors)
    ]
    rows += [
        rows[3],
        (None, vectors[4], 0),
        (5, vectors[200], 0),
        (900, [1.0, 2.0], 0),
        (901, [2.0, 4.1], 0),
    ]

    def are_linked(i, j):
        (_, left, left_label), (_, right, right_label) = rows[i], rows[j]
        return (
            left_label == right_label
            and len(left) == len(right)
            and normalized[i] @ normalized[j] >= 0.93
        )

    normalized = [normalize_vectors(np.array(vector)) for _, vector, _ in rows]
    components = brute_force_components([row[0] for row in rows], are_linked)
    expected = [
        (row[0], n_links, component_id, row[0] == component_id)
        for row, (n_links, component_id) in zip(rows, components)
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    invalid_rows = [
        (1000 + i, vector, 0) for i, vector in enumerate(2 * invalid_vectors)
    ]
    invalid_rows += [(1100, vectors[1], None), (1101, vectors[1], None)]
    extreme_rows = [(1200, [1e300, 1e300, 0.0], 0), (1201, [1e-300, 1e-300, 0.0], 0)]
    expected += [(row[0], 0, row[0], True) for row in invalid_rows] + [
        (1200, 1, 1200, True),
        (1201, 1, 1200, False),
    ]

    df = table(spark, rows + invalid_rows + extreme_rows, SCHEMA).withColumns(
        {"node": lit(1), "n_links": lit("clash")}
    )
    assert row_multiset(
        near_duplicate_vectors(df, group_column="label", leaf_size=48)
    ) == Counter(expected)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(3000, 64)))
    above = random_vectors_at_cosine(rng, base[:1000], 0.930001)
    below = random_vectors_at_cosine(rng, base[1000:2000], 0.929999)
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.vstack([base, above, below]).tolist())
    ]
    linked = records(
        near_duplicate_vectors(table(spark, rows, SCHEMA), leaf_size=64).filter(
            "n_links > 0"
        )
    )
    assert all(
        row["n_links"] == 1 and row["component_id"] == row["vec_id"] % 3000 < 1000
        for row in linked
    )
    assert len(linked) / 2000 >= 0.99


def test_empty_input_returns_no_rows(spark):
    assert records(near_duplicate_vectors(table(spark, [], SCHEMA))) == []
