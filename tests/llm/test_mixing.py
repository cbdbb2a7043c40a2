import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from patronage.functions.draws import splitmix64
from patronage.llm import cube, queries
from patronage.llm.mixing import ColumnMapping, apply_mix, plan_mix
from patronage.runtime import BROADCAST_BYTES, ROWS_PER_TASK
from tests.llm.support import row_multiset, records, table
from tests.support import to_pandas

SIZED_COLUMNS = ColumnMapping(size="n_tokens")
SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes: dict, weights: dict, total_share=1, max_copies=3) -> dict:
    """Allocate target sizes by weight, capping sources that exceed their limit and redistributing the remainder."""
    capped = {source: 0 for source in sizes if not weights.get(source)}
    while True:
        active, budget = [
            source for source in sizes if source not in capped
        ], total_share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: Fraction(budget)
            * weights[source]
            / sum(weights[other] for other in active)
            for source in active
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in active
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (capped | targets).items()
            }
        capped |= newly_capped


def simulate_flight_phases(phase, sizes, probs, n_trials):
    """Run a cube sampling phase repeatedly on the same population with different random draws."""
    count = len(sizes) * n_trials
    variables = np.array([np.tile(sizes, n_trials), np.ones(count)])
    draws = splitmix64(np.arange(count, dtype=np.uint64))
    return phase(
        np.arange(count) // len(sizes), draws, np.tile(probs, n_trials), variables
    ).reshape(n_trials, -1)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.lognormal(4, 1.3, 40).round())[::-1]
    probs = rng.random(40)
    updated_probs = simulate_flight_phases(cube.fly, sizes, probs, 3000)
    assert np.allclose(updated_probs @ sizes, probs @ sizes) and np.allclose(
        updated_probs.sum(axis=1), probs.sum()
    )
    assert (
        (updated_probs % 1 > 0).sum(axis=1).max() <= 2
        and updated_probs.min() == 0
        and updated_probs.max() == 1
    )
    assert np.abs(updated_probs.mean(axis=0) - probs).max() < 0.035


def test_landing_phase_error_stays_small_with_size_outlier():
    sizes = np.sort(
        np.append(np.random.default_rng(2).lognormal(5, 1, 300).round(), 20_000)
    )[::-1]
    samples = simulate_flight_phases(cube.land, sizes, np.full(301, 0.37), 300)
    assert set(samples.ravel()) == {0, 1} and samples[:, 0].mean() == pytest.approx(
        0.37, abs=0.09
    )
    assert np.abs(samples @ sizes - 0.37 * sizes.sum()).max() < np.median(sizes) / 2
    assert np.abs(samples.sum(axis=1) - 0.37 * 301).max() < 3


@pytest.mark.parametrize(
    "sizes",
    [[7] * 1000, [0] * 1000, [10**6] + [100] * 999, [5], [9, 0, 0], [10**12, 3, 3, 1]],
)
def test_landing_phase_error_is_at_most_half_max_size_for_degenerate_inputs(sizes):
    sizes = np.array(sizes, float)
    samples = simulate_flight_phases(cube.land, sizes, np.full(len(sizes), 0.3), 5)
    assert (
        set(samples.ravel()) <= {0, 1}
        and np.abs(samples @ sizes - 0.3 * sizes.sum()).max() <= sizes[0] / 2
    )


def test_source_mix_matches_reference_targets_on_shared_table(spark, data_root):
    mix = to_pandas(queries.source_mix(spark, str(data_root / "sf0.01")), "doc_id")
    docs = pd.read_parquet(data_root / "sf0.01/documents.parquet").sort_values("doc_id")
    assert mix["size"].tolist() == [
        len(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in docs.text
    ]
    sizes = mix.groupby("source")["size"].sum().to_dict()
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    assert mix.source_size.tolist() == mix.source.map(sizes).tolist() and np.allclose(
        mix.target, mix.source.map(targets)
    )
    assert mix.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, rel=0.02
    )
    assert (mix.taken == mix.copies * mix["size"]).all() and mix.copies.between(
        0, 3
    ).all()


def test_multilevel_sampling_of_skewed_source_is_balanced_and_independent_of_query_plan(
    spark, set_limit
):
    rng = np.random.default_rng(3)
    sources = rng.choice(
        ["hot", "é", "Z", "tiny", None, "small"],
        3000,
        p=[0.6, 0.2, 0.1, 0.004, 0.066, 0.03],
    )
    rows = list(
        zip(
            range(3000),
            sources,
            rng.lognormal(4, 1, 3000).astype(int).tolist(),
            rng.random(3000).tolist(),
        )
    )

    def collect_plan(docs):
        plan = plan_mix(
            docs,
            (5, 2, 1),
            balance=[col("quality")],
            columns=SIZED_COLUMNS,
            bucket_documents=24,
        )
        return to_pandas(plan.drop("document"), "doc_id").fillna({"source": "~"})

    schema = "doc_id bigint, source string, n_tokens int, quality double"
    plan = collect_plan(table(spark, rows, schema))
    sizes = plan.groupby("source")["size"].sum().to_dict()
    targets = reference_targets(
        sizes, dict(zip(["Z", "hot", "small", "tiny", "é", "~"], (5, 2, 1) * 2))
    )
    assert plan.groupby("source").target.max().to_dict() == pytest.approx(targets)
    assert (
        set(plan.query("source == 'tiny'").copies) == {3}
        and (np.abs(plan.copies - plan.expected_copies) < 1).all()
    )
    assert plan.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, rel=0.005
    )
    for balancing_variable in (1, np.array([row[3] for row in rows])):
        assert ((plan.copies - plan.expected_copies) * balancing_variable).groupby(
            plan.source
        ).sum().abs().max() < 4

    set_limit(BROADCAST_BYTES, 0)
    set_limit(ROWS_PER_TASK, 500)
    assert collect_plan(table(spark, rows[::-1], schema).repartition(5)).equals(plan)


def test_apply_mix_emits_planned_copies_with_explicit_weights_and_edge_case_rows(spark):
    rows = [
        (1, "a", "x  y\tz"),
        (1, "a", "x  y\tz"),
        (None, "a", "w " * 200_000),
        (2, None, None),
        (3, None, ""),
    ]
    rows += [(4, None, "only one"), (5, "unweighted", "left out"), (6, "empty", None)]
    docs = table(spark, rows, SCHEMA).withColumns(
        {"size": lit("mine"), "copies": lit(None), "copy_no": lit("gone")}
    )
    weights = table(
        spark,
        [("a", 1), ("a", 2), (None, 1), ("empty", 9), ("absent", 9)],
        "source string, weight int",
    )
    plan = plan_mix(docs, weights, total_share=5.0, max_copies=2)
    assert row_multiset(plan.select("doc_id", "size", "target", "copies")) == Counter(
        [(1, 3, 400_012, 2)] * 2
        + [
            (None, 200_000, 400_012, 2),
            (2, 0, 2, 2),
            (3, 0, 2, 2),
            (4, 1, 2, 2),
            (5, 2, 0, 0),
            (6, 0, 0, 0),
        ]
    )
    mixed_df = apply_mix(docs, plan)
    expected_copies = {1: 4, None: 2, 2: 2, 3: 2, 4: 2}
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df.select("doc_id", "size", "copy_no")) == Counter(
        (doc_id, "mine", i + 1)
        for doc_id, count in expected_copies.items()
        for i in range(count)
    )


def test_empty_input_returns_empty_plan(spark):
    assert records(plan_mix(table(spark, [], SCHEMA), (1,))) == []
