"""Test the queries on the shared tables, and the pipeline on a synthetic corpus with one test case per stage."""

import hashlib
import random
import zlib
from collections import Counter
from functools import partial

import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from patronage.llm import queries
from patronage.llm.sql import load_statement
from tests.llm.support import row_multiset, generate_words, records, table
from tests.support import (
    assert_matches_sql,
    to_pandas,
    read_published,
    run_jobs_concurrently,
)

EXACT_QUERIES = (
    "url_verdicts",
    "archive_round_trip",
    "jaccard_components",
    "benchmark_contamination",
    "embedding_components",
    "phrase_collocations",
)


@pytest.fixture(scope="module")
def exact_results(spark, data_root):
    def run_query(name):
        return getattr(queries, name)(spark, str(data_root / "sf0.01")).toArrow()

    return run_jobs_concurrently(
        {name: partial(run_query, name) for name in EXACT_QUERIES}
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(exact_results, data_root, name):
    assert_matches_sql(
        exact_results[name].result(), data_root / "sf0.01", load_statement(name)
    )


def test_toxicity_classifier_separates_toxic_and_clean_held_out_documents(
    spark, data_root
):
    scores = to_pandas(queries.toxicity_scores(spark, str(data_root / "sf0.1")))
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(data_root / "sf0.1/labels.parquet")
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[0] < 0.02 and positive_rate[1] > 0.85


def test_findings_are_reported_as_text_and_digests(spark, tmp_path):
    # The key is fake test data.
    texts = [
        "é token=" + "ab12" * 6,
        "MIT License or the Apache-License, Version 2.0; mit license",
        None,
    ]
    pd.DataFrame({"doc_id": range(3), "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    spans = "assign:2:32,hex:8:32"
    no_findings = (0, 0, 0, hashlib.sha256().hexdigest(), "")
    assert row_multiset(queries.secret_findings(spark, str(tmp_path))) == Counter(
        [
            (0, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
            (1, *no_findings),
            (2, *no_findings),
        ]
    )
    no_findings = (0, None, None, "", "", 0)
    assert row_multiset(queries.license_findings(spark, str(tmp_path))) == Counter(
        [
            (0, 3, *no_findings),
            (1, 11, 3, 0, 9, "apache,mit", "apache,apache-2.0,mit", 1),
            (2, 0, *no_findings),
        ]
    )


def test_assignment_spans_start_at_key_name_and_sort_by_that_offset(spark, tmp_path):
    # The keys are fake test data.
    expected = {
        '😀 "Api_Key" : \'AKIA' + "B" * 16 + "'": "assign:3:35,access:15:35",
        "0" * 23 + "apikey=abcdef token=short": "hex:0:24,assign:23:36",
    }
    pd.DataFrame({"doc_id": range(2), "text": list(expected)}).to_parquet(
        tmp_path / "documents.parquet"
    )
    actual = (
        queries.secret_findings(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256")
        .collect()
    )
    assert actual == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]


def test_pseudonymization_rewrites_exactly_the_documents_with_pii(spark, data_root):
    docs = pd.read_parquet(data_root / "sf0.01/documents.parquet")
    joined = docs.merge(
        to_pandas(queries.pseudonymized_documents(spark, str(data_root / "sf0.01"))),
        on="doc_id",
    )
    before, after = (
        joined[name].str.findall(r"\S+@\S+").explode().dropna()
        for name in ("text_x", "text_y")
    )
    assert (
        len(joined) == len(docs)
        and len(before) == len(after) > 0
        and not set(before) & set(after)
    )
    assert (
        (joined.text_x != joined.text_y) == (joined.n_replaced > 0)
    ).all() and joined.kinds.str.contains("name").mean() < 0.01


def test_packed_documents_fill_sequences_without_gaps(spark, data_root):
    pieces = to_pandas(
        queries.packed_documents(spark, str(data_root / "sf0.01")),
        "sequence_id",
        "offset",
    )
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (
        (ends - pieces.length == pieces.offset).all()
        and ends.max() == 2048
        and pieces.doc_id.nunique() == 1000
    )
    assert pieces.sequence_id.nunique() == -(-pieces.length.sum() // 2048)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = " ".join(f"question{i}" for i in range(15))
    texts = {
        doc_id: " ".join(generate_words(rng, 400)) + " zorx" * (doc_id % 4 == 0)
        for doc_id in range(200)
    }
    texts |= {
        201: texts[1] + " again",
        202: texts[1],
        203: f"{texts[3][:200]} {benchmark_text}",
        5: f"{texts[5]} ({benchmark_text})",
        7: f"{texts[7]} password: hunter2!",
        205: None,
        206: "",
    }
    docs = pd.DataFrame(
        {
            "doc_id": texts.keys(),
            "text": texts.values(),
            "n_chars": -1,
            "score": "a",
            "document": "b",
        }
    )
    pd.concat([docs, docs[9:10]]).to_parquet(
        data_dir / "documents.parquet", index=False
    )
    pd.DataFrame({"doc_id": range(160), "toxic": [1, 0, 0, 0] * 40}).to_parquet(
        data_dir / "labels.parquet"
    )
    pd.DataFrame({"item_id": [1], "text": [benchmark_text]}).to_parquet(
        data_dir / "benchmark.parquet"
    )
    return str(data_dir), texts, benchmark_text


def test_pipeline_applies_every_stage(spark, planted, tmp_path):
    data_dir, texts, benchmark_text = planted
    pieces = to_pandas(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
    stage_outputs = [
        read_published(tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids = [
        set(texts),
        *(set(docs.doc_id) for docs in stage_outputs),
        set(pieces.doc_id),
    ]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [set(range(0, 200, 4)), {201, 202}, {203}, set(), set()]
    assert all(
        list(docs) == ["doc_id", "text", "n_chars", "score", "document"]
        for docs in stage_outputs
    )
    assert stage_outputs[-1].doc_id.is_unique and set(
        stage_outputs[-1].score + stage_outputs[-1].document
    ) == {"ab"}

    changed = {
        5: texts[5].replace(benchmark_text, ""),
        7: texts[7].replace("hunter2", "[SECRET]"),
    }
    for row in stage_outputs[-1].itertuples():
        assert row.text == (texts | changed)[row.doc_id]
        assert row.n_chars == (len(row.text) if row.doc_id in changed else -1)


def test_stages_handle_long_texts_null_ids_and_duplicates(spark, planted):
    data_dir, texts, benchmark_text = planted
    long_text = " ".join(generate_words(random.Random(2), 40_000))
    labelled = [(doc_id, texts[doc_id]) for doc_id in range(160)]
    clean = [row for row in labelled if row[0] % 4]
    edge_cases = [
        (None, None),
        (None, texts[9]),
        (300, ""),
        (301, texts[10]),
        (301, texts[10]),
    ]
    # The toxic term and the password are fake test data.
    cases = {
        "toxicity": (
            [*labelled, *edge_cases, (None, f"{long_text} zorx")],
            [*clean, *edge_cases],
        ),
        "near_duplicates": (
            [*edge_cases, (None, f"{long_text} again"), (302, long_text)],
            [*edge_cases[:-1], (302, long_text)],
        ),
        "decontamination": (
            [
                *edge_cases,
                (None, benchmark_text),
                (302, f"{long_text} {benchmark_text}"),
            ],
            [*edge_cases, (302, f"{long_text} ")],
        ),
        "secrets": (
            [*edge_cases, (None, f"{long_text} password: hunter2")],
            [*edge_cases, (None, f"{long_text} password: [SECRET]")],
        ),
    }

    def run_stage(name):
        docs = table(spark, cases[name][0]).withColumn(
            "source", lit(None).cast("string")
        )
        return row_multiset(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))

    for name, future in run_jobs_concurrently(
        {name: partial(run_stage, name) for name in cases}
    ).items():
        assert future.result() == Counter((*row, None) for row in cases[name][1]), name

    pieces = records(
        corpus_pipeline.pack(
            spark, table(spark, [*edge_cases, (302, long_text)]), data_dir
        )
    )
    assert Counter(piece["doc_id"] for piece in pieces if not piece["piece"]) == {
        None: 2,
        300: 1,
        301: 2,
        302: 1,
    }
    assert sum(piece["length"] for piece in pieces if piece["doc_id"] == 302) > 40_000


@pytest.mark.parametrize(
    "given, expected",
    [("array(1)", [1]), ("'many'", "many"), ("1Y", None), ("1D", 218)],
)
def test_redaction_handles_any_n_chars_column_type(spark, given, expected):
    # The password is fake test data.
    docs = table(spark, [(1, "a " * 100 + "password: hunter2")]).withColumn(
        "n_chars", expr(given)
    )
    assert [
        row["n_chars"]
        for row in records(corpus_pipeline.redact_secrets(spark, docs, "unused"))
    ] == [expected]


def test_stages_handle_empty_input(spark, planted):
    docs = table(spark, []).withColumn("spans", lit(1))
    stages = {
        name: partial(stage, spark, docs, planted[0])
        for name, stage in corpus_pipeline.STAGES
    }
    for name, future in run_jobs_concurrently(stages).items():
        assert records(future.result()) == [] and (
            name == "packing" or future.result().columns == docs.columns
        )
