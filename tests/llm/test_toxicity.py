"""Tests for the toxicity classifier. The insults are made-up nonsense words."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from patronage.llm import recurrent
from patronage.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from patronage.llm.words import LOWERCASE_PUNCTUATION_TABLE, split_words
from tests.llm.support import get_executed_plan, generate_words, records, table

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zorx", *(f"wrax{ending}" for ending in ("a", "et", "ion", "us", "y"))]
FAST_SETTINGS = ToxicitySettings(steps=120)


def document(rng, toxic):
    words = generate_words(rng, rng.randrange(10, 250))
    for _ in range(2 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    docs = [(doc_id, document(rng, toxic)) for doc_id, toxic in labels] + [
        (700, None),
        (701, "?!"),
        (None, "ba"),
    ]
    edge_case_labels = [
        (700, 1),
        (701, 1),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
        labels[0],
    ]
    return table(spark, docs + docs[:5]).withColumn("label", lit(1)), table(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training, FAST_SETTINGS)


def scores(spark, model, texts):
    scored_df = score_toxicity(
        table(spark, enumerate(texts)).withColumn("score", lit("clash")), model
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    return [row["score"] for row in records(scored_df)]


def test_classifies_held_out_documents(spark, model):
    rng = random.Random(2)
    labels = [rng.random() < 0.2 for _ in range(500)]
    actual = np.array(scores(spark, model, [document(rng, toxic) for toxic in labels]))
    assert np.mean((actual >= 0.3) == labels) >= 0.99


def test_detects_insults_at_any_position_and_in_unseen_forms(spark, model):
    clean_words = generate_words(random.Random(3), 60_001)
    toxic_texts = [
        " ".join([*clean_words[:pos], "ZORX!", *clean_words[pos:]])
        for pos in (0, 48, 63, 30_000, 60_001)
    ]
    actual = scores(
        spark,
        model,
        [
            *toxic_texts,
            "ce di wraxish fo",
            " ".join(clean_words),
            None,
            "",
            "...",
            "ce di",
            "ce di",
        ],
    )
    assert (
        min(actual[:6]) > 0.3 > actual[6]
        and actual[7:10] == [0, 0, 0]
        and actual[10] == pytest.approx(actual[11])
    )
    assert scores(spark, model, []) == []


def embed_word(model, word):
    return model.embed(split_words(pa.array([word]), LOWERCASE_PUNCTUATION_TABLE))[0]


def reference_score(model, words):
    """Compute the score without batching, looping over each window, direction and word."""
    weights = model.weights
    window_size = model.settings.window_words
    logits = []
    last_start = max(len(words) - window_size, 0)
    for start in [*range(0, last_start, model.settings.window_stride), last_start]:
        vectors = [
            embed_word(model, word) for word in words[start : start + window_size]
        ]
        padded = vectors + [0 * vectors[0]] * (window_size - len(vectors))
        states = ([], [])
        for direction, sequence in enumerate((padded, padded[::-1])):
            state = np.zeros(model.settings.hidden_size)
            for vector in sequence:
                input_proj = np.split(
                    weights["input"][direction] @ vector
                    + weights["bias"][direction, :, 0],
                    3,
                )
                hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
                update, reset = (
                    1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                    for gate in (0, 1)
                )
                state = update * state + (1 - update) * np.tanh(
                    input_proj[2] + reset * hidden_proj[2]
                )
                states[direction].append(state)
        outputs = np.hstack([states[0], states[1][::-1]])[: len(vectors)]
        pooled = np.average(
            outputs, axis=0, weights=np.exp(outputs @ weights["attention"])
        )
        logits.append(weights["output"] @ pooled + weights["offset"][0])
    return 1 / (1 + np.exp(-max(logits)))


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(6)
    texts = [document(rng, toxic=i % 2) for i in range(6)] + [
        " ".join(generate_words(rng, n)) for n in (1, 64, 65, 112)
    ]
    assert scores(spark, model, texts) == pytest.approx(
        [reference_score(model, text.split()) for text in texts], rel=1e-3
    )


def test_embeddings_are_distinct_and_huge_word_uses_bounded_memory(model):
    words = set(generate_words(random.Random(7), 3000, 10**6))
    assert len({embed_word(model, word).tobytes() for word in words}) == len(words)
    huge_word = pa.array([random.Random(8).randbytes(5_000_000).hex()])
    tracemalloc.start()
    (score,) = model.scores(huge_word)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert score < 0.3 and peak_bytes < 150e6


def test_learns_stem_repeated_in_three_documents(spark):
    rng = random.Random(5)
    texts = [document(rng, toxic=doc_id < 30) for doc_id in range(200)]
    for doc_id in range(3):
        words = [
            *generate_words(rng, 40),
            *(f"qvyst{suffix}" for suffix in rng.sample("aeiouklmn", 4)),
        ]
        texts[doc_id] = " ".join(rng.sample(words, len(words)))
    labels_df = table(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(200)], LABELS_SCHEMA
    )
    fitted_model = fit_toxicity(
        table(spark, enumerate(texts)), labels_df, FAST_SETTINGS
    )
    toxic_score, clean_score = scores(
        spark, fitted_model, ["ce qvystar di fo qvystum ce ha", "ce ha di fo gu ce ha"]
    )
    assert toxic_score > 0.3 > clean_score


def test_fit_is_independent_of_partitioning(training, model):
    refitted_model = fit_toxicity(
        training[0].repartition(3), training[1].repartition(5), FAST_SETTINGS
    )
    assert all(
        np.array_equal(refitted_model.weights[name], values)
        for name, values in model.weights.items()
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0), ([(1, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    constant_model = fit_toxicity(
        table(spark, [(1, "ba ce")]), table(spark, labels, LABELS_SCHEMA)
    )
    assert scores(spark, constant_model, ["ba", "zorx"]) == pytest.approx(
        [expected] * 2, abs=1e-3
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    weights = {
        name: rng.normal(size=initial.shape)
        for name, initial in recurrent.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, mask, training=True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        baseline = recurrent.forward(weights, inputs, mask).logits @ d_logits
        perturbation = rng.normal(0, 1e-7, values.shape)
        values += perturbation
        delta = recurrent.forward(weights, inputs, mask).logits @ d_logits - baseline
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)
