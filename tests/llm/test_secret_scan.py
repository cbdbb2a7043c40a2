"""Tests for secret scanning. All credentials are fake test data."""

import base64
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit
from patronage.llm import randomness, secret_scan
from patronage.llm.secret_scan import P_VALUE_THRESHOLDS, scan_secrets
from tests.llm.support import generate_words, records, table

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
BASE62 = next(
    encoding for encoding in randomness.ENCODINGS if encoding.name == "base62"
)


def token(rng, encoding, length):
    return "".join(rng.choices(encoding.alphabet, k=length))


def pack_tokens(tokens):
    lengths = np.array(list(map(len, tokens)))
    return (
        np.frombuffer("".join(tokens).encode(), np.uint8),
        lengths.cumsum() - lengths,
        lengths,
    )


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "to\u212aen",
        ":",
        "=",
        " ",
        '"',
        "é😀",
        "\n",
    ]
    fragments += ["AKIA", "A1B2C3D4", "0123456789ab"]
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(200)] + [
        "token:token:abcdefg",
        None,
        "",
    ]
    texts += ["x " * 1_500_000 + "secret=" + "ab12" * 6, texts[0]]
    results = records(
        scan_secrets(table(spark, enumerate(texts)).withColumn("spans", lit("clash")))
    )
    assert len(results) == len(texts)
    for row in results:
        expected = [
            (kind, *match.span(group))
            for kind, pattern, group, min_length in SECRET_PATTERNS
            for match in re.finditer(pattern, row["text"] or "", re.ASCII)
            if len(match[group]) >= min_length
        ]
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["kind"] != "random"
        ]
        assert actual == sorted(expected, key=lambda span: span[1])
        assert (row["redacted_text"] == row["text"]) == (not row["spans"])


def test_redacts_standalone_keys_but_not_benign_long_tokens(spark):
    rng = random.Random(2)
    keys = [
        token(rng, encoding, rng.randrange(32, 65))
        for encoding in randomness.ENCODINGS
        for _ in range(40)
    ]
    benign_tokens = [
        "AbstractSingletonProxyFactoryBean2",
        "/usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrtsgesellschaft",
        "MAX_RETRIES_PER_CONNECTION_2024",
        "1234567890123456789012345678901234567890"[:23],
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        "FFFFFFFF00000000FFFFFFFF00000000",
        *(
            "".join(generate_words(rng, 9)).title()
            + "".join(generate_words(rng, 9)).title()
            for _ in range(100)
        ),
    ]
    results = records(
        scan_secrets(
            table(spark, enumerate(f"é {text}." for text in keys + benign_tokens))
        )
    )
    is_redacted = [row["redacted_text"] == "é [SECRET]." for row in results]
    assert np.mean(is_redacted[: len(keys)]) >= 0.98 and not any(
        row["spans"] for row in results[len(keys) :]
    )


@pytest.mark.parametrize(
    "encoding", randomness.ENCODINGS, ids=lambda encoding: encoding.name
)
def test_random_tokens_get_roughly_uniform_p_values(encoding):
    rng = random.Random(3)
    tokens = pack_tokens([token(rng, encoding, 40) for _ in range(1000)])
    p_values = randomness.randomness_p_values(
        *tokens, np.full(1000, randomness.ENCODINGS.index(encoding))
    )
    assert (
        0.4 < np.mean(p_values > 0.5) < 0.6
        and np.mean(p_values < P_VALUE_THRESHOLDS[0]) < 0.015
    )


@pytest.mark.parametrize(
    ("test", "failing"),
    [
        ("symbol_uniformity", "aZ3aZ3aZ3aZ3aZ3aZ3aZ3aZ3"),
        ("class_uniformity", "qwertyuiopasdfghjklzxcvB"),
        ("runs", "QWERTYUIOPASdfghjklzxcvb8350"),
        ("serial_correlation", "ABCDEFGHIJKLwxyz0123456789"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(test, failing):
    p_values = randomness.run_randomness_tests(
        *pack_tokens([failing, token(random.Random(1), BASE62, 24)]), BASE62
    )
    p_failing, p_random = p_values[randomness.TESTS.index(test)]
    assert p_failing < 1e-4 < 0.05 < p_random


def test_band_with_many_false_positives_gets_stricter_threshold(spark):
    rng = random.Random(4)
    identifiers = [
        "".join(rng.choices(BASE62.alphabet + 2 * BASE62.classes[1], k=18))
        for _ in range(3000)
    ]
    keys = [token(rng, BASE62, length) for length in (18, 40) for _ in range(300)]
    thresholds = secret_scan.calibrate_band_thresholds(
        table(spark, enumerate(identifiers + keys)), rate=0.05
    )
    assert (
        thresholds["base62", 32] == P_VALUE_THRESHOLDS[0]
        and thresholds["base62", 16] >= 0.05
    )


def test_empty_input_returns_no_rows(spark):
    assert records(scan_secrets(table(spark, []))) == []
