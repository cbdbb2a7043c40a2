"""Shared test helpers for building small synthetic corpora and brute-force reference results."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema="doc_id bigint, text string"):
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def row_multiset(df) -> Counter:
    return Counter(tuple(row.values()) for row in records(df))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 2000
) -> list[str]:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    syllables = "ba ce di fo gu ha ke li mo nü".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def brute_force_components(ids: list, are_linked) -> list[tuple]:
    """Return each row's degree and the minimum ID in its connected component, by comparing all pairs."""
    nodes = range(len(ids))
    adjacency = [
        [other for other in nodes if other != node and are_linked(node, other)]
        for node in nodes
    ]
    result = []
    for node in nodes:
        visited, stack = {node}, [node]
        while stack:
            unvisited = set(adjacency[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        result.append(
            (
                len(adjacency[node]),
                min({ids[other] for other in visited} - {None}, default=None),
            )
        )
    return result


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
