"""Apply host and path allowlists and blocklists to URLs using Bloom filter cascades instead of a join.

Each URL yields a few candidate keys (a host suffix plus a path prefix) that could match a rule. One cascade, whose
universe is all candidate keys in the corpus, tests exactly whether a key is a rule; a second, built over the rules
alone, tests whether that rule blocks.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    translate,
    when,
    zip_with,
)

from patronage.functions.expressions import literal, aliased_columns
from patronage.llm import bloom
from patronage.llm.execution import (
    annotate,
    broadcast,
    counts_to_offsets,
    settle,
    temp_column_name,
    sanitize_text,
)
from patronage.runtime import BROADCAST_BYTES, store

ALLOW, BLOCK = "allow", "block"


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has the columns verdict, host and path. A rule matches its host and all subdomains if the URL's path starts
    with the rule's. The longest rule takes precedence, then the longer host, then block over allow. If no rule matches,
    the verdict is ``default``. The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z lowercased.

    ``pages`` is never shuffled, but its URLs are scanned several times and must not change between scans. Rule lists
    whose cascades would exceed ``broadcastBytes`` are applied one shard at a time.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Long URLs are not truncated, and
    duplicate rows get equal results. A rule without a path covers the whole host; one without a host or with an unknown
    verdict is ignored. An empty rule list matches nothing, and empty input yields an empty result. Existing columns with
    the output names are overwritten.
    """
    spark = pages.sparkSession
    url = sanitize_text(url_column)
    normalized_rules = store(_normalize_rules(rules))
    keys_column = temp_column_name()
    blocks_column = temp_column_name()
    best_match_column = temp_column_name()
    url_parts = {
        "host": _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)),
        "path": regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
    }
    pages = pages.withColumns(url_parts).withColumns(
        {keys_column: _keys(normalized_rules.rows), best_match_column: lit(None)}
    )
    digests = transform(keys_column, lambda key: bloom.key_digest(key["rule"]))
    universe = pages.select(explode(digests).alias("digest"))

    n_shards = max(
        1,
        math.ceil(
            2
            * bloom.BYTES_PER_KEY
            * normalized_rules.n_rows
            / BROADCAST_BYTES.of(spark)
        ),
    )
    for shard in range(n_shards):
        shard_rules = normalized_rules.rows.filter(
            f"pmod(xxhash64(digest), {n_shards}) = {shard}"
        )
        cascades = broadcast(
            spark,
            (
                bloom.build_cascade(shard_rules, universe),
                bloom.build_cascade(shard_rules.filter("blocks"), shard_rules),
            ),
        )
        pages = annotate(
            settle(pages) if shard else pages,
            f"{blocks_column} array<boolean>",
            lambda digest_lists, cascades=cascades: {
                blocks_column: _look_up_rules(digest_lists, *cascades.value)
            },
            digests,
        )
        matches = zip_with(
            keys_column,
            blocks_column,
            lambda key, flag: when(flag.isNotNull(), key.withField("blocks", flag)),
        )
        pages = pages.withColumn(
            best_match_column, greatest(best_match_column, array_max(matches))
        )

    verdict = (
        when(col(best_match_column).isNull(), default)
        .when(col(best_match_column)["blocks"], BLOCK)
        .otherwise(ALLOW)
    )
    return pages.withColumns(
        {"rule": col(best_match_column)["rule"], "verdict": verdict}
    ).drop(keys_column, blocks_column, best_match_column)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule key with its digest, its shape (host label count, path length) and whether it blocks."""
    path = regexp_replace(sanitize_text("path"), "^(?=[^/])", "/")
    normalized = rules.select(
        _ascii_lower(sanitize_text("host")), path, "verdict"
    ).toDF("host", "path", "verdict")
    grouped = normalized.filter(
        f"host != '' AND verdict IN ('{ALLOW}', '{BLOCK}')"
    ).groupBy(
        bloom.key_digest(concat("host", "path")).alias("digest"),
        *aliased_columns(labels="size(split(host, '[.]'))", length="length(path)"),
    )
    return grouped.agg(*aliased_columns(blocks=f"any(verdict = '{BLOCK}')"))


def _keys(rules: DataFrame) -> Column:
    """Build a URL's candidate keys for the shapes present in the rules, as structs that sort by precedence."""
    shapes = [
        shape.asDict()
        for shape in rules.select("labels", "length").distinct().collect()
    ]
    applicable_shapes = (
        f"filter({literal(shapes or [{'labels': 1, 'length': 0}])},"
        " shape -> shape.length <= length(path) AND substring_index(host, '.', 1 - shape.labels) != host)"
    )
    rule = "concat(substring_index(host, '.', -shape.labels), left(path, shape.length))"
    return expr(
        f"transform({applicable_shapes}, shape -> struct(length({rule}) AS length, shape.labels, {rule} AS rule))"
    )


def _look_up_rules(
    digest_lists: pa.ListArray,
    rule_cascade: bloom.BloomFilterCascade,
    block_cascade: bloom.BloomFilterCascade,
) -> pa.ListArray:
    """Return whether each key is blocked, or null if it matches no rule."""
    digests = bloom.digests_to_numpy(digest_lists.flatten())
    offsets = counts_to_offsets(digest_lists.value_lengths().to_numpy()).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets,
        pa.array(block_cascade.contains(digests), mask=~rule_cascade.contains(digests)),
    )
