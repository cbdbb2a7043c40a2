import random
import re

import pytest
from pyspark.sql.functions import col, lit

from patronage.llm import bloom
from patronage.llm.url_filter import filter_urls
from patronage.runtime import BROADCAST_BYTES
from tests.llm.support import ascii_lower, get_executed_plan, records, table

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"


def brute_force(url, rules):
    host, path = (
        re.search("://([^/?#]*)([^?#]*)", url).groups()
        if url and "://" in url
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{ascii_lower(host)}".endswith(f".{rule_host}")
        and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return ascii_lower(host), path, rule, verdict


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1000])
def test_verdicts_match_brute_force(spark, set_limit, broadcast_bytes):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(1)

    def generate_host_and_path(n_labels):
        host = ".".join(rng.choices(["a", "b", "ab", "é", "com"], k=n_labels))
        return host, "".join(rng.choices(["/", "/x", "/xy", "/É"], k=rng.randrange(3)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(rng.randrange(2, 4)))
        for _ in range(100)
    ]
    rules += [
        ("allow", "org", "/"),
        ("allow", "tie.org", "/"),
        ("block", "tie.org", "/"),
        ("allow", "org", "/same"),
    ]
    invalid_rules = [
        (None, "com", "/"),
        ("block", None, "/"),
        ("maybe", "com", ""),
        ("block", "", ""),
    ]
    urls = [
        "http://"
        + "".join(generate_host_and_path(rng.randrange(5)))
        + rng.choice(["", "?q=/x", "#/x"])
        for _ in range(2000)
    ]
    urls += [
        None,
        "",
        "org/",
        "HTTP://WWW.ORG/A",
        "x://org",
        "x://tie.org/same",
        "x://org:80/",
        "x://a?b://org/",
    ]
    urls += ["x://org/" + "long/" * 100_000, urls[0]]

    pages_df = table(spark, enumerate(urls), PAGES).withColumns(
        {name: lit(1) for name in ("host", "rule", "shape")}
    )
    verdicts_df = filter_urls(
        pages_df,
        table(spark, rules + invalid_rules + rules[:3], RULES),
        default="block",
    )
    actual = {
        row["page_id"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in records(verdicts_df)
    }
    assert actual == {
        page_id: brute_force(url, rules) for page_id, url in enumerate(urls)
    }
    assert "Join" not in get_executed_plan(
        verdicts_df
    ) and "Exchange" not in get_executed_plan(verdicts_df)


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    keys_df = spark.range(60_000).select(
        "id", bloom.key_digest(col("id").cast("string")).alias("digest")
    )
    cascade = bloom.build_cascade(keys_df.filter("id < 3000"), keys_df)
    digests = bloom.digests_to_numpy(keys_df.toArrow()["digest"].combine_chunks())
    assert cascade.contains(digests).tolist() == [True] * 3000 + [False] * 57_000
    assert len(cascade.levels[0].contains(digests)) > 3000 and len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 3000


def test_empty_tables(spark):
    assert (
        records(
            filter_urls(
                table(spark, [], PAGES), table(spark, [("block", "COM", None)], RULES)
            )
        )
        == []
    )
    (row,) = records(
        filter_urls(
            table(spark, [(1, "http://a.com/")], PAGES), table(spark, [], RULES)
        )
    )
    assert (row["rule"], row["verdict"]) == (None, "allow")
