"""Assign row numbers in id order using bitmap rank queries (Jacobson, 1989) instead of a sort.

Each group's ids form a sparse bitmap that stores only non-empty 64-bit words. Tasks build partial words, which are
shuffled and merged with bitwise OR. A multi-level rank directory holds population counts, each level covering 1024
times as many ids as the one below. A row's position is its word's prefix count plus the set bits below its own bit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from patronage.functions.expressions import aliased_columns
from patronage.operators.combine import join_lookup
from patronage.operators.ordering import with_ranks
from patronage.runtime import materialize

_DIRECTORY_BITS = 10
_ID_SORT_KEY = f"coalesce(bigint(id), {-(2**63)}L)"
_HAS_DUPLICATE_IDS = "population > bit_count(bits)"


def with_positions(df: DataFrame, tie_breaker: str) -> DataFrame:
    """Add a zero-based ``position`` within each non-null ``scope``, ordered by integer ``id`` with nulls first.

    The input must be materialized. A bitmap cannot represent duplicate ids, so only rows in words that contain
    duplicates fall back to a sort, with ties resolved by ``tie_breaker``.
    """
    indexed = df.select(
        "*",
        *aliased_columns(
            word=f"shiftright({_ID_SORT_KEY}, 6)", bit=f"int({_ID_SORT_KEY} & 63)"
        ),
    )
    bitmap_aggs = aliased_columns(
        bits="bit_or(shiftleft(1L, bit))", population="count(*)"
    )
    words = materialize(indexed.groupBy("scope", "word").agg(*bitmap_aggs))
    min_word, max_word, has_duplicates = words.selectExpr(
        "min(word)", "max(word)", f"any({_HAS_DUPLICATE_IDS})"
    ).first()
    joined = join_lookup(
        indexed,
        _with_prefix_counts(words, min_word or 0, max_word or 0),
        ["scope", "word"],
    )

    position_expr = "before + bit_count(bits & ~shiftleft(-1L, bit)) AS position"
    bitmap_ranked = joined.filter(f"NOT {_HAS_DUPLICATE_IDS}").selectExpr(
        *df.columns, position_expr
    )
    if not has_duplicates:
        return bitmap_ranked
    fallback_rows = joined.filter(_HAS_DUPLICATE_IDS).withColumn(
        "arrival", monotonically_increasing_id()
    )
    sort_ranked = with_ranks(
        fallback_rows, {"in_word": ["id", tie_breaker, "arrival"]}, ["scope", "word"]
    )
    return bitmap_ranked.unionByName(
        sort_ranked.selectExpr(*df.columns, "before + in_word - 1 AS position")
    )


def _with_prefix_counts(entries: DataFrame, min_word: int, max_word: int) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``population``, to a directory level. Each window covers one page."""
    is_top_level = max_word - min_word < 1 << _DIRECTORY_BITS
    paged = entries.withColumn(
        "page", lit(0) if is_top_level else shiftright("word", _DIRECTORY_BITS)
    )
    prefix_sum = F.sum("population").over(
        Window.partitionBy("scope", "page").orderBy("word")
    ) - col("population")
    offsets = paged.withColumn("before", prefix_sum)
    if is_top_level:
        return offsets.drop("page")
    pages = paged.groupBy("scope", col("page").alias("word")).agg(
        *aliased_columns(population="sum(population)")
    )
    parent_level = _with_prefix_counts(
        pages, min_word >> _DIRECTORY_BITS, max_word >> _DIRECTORY_BITS
    )
    joined = offsets.join(
        parent_level.selectExpr("scope", "word AS page", "before AS before_page"),
        ["scope", "page"],
    )
    return joined.selectExpr(*entries.columns, "before_page + before AS before")
