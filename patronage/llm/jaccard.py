"""Exact Jaccard self-join on word shingles by rare-first prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu, 2008).

1. Count each shingle's document frequency over the whole corpus, and sort each set by ascending frequency.
2. Similar sets must share a shingle in a short prefix of that order. Most documents have only unique shingles in
   their prefix and are pruned here. The remaining sets are deduplicated.
3. Assign each set to one size-bounded block, usually with its near duplicates. A join on prefix shingles, with length
   and positional filters, replicates it as a probe to the other blocks that may contain a match.
4. Within each block, apply the filters pairwise, then apply the suffix filter and verify the exact overlap.

A cluster of near duplicates that spans several blocks would need an all-pairs comparison. Unless every link has to be
counted, each set is first compared with a sample of the cluster instead. Sets connected this way form one component
regardless of any other links among them, so in step 3 they are only matched against sets outside that component.

Shingles are identified by 56-bit hashes.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from patronage.functions.draws import splitmix64
from patronage.functions.expressions import aliased_columns
from patronage.llm import linkage
from patronage.llm.execution import (
    enumerate_runs,
    counts_to_offsets,
    row_identity,
    run_bounds,
    settle,
    slice_by_size,
    temp_column_name,
    sanitize_text,
)
from patronage.llm.words import LOWERCASE_WHITESPACE_TABLE, split_words
from patronage.operators.combine import union_by_name
from patronage.operators.ordering import top_n_per_group
from patronage.runtime import Limit, release_checkpoint

BATCH_BYTES = Limit("spark.patronage.shingleBatchBytes", 16 << 20)
MAX_TASKS = Limit("spark.patronage.shingleTasks", 100_000)
BLOCK_SHINGLES = Limit("spark.patronage.blockShingles", 1 << 20)

_HASH_BITS = 56
# Each set counts as at least this many shingles, which bounds the number of sets per block.
_MIN_LOAD = 1024
_SUFFIX_PARTS = 4
_SAMPLED_SETS = 128


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns for each input row its id, ``n_shingles`` and
    ``component_id``, the smallest id in its connected component. ``count_links`` adds ``n_links``, the number of other
    rows it links to directly, at a cost that is quadratic in the size of a cluster of similar but distinct texts.

    A text shorter than ``shingle_words`` forms one shingle. A text that is null or has no words has no shingles or
    links. Long texts are not truncated. Duplicate rows link to each other, rows that only share an id are separate
    documents, and null ids sort last. Other columns are ignored; an empty input gives an empty result.
    """
    labelled = _label_components(
        docs, shingle_words, threshold, id_column, text_column, count_links
    )
    output_columns = (
        col("node.id").alias(id_column),
        "n_shingles",
        col("leader.id").alias("component_id"),
    )
    return labelled.select(*output_columns, *["n_links"] * count_links)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Ties are broken by a hash of the text, and rows with the same id and text are deduplicated. Apart from that, all
    texts with no words are kept.
    """
    key = temp_column_name()
    labelled = _label_components(
        docs, shingle_words, threshold, id_column, text_column, count_links=False
    )
    duplicate_keys = settle(
        labelled.filter("node != leader").select(col("node").alias(key))
    )
    keyed_docs = docs.withColumn(
        key, row_identity(id_column, sanitize_text(text_column))
    )
    return (
        keyed_docs.dropDuplicates([key])
        .join(duplicate_keys, key, "left_anti")
        .drop(key)
    )


def _label_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    id_column: str,
    text_column: str,
    count_links: bool,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie above 0 and up to 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    text = sanitize_text(text_column)
    members = settle(
        _build_ordered_sets(
            docs.select(row_identity(id_column, text), text).toDF("node", "text"),
            shingle_words,
            min_similarity,
        )
    )
    set_columns = ("n_shingles", "anchor")
    find_pairs = partial(_find_similar_pairs, least=min_similarity)
    salts = _salts(linkage.collapse_exact_duplicates(members, *set_columns), "anchor")
    sets = settle(
        _assign_blocks(
            linkage.collapse_exact_duplicates(
                members, *set_columns, "shared"
            ).withColumn("joined", lit(False)),
            salts,
        )
    )
    links = []
    if not count_links and not salts.filter("salts > 1").isEmpty():
        links.append(
            linkage.link_tiles(_build_sample_tiles(sets, min_similarity), find_pairs)
        )
        sets = _regroup_by_component(sets, linkage.connected_components(links[0]))
    links.append(
        linkage.link_tiles(
            _build_tiles(
                sets, sets, settle(_find_candidate_blocks(sets, min_similarity))
            ),
            find_pairs,
        )
    )
    return linkage.label_members(
        members.select("node", "fingerprint", "n_shingles"), sets, union_by_name(links)
    )


def _build_ordered_sets(
    texts: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Return each text's shingle count and, if it could have a match, its non-unique shingles sorted rarest first.

    Texts are hash-partitioned into batches. Each batch sends its distinct shingles and their counts to the shards that
    own them, and receives a one-byte frequency bucket for each. This pre-aggregation limits skew: a shard gets at most
    one count per shingle per batch. Beyond ``MAX_TASKS`` batches or shards, each task processes several sequentially,
    which bounds the number of shuffle partitions.
    """
    spark = texts.sparkSession
    total_bytes = texts.select(F.sum(octet_length("text") + 64)).first()[0] or 0
    n_batches = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_bytes / BATCH_BYTES.of(spark)),
    )
    n_tasks = min(n_batches, MAX_TASKS.of(spark))
    batched_texts = texts.withColumn(
        "batch", pmod(xxhash64("node"), lit(n_batches)).cast("int")
    )
    batches = batched_texts.repartitionById(n_tasks, "batch").groupBy("batch")
    requests = batches.applyInArrow(
        lambda batch: _build_count_requests(batch, shingle_words, n_batches),
        "batch int, shard int, keys binary, counts binary",
    )
    shards = requests.repartitionById(n_tasks, "shard").groupBy("shard")
    replies = shards.applyInArrow(
        _build_frequency_replies, "batch int, shard int, rarities binary"
    )
    set_fields = StructType.fromDDL(
        "n_shingles bigint, fingerprint binary, anchor bigint, shared array<bigint>"
    )
    return batches.cogroup(
        replies.repartitionById(n_tasks, "batch").groupBy("batch")
    ).applyInArrow(
        lambda batch, replies: _order_batch_by_frequency(
            batch, replies, shingle_words, least
        ),
        StructType([texts.schema["node"], *set_fields]),
    )


def _shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the shingle count per text."""
    shingles, sizes = [], []
    for text_slice in (
        chunk[row_slice] for chunk in texts.chunks for row_slice in slice_by_size(chunk)
    ):
        words = split_words(text_slice, LOWERCASE_WHITESPACE_TABLE)
        word_hashes = words.hashes()
        row_ids = words.owners()
        words_left = words.offsets[row_ids + 1] - np.arange(len(row_ids))
        hashes = word_hashes
        for step in range(1, shingle_words):
            hashes = splitmix64(hashes) + np.roll(word_hashes, -step) * (
                words_left > step
            )
        is_complete = words_left >= np.minimum(words.counts, shingle_words)[row_ids]
        hashes = (hashes[is_complete] >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
        row_ids = row_ids[is_complete]
        for start, stop in pairwise(run_bounds(row_ids)):
            hashes[start:stop].sort()
        is_new = (np.diff(hashes, prepend=-1) != 0) | (
            np.diff(row_ids, prepend=-1) != 0
        )
        shingles.append(hashes[is_new])
        sizes.append(np.bincount(row_ids[is_new], minlength=len(text_slice)))
    return np.concatenate(shingles), np.concatenate(sizes)


def _build_count_requests(
    batch: pa.Table, shingle_words: int, n_shards: int
) -> pa.Table:
    """Pack a batch's shingle counts into one request per shard.

    A shingle's high bits select its shard and its low 32 bits are its key there. Collisions only affect the sort order.
    """
    shingles, counts = np.unique(
        _shingle_sets(batch["text"], shingle_words)[0], return_counts=True
    )
    shard_ids = (shingles >> 32) * n_shards >> _HASH_BITS - 32
    bounds = run_bounds(shard_ids)
    return pa.table(
        {
            "batch": pa.repeat(batch["batch"][0], len(bounds) - 1),
            "shard": shard_ids[bounds[:-1]].astype(np.int32),
            "keys": _pack_binary(shingles.astype(np.uint32), bounds),
            "counts": _pack_binary(counts.astype(np.uint32), bounds),
        }
    )


def _build_frequency_replies(requests: pa.Table) -> pa.Table:
    """Return each shingle's document frequency on a log scale with four buckets per doubling; 0 means unique."""
    key_indices = np.unique(
        _unpack_binary(requests["keys"], np.uint32), return_inverse=True
    )[1]
    doc_freq = np.bincount(key_indices, _unpack_binary(requests["counts"], np.uint32))
    log_freq = np.minimum(np.rint(4 * np.log2(doc_freq)), 127).astype(np.int8)
    bounds = counts_to_offsets(
        [keys.as_buffer().size // 4 for keys in requests["keys"]]
    )
    return requests.select(["batch", "shard"]).append_column(
        "rarities", _pack_binary(log_freq[key_indices], bounds)
    )


def _order_batch_by_frequency(
    batch: pa.Table, replies: pa.Table, shingle_words: int, least: Fraction
) -> pa.Table:
    """Sort each text's shingles rarest first, packing the frequency bucket into the top byte for a global sort key."""
    shingles, sizes = _shingle_sets(batch["text"], shingle_words)
    log_freq = _unpack_binary(replies.sort_by("shard")["rarities"], np.int8)[
        np.unique(shingles, return_inverse=True)[1]
    ]
    offsets = counts_to_offsets(sizes)
    n_shared = np.diff(counts_to_offsets(log_freq > 0)[offsets])
    fingerprints, anchors, shared = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero((sizes > 0) & (n_shared >= _ceil_multiply(least, sizes))):
        set_slice = slice(offsets[row], offsets[row + 1])
        ordered = np.sort(
            log_freq[set_slice].astype(np.int64) << _HASH_BITS | shingles[set_slice]
        )
        fingerprints[row] = hashlib.sha256(ordered).digest()[:16]
        anchors[row] = shingles[set_slice][log_freq[set_slice] > 0].min()
        shared[row] = ordered[-n_shared[row] :]
    return pa.table(
        {
            "node": batch["node"],
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "anchor": pa.array(anchors, pa.int64()),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _pack_binary(values: np.ndarray, bounds) -> pa.Array:
    return pa.array(
        [values[start:stop].tobytes() for start, stop in pairwise(bounds)], pa.binary()
    )


def _unpack_binary(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _ceil_multiply(ratio: Fraction, counts: np.ndarray) -> np.ndarray:
    return -(-counts * ratio.numerator // ratio.denominator)


def _salts(sets: DataFrame, key: str) -> DataFrame:
    """Compute each key's total load and the number of salt buckets needed to fit the block size."""
    load = sets.groupBy(key).agg(
        *aliased_columns(load=f"sum(greatest(n_shingles, {_MIN_LOAD}))")
    )
    return settle(
        load.withColumn(
            "salts", ceil(col("load") / BLOCK_SHINGLES.of(sets.sparkSession))
        )
    )


def _assign_blocks(sets: DataFrame, salts: DataFrame) -> DataFrame:
    """Assign each distinct set to a block. The anchor is a MinHash, so near duplicates are usually co-located."""
    block_expr = "struct(joined, load, anchor, salts, pmod(xxhash64(node), salts) AS salt) AS block"
    return sets.join(salts, "anchor").selectExpr(
        "node", "fingerprint", "copies", "n_shingles", "shared", block_expr
    )


def _build_sample_tiles(sets: DataFrame, least: Fraction) -> DataFrame:
    """Build tiles that pair a sample of each multi-block anchor with the sets sharing a prefix shingle with it.

    Each set probes only the matching sample whose anchor has the highest load.
    """
    skewed_sets = sets.filter("block.salts > 1 AND block.salt = 0")
    samples = settle(
        top_n_per_group(
            skewed_sets, ["block"], [xxhash64("node")], _SAMPLED_SETS, "place"
        )
    )
    index = settle(
        _build_prefix_postings(samples, least)
        .groupBy("shingle")
        .agg(*aliased_columns(host="max(block)"))
    )
    matches = (
        _build_prefix_postings(sets, least)
        .select("shingle", "node", "n_shingles")
        .join(index, "shingle")
    )
    candidates = matches.groupBy("node", "n_shingles").agg(
        *aliased_columns(block="max(host)")
    )
    return _build_tiles(
        sets, samples, settle(candidates.join(samples, ["node", "block"], "left_anti"))
    )


def _regroup_by_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Move each component found so far into its own blocks, flagged ``joined``. Other sets keep their blocks."""
    roots = components.union(components.select("parent", "parent").distinct()).toDF(
        "node", "leader"
    )
    labelled = settle(sets.join(roots, "node", "left"))
    release_checkpoint(sets)
    connected = labelled.filter("leader IS NOT NULL").withColumns(
        {"joined": lit(True), "anchor": xxhash64("leader")}
    )
    regrouped = settle(_assign_blocks(connected, _salts(connected, "anchor")))
    return regrouped.unionByName(labelled.filter("leader IS NULL").drop("leader"))


def _build_prefix_postings(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return one posting per prefix shingle of each set, with the number of shingles from there to the set's end."""
    num, denom = least.as_integer_ratio()
    prefix_expr = f"slice(shared, 1, int(size(shared) + 1 - (n_shingles * {num} + {denom - 1}) div {denom}))"
    return sets.selectExpr(
        "node",
        "block",
        "n_shingles",
        "bigint(size(shared)) AS n_shared",
        f"posexplode({prefix_expr}) AS (place, shingle)",
    ).selectExpr("shingle", "node", "block", "n_shingles", "n_shared - place AS rest")


def _find_candidate_blocks(sets: DataFrame, least: Fraction) -> DataFrame:
    """Find the other blocks that may contain a match for each set. Lower-load blocks probe higher-load ones.

    A ``joined`` component is indexed under its first block, so its own sets never probe it.
    """
    num, denom = least.as_integer_ratio()
    postings = _build_prefix_postings(sets, least)
    index_block = col("block").withField(
        "salt", expr("if(block.joined, 0, block.salt)")
    )
    index = postings.groupBy("shingle", index_block.alias("host")).agg(
        *aliased_columns(
            smallest="min(n_shingles)",
            largest="max(n_shingles)",
            longest_rest="max(rest)",
        )
    )
    length_filter = f"n_shingles * {denom} >= smallest * {num} AND largest * {denom} >= n_shingles * {num}"
    position_filter = (
        f"least(rest, longest_rest) * {num + denom} >= (n_shingles + smallest) * {num}"
    )
    matches = postings.join(index, "shingle").filter(
        f"block < host AND {length_filter} AND {position_filter}"
    )
    salt_expr = "explode(if(host.joined, sequence(0L, host.salts - 1), array(host.salt))) AS salt"
    candidates = (
        matches.select("node", "n_shingles", "host")
        .distinct()
        .selectExpr("*", salt_expr)
    )
    return candidates.select(
        "node", "n_shingles", col("host").withField("salt", col("salt")).alias("block")
    )


def _build_tiles(
    sets: DataFrame, build_sets: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build tiles that each pair a block of ``build_sets`` with a size-bounded subset of the sets probing it.

    In a block's first tile its own sets also probe each other, unless they are already ``joined``.
    """
    salts = _salts(candidates, "block")
    probe_side = candidates.join(salts, "block").selectExpr(
        "node", "block", "pmod(xxhash64(node), salts) AS lane", "false"
    )
    active_sets = (
        build_sets.select("node", "block")
        .join(salts, "block", "left")
        .filter("salts IS NOT NULL OR NOT block.joined")
    )
    build_side = active_sets.selectExpr(
        "node",
        "block",
        "explode(sequence(0L, nvl(salts, 1) - 1)) AS lane",
        "true AS hosts",
    )
    assignments = build_side.union(probe_side).selectExpr(
        "node",
        "xxhash64(block, lane) AS tile",
        "hosts",
        "NOT hosts OR lane = 0 AND NOT block.joined AS probes",
    )
    return assignments.join(
        sets.select("node", "copies", "n_shingles", "shared"), "node"
    )


def _find_similar_pairs(tile: pa.RecordBatch, least: Fraction) -> linkage.Pairs:
    sizes = tile["n_shingles"].to_numpy()
    offsets = counts_to_offsets(tile["shared"].value_lengths().to_numpy())
    is_probe, is_build = (
        tile[role].to_numpy(zero_copy_only=False) for role in ("probes", "hosts")
    )
    vocabulary, ranks = np.unique(
        tile["shared"].flatten().to_numpy(), return_inverse=True
    )
    sorted_keys = (
        np.repeat(np.arange(len(sizes)), np.diff(offsets)) * len(vocabulary) + ranks
    )

    def locate(rows: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        return np.searchsorted(sorted_keys, rows * len(vocabulary) + shingles)

    row_ids, positions = enumerate_runs(
        np.diff(offsets) + 1 - _ceil_multiply(least, sizes)
    )
    first_shared = linkage.first_shared_key(
        row_ids, ranks[offsets[row_ids] + positions], is_probe, is_build
    )
    probe_idx, build_idx = np.nonzero(first_shared != linkage.NO_KEY)
    x = np.flatnonzero(is_probe)[probe_idx]
    y = np.flatnonzero(is_build)[build_idx]
    first_shared = first_shared[probe_idx, build_idx]

    length_mask = np.minimum(sizes[x], sizes[y]) >= _ceil_multiply(
        least, np.maximum(sizes[x], sizes[y])
    )
    x, y, first_shared = _apply_mask(
        length_mask & (~is_build[x] | (x < y)), x, y, first_shared
    )

    min_overlap = _ceil_multiply(least / (1 + least), sizes[x] + sizes[y])
    pos_x = locate(x, first_shared)
    pos_y = locate(y, first_shared)
    position_mask = (
        np.minimum(offsets[x + 1] - pos_x, offsets[y + 1] - pos_y) >= min_overlap
    )
    x, y, min_overlap, pos_x, pos_y = _apply_mask(
        position_mask, x, y, min_overlap, pos_x, pos_y
    )

    # Suffix filter: split both suffixes at the same pivot shingles. The shorter part of each pair bounds its overlap.
    max_overlap = 0
    for parts_left in range(_SUFFIX_PARTS, 1, -1):
        pivot_x = pos_x + (offsets[x + 1] - pos_x) // parts_left
        pivot_y = locate(y, ranks[pivot_x])
        max_overlap = max_overlap + np.minimum(pivot_x - pos_x, pivot_y - pos_y)
        pos_x = pivot_x
        pos_y = pivot_y
    suffix_mask = (
        max_overlap + np.minimum(offsets[x + 1] - pos_x, offsets[y + 1] - pos_y)
        >= min_overlap
    )
    x, y, min_overlap = _apply_mask(suffix_mask, x, y, min_overlap)

    return _apply_mask(
        _intersection_sizes(
            pa.LargeListArray.from_arrays(offsets, ranks), len(vocabulary), x, y
        )
        >= min_overlap,
        x,
        y,
    )


def _apply_mask(mask: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(values[mask] for values in columns)


def _intersection_sizes(
    sets: pa.LargeListArray, vocab_size: int, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets. Pairs with the same ``x`` are expected to be contiguous."""
    overlap = np.zeros(len(x), np.int64)
    membership = np.zeros(vocab_size, np.int32)
    for start, stop in pairwise(run_bounds(x)):
        probe_set = sets[x[start]].values.to_numpy()
        candidates = sets.take(y[start:stop])
        membership[probe_set] = 1
        overlap[start:stop] = np.add.reduceat(
            membership[candidates.values.to_numpy()], candidates.offsets.to_numpy()[:-1]
        )
        membership[probe_set] = 0
    return overlap
