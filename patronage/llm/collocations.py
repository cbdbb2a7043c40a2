"""Collocation mining: find frequent word sequences that occur more often than their parts would predict.

Most n-grams in a corpus are rare, so they are counted by fingerprint and only frequent ones are resolved to text:

1. Texts are stored in compressed batches. Each batch builds an index of fingerprints and counts, which is shuffled
   by fingerprint. An entry's index position is an implicit pointer to its occurrences and takes no extra space.
2. Reducers sum the counts and send the pointers of frequent fingerprints back to their source batches.
3. Each batch resolves its pointers, separates hash collisions by comparing words, and emits the phrases with their
   counts. These are aggregated by phrase, first across the batches of each task and then by Spark.

A collision can only overestimate a phrase's frequency, so none is missed and the final counts are exact. Nothing is
broadcast or collected, and even the most frequent phrase needs only one entry per batch.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.functions.expressions import aliased_columns
from patronage.llm.execution import (
    column,
    consecutive_groups,
    settle,
    slice_by_size,
    sanitize_text,
)
from patronage.llm.fingerprints import NGrams
from patronage.operators.combine import join_lookup, union_by_name
from patronage.operators.ordering import top_n_per_group
from patronage.runtime import (
    Limit,
    materialize,
    release_checkpoint,
    repartition_small_scan,
    store,
)

BATCH_BYTES = Limit("spark.patronage.phraseBatchBytes", 6 << 20)
UNKNOWN_GROUP = "und"

# Each bucket holds about this many batches' worth of fingerprints for one n-gram length.
_BATCHES_PER_BUCKET = 3
_BATCHES_PER_TASK = 24
_MAX_TASKS = 100_000
_PHRASES_AT_ONCE = 1 << 20
_ENTRIES_SCHEMA = "bucket bigint, length int, batch bigint, first_place int, fingerprints binary, counts binary"
_POINTERS_SCHEMA = "batch bigint, length int, places binary"
_COUNTS_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "phrase": pa.string(),
        "length": pa.int32(),
        "frequency": pa.int64(),
    }
)


class _PhraseCountPlan(NamedTuple):
    """Count settings. A fingerprint's top ``bucket_bits`` pick its bucket; only the next ``sent_bits`` are shuffled."""

    max_words: int
    min_count: int
    bucket_bits: int
    sent_bits: int

    @property
    def count_type(self) -> np.dtype:
        """The smallest dtype for per-batch counts, which the frequency check allows to be capped at ``min_count``."""
        return np.min_scalar_type(self.min_count)

    def n_grams(self, packed: pa.Scalar) -> NGrams:
        batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
        return NGrams(
            batch["text"],
            batch["group"],
            batch["group_hash"].to_numpy(),
            self.bucket_bits + self.sent_bits,
        )


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    group_column: str | None = "lang",
    text_column: str = "text",
    fingerprint_bits: int = 32,
) -> DataFrame:
    """Return each ``phrase`` with a ``frequency`` of at least ``min_count`` per ``group``, and its ``length`` in words.

    Texts are lowercased (A-Z only), split into segments on line breaks and ``.,;:!?``, and tokenized on spaces and
    tabs. Occurrences may overlap but cannot cross segments. The empty phrase holds the group's total word count.

    Null and empty texts have no words, texts are never truncated, and duplicate rows are each counted. Null groups
    map to ``UNKNOWN_GROUP``. Other columns are ignored, and empty input produces empty output.
    """
    if min(min_count, max_words) < 1 or not 1 <= fingerprint_bits <= 32:
        raise ValueError(
            "min_count and max_words must be positive, and fingerprints have 1 to 32 bits"
        )
    spark = docs.sparkSession
    observation = Observation()
    batch_bytes = BATCH_BYTES.of(spark)
    group = coalesce(
        column(group_column).cast("string") if group_column else lit(None),
        lit(UNKNOWN_GROUP),
    )
    texts = docs.select(sanitize_text(text_column), group, xxhash64(group)).toDF(
        "text", "group", "group_hash"
    )
    packed = texts.mapInArrow(
        partial(_pack_batches, batch_bytes), "packed binary, n_bytes bigint"
    )
    with_batch_ids = packed.withColumn("batch", monotonically_increasing_id())
    batches = materialize(
        with_batch_ids.observe(
            observation, *aliased_columns(n_bytes="coalesce(sum(n_bytes), 0)")
        )
    )

    n_batches = observation.get["n_bytes"] // batch_bytes + 1
    plan = _PhraseCountPlan(
        max_words,
        min_count,
        (n_batches // _BATCHES_PER_BUCKET).bit_length(),
        fingerprint_bits,
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, min(n_batches, _MAX_TASKS))
    entries = (
        repartition_small_scan(batches, "batch") if n_batches < n_tasks else batches
    )
    entries = entries.mapInArrow(partial(_build_index_entries, plan), _ENTRIES_SCHEMA)
    by_bucket = entries.repartitionById(
        n_tasks, expr(f"int(bucket % {n_tasks})")
    ).sortWithinPartitions("bucket")
    pointers = settle(
        by_bucket.mapInArrow(partial(_find_frequent_pointers, plan), _POINTERS_SCHEMA)
    )

    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        min(n_batches // _BATCHES_PER_TASK, _MAX_TASKS),
    )
    by_batch = (
        union_by_name([batches, pointers])
        .repartition(n_tasks, "batch")
        .sortWithinPartitions("batch")
    )
    partial_counts = by_batch.mapInArrow(
        partial(_aggregate_phrase_counts, plan), from_arrow_schema(_COUNTS_SCHEMA)
    )
    totals = partial_counts.groupBy("group", "phrase", "length").agg(
        *aliased_columns(frequency="sum(frequency)")
    )
    counts = settle(totals.where(f"frequency >= {min_count} OR length = 0"))
    release_checkpoint(batches)
    release_checkpoint(pointers)
    return counts


def score_phrases(counts: DataFrame, covered_pct: int = 100) -> DataFrame:
    """Score each multi-word phrase from ``count_phrases`` by its lowest-scoring split, using exact arithmetic.

    A split scores ``floor(1000 * frequency * n_words / (left * right))``, where ``n_words`` is the group's word count
    and ``left`` and ``right`` are the frequencies of the two parts. Ties go to the first split. A phrase is excluded
    if a longer phrase that contains it has at least ``covered_pct`` percent of its frequency.
    """
    phrases = counts.where("length > 1")
    # A phrase is never more frequent than its subphrases, so checking phrases one word longer is sufficient.
    subphrases = "explode(array(substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length)))"
    extension_counts = phrases.where("length > 2").selectExpr(
        "group", f"{subphrases} AS phrase", "frequency"
    )
    coverage = extension_counts.groupBy("group", "phrase").agg(
        *aliased_columns(covered="max(frequency)")
    )
    is_uncovered = f"covered IS NULL OR 100 * covered < {covered_pct} * frequency"
    uncovered = phrases.join(coverage, ["group", "phrase"], "left").where(is_uncovered)

    splits = uncovered.selectExpr(
        *counts.columns, "explode(sequence(1, length - 1)) AS cut"
    )
    parts = store(
        counts.where("length > 0").selectExpr(
            "group", "phrase AS part", "frequency AS part_frequency"
        )
    )
    for side, offset in (("left", "cut"), ("right", "cut - length")):
        splits = join_lookup(
            splits.selectExpr("*", f"substring_index(phrase, ' ', {offset}) AS part"),
            parts,
            ["group", "part"],
        )
        splits = splits.drop("part").withColumnRenamed("part_frequency", side)
    splits = join_lookup(
        splits,
        counts.where("length = 0").selectExpr("group", "frequency AS n_words"),
        ["group"],
    )
    score = "(1000BD * frequency * n_words) div (1BD * left * right)"
    min_splits = splits.groupBy(*counts.columns, "n_words").agg(
        *aliased_columns(at=f"min(struct({score} AS score, cut, left, right))")
    )
    return min_splits.select(
        *counts.columns, "at.cut", "at.left", "at.right", "n_words", "at.score"
    )


def top_phrases(scored: DataFrame, count: int) -> DataFrame:
    """Return each group's top-scoring phrases with their ``rank``. Break ties by higher frequency, then UTF-8 order."""
    return top_n_per_group(
        scored, ["group"], [desc("score"), desc("frequency"), "phrase"], count, "rank"
    )


def _pack_batches(
    batch_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialize(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(chunks)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, combined.schema, options=options) as stream:
            stream.write_batch(combined)
        return pa.record_batch(
            {
                "packed": [sink.getvalue().to_pybytes()],
                "n_bytes": [combined["text"].nbytes],
            }
        )

    buffer = []
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], math.ceil(batch_bytes / 8)):
            buffer.append(batch[row_slice])
            if sum(chunk["text"].nbytes for chunk in buffer) >= batch_bytes:
                yield serialize(buffer)
                buffer = []
    if buffer:
        yield serialize(buffer)


def _build_index_entries(
    plan: _PhraseCountPlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each batch's fingerprint index by bucket and emit one row per segment."""
    for batch_id, packed in (
        row for batch in batches for row in zip(batch["batch"], batch["packed"])
    ):
        n_grams = plan.n_grams(packed)
        for length in range(1, plan.max_words + 1):
            fingerprints, counts = n_grams.index(length)
            buckets = (fingerprints >> np.uint64(plan.sent_bits)).view(np.int64)
            starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            yield pa.record_batch(
                {
                    "bucket": buckets[starts] + (length << plan.bucket_bits),
                    "length": np.full(len(starts), length, np.int32),
                    "batch": pa.repeat(batch_id, len(starts)),
                    "first_place": starts.astype(np.int32),
                    "fingerprints": _encode_segments(
                        fingerprints.astype(np.uint32), starts
                    ),
                    "counts": _encode_segments(
                        np.minimum(counts, plan.min_count).astype(plan.count_type),
                        starts,
                    ),
                }
            )


def _find_frequent_pointers(
    plan: _PhraseCountPlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each bucket and batch, emit the index positions of fingerprints whose global count reaches ``min_count``."""
    for rows in consecutive_groups(batches, "bucket"):
        fingerprints, offsets = _decode_segments(
            rows["fingerprints"], np.dtype(np.uint32)
        )
        counts, _ = _decode_segments(rows["counts"], plan.count_type)
        sorted_keys = np.sort(
            fingerprints.astype(np.uint64) << np.uint64(32)
            | np.arange(len(counts), dtype=np.uint64)
        )
        entry_ids, fingerprints = sorted_keys.view(np.uint32).reshape(-1, 2).T
        run_starts = np.append(
            0, np.flatnonzero(fingerprints[1:] != fingerprints[:-1]) + 1
        )
        is_frequent = (
            np.add.reduceat(counts[entry_ids], run_starts, dtype=np.int64)
            >= plan.min_count
        )
        frequent_ids = np.sort(
            entry_ids[is_frequent.repeat(np.diff(run_starts, append=len(entry_ids)))]
        )
        source_rows = np.searchsorted(offsets, frequent_ids, "right") - 1
        pointers = (
            frequent_ids
            - offsets[source_rows]
            + rows["first_place"].to_numpy()[source_rows]
        ).astype(np.int32)
        row_ids, starts = np.unique(source_rows, return_index=True)
        yield rows.select(["batch", "length"]).take(row_ids).append_column(
            "places", _encode_segments(pointers, starts)
        )


def _aggregate_phrase_counts(
    plan: _PhraseCountPlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate phrase counts in a bounded buffer, since frequent phrases recur across batches."""

    def sum_counts(counts: pa.Table) -> pa.Table:
        totals = counts.group_by(
            _COUNTS_SCHEMA.names[:-1], use_threads=False
        ).aggregate([("frequency", "sum")])
        return totals.rename_columns(_COUNTS_SCHEMA.names)

    buffer = _COUNTS_SCHEMA.empty_table()
    for rows in consecutive_groups(batches, "batch"):
        buffer = pa.concat_tables([buffer, _resolve_phrases(plan, rows)])
        if buffer.num_rows >= _PHRASES_AT_ONCE:
            buffer = sum_counts(buffer)
            if buffer.num_rows >= 0.75 * _PHRASES_AT_ONCE:
                yield from buffer.to_batches()
                buffer = _COUNTS_SCHEMA.empty_table()
    yield from sum_counts(buffer).to_batches()


def _resolve_phrases(plan: _PhraseCountPlan, rows: pa.RecordBatch) -> pa.Table:
    """Return the phrase counts for one batch, given its packed text row and its pointer rows."""
    n_grams = plan.n_grams(rows["packed"].drop_null()[0])
    groups, n_words = n_grams.word_counts()
    chunks = [
        (groups, pa.repeat("", len(groups)), np.zeros(len(groups), np.int32), n_words)
    ]
    for length in rows["length"].drop_null().unique().to_pylist():
        pointers = rows["places"].filter(pc.equal(rows["length"], length))
        for groups, phrases, counts in n_grams.phrases(
            length, _decode_segments(pointers, np.dtype(np.int32))[0]
        ):
            chunks.append(
                (groups, phrases, np.full(len(counts), length, np.int32), counts)
            )
    return pa.Table.from_batches(
        pa.record_batch(list(chunk), schema=_COUNTS_SCHEMA) for chunk in chunks
    )


def _encode_segments(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode ``values`` as an Arrow binary array, with a segment beginning at each index in ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _decode_segments(
    segments: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_encode_segments``, returning the flattened values and the start index of each segment."""
    offsets = np.frombuffer(segments.buffers()[1], np.int32)[segments.offset :][
        : len(segments) + 1
    ]
    values = np.frombuffer(segments.buffers()[2][offsets[0] : offsets[-1]], dtype)
    return values, (offsets[:-1] - offsets[0]) // dtype.itemsize
