"""Score toxicity with a recurrent network applied to overlapping sliding windows of each document's words.

A word is represented by the sum of its own embedding and those of its character n-grams. There is no vocabulary: each
feature is hashed to a row of a shared embedding table (Bojanowski et al., 2017), so all words are distinguishable and
unseen inflections and compounds are recognized. A document's score is the maximum over its windows, in both training
and inference.

Spark handles sampling, feature counting and scoring; only training on the sample runs in a single process. The counts
initialize the embeddings, so a toxic text's highest-scoring window is likely the right one from the first step.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from patronage.functions.draws import splitmix64
from patronage.functions.expressions import SEED, aliased_columns
from patronage.llm import recurrent
from patronage.llm.execution import (
    annotate,
    broadcast,
    column,
    enumerate_runs,
    enumerate_runs_in_parts,
    settle,
    sanitize_text,
)
from patronage.llm.words import LOWERCASE_PUNCTUATION_TABLE, Words, split_words
from patronage.models.histograms import merge_value_counts
from patronage.operators.combine import create_small_dataframe

_NGRAM_BYTES = (3, 4, 5)
_WINDOWS_PER_BATCH = 512
# Abuse tends to recur within a text, so repeats count as evidence, but are capped so that no single text dominates.
_MAX_COUNTED_REPEATS = 6
# Embeddings of longer words are scaled down to the weight of a word of this many bytes.
_LONG_WORD_BYTES = 24


class ToxicitySettings(NamedTuple):
    """Hyperparameters. Each label's sample is capped at ``examples_per_class`` whole documents and ``bytes_per_class``."""

    examples_per_class: int = 3000
    bytes_per_class: int = 12 << 20
    embedding_rows: int = 1 << 19
    window_words: int = 64
    window_stride: int = 48
    embedding_size: int = 8
    hidden_size: int = 8
    steps: int = 300
    batch_per_class: int = 16
    learning_rate: float = 0.02
    embedding_rate: float = 0.05


class _Windows(NamedTuple):
    """The document index of each window, plus word codes and a non-padding mask, both indexed by (step, window)."""

    owner: np.ndarray
    words: np.ndarray
    present: np.ndarray

    def inputs(
        self, vectors: np.ndarray, window_idx: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mask = self.present[:, window_idx]
        return (
            vectors.take(self.words[:, window_idx], axis=0) * mask[..., None]
        ).mT, mask


class ToxicityModel(NamedTuple):
    weights: recurrent.Weights
    settings: ToxicitySettings

    def scores(self, texts: pa.Array) -> np.ndarray:
        word_codes, unique_words = _distinct_words(texts)
        windows = self.windows(word_codes, unique_words.offsets)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits, windows.owner, self.logits(windows, self.embed(unique_words))
        )
        return recurrent.sigmoid(max_logits)

    def windows(self, word_codes: np.ndarray, offsets: np.ndarray) -> _Windows:
        """Build sliding windows that cover each text, with the last window aligned to the end of the text."""
        size = self.settings.window_words
        stride = self.settings.window_stride
        starts, ends = offsets[:-1], offsets[1:]
        max_offset = np.maximum(ends - starts - size, 0)
        doc_idx, window_idx = enumerate_runs(
            (ends > starts) * (1 + -(-max_offset // stride))
        )
        positions = (
            starts[doc_idx]
            + np.minimum(window_idx * stride, max_offset[doc_idx])
            + np.arange(size)[:, None]
        )
        return _Windows(
            doc_idx,
            word_codes[np.minimum(positions, ends[doc_idx] - 1)],
            positions < ends[doc_idx],
        )

    def embed(self, words: Words) -> np.ndarray:
        embeddings = self.weights["embedding"]
        vectors = np.zeros((len(words.starts), embeddings.shape[1]), embeddings.dtype)
        for word_idx, rows in _features(words, len(embeddings)):
            group_starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            vectors[word_idx[group_starts]] += np.add.reduceat(
                embeddings.take(rows, axis=0), group_starts
            )
        return vectors * _length_damping(words)

    def logits(self, windows: _Windows, vectors: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows.owner))
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            logits[batch_slice] = recurrent.forward(
                self.weights, *windows.inputs(vectors, batch_slice)
            ).logits
        return logits


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the network on a sample of the documents labeled 0 or 1 in ``labels``, using only their text as input.

    Sampling is by text hash, so it does not depend on partitioning. Texts are deduplicated and take their majority
    label (1 on a tie). Null ids, null labels and texts without words are excluded. Unless both classes are present, the
    model gives all texts with words the same score: the fraction labeled 1, or nearly 0 if there are no labels.
    """
    text = sanitize_text(text_column)
    texts = docs.select(column(id_column), text, xxhash64(text)).toDF(
        "id", "text", "key"
    )
    doc_labels = labels.select(
        column(id_column), column(label_column).cast("int")
    ).toDF("id", "label")
    sample, (n_clean, n_toxic) = _sample_examples(
        texts, doc_labels.where("label IN (0, 1)"), settings
    )
    rng = np.random.default_rng(SEED)
    shape = (settings.embedding_rows, settings.embedding_size)
    weights = recurrent.initial_weights(
        settings.embedding_size, settings.hidden_size, rng
    )
    weights["embedding"] = 0.005 * rng.standard_normal(shape, np.float32)
    log_ratios = _feature_log_ratios(sample, settings.embedding_rows)
    weights["embedding"][log_ratios["row"].to_numpy(), 0] += (
        0.1 * log_ratios["leaning"].to_numpy()
    )
    model = ToxicityModel(weights, settings)
    examples = sample.toArrow().sort_by("key")
    if len(pc.unique(examples["label"])) == 2:
        _train(
            model, examples["text"].combine_chunks(), examples["label"].to_numpy(), rng
        )
    else:
        weights["output"][:] = 0
    # Release the sample's memory, which Arrow would otherwise hold for the rest of the session.
    del examples, log_ratios
    pa.default_memory_pool().release_unused()
    # Training batches are class-balanced, so adjust the bias to restore the class prior of all labeled documents.
    weights["offset"] += math.log((n_toxic + 1e-12) / (n_clean + 1e-6))
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, in a single pass without a shuffle.

    Null texts and texts without words score 0, long texts and words are not truncated, and duplicate rows get equal
    scores. An existing ``score`` column is overwritten, and empty input yields an empty result.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    return annotate(
        docs,
        "score double",
        lambda texts: {"score": broadcast_model.value.scores(texts)},
        sanitize_text(text_column),
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[DataFrame, list[int]]:
    """Return the sample and each label's distinct text count before sampling. Only the sampled texts are shuffled."""
    texts_with_words = texts.where(col("text").rlike(r"[\p{Alnum}\P{ASCII}]"))
    sizes = texts_with_words.selectExpr("id", "key", "octet_length(text) AS size").join(
        labels, "id"
    )
    deduplicated = settle(
        sizes.groupBy("key").agg(
            *aliased_columns(size="max(size)", label="int(round(avg(label)))")
        )
    )
    sampled_rows = []
    for label in (0, 1):
        eligible = deduplicated.where(
            f"label = {label} AND size <= {settings.bytes_per_class}"
        )
        candidates = (
            eligible.orderBy("key").limit(settings.examples_per_class).collect()
        )
        cumulative_bytes = accumulate(row["size"] for row in candidates)
        sampled_rows += [
            row.asDict()
            for row, total in zip(candidates, cumulative_bytes)
            if total <= settings.bytes_per_class
        ]
    sampled_keys = F.broadcast(
        create_small_dataframe(
            texts.sparkSession, sampled_rows, "key bigint, label int"
        )
    )
    counts = dict(deduplicated.groupBy("label").count().collect())
    return settle(texts.drop("id").join(sampled_keys, "key").distinct()), [
        counts.get(label, 0) for label in (0, 1)
    ]


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """Factorize the words, returning a code per word and one occurrence per code. Offsets still refer to the texts."""
    words = split_words(pc.utf8_lower(texts), LOWERCASE_PUNCTUATION_TABLE)
    word_codes, hashes = pd.factorize(words.hashes())
    unique_idx = np.empty(len(hashes), np.int64)
    unique_idx[word_codes] = np.arange(len(word_codes))
    return word_codes, _select_words(words, unique_idx)


def _select_words(words: Words, indices: np.ndarray) -> Words:
    return words._replace(starts=words.starts[indices], ends=words.ends[indices])


def _features(words: Words, n_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word index, embedding row) arrays in chunks of bounded size. N-grams include the spaces around a word."""

    def map_to_rows(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(33)).view(np.int64) * n_rows >> 31

    yield np.arange(len(words.starts)), map_to_rows(words.hashes())
    for size in _NGRAM_BYTES:
        for word_idx, byte_offset in enumerate_runs_in_parts(
            np.maximum(words.ends - words.starts + 3 - size, 0), 1 << 15
        ):
            yield word_idx, map_to_rows(
                splitmix64(
                    words.bytes_at(words.starts[word_idx] - 1 + byte_offset, size)
                )
            )


def _length_damping(words: Words) -> np.ndarray:
    return np.minimum(
        _LONG_WORD_BYTES / (words.ends - words.starts), 1, dtype=np.float32
    )[:, None]


def _feature_counts(
    n_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each hashed feature's occurrences per label and its document frequency among toxic texts."""
    counts = np.zeros((3, n_rows), np.int64)
    for batch in batches:
        for doc_idx, label in enumerate(batch["label"].to_pylist()):
            words = split_words(
                pc.utf8_lower(batch["text"][doc_idx : doc_idx + 1]),
                LOWERCASE_PUNCTUATION_TABLE,
            )
            histogram = np.zeros(0, np.int64), np.zeros(0)
            for _, rows in _features(words, n_rows):
                histogram = merge_value_counts(
                    histogram, np.unique(rows, return_counts=True)
                )
            counts[label, histogram[0]] += np.minimum(
                histogram[1], _MAX_COUNTED_REPEATS
            ).astype(np.int64)
            counts[2, histogram[0]] += label
    rows = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [rows, *counts[:, rows]], ["row", "clean", "toxic", "toxic_texts"]
    )


def _feature_log_ratios(sample: DataFrame, n_rows: int) -> pa.Table:
    """Return the log ratio of each feature's rates in toxic and clean examples, weighted by statistical confidence.

    Rates are normalized by feature count rather than document count, to avoid bias toward the class with longer texts.
    """
    partial_counts = sample.mapInArrow(
        partial(_feature_counts, n_rows),
        "row long, clean long, toxic long, toxic_texts long",
    )
    counts = settle(
        partial_counts.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
        )
    )
    toxic_fraction = counts.selectExpr(
        "(nvl(sum(toxic), 0) + 0.5D) / (nvl(sum(clean + toxic), 0) + 1)"
    ).first()[0]
    feature_stats = counts.select(
        "row",
        *aliased_columns(
            total="clean + toxic",
            evidence=f"toxic * ln(greatest(toxic, 1) / total / {toxic_fraction}D)"
            f" + clean * ln(greatest(clean, 1) / total / {1 - toxic_fraction}D)",
            log_ratio=f"ln((toxic / {toxic_fraction}D + 1) / (clean / {1 - toxic_fraction}D + 1))",
            spread="1 - pow(2, -pow(toxic_texts / 2, 4))",
            leaning=f"float(log_ratio * spread / (1 + {n_rows} * exp(-evidence)) / (1 + exp(8 - 4 * log_ratio)))",
        ),
    )
    return feature_stats.selectExpr("int(row) AS row", "leaning").toArrow()


def _train(
    model: ToxicityModel, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimize the cross-entropy of each document's highest-scoring window, with linear learning rate decay.

    Embeddings use plain SGD, because Adam would take equally large steps for rare and frequent words.
    """
    settings = model.settings
    embeddings = model.weights["embedding"]
    optimizer = recurrent.Adam(
        {
            name: values
            for name, values in model.weights.items()
            if values is not embeddings
        }
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(settings.steps):
        batch = np.concatenate(
            [rng.choice(indices, settings.batch_per_class) for indices in class_indices]
        )
        word_codes, unique_words = _distinct_words(texts.take(batch))
        windows = model.windows(word_codes, unique_words.offsets)
        vectors = model.embed(unique_words)
        top_window_idx = (
            pd.Series(model.logits(windows, vectors))
            .groupby(windows.owner)
            .idxmax()
            .to_numpy()
        )

        inputs, mask = windows.inputs(vectors, top_window_idx)
        trace = recurrent.forward(model.weights, inputs, mask, training=True)
        errors = (
            recurrent.sigmoid(trace.logits)
            - labels[batch[windows.owner[top_window_idx]]]
        ).astype(np.float32)
        gradients, d_inputs = recurrent.backward(
            model.weights, trace, errors / len(batch)
        )
        optimizer.step(gradients, settings.learning_rate * (1 - step / settings.steps))
        window_words = _select_words(
            unique_words, windows.words[:, top_window_idx][mask]
        )
        updates = (
            d_inputs.mT[mask]
            * _length_damping(window_words)
            * np.float32(settings.embedding_rate * (1 - step / settings.steps))
        )
        for word_idx, rows in _features(window_words, len(embeddings)):
            np.subtract.at(embeddings, rows, updates[word_idx])
