"""Bloom filter cascades: exact set membership within a known universe of keys (Larisch et al., 2017).

The first filter encodes the members, the second encodes the first's false positives in the universe, the third encodes
the members that pass the second, and so on until no false positives remain. Members pass an odd number of levels.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, left, lit, sha2, unhex

from patronage.functions.draws import splitmix64
from patronage.llm.execution import broadcast
from patronage.runtime import SizedCheckpoint, release_checkpoint, store

# Each hash function halves the false positive rate. These bounds keep a cascade under eight bytes per member key.
_FEWEST_HASHES, _MOST_HASHES = 4, 30
BYTES_PER_KEY = 8


class BloomFilter(NamedTuple):
    words: np.ndarray
    seeds: range

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Return the row indices of the digests that pass the filter."""
        indices = np.arange(len(digests))
        for seed in self.seeds:
            word_index, mask = _word_index_and_mask(
                digests[indices], seed, len(self.words)
            )
            indices = indices[self.words[word_index] & mask != 0]
        return indices


class BloomFilterCascade(NamedTuple):
    levels: list[BloomFilter]

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Return a boolean membership mask, exact for keys in the universe the cascade was built from."""
        is_member = np.zeros(len(digests), bool)
        indices = np.arange(len(digests))
        for level in self.levels:
            indices = indices[level.contains(digests[indices])]
            is_member[indices] ^= True
        return is_member


def key_digest(key: Column) -> Column:
    """Hash a key to a 128-bit digest (truncated SHA-256)."""
    return unhex(left(sha2(key, 256), lit(32)))


def digests_to_numpy(digests: pa.Array) -> np.ndarray:
    """Convert an Arrow array of digests to two uint64 values per row."""
    fixed_width = digests.cast(pa.binary(16))
    return np.frombuffer(
        fixed_width.buffers()[1], "<u8", 2 * len(fixed_width), 16 * fixed_width.offset
    ).reshape(-1, 2)


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomFilterCascade:
    """Build a cascade from two ``digest`` tables; ``universe`` may contain duplicates. Only set bits are collected."""
    included = store(members.select("digest"))
    excluded = universe.select("digest")
    levels = []
    # Size the first level to produce about as many false positives as there are members.
    n_hashes = math.ceil(math.log2(1 + excluded.count() / max(included.n_rows, 1)))
    seeds = range(min(max(n_hashes, _FEWEST_HASHES), _MOST_HASHES))
    while included.n_rows:
        levels.append(_build_bloom_filter(included, seeds))
        false_positives = _apply_bloom_filter(excluded, levels[-1])
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                included.rows, "digest", "left_anti"
            )
        included, excluded, previous_excluded = (
            store(false_positives),
            included.rows,
            excluded,
        )
        if len(levels) > 1:
            release_checkpoint(previous_excluded)
        seeds = range(seeds.stop, seeds.stop + _FEWEST_HASHES)
    for checkpoint in (included.rows, excluded) if levels else (included.rows,):
        release_checkpoint(checkpoint)
    return BloomFilterCascade(levels)


def _word_index_and_mask(
    digests: np.ndarray, seed: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(splitmix64(digests[:, 0], seed) ^ digests[:, 1])
    return ((hashes >> np.uint64(8)) % np.uint64(n_words)).view(np.int64), 1 << (
        hashes >> np.uint64(58)
    ).view(np.int64)


def _build_bloom_filter(keys: SizedCheckpoint, seeds: range) -> BloomFilter:
    n_words = math.ceil(keys.n_rows * len(seeds) / math.log(2) / 64)

    def emit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in seeds:
                yield pa.record_batch(
                    list(
                        _word_index_and_mask(
                            digests_to_numpy(batch["digest"]), seed, n_words
                        )
                    ),
                    ["word", "bit"],
                )

    bitmap = (
        keys.rows.mapInArrow(emit_masks, "word bigint, bit bigint")
        .groupBy("word")
        .agg(bit_or("bit"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[bitmap[0].to_numpy()] = bitmap[1].to_numpy()
    return BloomFilter(words, seeds)


def _apply_bloom_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    broadcast_filter = broadcast(keys.sparkSession, bloom_filter)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                broadcast_filter.value.contains(digests_to_numpy(batch["digest"]))
            )

    return keys.mapInArrow(filter_batches, keys.schema)
