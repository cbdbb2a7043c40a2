import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from patronage.llm import packing, tokenizing
from patronage.runtime import ROWS_PER_TASK
from tests.llm.support import row_multiset, generate_words, records, table


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 3000)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [
        *" \t\n\x0b\x1c\x00\u00a0\u0301ΣİéÉ語😀.!",
        "  ",
        "it",
        "'s",
        "'LL",
        "Word",
        "12",
        "<|endoftext|>",
    ]
    encoder = tokenizing.WordEncoder(tokenizer)
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(50)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
            map(len, expected)
        )


def test_documents_round_trip_through_tightly_packed_sequences(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [" ".join(generate_words(rng, rng.randrange(90))) for _ in range(300)]
    texts += [None, "", "a " * 127, "a " * 128, " ".join(generate_words(rng, 20_000))]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = table(spark, rows).withColumns({"pieces": lit(1), "length": lit(2)})
    pieces = tokenizing.tokenize_into_pieces(docs, tokenizer_file(), 128).withColumns(
        {"offset": lit("x"), "rank": lit(1)}
    )
    packed_df = packing.pack_pieces(pieces, 128)

    sequences = {
        row["sequence_id"]: row["ids"]
        for row in records(packing.assemble_sequences(packed_df))
    }
    actual = Counter(
        (row["doc_id"], row["piece"], row["start"], row["ids_crc32"])
        + tuple(sequences[row["sequence_id"]][row["offset"] :][: row["length"]])
        for row in records(packed_df)
    )
    expected, total_tokens = Counter(), 0
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        total_tokens += len(ids)
        for piece, start in enumerate(range(0, len(ids), 128)):
            expected[
                doc_id,
                piece,
                start,
                zlib.crc32(ids[start : start + 128]),
                *ids[start : start + 128],
            ] += 1
    assert actual == expected
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 128
    )
    assert len(sequences) <= math.ceil(total_tokens / 128) + 1


def test_each_bin_is_optimally_filled_given_longest_remaining_piece():
    rng = random.Random(3)
    for _ in range(150):
        remaining = Counter(rng.choices(rng.sample(range(1, 31), 5), k=10))
        for pattern, n_bins in packing.fill_bins(dict(remaining), 30):
            for _ in range(n_bins):
                *others, longest = sorted(remaining.elements())
                totals = (
                    longest + sum(subset)
                    for size in range(10)
                    for subset in combinations(others, size)
                )
                assert pattern <= remaining and sum(pattern.elements()) == max(
                    total for total in totals if total <= 30
                )
                remaining -= pattern
        assert not remaining


def test_packing_is_independent_of_partition_size(spark, set_limit):
    pieces = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 7, 1 + id * id % 50) AS length"
    )
    expected = row_multiset(packing.pack_pieces(pieces, 50))
    set_limit(ROWS_PER_TASK, 100)
    assert row_multiset(packing.pack_pieces(pieces.repartition(5), 50)) == expected


def test_rejects_invalid_lengths_and_accepts_empty_input(spark):
    with pytest.raises(ValueError, match="3 piece"):
        packing.pack_pieces(table(spark, [(None,), (0,), (9,), (8,)], "length int"), 8)
    assert (
        records(
            packing.pack_pieces(
                tokenizing.tokenize_into_pieces(table(spark, []), tokenizer_file())
            )
        )
        == []
    )
