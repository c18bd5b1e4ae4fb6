"""Packing against the tokenizer itself, the laws of a packing, and the least possible number of sequences."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from colscrub.llm.packing import TokenEncoder, cut_pieces, default_tokenizer, pack_pieces, packed_documents, plan_sequences

TEXTS = ["a  b\nc\t é 漢🙂", "  lead", "trail  ", "it's <|endoftext|> x", "ab" * 5000, " " * 20_000 + "x", "\x1c\x85\xa0 x\r\n\r\ny"]


def test_ids_equal_the_library():
    draw = random.Random(1)
    texts = TEXTS + ["".join(draw.choice("  aBetinosr.é\n1漢0=-'") for _ in range(60)) for _ in range(2000)]
    library, own = Tokenizer.from_file(default_tokenizer()), TokenEncoder(default_tokenizer())
    library.encode_special_tokens = True
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def check_places(rows, capacity):
    """No gap and no overlap in any sequence; returns how many there are."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def least_sequences(length):
    """A lower bound: pieces over half a sequence can't share one, and others fill at most the rest."""
    bounds = []
    for small in range(0, 513, 8):
        alone, half = length > 1024 - small, (length > 512) & (length <= 1024 - small)
        rest = length[(length >= small) & (length <= 512)].sum() - (half.sum() * 1024 - length[half].sum())
        bounds.append(alone.sum() + half.sum() + max(0, -(-rest // 1024)))
    return max(bounds)


@pytest.mark.parametrize("most", [1024, 300, 1000])
def test_few_sequences(most):
    draw = random.Random(most)
    counts = {draw.randint(1, most): draw.randint(1, 3000) for _ in range(500)}
    plan = plan_sequences(counts)
    length = np.repeat(list(counts), list(counts.values()))
    number = np.concatenate([np.arange(c) for c in counts.values()])
    sequence, offset = plan.place(length, number)
    order = np.lexsort((offset, sequence))
    starts = np.r_[True, np.diff(sequence[order]) > 0]
    ends = (offset + length)[order]
    assert (offset[order] == np.where(starts, 0, np.r_[0, ends[:-1]])).all() and ends.max() <= 1024
    assert plan.n_sequences == starts.sum() <= 1.01 * least_sequences(length) + 1


def test_lengths_that_fit_in_one_way():
    # 600 + 424 fill a sequence, and so do 500 + 524; any other pairing needs more.
    assert plan_sequences({600: 50, 424: 50, 500: 70, 524: 70}).n_sequences == 120
    assert plan_sequences({}).n_sequences == 0
    assert plan_sequences({1024: 3, 1: 1}).n_sequences == 4


def test_pieces_and_places(spark):
    rows = [(None, None, 5), (1, "", 6), (1, "", 6), (2, "one two", 7), (3, " word" * 3000, 8), (4, " word" * 1023, 9), (5, " word" * 1024, 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    pieces = cut_pieces(df, default_tokenizer(), ["doc_id", "piece"])
    out = pack_pieces(pieces.withColumn("offset", F.lit("x")), ["doc_id", "piece", "start", "length", "ids", "offset"]).collect()
    assert sorted((r.doc_id or 0, r.piece, r.start, r.length) for r in out) == [
        (0, 0, 0, 1), (1, 0, 0, 1), (1, 0, 0, 1), (2, 0, 0, 3), (3, 0, 0, 953), (3, 1, 953, 1024), (3, 2, 1977, 1024), (4, 0, 0, 1024), (5, 0, 0, 1), (5, 1, 1, 1024),
    ]
    assert all(len(r.ids) == 4 * r.length for r in out)
    assert check_places(out, 1024) == 5
    assert pack_pieces(pieces.limit(0), ["doc_id"]).count() == 0


def test_documents(spark, small):
    out = packed_documents(spark, small).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert {r.doc_id for r in out} == ids
    assert check_places(out, 1024) <= 1.03 * sum(r.length for r in out) / 1024 + 1
