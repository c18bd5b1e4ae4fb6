"""Packing tokenised documents into as few training sequences as possible.

A document is its token ids and an end marker.  One that is longer than a sequence
is cut into whole sequences; what doesn't fill one comes first.  The pieces are then
packed by linear grouping:

1. Piece lengths are whole numbers up to the sequence length, so the corpus comes
   down to one count per length, whatever its size.
2. Large lengths, from the longest down, are put in groups of equally many pieces.
   In each group they count as its longest.
3. A linear program over these few sizes finds the configurations (ways to fill a
   sequence) that need the fewest sequences; columns are generated as needed.
4. Real pieces take the places of each configuration.
5. Small pieces, and the few large ones that whole configurations leave over, go
   where they fit best, the longest first.

The plan says, for each length, which of its pieces go where.  A piece needs only its
number among the pieces of its length: the pieces of that length in earlier tasks, plus
those before it in its own task.  So no length, however common, meets in one task.

Null and empty texts are documents with only the end marker.  Every input row is a
document of its own, repeated rows and rows without an id included.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colscrub.llm.common import materialise, quoted, read_table

SEQUENCE = 1024
END = 2
#: Lengths over this share of a sequence are large.
LARGE_SHARE = 0.45
#: Groups of large lengths.
MOST_GROUPS = 192
#: Documents whose ids a worker holds at once.
SLICE_DOCUMENTS = 100

#: How byte-level encoders split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_SPACE = re.compile(r"\s{5000}")


class TokenEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers, by a byte-level tokenizer file.

    The vocabulary runs in tiktoken, which takes a fraction of the time and gives the same ids.
    Its splitter can't take very long runs of white space, so the tokenizers library encodes
    texts with those.  Strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = True
        special = self.slow.get_added_tokens_decoder()
        # Tokens are written with a printable character for each byte: itself, or the next one from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in self.slow.get_vocab(with_added_tokens=True).items() if i not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _LONG_SPACE.search(text):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.fast.encode_ordinary(text), "<u4").tobytes()


def cut_pieces(df: DataFrame, tokenizer: str, keep: list[str], text: str = "text", size: int = SEQUENCE, end: int = END) -> DataFrame:
    """The pieces of every document: the ``keep`` columns, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).

    ``tokenizer`` is the path of a byte-level tokenizer file that every node can read."""
    added = StructType.fromDDL("piece int, start long, length long, ids binary")
    keep = [c for c in keep if c not in added.names]
    source = df.select(*[quoted(c) for c in keep], quoted(text).cast("string").alias("text to encode"))
    closing = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_DOCUMENTS):
                part = batch.slice(first, SLICE_DOCUMENTS)
                rows, pieces, starts, ids = [], [], [], []
                for row, data in enumerate(encoder.encode(text.as_py()) + closing for text in part.column(len(keep))):
                    n = len(data) // 4
                    cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                    rows += [row] * (len(cuts) - 1)
                    pieces += range(len(cuts) - 1)
                    starts += cuts[:-1]
                    ids += [data[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:], strict=False)]
                kept = part.select(range(len(keep))).take(pa.array(rows)).columns if keep else []
                lengths = [len(x) // 4 for x in ids]
                new = [pa.array(x, t) for x, t in zip((pieces, starts, lengths, ids), (pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([*kept, *new], names=[*keep, *added.names])

    return source.mapInArrow(run, StructType([*source.schema.fields[:-1], *added.fields]))


def best_configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations (pieces of each size) and how often to use each, for the fewest sequences.

    Solves the linear program over all configurations by column generation and drops the
    fractions, so some pieces are left over."""
    k = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    wanted = counts * (1 + 1e-7 * np.arange(k) / k)  # no ties between steps
    used = inverse @ wanted
    room = np.arange(capacity + 1)[:, None] - sizes  # what is left of each size of gap
    most = int(capacity // sizes.min())
    for _ in range(40 * k + 100):
        worth = inverse.sum(axis=0)
        # The most valuable configuration, one piece more at a time.
        value, picks = np.zeros(capacity + 1), []
        for _ in range(most):
            options = np.where(room >= 0, value[room] + worth, -1.0)
            pick = options.argmax(axis=1)
            better = options[np.arange(capacity + 1), pick]
            picks.append(np.where(better > value + 1e-12, pick, -1))
            value = np.maximum(value, better)
        if value[capacity] <= 1 + 1e-4:
            break
        column, at = np.zeros(k), capacity
        for pick in reversed(picks):
            if pick[at] >= 0:
                column[pick[at]] += 1
                at -= sizes[pick[at]]
        step = inverse @ column
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        inverse[out] /= step[out]
        others = np.arange(k) != out
        inverse[others] -= np.outer(step[others], inverse[out])
        columns[:, out] = column
        used = np.maximum(inverse @ wanted, 0)
    times = np.floor(used + 1e-6).astype(int)
    left, out = counts.astype(int).copy(), []
    for j in np.argsort(-times, kind="stable"):
        needs = columns[:, j].astype(int)
        n = min([int(times[j]), *(left[needs > 0] // needs[needs > 0])])
        if n > 0:
            left -= n * needs
            out.append((needs, n))
    return out


@dataclass
class Plan:
    """Where the pieces of each length go, as rows in order of length and first piece.

    From piece number ``first`` of a length on, each sequence from ``sequence`` on takes
    ``times`` pieces, the first one at ``offset``."""

    key: np.ndarray  # length << 40 | first
    first: np.ndarray
    times: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        at = np.searchsorted(self.key, length << 40 | number, side="right") - 1
        behind = number - self.first[at]
        return self.sequence[at] + behind // self.times[at], self.offset[at] + behind % self.times[at] * length


def _take(pool: list[tuple[int, int]], n: int) -> list[tuple[int, int]]:
    """The last ``n`` pieces of a group, as (length, count)."""
    out = []
    while n:
        length, count = pool.pop()
        some = min(n, count)
        out.append((length, some))
        n -= some
        if count > some:
            pool.append((length, count - some))
    return out


def _substituted(groups: list[list[tuple[int, int]]], needs: np.ndarray, n: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """``n`` sequences of one configuration with real pieces: so many with the same (length, times) each."""
    places = [_take(groups[g], n) for g in np.repeat(np.arange(len(groups)), needs)]
    ends = [np.cumsum([count for _, count in place]) for place in places]
    start = 0
    for end in np.unique(np.concatenate(ends)).tolist():
        yield end - start, [(place[np.searchsorted(e, start, side="right")][0], 1) for place, e in zip(places, ends, strict=True)]
        start = end


def _best_fit(left: dict[int, int], filled: list[tuple[int, list[tuple[int, int]]]], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """``filled`` with the pieces in ``left``, each where the least room stays, the longest first."""
    by_room: list[list[tuple[int, list[tuple[int, int]]]]] = [[] for _ in range(capacity + 1)]
    for n, content in filled:
        by_room[capacity - sum(length * times for length, times in content)].append((n, content))
    for length, count in sorted(left.items(), reverse=True):
        room = length
        while count:
            while room <= capacity and not by_room[room]:
                room += 1
            if room > capacity:  # nothing has room: new sequences
                room = capacity
                by_room[room].append((-(-count // (capacity // length)), []))
            n, content = by_room[room].pop()
            # A sequence that takes one piece has the least room for the next.
            times = min(count, room // length)
            some = min(n, count // times)
            by_room[room - times * length].append((some, [*content, (length, times)]))
            if n > some:
                by_room[room].append((n - some, content))
            count -= some * times
    return [run for runs in by_room for run in runs]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE) -> Plan:
    """A plan for ``counts`` pieces of each length."""
    large = sorted((n, c) for n, c in counts.items() if c and n > LARGE_SHARE * capacity)
    left = {n: c for n, c in counts.items() if c and n <= LARGE_SHARE * capacity}
    groups: list[list[tuple[int, int]]] = []
    size = -(-sum(c for _, c in large) // MOST_GROUPS)
    held = size
    for n, c in reversed(large):
        if held >= size:
            groups.append([])
            held = 0
        groups[-1].insert(0, (n, c))
        held += c
    filled = []
    if groups:
        sizes, totals = np.array([g[-1][0] for g in groups]), np.array([sum(c for _, c in g) for g in groups])
        for needs, n in best_configurations(sizes, totals, capacity):
            filled += _substituted(groups, needs, n)
    left.update((n, c) for g in groups for n, c in g)
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for n, content in _best_fit(left, filled, capacity):
        offset = 0
        for length, times in content:
            first = used.get(length, 0)
            rows.append((length << 40 | first, first, times, sequence, offset))
            used[length] = first + n * times
            offset += length * times
        sequence += n
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
    return Plan(*table, n_sequences=sequence)


def pack_pieces(pieces: DataFrame, keep: list[str], length: str = "length", capacity: int = SEQUENCE) -> DataFrame:
    """The ``keep`` columns of ``pieces`` with ``sequence_id`` (from 0) and ``offset``, the piece's place there.

    Every ``length`` must lie between 1 and ``capacity``."""
    keep = [c for c in keep if c not in ("sequence_id", "offset")]
    source = pieces.select(*[quoted(c) for c in keep], quoted(length).cast("long").alias("piece length"))
    numbered = StructType([*source.schema.fields, *StructType.fromDDL("`made by` int, `number there` long").fields])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            lengths = batch.column(len(keep)).to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            numbers = np.empty(len(lengths), dtype=np.int64)
            numbers[order] = seen[ordered] + np.arange(len(lengths)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(numbers)], names=numbered.names)

    held = materialise(source.mapInArrow(number, numbered), "pieces")
    own = held.groupBy("made by", "piece length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("piece length").orderBy("made by").rowsBetween(Window.unboundedPreceding, -1)
    earlier = materialise(own.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    plan = plan_sequences({r["piece length"]: r["n"] for r in earlier.groupBy("piece length").agg(F.sum("n").alias("n")).collect()}, capacity)
    rows = held.join(earlier.drop("n"), ["made by", "piece length"])
    rows = rows.select(*[quoted(c) for c in keep], "piece length", (F.col("number there") + F.col("earlier")).alias("number"))
    schema = StructType([*rows.schema.fields[:-2], *StructType.fromDDL("sequence_id long, offset long").fields])
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = shared.value.place(batch.column(len(keep)).to_numpy(), batch.column(len(keep) + 1).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(sequence), pa.array(offset)], names=schema.names)

    return rows.mapInArrow(place, schema)


def default_tokenizer() -> str:
    """The 50,000-token vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens, with a checksum of their ids."""
    pieces = cut_pieces(read_table(spark, folder, "documents"), default_tokenizer(), ["doc_id"])
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces, pieces.columns)
