"""SentencePiece encoding and decoding with a weighted transducer.

The model file gives the normaliser (a map of characters, then spaces become ``▁``, with
one in front), the pieces and a fallback to bytes or to one unknown piece for a run of
characters.  Composed with a word, they form a lattice in which each path is one way to cut
the word, and the cheapest path in the tropical semiring (weights add along a path, the
minimum wins) is its encoding:

* In a unigram model a piece costs its negative log probability.
* A byte-pair model applies merges by rank.  A cut is the result of those merges
  exactly if each two neighbouring pieces stay apart when merged on their own,
  so a piece costs nothing after a neighbour it stays apart from, and infinity
  after any other.

No piece spans a space between words, so words are encoded one by one; each
Python worker remembers recent ones.  The ids equal those of the SentencePiece
library, except where a unigram model has several cheapest paths.  Decoding returns the
normalised text, with ``▁`` in it turned into a space.

Null and empty texts have no tokens, and null tokens give a null text.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from colscrub.llm.common import SLICE_ROWS, map_texts, quoted, read_table

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BYTE_PAIR = 1, 2
#: Words, or pairs of pieces, that a worker remembers before it forgets those not used lately.
#: Just below the size at which Python doubles the table of a dictionary.
REMEMBERED = 170_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protocol-buffers message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, data[at : at + size]
            at += size


class Remembered(dict):
    """Results of a function, computed when first asked for.

    Once there are ``most``, they become the ``older`` ones and replace those before them.
    Older results that are asked for again are kept on, so frequent ones stay."""

    def __init__(self, function: Callable, most: int = REMEMBERED):
        super().__init__()
        self.function, self.most = function, most
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.function(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def character_map(data: bytes) -> dict[str, str]:
    """The entries of a model's character map: a double-array trie of keys, then the texts they are replaced by."""
    size = int.from_bytes(data[:4], "little")
    units, texts = np.frombuffer(data, "<u4", size // 4, 4).astype(np.int64), data[4 + size :]
    offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    found: dict[str, str] = {}
    keys, places = [b""], offset(units[:1])
    while keys:
        # The children of all open nodes at once, by each byte that may follow.
        at = places[:, None] ^ np.arange(1, 256)
        inside = at < len(units)
        child = units[np.where(inside, at, 0)]
        node, byte = np.nonzero(inside & (child & 0x800000FF == np.arange(1, 256)))
        child = child[node, byte]
        keys = [keys[n] + bytes([b + 1]) for n, b in zip(node.tolist(), byte.tolist(), strict=True)]
        places = at[node, byte] ^ offset(child)
        for i in np.flatnonzero(child >> 8 & 1).tolist():
            start = int(units[places[i]] & 0x7FFFFFFF)
            found[keys[i].decode()] = texts[start : texts.index(0, start)].decode()
    return found


@dataclass
class Normaliser:
    """Replaces characters, the longest key first, and drops extra spaces if asked to."""

    table: dict[str, str] = field(default_factory=dict)
    drop_spaces: bool = False

    @cached_property
    def single(self) -> dict[int, str]:
        return {ord(k): v for k, v in self.table.items() if len(k) == 1}

    @cached_property
    def later(self) -> frozenset[str]:
        """Characters that go on in a longer key."""
        return frozenset(chain.from_iterable(k[1:] for k in self.table if len(k) > 1))

    def __call__(self, text: str) -> str:
        if self.later.isdisjoint(text):
            text = text.translate(self.single)
        else:
            longest, parts, at = max(map(len, self.table)), [], 0
            while at < len(text):
                size = next((n for n in range(longest, 0, -1) if text[at : at + n] in self.table and at + n <= len(text)), 0)
                parts.append(self.table[text[at : at + size]] if size else text[at])
                at += size or 1
            text = "".join(parts)
        return re.sub(" +", " ", text).strip(" ") if self.drop_spaces else text


@dataclass
class PieceTransducer:
    """Pieces with scores and types, and the settings of the normaliser."""

    pieces: list[tuple[str, float, int]]
    kind: int = BYTE_PAIR
    leading_space: bool = True
    normaliser: Normaliser = field(default_factory=Normaliser)

    @classmethod
    def load(cls, path: str) -> PieceTransducer:
        with open(path, "rb") as file:
            message = list(_fields(file.read()))
        pieces = []
        for value in (v for k, v in message if k == 1):
            part = {1: b"", 2: bytes(4), 3: NORMAL} | dict(_fields(value))
            pieces.append((part[1].decode(), struct.unpack("<f", part[2])[0], part[3]))
        trainer = dict(chain.from_iterable(_fields(v) for k, v in message if k == 2))
        normaliser = dict(chain.from_iterable(_fields(v) for k, v in message if k == 3))
        if trainer.get(3, UNIGRAM) not in (UNIGRAM, BYTE_PAIR) or trainer.get(24):
            raise ValueError(f"{path}: only unigram and byte-pair models with a space before a word are supported")
        rules = Normaliser(character_map(normaliser[2]) if normaliser.get(2) else {}, bool(normaliser.get(4, 1)))
        return cls(pieces, trainer.get(3, UNIGRAM), bool(normaliser.get(3, 1)), rules)

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, (p, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED)}

    @cached_property
    def trie(self) -> dict:
        """The pieces by character; a node that ends a piece has its id under ``""``."""
        root: dict = {}
        for piece, i in self.ids.items():
            node = root
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = i
        return root

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids), default=0)

    @cached_property
    def byte_cost(self) -> float:
        """What a character that is no piece costs in a unigram model: more than any piece."""
        return 10.0 - min((p[1] for p in self.pieces), default=0.0)

    @cached_property
    def words(self) -> Remembered:
        return Remembered(self.packed_ids)

    @cached_property
    def apart(self) -> Remembered:
        return Remembered(self.stay_apart)

    @cached_property
    def byte_ids(self) -> dict[int, int]:
        return {int(p[1:-1], 16): i for i, (p, _, kind) in enumerate(self.pieces) if kind == BYTE}

    @cached_property
    def unknown(self) -> int:
        return next((i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN), 0)

    @cached_property
    def costs(self) -> list[float]:
        """What each piece costs in a unigram model.  Pieces that users defined cost less than any other way."""
        best = max((score for _, score, kind in self.pieces if kind == NORMAL), default=0.0)
        return [0.1 - len(p.encode()) * best if kind == USER_DEFINED else -score for p, score, kind in self.pieces]

    @cached_property
    def fixed(self) -> re.Pattern | None:
        """Pieces that users defined.  Merges leave them whole and don't reach across them."""
        texts = sorted((p for p, _, kind in self.pieces if kind == USER_DEFINED), key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, texts))})") if texts and self.kind == BYTE_PAIR else None

    @cached_property
    def splitter(self) -> re.Pattern:
        """Cuts normalised text where no piece can span: before spaces, written in either
        way, and around line breaks and tabs if no piece holds them."""
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.ids))
        word = rf"[ {SPACE}]*[^ {SPACE}{alone}]+|[ {SPACE}]+"
        return re.compile(rf"[{alone}]|{word}" if alone else word)

    def merged(self, word: str) -> list[str]:
        """A string cut by applying merges, the best score and then the leftmost first."""
        parts = list(word)
        while len(parts) > 1:
            scores = [self.pieces[i][1] if (i := self.ids.get(a + b)) is not None else -inf for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring pieces (-1: none, or bytes) are what merging their text gives."""
        parts = [self.pieces[i][0] for i in pair if i >= 0]
        return pair[1] < 0 or self.merged("".join(parts)) == parts

    def arcs(self, word: str, start: int) -> list[tuple[int, int]]:
        """The ways on from a place in a word, the shortest first: where a piece ends and
        its id.  A character that is no piece goes on as its bytes, with id -1."""
        node, found, end = self.trie, [], start
        for character in word[start : start + self.longest]:
            if (node := node.get(character)) is None:
                break
            end += 1
            if "" in node:
                found.append((end, node[""]))
        return found if found and found[0][0] == start + 1 else [(start + 1, -1), *found]

    def cheapest_cut(self, word: str) -> list[tuple[int, int]]:
        """The path of a unigram model: the cheapest way to each place, from left to right."""
        best = [(0.0, 0, -1)] + [(inf, 0, -1)] * len(word)
        for start in range(len(word)):
            for end, piece in self.arcs(word, start):
                cost = best[start][0] + (self.byte_cost if piece < 0 else self.costs[piece])
                if cost < best[end][0]:
                    best[end] = (cost, start, piece)
        path, end = [], len(word)
        while end:
            path.append((end, best[end][2]))
            end = best[end][1]
        return path[::-1]

    def merged_cut(self, word: str) -> list[tuple[int, int]]:
        """The path of a byte-pair model.  All finite paths cost nothing, so the first to
        arrive is the cheapest.  The longest piece goes first, and as merges cut each
        beginning of a word in one way only, no place is visited twice."""
        apart, visited = self.apart, set()
        path, open_arcs = [(0, -1)], [self.arcs(word, 0)]
        while path[-1][0] < len(word):
            before, arcs = path[-1][1], open_arcs[-1]
            while arcs:
                end, piece = arc = arcs.pop()
                if end not in visited and apart[before, piece]:
                    visited.add(end)
                    path.append(arc)
                    open_arcs.append(self.arcs(word, end))
                    break
            else:
                path.pop()
                open_arcs.pop()
        return path[1:]

    def shortest_path(self, word: str) -> tuple[int, ...]:
        """The ids along the cheapest path through the lattice of a word."""
        path = self.cheapest_cut(word) if self.kind == UNIGRAM else self.merged_cut(word)
        ids: list[int] = []
        for end, piece in path:
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in word[end - 1].encode()] if self.byte_ids else [self.unknown]
        return tuple(ids)

    def packed_ids(self, word: str) -> bytes:
        """The ids of a word whose spaces may still be plain ones.  Many words are remembered,
        and bytes and plain spaces take the least memory."""
        return array("i", self.shortest_path(word.replace(" ", SPACE))).tobytes()

    def word_ids(self, text: str) -> list[int]:
        return memoryview(b"".join(map(self.words.__getitem__, self.splitter.findall(text)))).cast("i").tolist()

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        text = self.normaliser(text)
        if not text:
            return []
        text = (" " if self.leading_space else "") + text
        if self.fixed:
            cut = self.fixed.split(text.replace(" ", SPACE))
            ids = list(chain.from_iterable([self.ids[part]] if i % 2 else self.word_ids(part) for i, part in enumerate(cut)))
        else:
            ids = self.word_ids(text)
        if self.byte_ids:
            return ids
        return [i for before, i in pairwise(chain([None], ids)) if i != self.unknown or before != i]  # a run is one piece

    @cached_property
    def output(self) -> list[bytes]:
        """What each id stands for."""
        of = {BYTE: lambda p: bytes([int(p[1:-1], 16)]), NORMAL: lambda p: p.replace(SPACE, " ").encode(), USER_DEFINED: lambda p: p.replace(SPACE, " ").encode()}
        return [of.get(kind, lambda p: b"")(p) for p, _, kind in self.pieces]

    def decode(self, ids: Sequence[int] | None) -> str | None:
        if ids is None:
            return None
        text = b"".join(map(self.output.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.leading_space and text.startswith(" ") else text


def encode_texts(df: DataFrame, model: str, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``token_ids``.  ``model`` is the path of a SentencePiece file."""
    shared = df.sparkSession.sparkContext.broadcast(PieceTransducer.load(model))
    return map_texts(df, text, keep, "token_ids array<int>", lambda texts: {"token_ids": [shared.value.encode(t) for t in texts]})


def decode_tokens(df: DataFrame, model: str, keep: list[str], tokens: str = "token_ids", text: str = "text") -> DataFrame:
    """The ``keep`` columns with the text that the tokens stand for."""
    shared = df.sparkSession.sparkContext.broadcast(PieceTransducer.load(model))
    keep = [c for c in keep if c != text]
    source = df.select(*[quoted(c) for c in keep], quoted(tokens).alias("tokens to read"))
    schema = StructType([*source.schema.fields[:-1], StructField(text, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = [shared.value.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else None) for x in part.column(len(keep))]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(texts, pa.string())], names=[*keep, text])

    return source.mapInArrow(run, schema)


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether decoding them gives the text back."""
    encoded = encode_texts(read_table(spark, folder, "documents"), default_model(), ["doc_id", "text"])
    same = encoded.select("doc_id", "token_ids", F.xxhash64(F.coalesce("text", F.lit(""))).alias("print"))
    decoded = decode_tokens(same, default_model(), ["doc_id", "token_ids", "print"])
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", (F.xxhash64("text") == F.col("print")).alias("round_trip"))
