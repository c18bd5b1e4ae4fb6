"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds a bounded sample of labelled text.
A new text is parsed into phrases, each the longest match with the sample from
where the last one ended.  Text in the sample's language needs few, long
phrases.  A phrase costs a pointer into the sample, so
``phrases * log2(sample length) / text length`` is the cross-parsing entropy in
bits a letter, and the language with the least wins (the first by name on a tie).

Texts are read whole.  They are cut into windows that are parsed side by side;
a window starts a new phrase.  Letters are compared in lower case, and any run
of other characters counts as one separator.  A letter that the sample lacks ends
a phrase and belongs to none.

A null text, or one without a letter, gets ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colscrub.llm.common import map_texts, quoted, read_table

UNDETERMINED = "und"
WINDOW = 256
#: Characters parsed at once; longer texts go through in pieces of this size.
PIECE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    classes: np.ndarray  # class of each code point; 0: not a letter
    width: int  # number of classes, the last one being padding
    tables: list[np.ndarray]  # per language: next state * width * 2 + (a phrase ended)
    phrase_bits: np.ndarray  # per language: cost of a phrase


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of each state; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


def parse_table(moves: list[dict[int, int]], width: int) -> np.ndarray:
    """The automaton as one flat table in which a failed match starts the next phrase."""
    start = np.ones(width, dtype=np.int64)
    for c, to in moves[0].items():
        start[c] = to * width * 2 + 1
    table = np.tile(start, (len(moves), 1))
    at, by, to = (np.array(x) for x in zip(*((s, c, t) for s, m in enumerate(moves) for c, t in m.items()), strict=True))
    table[at, by] = to * width * 2
    table[:, width - 1] = np.arange(len(moves)) * width * 2
    return table.ravel().astype(np.int32 if table.max() < 2**31 else np.int64)


def letter_classes(texts: list[str], most: int = 200) -> tuple[np.ndarray, int]:
    """A class for each letter seen (in lower case), one for all other letters, and padding."""
    letters, counts = np.unique(np.array([c for t in texts for c in t.lower() if c.isalpha()]), return_counts=True)
    known = {c: i + 1 for i, c in enumerate(sorted(letters[np.argsort(-counts, kind="stable")][:most]))}
    classes = np.zeros(0x110000, dtype=np.uint8)
    for cp in range(0x110000):
        if (c := chr(cp)).isalpha():
            classes[cp] = known.get(c.lower(), len(known) + 1)
    return classes, len(known) + 3


def encode(text: str, classes: np.ndarray) -> np.ndarray:
    """Letter classes of a text, with one 0 for each run of other characters."""
    codes = classes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    use = codes != 0
    use[1:] |= codes[:-1] != 0
    return codes[use]


def learn_languages(
    df: DataFrame, text: str = "text", language: str = "lang", texts_per_language: int = 64, chars_per_text: int = 800, max_chars: int = 400_000
) -> LanguageModel:
    """Fit a model on a bounded sample of labelled rows.

    Each language gives at most ``texts_per_language`` different texts, chosen by
    a hash of the text, with ``chars_per_text`` characters of each; over all
    languages at most ``max_chars`` characters are used.  Rows without text or
    label are left out.
    """
    label, body = quoted(language), quoted(text)
    picked = F.xxhash64(body)
    rows = (
        df.where(label.isNotNull() & body.rlike(r"\p{L}"))
        .groupBy(label.alias("language"), F.pmod(picked, F.lit(texts_per_language)).alias("slot"))
        .agg(F.min_by(F.substring(body, 1, chars_per_text), picked).alias("sample"))
        .orderBy("language", "slot")
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.language, []).append(row.sample)
    if not samples:
        return LanguageModel([], np.zeros(0x110000, dtype=np.uint8), 2, [], np.zeros(0))
    share = max(1, max_chars // len(samples))
    classes, width = letter_classes([t for texts in samples.values() for t in texts])
    tables, bits = [], []
    for texts in samples.values():
        codes = encode("\n".join(texts)[:share], classes)
        tables.append(parse_table(suffix_automaton(codes.tolist()), width))
        bits.append(np.log2(len(codes) + 2))
    return LanguageModel(list(samples), classes, width, tables, np.array(bits))


def count_phrases(pieces: list[np.ndarray], model: LanguageModel) -> np.ndarray:
    """Phrases of each piece (rows) by each language (columns)."""
    sizes = np.array([len(p) for p in pieces])
    windows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(pieces)), windows)
    grid = np.full(len(owner) * WINDOW, model.width - 1, dtype=np.uint8)
    for piece, first in zip(pieces, (np.cumsum(windows) - windows) * WINDOW, strict=True):
        grid[first : first + len(piece)] = piece
    steps = np.ascontiguousarray(grid.reshape(-1, WINDOW).T).astype(np.int32)
    out = np.zeros((len(pieces), len(model.tables)))
    for k, table in enumerate(model.tables):
        state = np.zeros(len(owner), dtype=table.dtype)
        phrases = np.zeros(len(owner), dtype=np.int32)
        for codes in steps:
            move = table.take(state + codes)
            phrases += move & 1
            state = move >> 1
        phrases += state != 0
        out[:, k] = np.bincount(owner, weights=phrases, minlength=len(pieces))
    return out


def identify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """Language and score of each text."""
    n = len(texts)
    phrases, letters = np.zeros((n, len(model.tables))), np.zeros(n)
    owners: list[int] = []
    pieces: list[np.ndarray] = []

    def flush():
        if pieces:
            np.add.at(phrases, owners, count_phrases(pieces, model))
            owners.clear()
            pieces.clear()

    held = 0
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), PIECE):
            codes = encode(text[start : start + PIECE], model.classes)
            if codes.any():
                letters[i] += len(codes)
                owners.append(i)
                pieces.append(codes)
                held += len(codes)
            if held >= PIECE:
                flush()
                held = 0
    flush()
    if not model.tables:
        return [UNDETERMINED] * n, [0.0] * n
    entropy = phrases * model.phrase_bits / np.maximum(letters, 1)[:, None]
    best = entropy.argmin(axis=1)
    behind = (entropy - entropy.min(axis=1, keepdims=True)) * (8 * letters / (letters + 20))[:, None]
    score = 1 / np.exp(-behind).sum(axis=1)
    found = letters > 0
    return [model.languages[b] if f else UNDETERMINED for b, f in zip(best, found, strict=True)], np.where(found, score, 0).tolist()


def identify_languages(df: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` (0 to 1)."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(texts):
        languages, scores = identify(texts, shared.value)
        return {"lang_pred": languages, "score": scores}

    return map_texts(df, text, keep, "lang_pred string, score double", run)


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number, by CRC-32 of the id's decimal digits."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one fold in four is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = learn_languages(documents.where(~held_out))
    return identify_languages(documents, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
