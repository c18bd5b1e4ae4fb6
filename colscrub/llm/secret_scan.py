"""Finding credentials in texts through a trigram index.

From each rule's regular expression follows a Boolean query over trigrams that
every match must hold: an "and" over pieces that must occur, an "or" over
alternatives.  Each slice of documents is indexed by those trigrams (postings of
the documents that hold them); the query intersects and unites postings, and
only the remaining candidates are searched with the expression itself.  A rule
without mandatory trigrams searches every text.

Spans count Unicode characters, with the end exclusive.  Matches of one kind
don't overlap.  Null texts count as empty; every row gives one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscrub.llm.common import map_texts, read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  Matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: The rules that give the counts and the digest.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats of well-known issuers.
ISSUER_RULES = (
    # Up to the end line, or what there is of the key in a text that was cut.
    Rule(
        "private_key",
        r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |PGP )?PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{3,40}-----|(?:\s++[A-Za-z0-9+/]{16,}+=*+)*+)",
    ),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,}|glpat-[A-Za-z0-9_-]{20,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("url_login", r"[a-z][a-z0-9+]{1,15}://[^\s/:@]++:[^\s/@]{3,}+@"),
)

#: Alternatives followed at once while reading an expression.
MOST_STRINGS = 64

Query = tuple[frozenset[str], ...]  # all of these must hold; each holds if any of its literals occurs


def literals(parsed: Iterable) -> tuple[set[str] | None, list[frozenset[str]]]:
    """What an expression matches, in lower case, if that is a small set of strings,
    and otherwise None; and the sets of strings of which every match holds one."""
    exact: set[str] | None = {""}
    needed: list[frozenset[str]] = []
    whole = True

    def close():
        nonlocal exact
        if exact and min(map(len, exact)) >= 3:
            needed.append(frozenset(exact))
        exact = {""}

    for op, value in parsed:
        name = str(op)
        inner: set[str] | None = None
        if name == "LITERAL":
            inner = {chr(value).lower()}
        elif name == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
            inner = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            inner, more = literals(value[-1])
            needed += more if inner is None else []
        elif name == "BRANCH":
            parts = [literals(p) for p in value[1]]
            if all(p[0] is not None for p in parts):
                inner = set().union(*(p[0] for p in parts))
            else:
                each = [frozenset(p[0]) if p[0] is not None and min(map(len, p[0])) >= 3 else max(p[1], key=lambda s: min(map(len, s)), default=None) for p in parts]
                needed += [frozenset().union(*each)] if all(each) else []
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            low, high, body = value
            found, more = literals(body)
            if found is not None and high == 1:
                inner = found | ({""} if low == 0 else set())
            elif low:
                needed += more
        if inner is None or len(inner) * len(exact) > MOST_STRINGS:
            close()
            whole = False
            if inner is not None:
                exact = inner
        else:
            exact = {a + b for a, b in product(exact, inner)}
    if whole:
        return exact, []
    close()
    return None, needed


def trigram_query(pattern: str) -> Query:
    """The literals that a match of ``pattern`` must hold; empty if it has none."""
    exact, needed = literals(re._parser.parse(pattern))
    if exact is not None:
        needed = [frozenset(exact)] if min(map(len, exact)) >= 3 else []
    return tuple(needed)


def trigrams(literal: str) -> set[int]:
    data = literal.encode()
    return {data[i] << 16 | data[i + 1] << 8 | data[i + 2] for i in range(len(data) - 2)}


class Scanner:
    """Rules compiled to expressions, trigram queries and the table of indexed trigrams."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        wanted = sorted({t for _, _, q in self.rules for some in q for x in some for t in trigrams(x)})
        self.slots = {t: i + 1 for i, t in enumerate(wanted)}
        self.table = np.zeros(1 << 24, dtype=np.uint16)
        self.table[wanted] = np.arange(1, len(wanted) + 1)
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[65:91] += 32

    def postings(self, texts: list[str]) -> np.ndarray:
        """For each indexed trigram, which of the texts hold it."""
        held = np.zeros((len(self.slots) + 1, len(texts)), dtype=bool)
        for i, text in enumerate(texts):
            data = self.lower[np.frombuffer(text.encode(), dtype=np.uint8)]
            if len(data) > 2:
                held[self.table[data[:-2] << 16 | data[1:-1] << 8 | data[2:]], i] = True
        return held

    def candidates(self, query: Query, held: np.ndarray) -> np.ndarray:
        found = np.ones(held.shape[1], dtype=bool)
        for some in query:
            found &= np.any([np.all([held[self.slots[t]] for t in trigrams(x)], axis=0) for x in some], axis=0)
        return np.flatnonzero(found)

    def spans(self, texts: list[str | None]) -> list[list[tuple[int, int, int]]]:
        """For each text its (start, number of the rule, end), in order."""
        texts = [t or "" for t in texts]
        held = self.postings(texts)
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for k, (rule, pattern, query) in enumerate(self.rules):
            for i in self.candidates(query, held):
                for m in pattern.finditer(texts[i]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        out[i].append((m.start(), k, m.end()))
        return [sorted(x) for x in out]


def find_secrets(df: DataFrame, keep: list[str], text: str = "text", rules: Iterable[Rule] = (*BASE_RULES, *ISSUER_RULES)) -> DataFrame:
    """The ``keep`` columns with ``secrets``: an array of (kind, start, end) by start."""
    rules = tuple(rules)
    made: list[Scanner] = []

    def run(texts):
        if not made:
            made.append(Scanner(rules))
        found = made[0].spans(texts)
        return {"secrets": [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans] for spans in found]}

    return map_texts(df, text, keep, "secrets array<struct<kind: string, start: long, end: long>>", run)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the number of base matches by kind, a digest of their spans, and all spans."""
    kinds = [r.kind for r in BASE_RULES]
    of = lambda *some: F.filter("secrets", lambda s: s.kind.isin(*some))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return find_secrets(read_table(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(joined(of(*kinds)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
