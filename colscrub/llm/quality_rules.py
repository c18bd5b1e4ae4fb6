"""Rule-based cleaning of documents, line by line.

Each line is judged on its own: symbol noise, navigation bars, shouting,
runs of one word, and lines that are mostly boilerplate notices, fail.  A notice is
taken to span ``notice_words`` words, so one remark in a long line leaves it alone.  Failed lines are removed, and a
document that loses too much of its text this way is rejected.  Whole-document
counts (words, symbols, repeated lines and three-word windows) give two more
reasons to reject.

Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``.
Null and empty texts have no words and are rejected.  Every input row gives one
output row, repeated rows included.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from colscrub.llm.common import map_texts, read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

#: Notices that carry no content of the document itself, in lower case.
BOILERPLATE = (
    b"licensed under",
    b"all rights reserved",
    b"terms of service",
    b"terms of use",
    b"privacy policy",
    b"use cookies",
    b"uses cookies",
    b"accept cookies",
    b"enable javascript",
    b"copyright (c)",
    b"subscribe to our",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules, and the share of text a document may lose."""

    max_symbol_share: float = 0.08  # symbols among the characters of a line
    max_shout_share: float = 0.3  # exclamation marks for each word
    min_menu_bars: int = 2  # "|" or ">" between the entries of a menu
    max_menu_words: float = 2.5  # words for each such entry
    run_words: int = 10  # lines of this many words are checked for repetition
    min_distinct_share: float = 0.25
    notice_words: int = 15
    max_notice_share: float = 0.5  # words in notices among the words of a line
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def fails(self, line: bytes, words: list[bytes]) -> bool:
        n, lower = len(words), line.lower()
        symbols = len(line) - len(line.translate(None, SYMBOLS))
        bars = line.count(b"|") + line.count(b" > ")
        return (
            symbols > self.max_symbol_share * len(line)
            or line.count(b"!") > self.max_shout_share * n
            or (bars >= self.min_menu_bars and n - bars <= self.max_menu_words * (bars + 1))
            or (n >= self.run_words and len(set(words)) < self.min_distinct_share * min(n, 200))
            or sum(map(lower.count, BOILERPLATE)) * self.notice_words > self.max_notice_share * n
        )


def repeated_window_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the list holds twice or more."""
    n = len(words)
    if n < 4:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.array([ids.setdefault(w, len(ids)) for w in words], dtype=np.int64)
    size = len(ids)
    if size == n:
        return 0
    pairs = codes[:-1] * size + codes[1:]
    if size > 2_000_000:  # three codes no longer fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * size + codes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    found = np.zeros(n - 2, dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    covered = np.zeros(n, dtype=bool)
    for k in range(3):
        covered[k : n - 2 + k] |= found
    return int(covered.sum())


def judge(text: str | None, rules: LineRules) -> tuple:
    """The counts, the verdicts and the remaining text of one document."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = data.split(b"\n")
    seen: set[bytes] = set()
    repeated = lost = total = 0
    kept = []
    for line in lines:
        own = line.split()
        if own:
            repeated += line in seen
            seen.add(line)
            total += len(line)
            if rules.fails(line, own):
                lost += len(line)
                continue
        kept.append(line)
    spaces = len(data) - len(data.translate(None, SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    again = repeated_window_words(words)
    failed = len(words) < rules.min_words or 100 * again > rules.max_repeat_percent * len(words)
    good = not failed and lost <= rules.max_lost_share * total
    return len(words), len(text) - spaces, symbols, repeated, again, failed, good, b"\n".join(kept).decode()


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def apply_quality_rules(
    df: DataFrame, keep: list[str], text: str = "text", rules: LineRules | None = None, with_text: bool = True
) -> DataFrame:
    """The ``keep`` columns, the counts, ``base_failed`` (whole-document limits),
    ``kept`` (final verdict) and, if wanted, ``clean_text`` (the lines that passed)."""
    rules = rules or LineRules()
    schema = COUNTS + ", clean_text string" * with_text
    names = [part.split()[0] for part in schema.split(", ")]

    def run(texts):
        return dict(zip(names, zip(*(judge(t, rules) for t in texts), strict=True)))

    return map_texts(df, text, keep, schema, run)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return apply_quality_rules(read_table(spark, folder, "documents"), ["doc_id"], with_text=False)
