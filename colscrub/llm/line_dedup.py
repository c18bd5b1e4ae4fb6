"""Removing passages of three or more lines that repeat across a corpus.

Every run of three consecutive lines is a window.  Windows overlap, so a longer
repeated passage is a chain of repeated windows.  For each repeated window the
first occurrence (by document id, text fingerprint, then position) counts as the
original.  Lines that repeat a window of an earlier document are removed.  Lines that
repeat a window of the same document are removed too, unless the first occurrence
of some repeated window covers them.  The text of each removed line stays in the
document of the original or in an earlier one.

Lines without any word are not part of windows and stay.  A text with only one or
two lines with words is one window, so its exact copies are removed.  Null and
empty texts stay as they are.
Rows that repeat both id and text count as one document and are treated alike.
All other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colscrub.llm.common import KEY_PARTS, document_key, hash128, materialise, quoted, read_table

WINDOW = 3


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^ \t\r\x0B\f]")


def line_windows(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each window: ``key``, ``start`` (place among the lines with words) and ``window``."""
    lines = F.filter(F.split(quoted(text), "\n"), _has_word)
    hashes = F.transform(lines, lambda line: F.xxhash64(F.lit(3), line, F.lit(5)))
    plain = F.transform(lines, lambda line: F.xxhash64(line))
    rows = df.select(document_key(df, doc_id, text).alias("key"), plain.alias("a"), hashes.alias("b")).where(F.size("a") > 0)
    at = lambda name, place: F.get(F.col(name), place)
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("a") - WINDOW, F.lit(0))),
        lambda i: F.struct(i.alias("start"), hash128(*[at(name, i + k) for k in range(WINDOW) for name in ("a", "b")]).alias("window")),
    )
    return rows.select("key", F.inline(windows))


def repeated_lines(windows: DataFrame) -> DataFrame:
    """For each ``key`` the lines to remove, as places among its lines with words."""
    place = F.struct("key", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(F.col("first") != F.col("last"))
    # Written first, so that Spark can split the join at a window that very many documents hold.
    first = materialise(first.select("window", "first"), "first-windows")
    found = windows.join(first, "window").select(
        "key", "start", (place == F.col("first")).alias("is_first"), (F.col("key") != F.col("first.key")).alias("from_earlier")
    )
    places = lambda wanted: F.flatten(F.transform(F.collect_set(F.when(wanted, F.col("start"))), lambda s: F.sequence(s, s + WINDOW - 1)))
    repeated_within = F.array_except(places(~F.col("is_first") & ~F.col("from_earlier")), places(F.col("is_first")))
    lines = F.array_union(places(F.col("from_earlier")), repeated_within)
    return found.groupBy("key").agg(lines.alias("lines")).where(F.size("lines") > 0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places``, ascending numbers that count lines with words only.

    Takes what lies between the removed lines, so the time grows with the text and not with its square."""
    with_words = lambda lines: F.filter(F.transform(lines, lambda line, i: F.when(_has_word(line), i)), lambda i: i.isNotNull())
    between = lambda lines, cuts: F.transform(
        F.sequence(F.lit(1), F.size(cuts) - 1), lambda i: F.slice(lines, F.get(cuts, i - 1) + 2, F.get(cuts, i) - F.get(cuts, i - 1) - 1)
    )
    # The window of a text with one or two lines reaches beyond them.
    removed = lambda numbered: F.transform(F.filter(places, lambda p: p < F.size(numbered)), lambda p: F.get(numbered, p))
    cuts = lambda lines, numbered: F.concat(F.array(F.lit(-1)), removed(numbered), F.array(F.size(lines)))
    return _let(
        F.split(text, "\n"),
        lambda lines: _let(with_words(lines), lambda numbered: _let(cuts(lines, numbered), lambda c: F.array_join(F.flatten(between(lines, c)), "\n"))),
    )


def remove_repeated_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with the later occurrences of repeated passages cut from ``text``."""
    removed = repeated_lines(materialise(line_windows(df, doc_id, text), "line-windows"))
    removed = removed.select(*[F.col(f"key.{part}").alias(f"key {part}") for part in KEY_PARTS], F.array_sort("lines").alias("key lines"))
    key = document_key(df, doc_id, text)
    match = [key[part] == F.col(f"key {part}") for part in KEY_PARTS]
    cut = F.when(F.col("key lines").isNull(), quoted(text)).otherwise(without_lines(quoted(text), F.col("key lines")))
    columns = [cut.alias(c) if c == text else quoted(c) for c in df.columns]
    return df.join(removed, match[0] & match[1] & match[2], "left").select(*columns)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the later copies of passages of three or more lines."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
