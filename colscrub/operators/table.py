"""Table-level operators: project a column, clean one column, clean a table.

Cleaning a table compiles the whole profile into two adjacent projections -
each rule's ``prepare`` (usually a trim), then its ``clean`` - over the input:
no shuffle, no Python on the executors and a plan whose depth does not grow
with the number of columns.

Column names are handled positionally: the input is first renamed to ``c0``,
``c1``, ... so that names with dots, spaces, backticks, or names that differ
only in case (Spark resolves names case-insensitively, rule lookup is exact)
all pass through safely, and the original names are restored at the end.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscrub.functions.rules import Rule
from colscrub.profiles import PLAYERS

log = logging.getLogger(__name__)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def positional(df: DataFrame) -> tuple[list[str], list[str], DataFrame]:
    """Rename every column to ``c<i>``; returns (names, keys, renamed frame)."""
    names = list(df.columns)
    keys = [f"c{i}" for i in range(len(names))]
    return names, keys, df.toDF(*keys)


def row_print(names: Sequence[str]) -> Column:
    """128 bits of the SHA-256 of a row's values, NULLs included: equal for equal rows only.

    Stands for wide rows where they are compared, so that they needn't be shuffled."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    values = F.to_json(F.struct(*[col(c).alias(f"c{i}") for i, c in enumerate(names)]), exact)
    return F.unhex(F.substring(F.sha2(values, 256), 1, 32))


def select_column(df: DataFrame, name: str) -> DataFrame:
    """Project one column, untouched."""
    return df.select(col(name))


def _plan_outputs(
    names: list[str], keys: list[str], profile: Mapping[str, Rule], only: set[str] | None = None
) -> tuple[list[Column], list[Column]]:
    """Prepare projection and clean projection over a positional frame."""
    trim_cols: list[Column] = []
    kept: list[tuple[str, Column]] = []
    derived: dict[str, Column] = {}
    for name, key in zip(names, keys):
        rule = profile.get(name)
        if rule is None or (only is not None and name not in only):
            trim_cols.append(F.col(key))
            kept.append((name, F.col(key)))
            continue
        trim_cols.append(rule.prepare(F.col(key)).alias(key))
        t = F.col(key)
        kept.append((name, rule.clean(t).cast(rule.output_type)))
        derived.update(rule.derived(name, t))
    # Derived columns come last and replace input columns of the same name.
    outputs = [e.alias(n) for n, e in kept if n not in derived]
    outputs += [e.alias(n) for n, e in derived.items()]
    return trim_cols, outputs


def clean_table(df: DataFrame, profile: Mapping[str, Rule] = PLAYERS) -> DataFrame:
    """Clean every column that has a rule in ``profile``; keep the others.

    Columns keep their input order and names; derived columns (the start and
    end dates of a year range) are appended.  Rows are never dropped, added or
    combined.
    """
    names, keys, work = positional(df)
    unknown = [n for n in names if n not in profile]
    if unknown:
        log.warning("no cleaning rule for columns %s; they are kept unchanged", unknown)
    trim_cols, outputs = _plan_outputs(names, keys, profile)
    return work.select(*trim_cols).select(*outputs)


def clean_column(
    df: DataFrame, name: str, rule: Rule | None = None, profile: Mapping[str, Rule] = PLAYERS
) -> DataFrame:
    """Clean one column with ``rule``, or with the profile's rule for ``name``.

    A column without a rule is left untouched (and a warning is logged).
    """
    if rule is not None:
        profile = {**profile, name: rule}
    if name not in profile:
        log.warning("no cleaning rule for column %r; it is kept unchanged", name)
        return df
    names, keys, work = positional(df)
    if name not in names:
        raise ValueError(f"column {name!r} not found in {names}")
    trim_cols, outputs = _plan_outputs(names, keys, profile, only={name})
    return work.select(*trim_cols).select(*outputs)

