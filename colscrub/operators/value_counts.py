"""Distinct-value tables: how each raw value of a column is cleaned.

``rule_value_counts`` answers "for every column bound to a rule, which raw
values occur, how often, and what does the rule turn each one into?".  It is
the audit view of a rule over a whole table.

Plan: the bound columns are unpivoted (one Expand, no Python) into
``(column, raw)`` pairs and counted with a hash aggregation.  The partial,
map-side aggregation collapses hot values before the shuffle, so a value held
by a third of all rows costs one row per map task.  The rule then runs once per
distinct ``(column, raw)`` pair instead of once per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscrub.functions.rules import Rule
from colscrub.operators.table import positional


def raw_value_counts(df: DataFrame, columns) -> DataFrame:
    """``(column_name, raw, rows)``: every distinct raw value of each column,
    NULL included, with the number of rows holding it."""
    columns = list(columns)
    names, keys, work = positional(df)
    key_of = {n: k for n, k in zip(names, keys)}
    missing = [c for c in columns if c not in key_of]
    if missing:
        raise ValueError(f"columns {missing} not found in {names}")
    picked = [key_of[c] for c in columns]
    long = work.select(*picked).unpivot(
        ids=[], values=picked, variableColumnName="key", valueColumnName="raw"
    )
    counts = long.groupBy("key", "raw").agg(F.count(F.lit(1)).alias("rows"))
    name_of = F.create_map(*[x for k, n in zip(picked, columns) for x in (F.lit(k), F.lit(n))])
    return counts.select(name_of[F.col("key")].alias("column_name"), "raw", "rows")


def by_column(column_name: Column, bindings: Mapping[str, Rule], build) -> Column:
    """An expression that applies, to each row, the rule bound to its column.

    ``build(rule)`` returns the expression for one rule; columns sharing a rule
    share one branch.
    """
    groups: dict[Rule, list[str]] = {}
    for c, rule in bindings.items():
        groups.setdefault(rule, []).append(c)
    if len(groups) == 1:
        return build(next(iter(groups)))
    expr = None
    for rule, cols in groups.items():
        cond = column_name.isin(*cols)
        expr = F.when(cond, build(rule)) if expr is None else expr.when(cond, build(rule))
    return expr


def rule_value_counts(
    df: DataFrame, bindings: Mapping[str, Rule], cleaned_name: str = "cleaned"
) -> DataFrame:
    """One row per bound column and distinct raw value (NULL included):
    ``column_name, raw, <cleaned outputs>, rows``.

    The cleaned outputs are the rule's value under ``cleaned_name`` followed by
    any derived columns (``<cleaned_name>_start`` and ``_end`` for a year range).
    """
    counts = raw_value_counts(df, bindings)
    cn = F.col("column_name")
    raw = F.col("raw")
    first = next(iter(bindings.values()))
    output_names = list(first.outputs(cleaned_name, raw))
    outputs = []
    for out in output_names:
        def build(rule: Rule, out=out) -> Column:
            return rule.outputs(cleaned_name, raw)[out]

        outputs.append(by_column(cn, bindings, build).alias(out))
    return counts.select("column_name", "raw", *outputs, "rows")
