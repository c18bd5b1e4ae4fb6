"""Helpers to compare a Spark result with a DuckDB query stating the expected result."""

from __future__ import annotations

import datetime as dt

import duckdb


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def rows(records) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in records]
    out.sort(key=lambda r: [(v is None, str(v)) for v in r])
    return out


def duckdb_rows(folder: str, sql: str, tables=("player_rows", "feed_files", "csv_texts")) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return rows(con.sql(sql).fetchall())


def assert_same(spark_df, folder: str, sql: str) -> None:
    got = rows(spark_df.collect())
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want)
    if got != want:
        only_spark = sorted(set(got) - set(want), key=str)[:5]
        only_sql = sorted(set(want) - set(got), key=str)[:5]
        raise AssertionError(f"rows differ; spark only {only_spark}; sql only {only_sql}")


def shuffles_and_joins(spark, build) -> list[str]:
    """The column types of each shuffle in the plan of ``build()``, and the names of its joins."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        nodes, found = [build()._jdf.queryExecution().executedPlan()], []
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "Exchange":
                found.append(node.schema().catalogString())
            elif "Join" in node.nodeName():
                found.append(node.nodeName())
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        return found
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
