"""Reports over deliveries, against plain-Python versions over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from colscrub.operators.deliveries import resent_files
from colscrub.operators.table import row_print
from colscrub.plans import queries
from colscrub.profiles import PLAYER_COLUMNS
from oracle_compare import shuffles_and_joins


def brute_resent(files: dict, held: dict) -> set:
    """``files``: name to arrival; ``held``: name to set of rows."""
    out = set()
    order = sorted((n for n in held if n in files), key=lambda n: (files[n], n))
    for i, name in enumerate(order):
        for other in order[:i]:
            shared = len(held[name] & held[other])
            if shared * 100 >= 90 * len(held[name]):
                out.add((name, other, len(held[name]), shared))
                break
    return out


def plain_feeds(spark, folder):
    files, held, listed, rows = {}, {}, [], []
    for listing, table in (("feed_files", "player_rows"), ("midweek_files", "midweek_rows")):
        here = [(r.file_name, r.update_version, r.arrived_at) for r in queries.read_table(spark, folder, listing).collect()]
        files.update({n: at for n, _, at in here})
        listed += here
        for r in queries.read_table(spark, folder, table).select("file_name", *PLAYER_COLUMNS).collect():
            held.setdefault(r[0], set()).add(tuple(r[1:]))
            rows.append(r[0])
    return files, held, listed, rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_resent_files_of_the_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    files, held, _, _ = plain_feeds(spark, folder)
    got = {tuple(r) for r in queries.resent_files(spark, folder).collect()}
    assert got == brute_resent(files, held)
    assert got or which == "odd"


def test_resent_files_with_shared_parts(spark):
    day = dt.datetime(2026, 1, 1)
    held = {
        "a": set(range(20)), "b": set(range(20)), "c": set(range(2, 20)), "d": set(range(2, 22)), "e": set(range(3, 23)),
        "f": {1}, "g": {None}, "h": {None}, "i": set(range(100, 110)), "j": set(range(101, 111)), "k": set(range(100, 111)),
    }
    files = {n: day + dt.timedelta(days=i // 2) for i, n in enumerate("kjihgfedcba")}
    listing = spark.createDataFrame([(n, "260001", at) for n, at in files.items()], "file_name string, update_version string, arrived_at timestamp")
    rows = spark.createDataFrame([(n, v and str(v)) for n, vs in held.items() for v in [*vs, *vs]] + [("unlisted", "1")], "file_name string, x string")
    got = {tuple(r) for r in resent_files([(listing, rows)], ["x"]).collect()}
    assert got == brute_resent(files, {n: {v and str(v) for v in vs} for n, vs in held.items()}) and len(got) > 4
    assert resent_files([(listing, rows.limit(0))], ["x"]).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_feed_version_summary(spark, request, which):
    folder = request.getfixturevalue(which)
    _, _, listed, rows = plain_feeds(spark, folder)
    version = {n: v for n, v, _ in listed}
    got = {r.update_version: r for r in queries.feed_version_summary(spark, folder).collect()}
    assert sum(r.rows for r in got.values()) == len(rows)
    unlisted = {n for n in rows if n not in version}
    assert set(got) == {v for _, v, _ in listed} | ({None} if unlisted else set())
    for v, r in got.items():
        mine = [at for _, w, at in listed if w == v]
        assert r.files == (len(mine) if v else len(unlisted))
        assert r.rows == sum(version.get(n) == v for n in rows)
        assert r.late_files == (sum(any(w > v and at > other for _, w, other in listed) for at in mine) if v else 0)
        assert r.reject_rate == (r.rejected_cells / (79 * r.rows) if r.rows else None)
    rejected = sum(
        queries.quality.reject_counts_by_column(queries.read_table(spark, folder, t)).agg(F.sum("rejected")).first()[0]
        for t in ("player_rows", "midweek_rows")
    )
    assert sum(r.rejected_cells for r in got.values()) == rejected


def test_resent_files_compares_short_ids_instead_of_whole_rows(spark):
    files = spark.createDataFrame([("a", dt.datetime(2026, 1, 1)), ("b", dt.datetime(2026, 1, 2))], "file_name string, arrived_at timestamp")
    rows = spark.createDataFrame([("a", "1", "x"), ("b", "1", "x")], "file_name string, id string, team_name string")
    shuffled = shuffles_and_joins(spark, lambda: resent_files([(files, rows)], ["id", "team_name"]))
    assert any("row:binary" in x for x in shuffled) and not any("array<string>" in x for x in shuffled)


def test_row_print_tells_rows_apart(spark):
    rows = [("a", None), (None, "a"), ("", "a"), ("null", "a"), ("a", ""), ('a","c1":"', None), ("a", "b"), ("ab", ""), (None, None)]
    df = spark.createDataFrame([*rows, *rows], "`x.y` string, z string")
    assert df.select(row_print(df.columns)).distinct().count() == len(rows)
