"""One row per player and version, against a plain-Python version over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from colscrub.operators.players import REPORTED, latest_players
from colscrub.plans import queries


@pytest.mark.parametrize("which", ["small", "odd"])
def test_latest_rows_of_the_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    clean = queries.clean_players(spark, folder)
    arrived: dict = {}
    for r in queries.read_table(spark, folder, "feed_files").collect():
        if r.arrived_at:
            arrived[r.file_name] = max(r.arrived_at, arrived.get(r.file_name, r.arrived_at))
    present = lambda v: (v is not None, v if v is not None else 0)
    best: dict = {}
    for r in clean.collect():
        if r.id is not None and r.update_version is not None:
            order = (present(arrived.get(r.file_name)), r.file_name, present(r["index"]))
            best.setdefault((r.id, r.update_version), {}).setdefault(order, set()).add(tuple(r))
    got = queries.load_players(spark, folder)
    assert got.columns == clean.columns and got.schema.simpleString() == clean.schema.simpleString()
    rows = got.collect()
    assert len(rows) == len(best) and {(r.id, r.update_version) for r in rows} == set(best)
    for r in rows:
        candidates = best[r.id, r.update_version]
        assert tuple(r) in candidates[max(candidates)]


def test_what_arrives_last_wins(spark):
    day = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame(
        [("a", day), ("b", day + dt.timedelta(days=9)), ("c", day), ("b", day)], "file_name string, arrived_at timestamp"
    )
    made = [
        ("b", "1", "100001", "260001", "80"), ("a", "9", "100001", "260001", "70"), ("zz", "9", "100001", "260001", "60"),
        ("a", "1", "100002", "260001", "50"), ("c", None, "100002", "260001", "51"), ("c", "0", "100002", "260001", "52"),
        ("a", "1", None, "260001", "50"), ("a", "1", "100003", "26", "50"), ("zz", "1", "100003", "260002", None),
    ]
    rows = spark.createDataFrame(
        [(*r, None, None, "x", "20") for r in made],
        "file_name string, index string, id string, update_version string, overall_rating string, value string, wage string, team_name string, age string",
    )
    assert set(REPORTED) <= set(rows.columns)
    got = {(r.id, r.update_version): r.overall_rating for r in latest_players(rows, files).collect()}
    assert got == {("100001", "260001"): 80, ("100002", "260001"): 52, ("100003", "260002"): None}
    assert latest_players(rows.limit(0), files).count() == 0
