"""Players under several ids, against a version that compares all pairs."""

from __future__ import annotations

import datetime as dt
import unicodedata
from itertools import combinations

import pytest

from colscrub.operators.identities import MERGED, identity_links, merged_players, player_identities
from colscrub.plans import queries
from oracle_compare import shuffles_and_joins

DAY = dt.date(2020, 1, 5)


def plain(name):
    return "".join(c for c in unicodedata.normalize("NFD", name or "").lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def groups(rows):
    """``{id: least id of its player}`` for rows of (id, joined, full_name)."""
    root = {i: i for i, *_ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_date = {}
    for i, joined, name in set(rows):
        if joined and plain(name):
            by_date.setdefault(joined, set()).add((i, plain(name)))
    for same in by_date.values():
        for (i, a), (j, b) in combinations(same, 2):
            if near(a, b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def test_names_one_letter_apart(spark):
    names = {
        "10": "José Núñez", "11": "jose nunez", "12": "Jose Nunes", "13": "Jose Nune", "14": "Josse Nunez", "15": "Joes Nunez", "16": "J. Nunez",
        "20": "Al", "21": "Bl", "22": "lA", "23": "A", "24": "", "25": None, "26": "...", "27": "A l!",
    }
    rows = [(i, DAY, n) for i, n in names.items()] + [("30", None, "Al"), ("31", dt.date(2021, 1, 1), "Al"), (None, DAY, "Al"), ("9", DAY, "Al")]
    df = spark.createDataFrame(rows, "id string, joined date, full_name string")
    want = groups([r for r in rows if r[0]])
    assert {r.id: r.player for r in player_identities(df).collect()} == want
    assert want["14"] == "10" and want["15"] == "15" and want["30"] == "30" and want["21"] == want["27"]
    assert player_identities(df.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_players_of_the_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = queries.load_players(spark, folder).collect()
    want = groups([(r.id, r.joined, r.full_name) for r in rows])
    found = queries.player_identity_links(spark, folder).collect()
    assert {r.id: r.player for r in found} == want and len(found) == len(want)
    assert all(r.ids == sum(p == r.player for p in want.values()) for r in found)
    merged = {r.player: r for r in queries.player_master(spark, folder).collect()}
    assert set(merged) == set(want.values())
    for player, row in merged.items():
        own = [r for r in rows if want[r.id] == player]
        assert row.ids == sorted({r.id for r in own})
        assert (row.first_version, row.last_version) == (min(r.update_version for r in own), max(r.update_version for r in own))
        own.sort(key=lambda r: r.id)
        own.sort(key=lambda r: r.update_version, reverse=True)
        for c in MERGED:
            assert row[c] == next((r[c] for r in own if r[c] not in (None, "")), None)


def test_merged_record(spark):
    schema = "id string, update_version string, " + ", ".join(f"{c} {'date' if c == 'joined' else 'string'}" for c in MERGED)
    row = lambda i, version, name, team: (i, version, name, team, *[DAY if c == "joined" else None for c in MERGED[2:]])
    rows = [row("2", "260002", "Ana B", "x"), row("1", "260002", "Ana B", ""), row("1", "260001", "Anna B", "old"), row("3", "260001", "Zoe", None)]
    out = {r.player: r for r in merged_players(spark.createDataFrame(rows, schema)).collect()}
    assert out["1"].ids == ["1", "2"] and out["1"].team_name == "x" and out["1"].first_version == "260001" and out["3"].team_name is None


@pytest.mark.parametrize("job", [identity_links, player_identities, merged_players])
def test_no_table_of_players_goes_through_the_driver(spark, job):
    schema = "id string, update_version string, " + ", ".join(f"{c} {'date' if c == 'joined' else 'string'}" for c in MERGED)
    rows = [(i, "260001", name, *[DAY if c == "joined" else None for c in MERGED[1:]]) for i, name in (("1", "Ana B"), ("2", "Anna B"))]
    players = spark.createDataFrame(rows, schema)
    joins = [x for x in shuffles_and_joins(spark, lambda: job(players)) if "Join" in x]
    assert joins and set(joins) == {"SortMergeJoin"}
