"""Player histories kept by a stream: late files correct closed runs, and restarts change nothing."""

from __future__ import annotations

import datetime as dt
import os

from colscrub.streaming.player_history import changed_histories, history_runs, read_player_history, run_player_history

SCHEMA = (
    "file_name string, arrived_at timestamp, index string, id string, update_version string,"
    " overall_rating string, value string, wage string, team_name string"
)


def test_late_files_correct_the_history(spark, tmp_folder):
    landing, checkpoint, table = (os.path.join(tmp_folder, x) for x in ("landing", "checkpoint", "history"))
    schema = spark.createDataFrame([], SCHEMA).schema

    def history(*files, **options):
        for name, day, rows in files:
            made = [(name, dt.datetime(2026, 1, day), str(i), *row) for i, row in enumerate(rows)]
            spark.createDataFrame(made, schema).write.mode("append").parquet(landing)
        run_player_history(spark, landing, schema, checkpoint, table, **options)
        return sorted(tuple(r)[:4] + (r.team_name, r.overall_rating) for r in read_player_history(spark, table).collect())

    def row(player, version, team, rating="80"):
        return (player, version, rating, "€1.5M", None, team)

    os.makedirs(landing)
    assert history() == []
    closed = history(
        ("a", 1, [row("7", "260001", "Red"), row("8", "260001", None, "x")]),
        ("c", 3, [row("7", "260003", "Red"), row("7", "260004", "Blue"), row(None, "260003", "Red"), row("7", "26", "Red")]),
    )
    assert closed == [
        ("7", "260001", "260004", 2, "Red", 80),
        ("7", "260004", None, 1, "Blue", 80),
        ("8", "260001", None, 1, None, None),
    ]
    assert history() == closed
    # A version that comes late splits a closed run; the other player gets no new revision.
    split = history(("b", 5, [row("7", "260002", "Green")]))
    assert split == [
        ("7", "260001", "260002", 1, "Red", 80),
        ("7", "260002", "260003", 1, "Green", 80),
        ("7", "260003", "260004", 1, "Red", 80),
        ("7", "260004", None, 1, "Blue", 80),
        ("8", "260001", None, 1, None, None),
    ]
    assert spark.read.parquet(table).where("id = '8'").count() == 1
    # A correction joins the runs again; a file that arrived before what is known changes nothing.
    joined = history(("d", 6, [row("7", "260002", "Red")]), ("e", 2, [row("7", "260004", "Red")]), files_per_trigger=1)
    assert joined == [
        ("7", "260001", "260004", 3, "Red", 80),
        ("7", "260004", None, 1, "Blue", 80),
        ("8", "260001", None, 1, None, None),
    ]


def test_no_versions_give_no_runs():
    assert history_runs({}) == []


def test_only_changed_players_get_a_revision(spark):
    """A revision can bring a newer row that says the same: the history stays, and isn't written again."""
    rows = [
        (0, "1", "260001", 1, "Red"), (1, "1", "260001", 2, "Red"),
        (0, "2", "260001", 1, "Red"), (1, "2", "260002", 2, "Red"),
        (0, "3", "260001", 2, "Red"), (1, "3", "260001", 1, "Blue"),
        (0, "4", "260001", 1, "Red"),
    ]
    table = "revision int, id string, update_version string, arrived_at int, team_name string"
    known = spark.createDataFrame(rows, table).selectExpr(
        "revision", "id", "update_version",
        "struct(arrived_at, team_name, 80 as overall_rating, 1.5D as value, 2D as wage) as row",
    )
    changed = {r["id"]: [(x.valid_from, x.versions, x.team_name) for x in r["history"]] for r in changed_histories(known, 1).collect()}
    assert changed == {"2": [("260001", 2, "Red")]}
