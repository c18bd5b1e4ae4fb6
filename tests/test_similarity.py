"""Similar players against all distances, worked out by brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from colscrub.operators.similarity import SKILLS, nearest_first, similar_players, skill_ratings
from colscrub.plans import queries


def brute_force(players, k):
    """Each id's skills, worked out row by row, and the exact total distance to the ``k`` nearest others."""
    known: dict = {}
    for r in sorted(players.select("id", "update_version", *SKILLS).collect(), key=lambda r: r.update_version):
        held = known.setdefault(r.id, [None] * len(SKILLS))
        known[r.id] = [old if new is None else new for old, new in zip(held, r[2:])]
    columns = [[x for x in c if x is not None] for c in zip(*known.values())]
    means = [sum(c) / len(c) if c else 0.0 for c in columns]
    skills = {i: np.array([m if x is None else x for x, m in zip(row, means)], dtype=float) for i, row in known.items()}
    points = np.array(list(skills.values()))
    total = 0.0
    for i, p in enumerate(points):
        total += np.sort(np.sqrt(((np.delete(points, i, 0) - p) ** 2).sum(axis=1)))[:k].sum()
    return skills, total


def check(rows, skills, k):
    near: dict = {}
    for r in rows:
        assert r.id != r.similar_id
        assert r.distance == pytest.approx(np.sqrt(((skills[r.id] - skills[r.similar_id]) ** 2).sum()))
        near.setdefault(r.id, []).append((r["rank"], r.distance, r.similar_id))
    assert set(near) == set(skills)
    for found in near.values():
        found.sort()
        assert [x[0] for x in found] == list(range(1, min(k, len(skills) - 1) + 1))
        assert [x[1] for x in found] == sorted(x[1] for x in found)
        assert len({x[2] for x in found}) == len(found)


def test_nearest_players(spark, data_root):
    players = queries.load_players(spark, str(data_root / "sf0.01")).select("id", "update_version", *SKILLS)
    skills, exact = brute_force(players, 10)
    for leaf, most in ((2000, 1.000001), (400, 1.02)):
        rows = similar_players(players, leaf=leaf).collect()
        check(rows, skills, 10)
        assert exact * 0.999999 <= sum(r.distance for r in rows) <= exact * most


def test_equal_and_few_players(spark):
    # Made up for the test: 300 players without any rating but one.
    empty = [F.lit(None).cast("int").alias(c) for c in SKILLS[1:]]
    many = spark.range(300).select(F.col("id").cast("string"), F.lit("260001").alias("update_version"), F.lit(50).alias(SKILLS[0]), *empty)
    rows = similar_players(many, leaf=50).collect()
    assert len(rows) == 3000 and {r.distance for r in rows} == {0.0}
    few = similar_players(many.where("id < 3")).collect()
    assert sorted((r.id, r["rank"]) for r in few) == [(str(i), n) for i in range(3) for n in (1, 2)]
    assert similar_players(many.where("id = 1")).count() == 0
    assert similar_players(many.limit(0)).count() == 0


def test_newest_known_rating_counts(spark):
    made = [("1", "260001", 40), ("1", "260002", None), ("2", "260001", None), ("3", "260003", 60), ("3", "260001", 10)]
    players = spark.createDataFrame(made, "id string, update_version string, rating int")
    players = players.select("id", "update_version", *[F.col("rating").alias(c) for c in SKILLS])
    assert {r.id: set(r.skills) for r in skill_ratings(players).collect()} == {"1": {40.0}, "2": {50.0}, "3": {60.0}}


def test_pairs_found_by_several_trees_count_once(spark):
    found = [("a", "b", 2.0), ("a", "c", 1.0), ("a", "b", 2.0), ("a", "b", 2.0000000000000004), ("a", "d", 3.0), ("b", "a", 2.0)]
    near = spark.createDataFrame(found, "id string, similar_id string, distance double")
    rows = sorted(tuple(row) for row in nearest_first(near, 2).collect())
    assert rows == [("a", 1, "c", 1.0), ("a", 2, "b", 2.0), ("b", 1, "a", 2.0)]
