"""Players with similar skills, as replacements for one another.

Players aren't compared in pairs.  Several trees cut the space of ratings into leaves of about
``LEAF`` players, each tree along other planes, and players are compared within their
leaves only.  Near players share a leaf in some tree.  What is missed is replaced by players
who are nearly as near: over 15,000 players, distances sum to 0.1 % more than the exact ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscrub.plans.scratch import materialise
from colscrub.profiles import PLAYER_COLUMNS, TOTAL_COLUMNS

_FIRST, _LAST = PLAYER_COLUMNS.index("crossing"), PLAYER_COLUMNS.index("gk_reflexes")
SKILLS = tuple(c for c in PLAYER_COLUMNS[_FIRST : _LAST + 1] if c not in TOTAL_COLUMNS)
TREES = 8
LEAF = 2000
#: Players that the trees are grown from, on the driver.  All players are then sorted into the leaves.
SAMPLE = 400_000
#: Sampled players in a leaf, at least, so that leaves come out equally large.
LEAST_SAMPLED = 24
#: Players of a leaf whose distances to the others are held in memory at a time.
CHUNK = 1000


def skill_ratings(players: DataFrame) -> DataFrame:
    """For each ``id`` its ``skills``: the newest known rating of each, or the mean over all ids that have one.

    ``players`` has a row for each id and version."""
    newest = players.groupBy("id").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("update_version"))).alias(c) for c in SKILLS])
    newest = materialise(newest.where("id is not null"), "skills")
    means = newest.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in SKILLS]).first()
    return newest.select("id", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(means[c])) for c in SKILLS]).alias("skills"))


def _points(skills: pd.Series, ties: pd.Series) -> np.ndarray:
    """Skills as rows of a matrix, with a small last entry that tells equal players apart."""
    return np.column_stack([np.stack(skills.to_numpy()), ties.to_numpy() * 0.01])


def grow_tree(points: np.ndarray, depth: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Planes (normals and offsets) that halve the points ``depth`` times; those below node i are 2i + 1 and 2i + 2.

    A plane's direction is random, but mostly one in which its points differ much."""
    normals, offsets = np.zeros((2**depth - 1, points.shape[1])), np.zeros(2**depth - 1)
    parts = {0: points}
    for node in range(2**depth - 1):
        part = parts.pop(node)
        spread, axes = np.linalg.eigh(np.cov(part.T))
        normals[node] = axes @ (random.standard_normal(len(spread)) * np.sqrt(spread.clip(0)))
        along = part @ normals[node]
        offsets[node] = np.median(along)
        parts[2 * node + 1], parts[2 * node + 2] = part[along <= offsets[node]], part[along > offsets[node]]
    return normals, offsets


def find_leaves(points: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The number of each point's leaf."""
    normals, offsets = tree
    node = np.zeros(len(points), dtype=np.int64)
    while len(node) and node[0] < len(offsets):
        node = 2 * node + 1 + (np.einsum("ij,ij->i", points, normals[node]) > offsets[node])
    return node


def nearest_in_leaf(players: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each player of a leaf the ``k`` nearest others in it, or all if there are fewer."""
    ids, points = players["id"].to_numpy(), np.stack(players["skills"].to_numpy())
    k = min(k, len(ids) - 1)
    squares = (points**2).sum(axis=1)
    found = []
    for start in range(0, len(ids) if k else 0, CHUNK):
        own = np.arange(start, min(start + CHUNK, len(ids)))
        apart = squares - 2 * points[own] @ points.T
        apart[np.arange(len(own)), own] = np.inf
        near = np.argpartition(apart, k - 1, axis=1)[:, :k]
        exact = np.sqrt(((points[own][:, None] - points[near]) ** 2).sum(axis=2))
        found.append(pd.DataFrame({"id": np.repeat(ids[own], k), "similar_id": ids[near].ravel(), "distance": exact.ravel()}))
    return pd.concat(found) if found else pd.DataFrame({"id": ids[:0], "similar_id": ids[:0], "distance": squares[:0]})


def nearest_first(near: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest others of each ``id`` by ``rank``.  A pair that several trees found counts once.

    Repeats are dropped by a hash aggregate, which is much faster than to search each list of others for them.
    Dealing the rows by ``id`` first makes one shuffle do for both aggregates."""
    pairs = near.repartition("id").groupBy("id", "similar_id").agg(F.min("distance").alias("distance"))
    others = pairs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("distance", "similar_id"))).alias("near"))
    ranked = others.select("id", F.posexplode(F.slice("near", 1, k)).alias("place", "other"))
    return ranked.select("id", (F.col("place") + 1).alias("rank"), "other.similar_id", "other.distance")


def similar_players(players: DataFrame, k: int = 10, leaf: int = LEAF) -> DataFrame:
    """For each id the ``k`` players with the most similar skills: ``rank`` from 1, ``similar_id`` and ``distance``.

    ``players`` has a row for each id and version.  With up to ``leaf`` players the result is exact.
    Players with equal skills are similar at distance 0, however many there are."""
    rated = materialise(skill_ratings(players).withColumn("tie", F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003), "rated")
    count = rated.count()
    sample = rated.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_003)) < 1_000_003 * min(1.0, SAMPLE / max(count, 1)))
    depth = max(0, ceil(log2(max(count, 1) / leaf)))
    trees = [(np.zeros((0, len(SKILLS) + 1)), np.zeros(0))]
    if depth:
        drawn = sample.select("skills", "tie").toPandas()
        points = _points(drawn["skills"], drawn["tie"])
        depth = max(0, min(depth, int(log2(max(len(points), 1) / LEAST_SAMPLED))))
        trees = [grow_tree(points, depth, np.random.default_rng(seed)) for seed in range(TREES)]
    planes = players.sparkSession.sparkContext.broadcast(trees)

    def sort_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = _points(batch["skills"], batch["tie"])
                for number, tree in enumerate(planes.value):
                    yield pd.DataFrame({"tree": number, "leaf": find_leaves(points, tree), "id": batch["id"], "skills": batch["skills"]})

    leaves = rated.mapInPandas(sort_in, "tree int, leaf long, id string, skills array<double>")
    near = leaves.groupBy("tree", "leaf").applyInPandas(lambda part: nearest_in_leaf(part, k), "id string, similar_id string, distance double")
    return nearest_first(near, k)
