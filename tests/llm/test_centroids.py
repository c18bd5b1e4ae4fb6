"""Clusters against a plain version in whole numbers."""

import hashlib
import math
import random

import pytest

from colscrub.llm.centroids import cluster_vectors, document_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def expected(rows, clusters, rounds, width, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for step in range(rounds + 1):
        found = [min((far(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
        if step < rounds:
            for k in range(len(centroids)):
                if own := [v for (_, v), (_, c) in zip(kept, found, strict=True) if c == k]:
                    centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    inertia = [sum(d for d, c in found if c == k) for k in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia), centroids[c]) for (i, _), (d, c) in zip(kept, found, strict=True))


@pytest.mark.parametrize(("seed", "width", "spread"), [(1, 4, 1), (2, 3, 0.003), (3, 16, 5), (4, 1, 0.01)])
def test_matches_plain_version(spark, seed, width, spread):
    draw = random.Random(seed)
    rows = [(i, [draw.gauss(i % 5, 1) * spread for _ in range(width)]) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(50)]
    # Unusable vectors, made up for the test.
    rows += [(900, None), (901, []), (902, [1.0] * (width + 1)), (903, [math.nan] * width), (904, [math.inf] * width), (905, [None] * width)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)
    out = cluster_vectors(df, ["vec_id", "cluster"], clusters=7, rounds=4, width=width)
    assert out.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert sorted(map(tuple, out.collect())) == expected(rows, 7, 4, width, 1024)


def test_odd_tables(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0], "a"), (None, [1.0, 2.0], "b"), (5, [1e30, -1e30], "c")], SCHEMA)
    out = {tuple(r)[1:3] for r in cluster_vectors(few, ["vec_id"], width=2).collect()}
    assert {d for _, d in out} == {0}
    assert cluster_vectors(few.limit(0), ["vec_id"]).count() == 0


def test_embeddings(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    want = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in expected(rows, 8, 10, 64, 1024)]
    assert sorted(map(tuple, document_clusters(spark, small).collect())) == want
