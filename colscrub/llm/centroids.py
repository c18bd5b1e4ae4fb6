"""Clustering vectors around centroids, exactly, by equal-average equal-variance search.

Vectors are turned into whole numbers, so that distances, centroids and ties don't depend
on how Spark deals out the rows.  The nearest centroid is found without comparing a vector
with all of them.  For vectors of ``k`` entries with means ``m`` and deviations ``v`` (the
length of what is left without the mean), the squared distance is at least
``k * (m1 - m2)**2 + (v1 - v2)**2``.  Centroids are sorted by mean and visited outwards from
the vector's own mean.  The search stops where the means alone are too far apart, skips
centroids whose deviation is, and compares the others in whole numbers.

Each round is one pass in which a task returns only sums for each cluster.  The centroids
are few and small, and travel with the tasks.

Vectors of another length, null ones, and those with null or non-finite entries are left
out.  Scaled entries beyond ``MOST`` count as ``MOST``.  Repeated rows count as often as
they occur.  Fewer vectors than clusters give fewer clusters.  A row without an id can only
start a cluster when all other rows have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colscrub.llm.common import materialise, quoted, read_table
from colscrub.llm.vectors import exact_sum, finite, matrix, scaled, sums

#: Largest scaled entry; squared distances of 64 entries then fit 64 bits.
MOST = (1 << 27) - 1
#: More than any rounding error in a mean or deviation of such entries.
SLACK = 1e-3
SLICE_VECTORS = 4096


@dataclass
class Centroids:
    """Centroids (rows) in order of their means, with their numbers and deviations."""

    rows: np.ndarray

    def __post_init__(self):
        means = self.rows.mean(axis=1)
        self.number = np.argsort(means, kind="stable")
        self.sorted = self.rows[self.number]
        self.means = means[self.number]
        self.deviations = np.linalg.norm(self.sorted - self.means[:, None], axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smaller one on a tie) and squared distance, for each vector."""
        n, k, width = len(vectors), len(self.rows), vectors.shape[1]
        means = vectors.mean(axis=1)
        deviations = np.linalg.norm(vectors - means[:, None], axis=1)
        above = np.searchsorted(self.means, means)
        below = above - 1
        best = np.full(n, np.iinfo(np.int64).max)
        found = np.full(n, k)
        open_rows = np.arange(n)
        while len(open_rows):
            up, down = above[open_rows], below[open_rows]
            rise = np.where(up < k, self.means[np.minimum(up, k - 1)] - means[open_rows], np.inf)
            fall = np.where(down >= 0, means[open_rows] - self.means[np.maximum(down, 0)], np.inf)
            apart = width * np.maximum(np.minimum(rise, fall) - SLACK, 0) ** 2
            reached = apart <= best[open_rows]
            reached &= np.isfinite(apart)
            open_rows, up, down, apart, rise, fall = (x[reached] for x in (open_rows, up, down, apart, rise, fall))
            at = np.where(rise <= fall, up, down)
            above[open_rows] += rise <= fall
            below[open_rows] -= rise > fall
            apart += np.maximum(np.abs(deviations[open_rows] - self.deviations[at]) - SLACK, 0) ** 2
            near = apart * (1 - 1e-12) <= best[open_rows]
            rows, at = open_rows[near], at[near]
            distance = ((vectors[rows] - self.sorted[at]) ** 2).sum(axis=1)
            number = self.number[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], number[better]
        return found, best


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids, after ``seed`` and a colon, have the smallest SHA-256."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vector id").cast("string")), 256)
    picked = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in picked], dtype=np.int64)


def cluster_sums(vectors: DataFrame, centroids: Centroids, width: int) -> dict[tuple, int]:
    """For each (cluster, entry) the sum of its vectors' entries; entry -1 counts them, entry -2 adds up distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids.rows), width + 2), dtype=object)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_VECTORS):
                part = matrix(batch.column(0).slice(start, SLICE_VECTORS), width)
                found, distance = centroids.nearest(part)
                for c in np.unique(found):
                    own = found == c
                    total[c] += np.array([*exact_sum(part[own], axis=0), int(exact_sum(distance[own])), int(own.sum())], dtype=object)
        cluster, entry = np.indices(total.shape)
        entry = np.where(entry < width, entry, entry - width - 2)
        columns = [pa.array(cluster.ravel()), pa.array(entry.ravel()), pa.array([int(x) for x in total.ravel()], pa.decimal128(38))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "entry", "value"])

    return sums(vectors.select("vector").mapInArrow(run, "cluster long, entry long, value decimal(38,0)"), "cluster", "entry")


def cluster_vectors(
    df: DataFrame, keep: list[str], vector: str = "embedding", vector_id: str = "vec_id", clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """The ``keep`` columns of each usable row with ``cluster``, squared ``distance`` to its centroid, the
    distances' sum over the cluster (``cluster_inertia``) and over all rows (``inertia``), and the ``centroid``.

    A sum over 64 bits is null."""
    added = StructType.fromDDL("cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    keep = [c for c in keep if c not in added.names]
    usable = df.where(finite(quoted(vector)) & (F.size(quoted(vector)) == width))
    kept = [quoted(c).alias(f"kept {i}") for i, c in enumerate(keep)]
    vectors = materialise(usable.select(*kept, quoted(vector_id).alias("vector id"), scaled(quoted(vector), scale, MOST).alias("vector")), "vectors")
    rows = first_centroids(vectors, clusters, seed)
    source = vectors.select(*[F.col(f"kept {i}").alias(c) for i, c in enumerate(keep)], "vector")
    schema = StructType([*source.schema.fields[:-1], *added.fields])
    if not len(rows):
        return df.sparkSession.createDataFrame([], schema)
    for _ in range(rounds):
        total = cluster_sums(vectors, Centroids(rows), width)
        moved = [[total[c, i] // n for i in range(width)] if (n := total[c, -1]) else rows[c] for c in range(len(rows))]
        moved = np.array(moved, dtype=np.int64)
        if (moved == rows).all():  # nothing changes from here on
            break
        rows = moved
    centroids = Centroids(rows)
    total = cluster_sums(vectors, centroids, width)
    inertia = [total[c, -2] for c in range(len(rows))]
    fits = lambda x: x if x < 1 << 63 else None
    by_cluster = pa.array([fits(x) for x in inertia], pa.int64())
    overall = fits(sum(inertia))
    centres = pa.array(rows.tolist(), pa.list_(pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_VECTORS):
                part = batch.slice(start, SLICE_VECTORS)
                found, distance = centroids.nearest(matrix(part.column(len(keep)), width))
                new = [pa.array(found, pa.int32()), pa.array(distance), by_cluster.take(pa.array(found)), pa.array([overall] * len(found), pa.int64()), centres.take(pa.array(found))]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *new], names=schema.names)

    return source.mapInArrow(run, schema)


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 entries, with a digest of the cluster's centroid."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"), ["vec_id"])
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
