"""Whitening embeddings: uncorrelated components of unit variance.

Entries become whole numbers, so the scatter matrix is a sum of integers and exact however
the rows are dealt out.  ``colscrub.llm.spectrum`` finds its eigenvalues through the exact
characteristic polynomial, and its eigenvectors.  Each vector, less the mean, is projected
on the eigenvectors and divided by the standard deviation there.

Passes over the data return sums only: their number depends on the length of a vector, not
on how many there are.

Null vectors, and those with null or non-finite entries, are left out.  So are vectors whose
length isn't the most common one (of equally common ones, the greatest).  Scaled entries
beyond ``MOST`` count as ``MOST``.  Components without variance are left out, so equal
vectors give no rows.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colscrub.llm.common import materialise, quoted, read_table
from colscrub.llm.spectrum import largest_components
from colscrub.llm.vectors import finite, matrix, scaled, sums

MOST = (1 << 31) - 1
SLICE_VECTORS = 1024


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in Python integers, from floating-point products that are small enough to be exact."""
    if len(rows) * int(np.abs(rows).max(initial=0)) ** 2 < 1 << 53:
        part = rows.astype(float)
        return (part.T @ part).astype(np.int64).astype(object)
    high, low = (rows >> 16).astype(float), (rows & 0xFFFF).astype(float)
    whole = lambda a, b: (a.T @ b).astype(np.int64).astype(object)
    cross = whole(high, low)
    return (whole(high, high) << 32) + ((cross + cross.T) << 16) + whole(low, low)


def scatter(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sum of each entry, and ``n**2`` times the covariance matrix, all exact."""
    rows_of, columns_of = np.triu_indices(width + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), dtype=object)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_VECTORS):
                part = matrix(batch.column(0).slice(start, SLICE_VECTORS), width)
                total += exact_products(np.hstack([np.ones((len(part), 1), dtype=np.int64), part]))
        values = pa.array([int(x) for x in total[rows_of, columns_of]], pa.decimal128(38))
        yield pa.RecordBatch.from_arrays([pa.array(rows_of), pa.array(columns_of), values], names=["i", "j", "value"])

    parts = sums(vectors.select("vector").mapInArrow(run, "i long, j long, value decimal(38,0)"), "i", "j")
    total = np.zeros((width + 1, width + 1), dtype=object)
    for (i, j), value in parts.items():
        total[i, j] = total[j, i] = value
    n, sum_of = int(total[0, 0]), total[0, 1:]
    return n, sum_of, n * total[1:, 1:] - np.outer(sum_of, sum_of)


def deviations(vectors: np.ndarray, n: int, sum_of: np.ndarray) -> pa.Array:
    """The sum over the entries of ``(n * x - sum)**2`` for each vector; null where it is over 64 bits."""
    small = vectors.shape[1] * int(np.abs(vectors).max(initial=0)) * max(*map(abs, sum_of), 2**31) < 1 << 62
    rows, totals = (vectors, sum_of.astype(np.int64)) if small else (vectors.astype(object), sum_of)
    squares, products = (rows * rows).sum(axis=1).astype(object), (rows @ totals).astype(object)
    values = n * n * squares - 2 * n * products + int((sum_of * sum_of).sum())
    return pa.array([int(v) if v < 1 << 63 else None for v in values], pa.int64())


def whiten(df: DataFrame, keep: list[str], vector: str = "embedding", components: int = 32, scale: int = 64) -> DataFrame:
    """One row for each usable row and component (from 1, the most variance first): the ``keep`` columns,
    ``component``, ``whitened``, ``explained`` (the component's share of all variance), ``n`` (vectors
    used), ``deviation`` (``n**2`` times the squared distance from the mean, null if over 64 bits), and
    ``identity_error`` (how far the covariance of all whitened rows is from the identity)."""
    added = StructType.fromDDL("component int, n long, deviation long, whitened double, explained double, identity_error double")
    keep = [c for c in keep if c not in added.names]
    kept = [quoted(c).alias(f"kept {i}") for i, c in enumerate(keep)]
    usable = df.where(finite(quoted(vector)) & (F.size(quoted(vector)) > 0))
    every = materialise(usable.select(*kept, scaled(quoted(vector), scale, MOST).alias("vector")), "vectors")
    width = every.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).select("width").first()
    source = every.select(*[F.col(f"kept {i}").alias(c) for i, c in enumerate(keep)], "vector")
    schema = StructType([*source.schema.fields[:-1], *added.fields])
    if width is None:
        return df.sparkSession.createDataFrame([], schema)
    width = width[0]
    source = source.where(F.size("vector") == width)
    n, sum_of, covariance = scatter(source, width)
    shares, axes = largest_components(covariance, components)
    if not shares:
        return df.sparkSession.createDataFrame([], schema)
    variance = float(sum(covariance[i, i] for i in range(width)) / n**2)
    mean = np.array([s / n for s in sum_of])
    project = (axes / np.sqrt(np.array(shares) * variance)[:, None]).T
    k = len(shares)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_VECTORS):
                part = (matrix(batch.column(0).slice(start, SLICE_VECTORS), width) - mean) @ project
                total += part.T @ part
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "value"])

    products = source.select("vector").mapInArrow(measure, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    error = products.agg(F.max(F.abs(F.col("value") / n - (F.col("i") == F.col("j")).cast("int")))).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_VECTORS // 4):
                part = batch.slice(start, SLICE_VECTORS // 4)
                vectors = matrix(part.column(len(keep)), width)
                row = pa.array(np.repeat(np.arange(len(vectors)), k))
                new = [
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(vectors))),
                    pa.array(np.full(len(row), n)),
                    deviations(vectors, n, sum_of).take(row),
                    pa.array(((vectors - mean) @ project).ravel()),
                    pa.array(np.tile(shares, len(vectors))),
                    pa.array(np.full(len(row), error)),
                ]
                yield pa.RecordBatch.from_arrays([*(c.take(row) for c in part.columns[: len(keep)]), *new], names=schema.names)

    return source.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 components of most variance of every embedding, whitened."""
    return whiten(read_table(spark, folder, "embeddings"), ["vec_id"])
