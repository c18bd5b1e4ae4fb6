"""A learned quality score for documents.

Statistics of the whole text (sizes, character shares, repetition) are mapped
by random Fourier features, whose inner products approximate a Gaussian kernel.
Ridge regression on the features needs only the sums ``Z'Z`` and ``Z'y``: each
partition adds up its own, Spark adds the partitions, and only those sums, of
fixed size, reach the driver.  Isotonic regression on a separate part of the
labelled rows turns the raw output into a probability.

Null texts count as empty, and every row gets a score.  Rows with a repeated id
are scored one by one.  With no labelled rows at all the score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colscrub.llm.common import map_texts, materialise, quoted, read_table
from colscrub.llm.language_id import fold

STATISTICS = 15
_UPPER = np.arange(ord("A"), ord("Z") + 1)
_DIGITS = np.arange(ord("0"), ord("9") + 1)


def statistics(text: str | None) -> list[float]:
    """``STATISTICS`` figures about a text, all of moderate size."""
    data = (text or "").encode()
    words = data.split()
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    n, n_words = max(len(data), 1), max(len(words), 1)
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    of = lambda characters: float(counts[list(characters)].sum())
    often = Counter(words)
    return [
        np.log1p(len(words)),
        np.log1p(n / n_words),
        len(often) / n_words,
        len(often) / n_words**0.8,
        max(often.values(), default=0) / n_words,
        float(counts[_UPPER].sum()) / n,
        float(counts[_DIGITS].sum()) / n,
        np.sqrt(of(b"#*$%&<>{}=_~^") / n),
        np.sqrt(of(b"|") / n),
        np.sqrt(of(b"!?") / n),
        of(b".,;:") / n_words,
        float(counts[128:].sum()) / n,
        np.log1p(n_words / max(len(lines), 1)),
        sum(x.rstrip()[-1:] in b".!?:\"'" for x in lines) / max(len(lines), 1),
        len(set(lines)) / max(len(lines), 1),
    ]


def document_statistics(df: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``statistics``, an array of doubles."""
    return map_texts(df, text, keep, "statistics array<double>", lambda texts: {"statistics": [statistics(t) for t in texts]})


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # ascending outputs of the regression ...
    calibrated: np.ndarray  # ... and the share of good rows there

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.centre) / self.scale, -6, 6)
        z = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([z, np.ones((len(x), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)


def isotonic(weights: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The non-decreasing fit to ``means`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for w, m in zip(weights, means, strict=True):
        blocks.append([w, m, 1])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            w2, m2, n2 = blocks.pop()
            w1, m1, n1 = blocks[-1]
            blocks[-1] = [w1 + w2, (w1 * m1 + w2 * m2) / (w1 + w2), n1 + n2]
    return np.repeat([b[1] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """``Z'Z`` and ``Z'y`` over (statistics, label), summed by partition and then by Spark."""
    size = len(model.phases) + 1
    upper = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square, right = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            z = model.features(_matrix(batch.column(0)))
            square += z.T @ z
            right += z.T @ batch.column(1).to_numpy(zero_copy_only=False)
        values = np.concatenate([square[upper], right])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["cell", "value"])

    sums = rows.select("statistics", "label").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.zeros(len(upper[0]) + size)
    for cell, value in sums.collect():
        values[cell] = value
    square = np.zeros((size, size))
    square[upper] = values[: len(upper[0])]
    return square + np.triu(square, 1).T, values[len(upper[0]) :]


def learn_quality(labelled: DataFrame, features: int = 160, width: float = 4.0, ridge: float = 1e-3, bins: int = 1000, seed: int = 1) -> QualityModel | None:
    """Fit on rows of ``statistics`` and ``label`` (0 to 1); None without rows.

    One row in five, chosen by a hash of its statistics, serves the calibration
    only.  It sees the raw outputs in ``bins`` steps.
    """
    part = F.pmod(F.xxhash64("statistics"), F.lit(5)) == 0
    figures = [f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    n, *moments = labelled.agg(F.count("label"), *figures).first()
    if not n:
        return None
    draw = np.random.default_rng(seed)
    scale = np.array(moments[STATISTICS:])
    model = QualityModel(
        np.array(moments[:STATISTICS]),
        np.where(scale > 1e-9, scale, 1.0),
        draw.normal(size=(STATISTICS, features)) / width,
        draw.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1),
        np.array([0.0, 1.0]),
        np.array([0.0, 1.0]),
    )
    square, right = _normal_equations(labelled.where(~part), model)
    weights = np.linalg.solve(square + ridge * max(square[-1, -1], 1.0) / features * np.eye(features + 1), right)
    model = QualityModel(**{**vars(model), "weights": weights})
    steps = (
        score_quality(labelled.where(part), model, ["label"])
        .groupBy(F.round(F.least(F.greatest("score", F.lit(-1.0)), F.lit(2.0)) * bins).alias("step"))
        .agg(F.count("*").alias("n"), F.avg("label").alias("mean"))
        .orderBy("step")
        .collect()
    )
    if not steps:
        return model
    raw, n, mean = (np.array(x, dtype=float) for x in zip(*steps, strict=True))
    fitted = isotonic(n, mean)
    # The middle of each level, so that scores rise between levels and keep their order.
    levels = np.unique(fitted)
    middle = np.array([np.average(raw[fitted == v], weights=n[fitted == v]) for v in levels]) / bins
    return QualityModel(**{**vars(model), "raw": np.r_[middle[0] - 1, middle, middle[-1] + 1], "calibrated": np.r_[levels[0] * 0.9, levels, levels[-1] * 0.9 + 0.1]})


def score_quality(df: DataFrame, model: QualityModel | None, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of rows with ``statistics``, and their ``score``."""
    if model is None:
        return df.select(*[quoted(c) for c in keep], F.lit(0.5).alias("score"))
    schema = df.select(*[quoted(c) for c in keep], F.lit(0.5).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch.column(len(keep))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(scores)], names=[*keep, "score"])

    return df.select(*[quoted(c) for c in keep], "statistics").mapInArrow(run, schema)


def label_rows(stats: DataFrame, labels: DataFrame, label: Column) -> DataFrame:
    """Statistics of the labelled documents; several labels of one id are averaged."""
    means = labels.groupBy("doc_id").agg(F.avg(label.cast("double")).alias("label")).where("label is not null")
    return stats.join(means, "doc_id").select("doc_id", "statistics", "label")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; one fold in three is held out of training."""
    held_out = fold(F.col("doc_id"), 3) == 1
    stats = materialise(document_statistics(read_table(spark, folder, "documents"), ["doc_id"]), "statistics")
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = learn_quality(label_rows(stats, labels, F.col("quality")))
    score = score_quality(stats, model, ["doc_id"])
    return score.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
