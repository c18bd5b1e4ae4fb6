"""What a player should cost: market values estimated from everything but prices.

The logarithm of the value is fitted by linear regression on ratings, totals, stars and age,
and for the main ones also on their squares and on whether they are known.  Players are dealt into groups by id, and each
group is estimated by a model that was fitted to the others, so no estimate has seen the
player's own prices.  Where the others are too few for a model, the estimate is their
geometric mean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from colscrub.operators.quality import chunks
from colscrub.plans.scratch import materialise
from colscrub.profiles import RATING_COLUMNS, STAR_COLUMNS, TOTAL_COLUMNS

FEATURES = ("age", *RATING_COLUMNS, *TOTAL_COLUMNS, *STAR_COLUMNS)
#: Those whose squares and missing values count too.
MAIN_FEATURES = ("age", "overall_rating", "potential", "best_overall", "total_stats", "base_stats")
GROUPS = 5
#: Rows with a value that a model needs.
LEAST_ROWS = 50
#: Weight of the penalty on large coefficients, in rows.
PENALTY = 30


def feature_spread(rows: DataFrame) -> dict[str, Row]:
    """The mean and standard deviation of each feature.

    A few columns at a time: aggregates of all at once make a method too long for Java to compile."""
    found: dict[str, Row] = {}
    for columns in chunks(list(FEATURES)):
        found |= rows.agg(*[F.struct(F.avg(c), F.stddev(c)).alias(c) for c in columns]).first().asDict()
    return found


def market_value_estimates(players: DataFrame) -> DataFrame:
    """For each row of ``players`` (one per id and version) ``value``, its ``estimate`` in the same unit, and their ``ratio``.

    ``estimate`` is NULL only if no other id has a value above 0.  Unknown attributes count as average."""
    known = F.when(F.col("value") > 0, F.log("value"))
    group = F.pmod(F.xxhash64("id"), F.lit(GROUPS))
    rows = materialise(players.select("id", "update_version", "value", *[F.col(c).cast("double").alias(c) for c in FEATURES]).withColumns({"log": known, "group": group}), "valued")
    spread = feature_spread(rows)
    scaled = {c: (F.col(c) - spread[c][0]) / (spread[c][1] or 1.0) if spread[c][0] is not None else F.lit(0.0) for c in FEATURES}
    filled = rows.select(
        "id", "update_version", "value", "log", "group",
        *[F.coalesce(x, F.lit(0.0)).alias(c) for c, x in scaled.items()],
        *[F.col(c).isNull().cast("double").alias(f"{c} unknown") for c in MAIN_FEATURES],
    )
    squares = {f"{c} squared": F.col(c) * F.col(c) for c in MAIN_FEATURES}
    names = [*FEATURES, *squares, *[f"{c} unknown" for c in MAIN_FEATURES]]
    data = VectorAssembler(inputCols=names, outputCol="features").transform(filled.withColumns(squares))
    data = materialise(data.select("id", "update_version", "value", "log", "group", "features"), "features")
    sizes = {r["group"]: r["n"] for r in data.groupBy("group").agg(F.count("log").alias("n")).collect()}
    parts = []
    for k in range(GROUPS):
        own = data.where(F.col("group") == k)
        used = sum(n for g, n in sizes.items() if g != k)
        if used >= LEAST_ROWS:
            others = data.where((F.col("group") != k) & F.col("log").isNotNull())
            model = LinearRegression(labelCol="log", regParam=PENALTY / used, solver="normal").fit(others)
            parts.append(model.transform(own))
        else:
            parts.append(own.withColumn("prediction", F.lit(None).cast("double")))
    estimated = reduce(DataFrame.union, parts).select("id", "update_version", "value", "prediction")
    # The mean over all other ids: everything less the id's own share.
    by_id = data.groupBy("id").agg(F.coalesce(F.sum("log"), F.lit(0.0)).alias("own"), F.count("log").alias("n"))
    total, n = data.agg(F.coalesce(F.sum("log"), F.lit(0.0)), F.count("log")).first()
    means = by_id.select("id", F.when(F.col("n") < n, (F.lit(total) - F.col("own")) / (F.lit(n) - F.col("n"))).alias("mean"))
    estimate = F.exp(F.coalesce("prediction", "mean"))
    out = estimated.join(means, "id").select("id", "update_version", "value", estimate.alias("estimate"))
    return out.withColumn("ratio", F.col("value") / F.col("estimate"))
