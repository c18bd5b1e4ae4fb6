"""Market value estimates: how near they come, and that they don't see the player's own prices."""

from __future__ import annotations

import math
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from colscrub.operators.valuation import FEATURES, feature_spread, market_value_estimates
from colscrub.plans import queries


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_error_is_at_most_half_of_a_constant_guess(spark, data_root, tables):
    rows = queries.market_value_estimates(spark, str(data_root / tables)).collect()
    keys = queries.load_players(spark, str(data_root / tables)).select("id", "update_version").collect()
    assert sorted((r.id, r.update_version) for r in rows) == sorted(map(tuple, keys))
    assert all(r.estimate > 0 for r in rows)
    logs = [(math.log(r.value), math.log(r.estimate)) for r in rows if r.value and r.value > 0]
    middle = median(value for value, _ in logs)
    assert mean(abs(value - estimate) for value, estimate in logs) <= 0.5 * mean(abs(value - middle) for value, _ in logs)


def test_own_prices_do_not_count(spark, small):
    players = queries.load_players(spark, small)
    one = players.where("value > 0").first().id
    raised = players.withColumn("value", F.when(F.col("id") == one, F.col("value") * 50 + 9).otherwise(F.col("value")))
    own = lambda df: {r.update_version: r.estimate for r in market_value_estimates(df).where(F.col("id") == one).collect()}
    assert own(players) == pytest.approx(own(raised))


def test_few_players(spark, small):
    few = queries.load_players(spark, small).limit(3).withColumn("value", F.when(F.col("value") > 0, F.lit(2.0)).otherwise(F.lit(2.0)))
    assert {round(r.estimate, 9) for r in market_value_estimates(few).collect() if r.estimate} <= {2.0}
    assert market_value_estimates(few.limit(0)).count() == 0
    alone = market_value_estimates(few.limit(1)).collect()
    assert [(r.estimate, r.ratio) for r in alone] == [(None, None)]


def test_spread_of_every_feature(spark):
    rows = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double").selectExpr(*[f"x * {i} as {c}" for i, c in enumerate(FEATURES)])
    spread = feature_spread(rows)
    assert {c: spread[c][0] for c in FEATURES} == {c: 2.0 * i for i, c in enumerate(FEATURES)}
    assert all(abs(spread[c][1] - 2**0.5 * i) < 1e-9 for i, c in enumerate(FEATURES))
