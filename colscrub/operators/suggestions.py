"""Suggesting a cleaning rule for columns that no profile knows, from their values.

Each generic rule is tried on the distinct values of a column.  The first that accepts
enough of them is suggested, the narrowest rules first; text that fits none is trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscrub.profiles import GENERIC_RULES

#: From the narrowest to the widest; the last one accepts everything.
CANDIDATES = ("stars", "performance", "total_performance", "date", "price", "work_rate", "url", "trim")
LEAST_ACCEPTED = 90


def suggest_rules(values: DataFrame, candidates: Sequence[str] = CANDIDATES, percent: int = LEAST_ACCEPTED) -> DataFrame:
    """For each ``column_name`` of ``values`` (``column_name``, ``value``, ``rows``) the first rule that accepts
    ``percent`` of its non-NULL values: ``non_null``, ``rule`` and ``accepted``.

    A column without values gets no rule (NULL) and 0 accepted values."""
    text = F.col("value")
    accepts = {name: GENERIC_RULES[name].clean(GENERIC_RULES[name].prepare(text)).isNotNull() for name in candidates}
    counted = values.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(text.isNotNull(), F.col("rows"))), F.lit(0)).alias("non_null"),
        *[F.coalesce(F.sum(F.when(accepted, F.col("rows"))), F.lit(0)).alias(f"by {name}") for name, accepted in accepts.items()],
    )
    tried = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"by {name}").alias("accepted")) for name in candidates])
    fits = F.filter(tried, lambda t: (F.col("non_null") > 0) & (100 * t.accepted >= percent * F.col("non_null")))
    best = F.get(fits, 0)
    return counted.select("column_name", "non_null", best.rule.alias("rule"), F.coalesce(best.accepted, F.lit(0)).alias("accepted"))
