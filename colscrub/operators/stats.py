"""Column profiles of a cleaned table: exact and approximate.

``column_profile`` gives exact counts, distinct counts and ranges;
``approx_column_profile`` trades exactness for one pass with bounded memory
(HyperLogLog distinct counts and Greenwald-Khanna medians).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, IntegerType, LongType, NumericType

from colscrub.operators.quality import chunks, union_all
from colscrub.operators.table import col, positional

# Distinct counts use DataSketches HLL sketches with 2^14 buckets: a relative
# standard error near 0.8%, so the estimate stays within 5% of the exact count
# with overwhelming probability, in 8 KB per column and task.  (Spark's
# approx_count_distinct keeps one aggregation-buffer field per 64-bit word, so
# a tight error bound over many columns blows up code generation.)
DISTINCT_LG_K = 14
# percentile_approx accuracy: the rank error is at most 1/accuracy of the count.
MEDIAN_ACCURACY = 1000


def column_profile(clean: DataFrame, exclude=("file_name",)) -> DataFrame:
    """One row per column: ``non_null``, ``nulls``, ``distinct_values`` (text
    compared exactly), ``min_number``/``max_number`` for numeric columns and
    ``min_date``/``max_date`` for date columns.

    Columns are profiled in narrow chunks (each reads and cleans only its own
    columns).  Counts and ranges come from one global aggregation per chunk.
    Distinct counts unpivot each chunk as text into ``(column, value)`` pairs
    and count them in two hash aggregations, so no column's values are
    gathered in one task.
    """
    picked = [c for c in clean.columns if c not in exclude]
    stats_parts, pair_parts = [], []
    for chunk in chunks(picked):
        stats, pairs = _profile_chunk(clean.select(*[col(c) for c in chunk]))
        stats_parts.append(stats)
        pair_parts.append(pairs)
    stats = union_all(stats_parts)
    distinct = union_all(pair_parts).distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )
    # One row per column on each side: the size is bounded by the column count.
    return stats.join(F.broadcast(distinct), "column_name", "left").select(
        "column_name",
        "non_null",
        "nulls",
        F.coalesce(F.col("distinct_values"), F.lit(0)).alias("distinct_values"),
        "min_number",
        "max_number",
        "min_date",
        "max_date",
    )


def _profile_chunk(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    names, keys, work = positional(clean)
    picked = [(n, k, f.dataType) for n, k, f in zip(names, keys, clean.schema)]

    aggs = [F.count(F.lit(1)).alias("rows")]
    for _, k, dtype in picked:
        aggs.append(F.count(F.col(k)).alias(f"{k}_n"))
        if isinstance(dtype, (NumericType, DateType)):
            aggs.append(F.min(F.col(k)).alias(f"{k}_min"))
            aggs.append(F.max(F.col(k)).alias(f"{k}_max"))
    totals = work.agg(*aggs)

    def number(k, dtype, which):
        if isinstance(dtype, NumericType):
            return F.col(f"{k}_{which}").cast("double")
        return F.lit(None).cast("double")

    def date(k, dtype, which):
        if isinstance(dtype, DateType):
            return F.col(f"{k}_{which}")
        return F.lit(None).cast("date")

    structs = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"{k}_n").alias("non_null"),
            (F.col("rows") - F.col(f"{k}_n")).alias("nulls"),
            number(k, dtype, "min").alias("min_number"),
            number(k, dtype, "max").alias("max_number"),
            date(k, dtype, "min").alias("min_date"),
            date(k, dtype, "max").alias("max_date"),
        )
        for n, k, dtype in picked
    ]
    stats = totals.select(F.inline(F.array(*structs)))

    name_of = F.create_map(*[x for n, k, _ in picked for x in (F.lit(k), F.lit(n))])
    as_text = work.select(*[F.col(k).cast("string").alias(k) for _, k, _ in picked])
    pairs = as_text.unpivot(
        ids=[], values=[k for _, k, _ in picked], variableColumnName="key", valueColumnName="value"
    ).where(F.col("value").isNotNull())
    return stats, pairs.select(name_of[F.col("key")].alias("column_name"), "value")


def approx_column_profile(clean: DataFrame) -> DataFrame:
    """One row per int or double column: ``approx_distinct`` and
    ``approx_median`` (a value of the column near the middle rank), NULL for a
    column with no value.  Every row is read; nothing is sampled.  Columns are
    sketched in narrow chunks, one global aggregation each."""
    numeric = (IntegerType, LongType, DoubleType, FloatType)
    picked = [f.name for f in clean.schema if isinstance(f.dataType, numeric)]
    return union_all([_approx_chunk(clean.select(*[col(c) for c in chunk])) for chunk in chunks(picked)])


def _approx_chunk(clean: DataFrame) -> DataFrame:
    names, keys, work = positional(clean)
    types = {k: f.dataType for k, f in zip(keys, clean.schema)}
    aggs = []
    for k in keys:
        # The sketch hashes ints, longs, strings or bytes; a double is sketched
        # by its text, which is one-to-one with its value here.
        v = F.col(k) if isinstance(types[k], (IntegerType, LongType)) else F.col(k).cast("string")
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(v, DISTINCT_LG_K)).alias(f"{k}_d"))
        aggs.append(
            F.percentile_approx(F.col(k), 0.5, MEDIAN_ACCURACY).cast("double").alias(f"{k}_m")
        )
    one = work.agg(*aggs)
    structs = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"{k}_d").cast("bigint").alias("approx_distinct"),
            F.col(f"{k}_m").alias("approx_median"),
        )
        for n, k in zip(names, keys)
    ]
    return one.select(F.inline(F.array(*structs)))
