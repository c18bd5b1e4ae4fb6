"""Whole-table cleaning: schema, column handling and plan shape."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType

from colscrub import Custom, Money, clean_column, clean_table, select_column
from colscrub.plans import queries
from colscrub.profiles import PLAYER_COLUMNS, PLAYERS


def test_full_profile_schema(spark, small):
    raw = queries.player_rows(spark, small)
    out = clean_table(raw)
    assert out.columns == list(PLAYER_COLUMNS) + ["file_name", "team_contract_start", "team_contract_end"]
    types = {f.name: type(f.dataType) for f in out.schema}
    ints = [c for c, t in types.items() if t is IntegerType]
    doubles = [c for c, t in types.items() if t is DoubleType]
    dates = [c for c, t in types.items() if t is DateType]
    strings = [c for c, t in types.items() if t is StringType]
    assert (len(ints), len(doubles), len(dates), len(strings)) == (58, 5, 4, 15)
    assert out.count() == raw.count()


def test_plan_is_one_stage_without_python(spark, small):
    out = clean_table(queries.player_rows(spark, small))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_plan_depth_does_not_grow_with_columns(spark, small):
    raw = queries.player_rows(spark, small)
    few = clean_table(raw.select("age", "value"))
    half = clean_table(raw.select(*raw.columns[:40]))
    all_ = clean_table(raw)

    def depth(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Project")

    assert depth(few) <= 3 and depth(half) <= 3 and depth(all_) <= 3


def test_subset_reordered_and_unknown_columns(spark, caplog):
    df = spark.createDataFrame(
        [(" 30 ", "€1.5M", "x", " keep ", "y", "€3K")],
        "age string, value string, `a.b` string, Age string, note string, price string",
    )
    with caplog.at_level(logging.WARNING):
        out = clean_table(df)
    assert out.columns == ["age", "value", "a.b", "Age", "note", "price"]
    assert tuple(out.first()) == (30, 1.5, "x", " keep ", "y", 3.0)
    assert "note" in caplog.text


def test_derived_columns_come_last_and_replace_same_names(spark):
    df = spark.createDataFrame([("old", "2004 ~ 2021", "3")], "team_contract_end string, team_contract string, stars string")
    out = clean_table(df)
    assert out.columns == ["team_contract", "stars", "team_contract_start", "team_contract_end"]
    row = out.first()
    assert row.team_contract == "2004~2021" and str(row.team_contract_end) == "2021-01-01" and row.stars == 3


def test_clean_column_and_custom_rule(spark):
    df = spark.createDataFrame([("€500K", "5'11\"")], "value string, height string")
    one = clean_column(df, "value")
    assert one.columns == ["value", "height"] and one.first().value == 0.5
    float32 = clean_column(df, "value", Money("M", "float32"))
    assert abs(float32.first().value - 0.5) < 1e-6
    inches = Custom(
        fn=lambda t: (F.regexp_extract(t, r"^(\d+)'", 1).try_cast("int") * 12
                      + F.regexp_extract(t, r"'(\d+)\"$", 1).try_cast("int")) * 2.54,
        result_type=DoubleType(),
    )
    custom = clean_table(df, {**PLAYERS, "height": inches})
    assert abs(custom.first().height - 180.34) < 1e-9


def test_unknown_column_left_alone(spark):
    df = spark.createDataFrame([(" x ",)], "def string")
    assert clean_column(df, "def").first()[0] == " x "


def test_select_column_keeps_raw(spark, small):
    raw = queries.player_rows(spark, small)
    out = select_column(raw, "full_name")
    assert out.columns == ["full_name"] and out.count() == raw.count()


def test_cleaning_twice_nulls_reformatted_columns(spark):
    """Cleaning is not idempotent: money, measures and dates lose their input format."""
    df = spark.createDataFrame([("€1M", "180cm", "Jul 1, 2004", " 50 ")], "value string, height string, joined string, crossing string")
    once = clean_table(df)
    twice = clean_table(once.select([F.col(c).cast("string").alias(c) for c in once.columns]))
    row = twice.first()
    assert row.value is None and row.height is None and row.joined is None and row.crossing == 50


def test_tables_are_spread_only_on_request(spark, small):
    assert queries.player_rows(spark, small).rdd.getNumPartitions() == 1
    assert queries.player_rows(spark, small, partitions=5).rdd.getNumPartitions() == 5


def test_value_count_job_reads_only_its_column(spark, small):
    plan = queries.age(spark, small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<age:string>" in line for line in scans)


def test_reports_partially_aggregate_before_shuffling(spark, small):
    plan = queries.rating(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    plan = queries.top_rejected_values(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
