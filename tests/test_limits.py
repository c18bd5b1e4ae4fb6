"""Inputs beyond usual limits: long fields, long hosts, old files, and outputs over inputs."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from colscrub.functions.rules import AGE, URL
from colscrub.sources.csv_texts import header_check, read_players_csv
from colscrub.streaming.reject_stream import read_reject_counts, run_reject_counts


def test_long_field_and_blank_records_in_uploads(spark):
    files = [("long.csv", 'age,full_name\n30,"' + "x" * 1_000_000 + '"\n'), ("one.csv", "age\n30\n\n31\n"), ("two.csv", "age,id\n\n30,1\n")]
    texts = spark.createDataFrame(files, "file_name string, body string")
    assert {r.file_name: r.records for r in header_check(texts).collect()} == {"long.csv": 1, "one.csv": 3, "two.csv": 1}
    ages = read_players_csv(texts, ["age"]).where("file_name = 'one.csv'").collect()
    assert [r.age for r in ages] == ["30", None, "31"]


def test_host_of_any_length(spark):
    long = "http://" + "a." * 100_000 + "com/"
    bad = ["http://" + "a." * 100_000 + "-b.com/", "http://" + "a" * 64 + ".com", "http://a..com", "http://a.com..", "http://.com", "http://a-.com", "http://a.c1"]
    good = [long, "http://" + "a" * 63 + ".com.", "HTTPS://LOCALHOST:80/x", "http://1.2.3.4?q"]
    df = spark.createDataFrame([(u,) for u in good + bad], "u string")
    out = df.select("u", URL.outputs("u", F.col("u"))["u"].alias("cleaned")).collect()
    assert {r.u for r in out if r.cleaned is not None} == set(good)


def test_old_files_are_counted(spark, tmp_folder):
    landing, state, table = (os.path.join(tmp_folder, x) for x in ("landing", "state", "counts"))
    df = spark.createDataFrame([("30",)], "age string")
    profile = {"age": AGE}
    before = 0.0
    for day in (0, 10):
        df.coalesce(1).write.mode("append").parquet(landing)
        for name in os.listdir(landing):
            path = os.path.join(landing, name)
            if day and os.path.getmtime(path) > before:
                os.utime(path, (time.time() - day * 86_400,) * 2)
        before = time.time()
        run_reject_counts(spark, landing, df.schema, state, table, profile)
        time.sleep(0.1)
    assert [r.rows for r in read_reject_counts(spark, table).collect()] == [2]
