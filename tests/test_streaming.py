"""The streaming reject counts: restarts neither lose nor double-count files,
and the final table equals the batch report."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from colscrub.plans import queries
from colscrub.streaming.reject_stream import read_reject_counts, run_reject_counts


def as_set(df):
    return {tuple(r) for r in df.select("column_name", "rows", "raw_nulls", "rejected").collect()}


def test_stream_survives_restarts(spark, small, tmp_folder):
    raw = queries.player_rows(spark, small)
    files = sorted(r.file_name for r in raw.select("file_name").distinct().collect())
    landing = os.path.join(tmp_folder, "landing")
    checkpoint = os.path.join(tmp_folder, "checkpoint")
    table = os.path.join(tmp_folder, "counts")

    def land(names):
        raw.where(F.col("file_name").isin(names)).write.mode("append").partitionBy("file_name").parquet(landing)

    land(files[:1])
    run_reject_counts(spark, landing, raw.schema, checkpoint, table)
    first = as_set(read_reject_counts(spark, table))
    first_file = raw.where(F.col("file_name") == files[0])
    assert first == as_set(queries.quality.reject_counts_by_column(first_file))
    # A restart with nothing new changes nothing.
    run_reject_counts(spark, landing, raw.schema, checkpoint, table)
    assert as_set(read_reject_counts(spark, table)) == first
    # The remaining files land; the restarted job counts only them.
    land(files[1:])
    run_reject_counts(spark, landing, raw.schema, checkpoint, table, files_per_trigger=1)
    assert as_set(read_reject_counts(spark, table)) == as_set(queries.reject_counts_by_column(spark, small))
    rows = {r.rows for r in read_reject_counts(spark, table).collect()}
    assert rows == {raw.count()}
