"""Running reject counts while feed files stream in.

The job reads feed files as they land in a folder (Structured Streaming file
source, oldest first; by default every file that has landed goes into the
next micro-batch, ``files_per_trigger`` caps that) and keeps, per player
column, ``rows``, ``raw_nulls`` and ``rejected``.

* The counts are a global streaming aggregation; its state (one small row)
  lives in the checkpoint folder together with the log of files already
  taken, so a stopped job resumes where it left off: no file is counted
  twice or missed.
* Every micro-batch writes the complete, updated result (one row per column) as a
  new version of the counts table, in one file that appears when it is complete.
  Readers take the newest version, so they always see a whole one.  A micro-batch
  that is replayed after a crash rewrites its own version.
* Files count whatever their timestamp.  The log of files taken grows with the
  folder, so move files that were counted long ago to another folder.

The checkpoint and table folders must be on storage every node sees (the
folder named by ``spark.checkpoint.dir`` on a cluster).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from colscrub.functions.rules import Rule
from colscrub.operators.quality import columns_to_rows, reject_count_aggregates
from colscrub.profiles import PLAYER_PROFILE


def reject_count_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    profile: Mapping[str, Rule] = PLAYER_PROFILE,
    files_per_trigger: int | None = None,
) -> tuple[DataFrame, list]:
    """The streaming aggregate (one wide row) and its per-column layout."""
    # Without a high age limit, a file stamped a week before the newest one would be skipped.
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", "36500d")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source_dir)
    work, aggs, fields = reject_count_aggregates(rows, profile)
    return work.agg(*aggs), fields


def start_reject_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    table_dir: str,
    profile: Mapping[str, Rule] = PLAYER_PROFILE,
    files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the job.  ``available_now=True`` processes every file present
    and stops (a scheduled run); otherwise it keeps polling."""
    totals, fields = reject_count_stream(spark, source_dir, schema, profile, files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        columns_to_rows(batch, fields).coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/version={batch_id}")

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_reject_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    table_dir: str,
    profile: Mapping[str, Rule] = PLAYER_PROFILE,
    files_per_trigger: int | None = None,
) -> None:
    """One scheduled run: take every file that has landed, then stop."""
    query = start_reject_counts(
        spark, source_dir, schema, checkpoint_dir, table_dir, profile, files_per_trigger, available_now=True
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_reject_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts table as last published."""
    versions = spark.read.parquet(table_dir)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version")
