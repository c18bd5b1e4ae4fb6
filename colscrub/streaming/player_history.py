"""A history of each player's team, rating, value and wage, kept while feed files land.

The job reads feed files as they land in a folder and keeps, per player, what the newest
file said in each feed version.  From this it derives the player's history: one row for each
unbroken run of versions with the same values.  Files may land in any order: one that
brings an older version late can change, split or join runs that were closed already.

* The newest row of each player and version lies in the checkpoint folder, with the log of files
  already taken, so a stopped job goes on where it was.  Each micro-batch adds what it brings.
* Each micro-batch adds a revision to the history table, with the whole history of every
  player for whom it changed, and of no other.  Readers take each player's newest revision.  A
  micro-batch that is repeated after a crash writes its own revision again.
* A task drops outdated rows before they are grouped by player, so a player on a large part
  of all rows is no burden to one task.

The checkpoint and table folders must be on storage that every node sees.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from colscrub.functions.rules import Rule
from colscrub.operators.table import clean_table
from colscrub.profiles import PLAYERS

KEY = ("id", "update_version")
TRACKED = ("overall_rating", "value", "wage", "team_name")
#: Of two rows for a player and version, the one that is greater in these columns counts; NULL is least.
PRECEDENCE = ("arrived_at", "file_name", "index", *TRACKED)
HISTORY = (
    "id string, history array<struct<valid_from: string, valid_to: string, versions: bigint,"
    " team_name: string, overall_rating: int, value: double, wage: double>>"
)


def history_runs(versions: Mapping[str, dict]) -> list[dict]:
    """The runs of equal values over a player's versions, each valid until the next one starts."""
    runs = []
    for values, run in groupby(sorted(versions), key=lambda v: {c: versions[v][c] for c in TRACKED}):
        held = list(run)
        if runs:
            runs[-1]["valid_to"] = held[0]
        runs.append({"valid_from": held[0], "valid_to": None, "versions": len(held), **values})
    return runs


def feed_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    profile: Mapping[str, Rule] = PLAYERS,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The stream of cleaned rows, with the columns that histories need.

    The files hold raw feed rows and ``arrived_at``, when their feed file arrived.  Rows without a
    valid id or version name no player and are left out."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", "36500d")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source_dir).select(*KEY, *PRECEDENCE)
    return clean_table(rows, profile).where("id is not null and update_version is not null")


def changed_histories(known: DataFrame, revision: int) -> DataFrame:
    """The whole ``history`` of each ``id`` for whom a revision changed it.

    ``known`` has the newest ``row`` for each player and version of every revision up to that one."""
    players = known.where(F.col("revision") == revision).select("id").distinct()
    earlier = F.max(F.when(F.col("revision") < revision, F.col("row"))).alias("earlier")
    versions = known.join(players, "id", "left_semi").groupBy(*KEY).agg(earlier, F.max("row").alias("row"))
    told = {x: F.struct(*[F.col(x)[c].alias(c) for c in TRACKED]) for x in ("earlier", "row")}
    changed = F.col("earlier").isNull() | ~told["earlier"].eqNullSafe(told["row"])
    version = F.struct("update_version", *[F.col("row")[c].alias(c) for c in TRACKED])
    histories = versions.groupBy("id").agg(F.collect_list(version).alias("versions"), F.bool_or(changed).alias("changed"))
    runs = to_arrow_type(StructType.fromDDL(HISTORY)["history"].dataType)

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            players = [{v.pop("update_version"): v for v in versions} for versions in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(history_runs, players), runs)], names=["id", "history"])

    return histories.where("changed").select("id", "versions").mapInArrow(derive, HISTORY)


def start_player_history(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    table_dir: str,
    profile: Mapping[str, Rule] = PLAYERS,
    files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the job.  ``available_now=True`` takes every file present and stops; otherwise it keeps polling."""
    rows = feed_stream(spark, source_dir, schema, profile, files_per_trigger)
    newest = F.max(F.struct(*PRECEDENCE)).alias("row")
    newest_dir, stored = f"{checkpoint_dir}/newest", spark.createDataFrame([], rows.schema).groupBy(*KEY).agg(newest).schema
    # An empty first revision, so that the table can be read before any file has landed.
    spark.createDataFrame([], HISTORY).write.mode("ignore").parquet(f"{table_dir}/revision=-1")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*KEY).agg(newest).write.mode("overwrite").parquet(f"{newest_dir}/revision={batch_id}")
        known = batch.sparkSession.read.schema(stored).parquet(newest_dir)
        changed_histories(known, batch_id).write.mode("overwrite").parquet(f"{table_dir}/revision={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_player_history(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    table_dir: str,
    profile: Mapping[str, Rule] = PLAYERS,
    files_per_trigger: int | None = None,
) -> None:
    """One scheduled run: take every file that has landed, then stop."""
    start_player_history(
        spark, source_dir, schema, checkpoint_dir, table_dir, profile, files_per_trigger, available_now=True
    ).awaitTermination()


def read_player_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The history as last revised: a row for each player and run; ``valid_to`` is NULL for the last run."""
    newest = spark.read.parquet(table_dir).groupBy("id").agg(F.max_by("history", "revision").alias("history"))
    return newest.select("id", F.inline("history"))
