"""Working folders for jobs that write intermediate files.

Jobs that must write (CSV round trips, streaming checkpoints) work under the
shared folder the cluster names in ``spark.checkpoint.dir``: every executor
can reach it, and it outlives a lost executor.  Each run takes a fresh,
uniquely named subfolder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every node of the cluster can reach")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    The table survives lost executors and cuts the lineage.  A local session that
    names no checkpoint folder gets a fresh local one; on a cluster that is an error.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    named = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not named and context.master.partition("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
