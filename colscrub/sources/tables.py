"""Reading the feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    Tasks follow the row groups of the files.  A table delivered as one large row
    group can be spread over more tasks by naming a number of ``partitions``,
    which costs a shuffle.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.repartition(partitions) if partitions else df
