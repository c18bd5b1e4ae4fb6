"""Sharding a corpus by extendible hashing.

A shard holds the documents whose hash starts with its bits.  The directory
starts with one shard; only shards over the byte limit are split on another
bit, until every shard fits.  The directory is itself a distributed table, and
only the hashes of documents in oversized shards take part in later rounds.

The hash covers the id and the text.  Rows that repeat both can't be told apart
by any bit and share a shard; so does a single document over the limit, which
gets a shard of its own.  Such shards are marked ``oversized``.  Null and empty
texts have no bytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colscrub.llm.common import materialise, quoted, read_table

#: Bits looked at in one round, and bits of the hash in use.
STEP = 6
BITS = 60


def _prefix(bits: Column, depth: Column) -> Column:
    """The first ``depth`` of ``BITS`` bits, with the rest 0."""
    return bits - F.pmod(bits, F.pow(F.lit(2.0), F.lit(BITS) - depth).cast("long"))


def shard_directory(keys: DataFrame, limit: int) -> DataFrame:
    """The shards for rows of ``bits`` and ``bytes``: ``depth``, ``prefix``, ``shard_bytes`` and ``oversized``."""
    found: list[DataFrame] = []
    open_keys, depth = keys, 0
    while True:
        top = min(depth + STEP, BITS)
        cells = open_keys.groupBy(_prefix(F.col("bits"), F.lit(top)).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("bits").alias("low"), F.max("bits").alias("high")
        )
        levels = F.explode(F.sequence(F.lit(depth), F.lit(top))).alias("depth")
        shards = materialise(
            cells.select("cell", "bytes", "low", "high", levels)
            .groupBy("depth", _prefix(F.col("cell"), F.col("depth")).alias("prefix"))
            .agg(F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
            .withColumn("done", (F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high"))),
            "shards",
        )
        # A shard is a leaf if it is done and the one it was split from is not.
        split = shards.where(~F.col("done")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        parent = _prefix(F.col("prefix"), F.col("depth") - 1)
        leaves = shards.where("done").withColumn("parent", parent).join(split, ["depth", "parent"], "left_semi")
        if depth == 0:
            leaves = leaves.drop("parent").unionByName(shards.where("done and depth = 0"))
        found.append(leaves.select("depth", "prefix", "shard_bytes", (F.col("shard_bytes") > limit).alias("oversized")))
        still = shards.where(~F.col("done") & (F.col("depth") == top))
        if top == BITS or still.isEmpty():
            return reduce(DataFrame.unionByName, found)
        cell = _prefix(F.col("bits"), F.lit(top))
        open_keys = open_keys.withColumn("prefix", cell).join(still.select("prefix"), "prefix", "left_semi").select("bits", "bytes")
        depth = top


def assign_shards(df: DataFrame, limit: int, keep: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``bytes``, ``shard`` (its bits as text, ``*`` for the only shard),
    ``shard_bytes`` and ``oversized``."""
    bits = F.shiftrightunsigned(F.xxhash64(quoted(doc_id), quoted(text)), 64 - BITS)
    size = F.coalesce(F.octet_length(quoted(text)), F.lit(0)).cast("long")
    names = [c for c in keep if c not in ("bits", "bytes", "shard", "shard_bytes", "oversized")]
    kept = [f"kept {i}" for i in range(len(names))]
    keyed = materialise(df.select(*[quoted(c).alias(k) for c, k in zip(names, kept, strict=True)], size.alias("bytes"), bits.alias("bits")), "shard-keys")
    directory = materialise(shard_directory(keyed.select("bits", "bytes"), limit), "directory")
    # A row belongs to the one shard whose bits it starts with; the depths in use are few.
    depths = [r.depth for r in directory.select("depth").distinct().collect()]
    name = F.when(F.col("depth") == 0, F.lit("*")).otherwise(F.substring(F.lpad(F.bin("prefix"), BITS, "0"), F.lit(1), F.col("depth")))
    tries = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(F.col("bits"), F.lit(d)).alias("prefix")) for d in sorted(depths)]))
    placed = keyed.select("*", tries.alias("try")) if depths else keyed.withColumn("try", F.lit(None).cast("struct<depth:int,prefix:bigint>"))
    return (
        placed.withColumns({"try depth": F.col("try.depth"), "try prefix": F.col("try.prefix")})
        .join(directory.withColumn("shard", name), (F.col("try depth") == F.col("depth")) & (F.col("try prefix") == F.col("prefix")))
        .select(*[F.col(k).alias(c) for c, k in zip(names, kept, strict=True)], "bytes", "shard", "shard_bytes", "oversized")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with shards of up to 64 MB of text."""
    return assign_shards(read_table(spark, folder, "documents"), 64 << 20, ["doc_id"])
