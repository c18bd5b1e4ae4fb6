"""Reports over deliveries: the feed files of a period and the rows they brought.

A *listing* names feed files (``file_name``, ``update_version``, ``arrived_at``),
and a table of raw player rows names the file of each row.  Several pairs of
listing and rows, such as weekly and midweek feeds, are reported together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscrub.functions.rules import Rule
from colscrub.operators.quality import chunks, reject_rate_by_file, union_all
from colscrub.operators.table import col, row_print
from colscrub.plans.scratch import materialise
from colscrub.profiles import PLAYER_COLUMNS, PLAYER_PROFILE

#: Share, in percent, of a file's distinct rows that an earlier file must hold.
RESENT_PERCENT = 90


def _cells_by_file(rows: DataFrame, profile: Mapping[str, Rule]) -> DataFrame:
    """``rows`` and ``rejected_cells`` per file, counted in narrow chunks of columns."""
    parts = [
        reject_rate_by_file(rows.select("file_name", *[col(c) for c in chunk]), profile)
        for chunk in chunks([c for c in rows.columns if c in profile])
    ]
    return union_all(parts).groupBy("file_name").agg(
        F.max("rows").alias("rows"), F.sum("rejected_cells").alias("rejected_cells")
    )


def feed_version_summary(
    feeds: Sequence[tuple[DataFrame, DataFrame]], profile: Mapping[str, Rule] = PLAYER_PROFILE
) -> DataFrame:
    """Per listed version: ``files``, ``rows``, ``late_files`` (arrived after a file
    of a newer version), ``rejected_cells`` and ``reject_rate``, their share of all cells.

    ``feeds`` holds pairs of (listing, rows).  Rows of files that no listing names
    form one more row, without a version.  Rows are counted per file first, partly
    before the shuffle, so all that is joined is one row per file.
    """
    listed = union_all([files.select("update_version", "arrived_at") for files, _ in feeds])
    newer = Window.orderBy(F.col("update_version").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per version, a handful for each year of feeds.
    versions = listed.groupBy("update_version").agg(F.min("arrived_at").alias("first")).select(
        "update_version", F.min("first").over(newer).alias("newer_since")
    )
    per_file = union_all([
        files.select("file_name", "update_version", "arrived_at").join(
            _cells_by_file(rows, profile), "file_name", "full_outer"
        )
        for files, rows in feeds
    ])
    cells = F.col("rows") * len(profile)
    return (
        per_file.join(versions, "update_version", "left")
        .groupBy("update_version")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.count_distinct("file_name").alias("names"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            F.count_if(F.col("arrived_at") > F.col("newer_since")).alias("late_files"),
            F.coalesce(F.sum("rejected_cells"), F.lit(0)).alias("rejected_cells"),
        )
        .select(
            "update_version",
            F.when(F.col("update_version").isNull(), F.col("names")).otherwise(F.col("listed")).alias("files"),
            "rows",
            "late_files",
            "rejected_cells",
            F.when(F.col("rows") > 0, F.col("rejected_cells") / cells).alias("reject_rate"),
        )
    )


def _row_ids(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(file_name, row)``: the distinct rows of each file as short ids, made where the rows are read."""
    return materialise(rows.select("file_name", row_print(columns).alias("row")).distinct(), "row-ids")


def resent_files(
    feeds: Sequence[tuple[DataFrame, DataFrame]],
    columns: Sequence[str] = PLAYER_COLUMNS,
    percent: int = RESENT_PERCENT,
) -> DataFrame:
    """Files of which ``percent`` of the distinct rows occur in one earlier file:
    ``file_name``, ``original_file`` (the earliest such file), ``distinct_rows`` and
    ``shared_rows``.  Equal arrival times are ordered by name.

    Files with the same rows form a class, and only the earliest of each class is
    compared with others, so a file resent a thousand times costs no pair per copy.
    An original shares at least one of any ``(100 - percent) %`` of a file's rows and
    one more, so candidates are found through the file's rarest rows alone.
    """
    place = F.struct("arrived_at", "file_name")
    arrivals = union_all([files.select("file_name", "arrived_at") for files, _ in feeds]).groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    rows = union_all([
        rows.select("file_name", *[col(c) for c in columns]).join(files.select("file_name"), "file_name", "left_semi")
        for files, rows in feeds
    ])
    ids = _row_ids(rows, columns)

    def mixed(seed: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(seed), "row"))

    sizes = ids.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.struct(mixed(1), mixed(2)).alias("print"))
    files = sizes.join(arrivals, "file_name").select("file_name", "n", "print", place.alias("place"))
    classes = files.groupBy("n", "print").agg(F.min("place").alias("place"))
    firsts = classes.select(F.col("place.file_name").alias("file_name"), "n", "place")

    held = ids.join(firsts, "file_name")
    spread = held.groupBy("row").agg(F.count(F.lit(1)).alias("holders"))
    held = held.join(spread, "row")
    # How many rows of a file have so many holders or fewer: one row per file and number.
    up_to = Window.partitionBy("file_name").orderBy("holders").rowsBetween(Window.unboundedPreceding, -1)
    steps = held.groupBy("file_name", "n", "holders").agg(F.count(F.lit(1)).alias("k"))
    rarer = F.coalesce(F.sum("k").over(up_to), F.lit(0))
    rare = steps.withColumn("rarer", rarer).where(F.col("rarer") * 100 <= F.col("n") * (100 - percent))
    probes = held.join(rare.select("file_name", "holders"), ["file_name", "holders"]).where("holders > 1")

    def as_later(df: DataFrame) -> DataFrame:
        return df.select(F.col("file_name").alias("later"), "row", F.col("n").alias("size"), F.col("place").alias("later_place"))

    earlier = held.select("file_name", "row", "place")
    pairs = as_later(probes).join(earlier, "row").where(F.col("place") < F.col("later_place")).select("later", "file_name").distinct()
    shared = as_later(held).join(pairs, "later").join(earlier, ["file_name", "row"])
    sources = (
        shared.groupBy("later", "size", "file_name", "place")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") * 100 >= F.col("size") * percent)
        .groupBy("later")
        .agg(F.min("place").alias("source"))
    )
    originals = (
        files.join(classes.withColumnRenamed("place", "first"), ["n", "print"])
        .join(sources, F.col("first.file_name") == F.col("later"), "left")
        .select("file_name", "n", F.coalesce("source.file_name", "first.file_name").alias("original_file"))
        .where(F.col("file_name") != F.col("original_file"))
    )
    copies = ids.join(originals, "file_name")
    return (
        copies.join(ids.withColumnRenamed("file_name", "original_file"), ["original_file", "row"])
        .groupBy("file_name", "original_file", F.col("n").alias("distinct_rows"))
        .agg(F.count(F.lit(1)).alias("shared_rows"))
    )
