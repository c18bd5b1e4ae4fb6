"""One row per player and feed version, and reports over those rows.

The same player comes with many feed files: in each version, in patches of a
version, and in files sent again.  ``latest_players`` keeps what arrived last for
each version; the reports compare a player's versions and the teams of a version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscrub.functions.rules import Rule
from colscrub.operators.table import clean_table, col
from colscrub.profiles import PLAYERS

#: What the reports read.  Rows of equal arrival and index are told apart by these columns
#: first, so that a report over these columns alone picks the same rows as the whole table.
REPORTED = ("overall_rating", "value", "wage", "team_name", "age")
_KEY = ("id", "update_version")


def latest_players(rows: DataFrame, files: DataFrame, profile: Mapping[str, Rule] = PLAYERS) -> DataFrame:
    """The cleaned rows of ``rows``, one for each ``id`` and ``update_version``.

    The row of the file that arrived last stays (at equal times, of the greater
    ``file_name``), and in one file the row with the greatest ``index``.  Files that
    ``files`` doesn't list count as the oldest.  Rows without a valid id or version
    name no player and are left out.

    Each task keeps its own latest rows before the shuffle, so a player on a large
    part of all rows costs one row per version and task.
    """
    clean = clean_table(rows, profile).where(F.col("id").isNotNull() & F.col("update_version").isNotNull())
    arrivals = files.select("file_name", "arrived_at")
    compared = ["file_name", "index", *REPORTED]
    others = [c for c in clean.columns if c not in (*compared, *_KEY)]
    latest = F.max(F.struct("arrived_at", *compared, *[col(c) for c in others])).alias("latest")
    kept = clean.join(arrivals, "file_name", "left").groupBy(*_KEY).agg(latest)
    return kept.select(*[col(c) if c in _KEY else F.col("latest").getField(c).alias(c) for c in clean.columns])


def player_changes(players: DataFrame) -> DataFrame:
    """For each version of a player but the first, the change of rating, value, wage and team since the one before.

    ``players`` holds one row per ``id`` and ``update_version``.  A change is NULL if either side is.
    """
    versions = Window.partitionBy("id").orderBy("update_version")

    def before(name: str) -> Column:
        return F.lag(name).over(versions)

    return players.select(
        *_KEY,
        before("update_version").alias("previous_version"),
        (F.col("overall_rating") - before("overall_rating")).alias("rating_change"),
        F.round(F.col("value") - before("value"), 2).alias("value_change"),
        F.round(F.col("wage") - before("wage"), 2).alias("wage_change"),
        before("team_name").alias("old_team"),
        F.col("team_name").alias("new_team"),
    ).where(F.col("previous_version").isNotNull())


def team_report(players: DataFrame) -> DataFrame:
    """Per version and team: players, average age and rating, and total value and wages.

    Players without a team, and those of the team ``''``, form teams of their own.
    """
    return players.groupBy("update_version", "team_name").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("age").alias("average_age"),
        F.avg("overall_rating").alias("average_rating"),
        F.sum("value").alias("total_value"),
        F.sum("wage").alias("total_wage"),
    )
