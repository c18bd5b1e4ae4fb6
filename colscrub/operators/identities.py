"""One player under several ids: which ids belong together, and one record for each player.

Two ids are linked if rows of theirs have the same joining date and nearly equal names, at
most one letter inserted, deleted or replaced.  Names are compared by their letters and
digits only, without case and accents.

Names aren't compared in pairs.  Each name gives the texts that are left without one of its
letters.  Names that agree without the letter at the same place differ in that letter at most,
and a name that equals what is left of another is that name with a letter less.  So each
such group is linked to one of its ids, and a name shared by very many ids gives one link each.

All joins are merge joins.  Both sides grow with the players, and Spark, which judges a table by its
compressed files, would else send some whole through the driver.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from colscrub.operators.components import connected_components
from colscrub.plans.scratch import materialise

#: Columns of the merged record, each the newest known value on its own.
MERGED = ("full_name", "team_name", "height", "weight", "preferred_foot", "best_position", "joined", "overall_rating", "potential", "value", "wage")


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Letters and decimal digits of a name in canonical decomposition and lower case."""

    def plain(name: str | None) -> str | None:
        if name is None or name.isascii() and name.isalnum():
            return name and name.lower()
        return "".join(c for c in unicodedata.normalize("NFD", name).lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")

    return names.map(plain, na_action="ignore")


def _print(*parts: Column) -> Column:
    """A 128-bit fingerprint."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(5), *parts, F.lit(3)).alias("b"))


def identity_links(players: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between ids of one player, enough of them to connect each group."""
    named = players.select("id", "joined", "full_name").where("id is not null and joined is not null and full_name is not null").distinct()
    named = materialise(named.select("id", "joined", plain_name("full_name").alias("name")).where("name <> ''").distinct(), "names")
    without = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda i: F.struct(i.alias("place"), _print("joined", F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))).alias("rest")),
    )
    shorter = named.select("id", F.inline(without))
    whole = named.groupBy(_print("joined", "name").alias("rest")).agg(F.min("id").alias("b"))
    replaced = shorter.groupBy("place", "rest").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b <> last").drop("last")
    same = named.select("id", _print("joined", "name").alias("rest"))
    whole, replaced = whole.hint("merge"), replaced.hint("merge")
    links = [same.join(whole, "rest"), shorter.join(whole, "rest"), shorter.join(replaced, ["place", "rest"])]
    links = [x.select(F.col("id").alias("a"), "b") for x in links]
    return links[0].union(links[1]).union(links[2]).where("a <> b").distinct()


def player_identities(players: DataFrame) -> DataFrame:
    """For each ``id`` the ``player``, the least of the ids linked with it, and how many ``ids`` the player has.

    ``players`` has a row for each id and version.  Rows without an id are left out.
    An id without a joining date or name is a player of its own."""
    groups = materialise(connected_components(identity_links(players)), "identities").withColumnRenamed("node", "id")
    ids = players.select("id").where("id is not null").distinct()
    named = ids.join(groups.hint("merge"), "id", "left").select("id", F.coalesce("root", "id").alias("player"))
    sizes = named.groupBy("player").agg(F.count("*").alias("ids"))
    return named.join(sizes.hint("merge"), "player").select("id", "player", "ids")


def merged_players(players: DataFrame) -> DataFrame:
    """One row for each player: all ``ids``, first and last version, and the newest known value of each ``MERGED`` column.

    NULL and ``''`` aren't known values.  If several ids have one in the same version, the least id's counts."""
    known = {c: F.col(c).isNotNull() & (F.col(c).cast("string") != "") for c in MERGED}
    rows = players.join(player_identities(players).select("id", "player").hint("merge"), "id")
    by_version = rows.groupBy("player", "update_version").agg(
        F.collect_set("id").alias("ids"), *[F.min_by(c, F.when(known[c], F.col("id"))).alias(c) for c in MERGED]
    )
    newest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("update_version"))).alias(c) for c in MERGED]
    return by_version.groupBy("player").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids"),
        F.min("update_version").alias("first_version"),
        F.max("update_version").alias("last_version"),
        *newest,
    )
