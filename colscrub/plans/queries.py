"""Ready-made jobs over a folder of player feed tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``player_rows.parquet``, ``feed_files.parquet``, ``csv_texts.parquet``) and
returns a lazy DataFrame; nothing is collected.  Only the columns a job needs
are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colscrub.functions.rules import (
    AGE,
    CONTRACT,
    DATE,
    FOOT,
    HEIGHT,
    INDEX,
    PLAYER_ID,
    POSITION,
    RATING,
    STARS,
    TOTAL,
    TRIM,
    URL,
    VERSION,
    WEIGHT,
    WORK_RATE,
    Rule,
)
from colscrub.operators import deliveries, identities, players, quality, similarity, stats, valuation
from colscrub.operators.table import clean_column, clean_table, select_column
from colscrub.operators.value_counts import rule_value_counts
from colscrub.plans.scratch import materialise
from colscrub.sources.tables import read_table
from colscrub.profiles import (
    DATE_COLUMNS,
    MILLIONS_COLUMNS,
    NAME_COLUMNS,
    PLAYER_PROFILE,
    PLAYERS,
    PLAYERS_FLOAT32,
    RATING_COLUMNS,
    STAR_COLUMNS,
    THOUSANDS_COLUMNS,
    TOTAL_COLUMNS,
    URL_COLUMNS,
    WORK_RATE_COLUMNS,
)


def player_rows(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The raw feed rows, spread over ``partitions`` tasks if that is given."""
    return read_table(spark, folder, "player_rows", partitions)


def _bind(columns, rule: Rule) -> dict[str, Rule]:
    return {c: rule for c in columns}


def _values(spark, folder, bindings, cleaned_name="cleaned") -> DataFrame:
    return rule_value_counts(player_rows(spark, folder), bindings, cleaned_name)


# --- whole-table jobs -------------------------------------------------------


def clean_players(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The cleaned player table: 79 cleaned columns, file_name, and the
    contract start and end dates."""
    return clean_table(player_rows(spark, folder, partitions), PLAYERS)


def clean_value_column(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table with only ``value`` cleaned (millions of euros); every
    other column stays as delivered."""
    return clean_column(player_rows(spark, folder), "value")


def clean_players_float32_money(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned player table with a profile override: euro amounts
    computed in 32-bit float arithmetic, for parity with outputs produced
    that way."""
    return clean_table(player_rows(spark, folder), PLAYERS_FLOAT32)


def select_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """The raw full_name column, untouched."""
    return select_column(player_rows(spark, folder), "full_name")


# --- how each rule treats the raw values of its columns --------------------


def trim_text(spark, folder):
    """How the three name columns are trimmed: every raw value, its trimmed text, and its row count."""
    return _values(spark, folder, _bind(NAME_COLUMNS, TRIM))


def validate_url(spark, folder):
    """Which raw values of the four URL columns are kept as well-formed HTTP(S) URLs."""
    return _values(spark, folder, _bind(URL_COLUMNS, URL))


def rating(spark, folder):
    """How the 44 rating columns parse: integers 0-100 of 1-3 digits, everything else NULL."""
    return _values(spark, folder, _bind(RATING_COLUMNS, RATING))


def total_score(spark, folder):
    """How the nine total columns parse: the integer part of a non-negative decimal."""
    return _values(spark, folder, _bind(TOTAL_COLUMNS, TOTAL))


def parse_date(spark, folder):
    """How joined and loan_date_end parse as dates written like 'Jul 1, 2004'."""
    return _values(spark, folder, _bind(DATE_COLUMNS, DATE))


def money_thousands(spark, folder):
    """Wages converted to thousands of euros, exact decimal rounding."""
    return _values(spark, folder, {c: PLAYERS[c] for c in THOUSANDS_COLUMNS})


def money_millions(spark, folder):
    """Values and release clauses converted to millions of euros, exact decimal rounding."""
    return _values(spark, folder, {c: PLAYERS[c] for c in MILLIONS_COLUMNS})


def money_float32(spark, folder):
    """All three euro columns converted with 32-bit float arithmetic, for parity with outputs made that way."""
    money = MILLIONS_COLUMNS + THOUSANDS_COLUMNS
    return _values(spark, folder, {c: PLAYERS_FLOAT32[c] for c in money})


def stars(spark, folder):
    """How the three star columns parse: one digit from 0 to 5."""
    return _values(spark, folder, _bind(STAR_COLUMNS, STARS))


def work_rate(spark, folder):
    """Which work-rate values are kept: low, medium or high in any case, spelling preserved."""
    return _values(spark, folder, _bind(WORK_RATE_COLUMNS, WORK_RATE))


def preferred_foot(spark, folder):
    """Which preferred-foot values are kept: left or right in any case, spelling preserved."""
    return _values(spark, folder, {"preferred_foot": FOOT})


def best_position(spark, folder):
    """Which best_position values are kept: one of the 27 position codes in any case."""
    return _values(spark, folder, {"best_position": POSITION})


def parse_index(spark, folder):
    """How the record number parses: a signed integer, fraction dropped."""
    return _values(spark, folder, {"index": INDEX})


def update_version(spark, folder):
    """Which feed versions are kept: exactly six digits, as text."""
    return _values(spark, folder, {"update_version": VERSION})


def player_id(spark, folder):
    """Which player ids are kept: one to eight digits, as text with leading zeros."""
    return _values(spark, folder, {"id": PLAYER_ID})


def age(spark, folder):
    """How ages parse: two digits from 16 to 65."""
    return _values(spark, folder, {"age": AGE})


def contract_range(spark, folder):
    """How contract ranges split into compact text and start and end dates."""
    return _values(spark, folder, {"team_contract": CONTRACT}, cleaned_name="team_contract")


def height_cm(spark, folder):
    """How heights parse: centimetres from 120 to 240, other units rejected."""
    return _values(spark, folder, {"height": HEIGHT})


def weight_kg(spark, folder):
    """How weights parse: kilograms from 40 to 115, pounds rejected."""
    return _values(spark, folder, {"weight": WEIGHT})


# --- data-quality reports ---------------------------------------------------


def reject_counts_by_column(spark, folder):
    """Per player column: all rows, raw NULLs and rejected cells."""
    return quality.reject_counts_by_column(player_rows(spark, folder), PLAYER_PROFILE)


def reject_rate_by_file(spark, folder):
    """Per feed file: rows, rows with a rejected cell and rejected cells, to find bad deliveries."""
    return quality.reject_rate_by_file(player_rows(spark, folder), PLAYER_PROFILE)


def top_rejected_values(spark, folder):
    """Per player column, the ten raw values rejected most often."""
    return quality.top_rejected_values(player_rows(spark, folder), PLAYER_PROFILE, k=10)


def repeated_ids_per_version(spark, folder):
    """Player ids held by more than one cleaned row within one feed version."""
    return quality.repeated_ids_per_version(clean_players(spark, folder))


def money_rounding_differences(spark, folder):
    """Euro amounts where exact and 32-bit float rounding disagree."""
    money = MILLIONS_COLUMNS + THOUSANDS_COLUMNS
    return quality.money_rounding_differences(
        player_rows(spark, folder),
        exact={c: PLAYERS[c] for c in money},
        float32={c: PLAYERS_FLOAT32[c] for c in money},
    )


def column_profile(spark, folder):
    """Exact profile of every cleaned column: counts, distinct values and ranges."""
    return stats.column_profile(clean_players(spark, folder))


def approx_column_profile(spark, folder):
    """Sketched distinct counts and medians of the numeric cleaned columns, in one pass."""
    return stats.approx_column_profile(clean_players(spark, folder))


# --- deliveries -------------------------------------------------------------


def _feeds(spark, folder) -> list[tuple[DataFrame, DataFrame]]:
    """The weekly and the midweek feeds, each as its list of files and its rows."""
    names = [("feed_files", "player_rows"), ("midweek_files", "midweek_rows")]
    return [(read_table(spark, folder, files), read_table(spark, folder, rows)) for files, rows in names]


def feed_version_summary(spark, folder):
    """Per feed version: files, rows, late files and reject rate, over weekly and midweek feeds."""
    return deliveries.feed_version_summary(_feeds(spark, folder))


def resent_files(spark, folder):
    """Feed files that repeat an earlier file's rows under a new name."""
    return deliveries.resent_files(_feeds(spark, folder))


# --- players over versions --------------------------------------------------


def load_players(spark, folder):
    """The cleaned player table with one row per player and feed version, the one delivered last."""
    return players.latest_players(player_rows(spark, folder), read_table(spark, folder, "feed_files"))


def _reported_players(spark, folder):
    """The rows of ``load_players`` with only the columns that reports use, so that only those are read."""
    rows = player_rows(spark, folder).select("file_name", "index", "id", "update_version", *players.REPORTED)
    return players.latest_players(rows, read_table(spark, folder, "feed_files"))


def player_changes(spark, folder):
    """How each player's rating, value, wage and team changed from one feed version to the next."""
    return players.player_changes(_reported_players(spark, folder))


def team_report(spark, folder):
    """Teams per feed version: squad size, age, rating, market value and wages."""
    return players.team_report(_reported_players(spark, folder))


# --- players under several ids ----------------------------------------------


def _identified_players(spark, folder):
    """The rows of ``load_players`` with the columns that tell players apart or go into their merged record."""
    wanted = ["file_name", "index", "id", "update_version", *dict.fromkeys([*players.REPORTED, *identities.MERGED])]
    return players.latest_players(player_rows(spark, folder).select(*wanted), read_table(spark, folder, "feed_files"))


def player_identity_links(spark, folder):
    """Which ids the feed uses for the same player, by nearly equal names and the same joining date."""
    return identities.player_identities(_identified_players(spark, folder).select("id", "joined", "full_name"))


def player_master(spark, folder):
    """One record for each player over all ids and versions, with the newest known values."""
    return identities.merged_players(materialise(_identified_players(spark, folder), "players"))


def market_value_estimates(spark, folder):
    """What each player should cost by everything but prices, to find those priced too low or too high."""
    wanted = ["file_name", "index", "id", "update_version", *dict.fromkeys([*players.REPORTED, *valuation.FEATURES])]
    rows = players.latest_players(player_rows(spark, folder).select(*wanted), read_table(spark, folder, "feed_files"))
    return valuation.market_value_estimates(rows)


def similar_players(spark, folder):
    """The ten players with the most similar skill ratings to each player, as replacements for a transfer list."""
    wanted = ["file_name", "index", "id", "update_version", *players.REPORTED, *similarity.SKILLS]
    rows = players.latest_players(player_rows(spark, folder).select(*wanted), read_table(spark, folder, "feed_files"))
    return similarity.similar_players(rows)
