"""Profiles: which rule cleans which column.

A profile is a plain ``{column name: Rule}`` mapping.  Lookup is exact and
case-sensitive, so ``Age`` or ``def`` match nothing in the player profile.
"""

from __future__ import annotations

from colscrub.functions.rules import (
    AGE,
    CONTRACT,
    DATE,
    FOOT,
    HEIGHT,
    INDEX,
    MONEY_MILLIONS,
    MONEY_MILLIONS_F32,
    MONEY_THOUSANDS,
    MONEY_THOUSANDS_F32,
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

# The 79 columns of a player statistics feed, in file order.
PLAYER_COLUMNS = (
    "index", "profile_url", "update_version", "picture_url", "full_name",
    "short_name", "age", "overall_rating", "potential", "team_name",
    "team_profile_url", "team_picture_url", "team_contract", "id", "height",
    "weight", "preferred_foot", "best_overall", "best_position", "growth",
    "joined", "loan_date_end", "value", "wage", "release_clause",
    "total_attacking", "crossing", "finishing", "heading_accuracy",
    "short_passing", "volleys", "total_skill", "dribbling", "curve",
    "fk_accuracy", "long_passing", "ball_control", "total_movement",
    "acceleration", "sprint_speed", "agility", "reactions", "balance",
    "total_power", "shot_power", "jumping", "stamina", "strength",
    "long_shots", "total_mentality", "aggression", "interceptions",
    "positioning", "vision", "penalties", "composure", "total_defending",
    "marking", "standing_tackle", "sliding_tackle", "total_goalkeeping",
    "gk_diving", "gk_handling", "gk_kicking", "gk_positioning", "gk_reflexes",
    "total_stats", "base_stats", "weak_foot", "skill_moves",
    "attacking_work_rate", "defensive_work_rate", "international_reputation",
    "pac", "sho", "pas", "dri", "def_", "phy",
)

NAME_COLUMNS = ("full_name", "short_name", "team_name")
URL_COLUMNS = ("profile_url", "picture_url", "team_profile_url", "team_picture_url")
TOTAL_COLUMNS = (
    "total_attacking", "total_skill", "total_movement", "total_power",
    "total_mentality", "total_defending", "total_goalkeeping", "total_stats",
    "base_stats",
)
STAR_COLUMNS = ("weak_foot", "skill_moves", "international_reputation")
WORK_RATE_COLUMNS = ("attacking_work_rate", "defensive_work_rate")
DATE_COLUMNS = ("joined", "loan_date_end")
MILLIONS_COLUMNS = ("value", "release_clause")
THOUSANDS_COLUMNS = ("wage",)
# Ratings: the headline ratings, every skill from crossing to gk_reflexes that
# is not a total, and the six face stats.
RATING_COLUMNS = (
    ("overall_rating", "potential", "best_overall", "growth")
    + PLAYER_COLUMNS[PLAYER_COLUMNS.index("crossing"): PLAYER_COLUMNS.index("gk_reflexes") + 1]
    + ("pac", "sho", "pas", "dri", "def_", "phy")
)
RATING_COLUMNS = tuple(c for c in RATING_COLUMNS if c not in TOTAL_COLUMNS)


def _bind(columns, rule: Rule) -> dict[str, Rule]:
    return {c: rule for c in columns}


PLAYER_PROFILE: dict[str, Rule] = {
    "index": INDEX,
    **_bind(URL_COLUMNS, URL),
    "update_version": VERSION,
    **_bind(NAME_COLUMNS, TRIM),
    "age": AGE,
    **_bind(RATING_COLUMNS, RATING),
    "team_contract": CONTRACT,
    "id": PLAYER_ID,
    "height": HEIGHT,
    "weight": WEIGHT,
    "preferred_foot": FOOT,
    "best_position": POSITION,
    **_bind(DATE_COLUMNS, DATE),
    **_bind(MILLIONS_COLUMNS, MONEY_MILLIONS),
    **_bind(THOUSANDS_COLUMNS, MONEY_THOUSANDS),
    **_bind(TOTAL_COLUMNS, TOTAL),
    **_bind(STAR_COLUMNS, STARS),
    **_bind(WORK_RATE_COLUMNS, WORK_RATE),
}
# Keep the profile in file order.
PLAYER_PROFILE = {c: PLAYER_PROFILE[c] for c in PLAYER_COLUMNS}

# Generic rule names: a column headed with one of these is cleaned by that
# rule in any table ("price" means thousands of euros).
GENERIC_RULES: dict[str, Rule] = {
    "trim": TRIM,
    "url": URL,
    "performance": RATING,
    "total_performance": TOTAL,
    "date": DATE,
    "price": MONEY_THOUSANDS,
    "stars": STARS,
    "work_rate": WORK_RATE,
}

# The full profile for player feeds: the 79 columns plus the generic names.
PLAYERS = {**PLAYER_PROFILE, **GENERIC_RULES}

# The same profile with euro amounts in 32-bit float arithmetic.
PLAYERS_FLOAT32 = {
    **PLAYERS,
    **_bind(MILLIONS_COLUMNS, MONEY_MILLIONS_F32),
    **_bind(THOUSANDS_COLUMNS, MONEY_THOUSANDS_F32),
}

assert len(PLAYER_PROFILE) == 79 and len(RATING_COLUMNS) == 44
