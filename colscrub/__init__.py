"""colscrub: rule-based cleaning of messy string tables on Apache Spark.

A *rule* turns a raw string column into a typed column in which invalid
cells are NULL; a *profile* maps column names to rules; cleaning a table
compiles the profile into one projection of built-in Spark expressions.
"""

from colscrub.functions.rules import (
    BoundedInt,
    Category,
    Custom,
    Date,
    DigitCode,
    Integer,
    Measure,
    Money,
    Rule,
    Text,
    Url,
    YearRange,
)
from colscrub.operators.table import clean_column, clean_table, select_column
from colscrub.profiles import GENERIC_RULES, PLAYER_COLUMNS, PLAYER_PROFILE, PLAYERS

__all__ = [
    "BoundedInt",
    "Category",
    "Custom",
    "Date",
    "DigitCode",
    "Integer",
    "Measure",
    "Money",
    "Rule",
    "Text",
    "Url",
    "YearRange",
    "clean_column",
    "clean_table",
    "select_column",
    "GENERIC_RULES",
    "PLAYER_COLUMNS",
    "PLAYER_PROFILE",
    "PLAYERS",
]
