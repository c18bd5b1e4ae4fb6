"""Column cleaning rules.

A rule turns one raw string column into a typed, cleaned column (and, for
year ranges, two extra derived columns).  Every rule:

* first strips the space character (only U+0020) from both ends of the value;
* maps NULL to NULL, and any value it rejects to NULL - it never throws, with
  ANSI mode on or off, because it only uses ``try_*`` casts and guarded
  expressions;
* is built from built-in Spark expressions only, so a whole table of rules
  compiles into one whole-stage-codegen projection with no Python on the
  executors.

Pattern ends follow one convention: ``$`` also matches just before one final
``\\n`` (and no other line terminator).  Java's default ``$`` would also accept
``\\r``, ``\\u0085``, ``\\u2028`` and ``\\u2029``, so every anchored pattern is
compiled in UNIX_LINES mode with the inline flag ``(?d)``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, FloatType, IntegerType, StringType

# Parts of a well-formed HTTP(S) URL.  The host is taken out by one character class
# and then checked with flat patterns, so that a host of any length is safe.
URL_FORM = r"(?id)^https?://([a-z0-9.-]+)(?::[0-9]+)?(?:/|[/?]\S+)?$"
FOUR_NUMBERS = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"
TOP_LEVEL_END = r"(?i)[a-z0-9]\.[a-z]{2,6}\.?$"
BAD_LABEL = r"^[.-]|\.[.-]|-\.|[^.]{64}"


def is_url(t: Column) -> Column:
    """Whether a text is an HTTP(S) URL with a dotted host name, ``localhost`` or four numbers as its host."""
    host = F.regexp_extract(t, URL_FORM, 1)
    named = host.rlike(TOP_LEVEL_END) & ~host.rlike(BAD_LABEL)
    return named | (F.lower(host) == "localhost") | host.rlike(FOUR_NUMBERS)


# Accepted category values, compared in lower case; the original spelling is kept.
WORK_RATES = ("low", "medium", "high")
FEET = ("left", "right")
# The 27 pitch position codes, from the left forwards back to the goalkeeper.
POSITIONS = (
    "ls", "st", "rs",
    "lw", "lf", "cf", "rf", "rw",
    "lam", "cam", "ram",
    "lm", "lcm", "cm", "rcm", "rm",
    "lwb", "ldm", "cdm", "rdm", "rwb",
    "lb", "lcb", "cb", "rcb", "rb",
    "gk",
)

# Money: the multiplier that takes an amount with no unit, "K" or "M" to the
# target unit (thousands or millions of euros).
MONEY_FACTORS = {
    "K": {"": "0.001", "K": "1", "M": "1000"},
    "M": {"": "0.000001", "K": "0.001", "M": "1"},
}


def trimmed(raw: Column) -> Column:
    """Strip only the space character from both ends (tabs, line breaks and
    no-break spaces stay)."""
    return F.trim(raw)


@dataclass(frozen=True)
class Rule:
    """Base class.

    ``prepare`` turns the raw column into the value the rule works on (the
    trimmed text for most rules); ``clean`` maps that value to the cleaned
    value; ``derived`` adds extra output columns.  A table is cleaned in two
    projections - all ``prepare`` expressions, then all ``clean`` ones - so
    work shared by several outputs of a rule runs once per cell.
    """

    # Spark type of the cleaned column.
    output_type = StringType()
    # True when the rule can turn a non-NULL raw value into NULL.
    can_reject = True

    def prepare(self, raw: Column) -> Column:
        return trimmed(raw)

    def clean(self, t: Column) -> Column:
        raise NotImplementedError

    def derived(self, name: str, t: Column) -> dict[str, Column]:
        """Extra output columns, keyed by name; most rules have none."""
        return {}

    def outputs(self, name: str, raw: Column) -> dict[str, Column]:
        """All output columns of the rule applied to ``raw`` under ``name``."""
        p = self.prepare(raw)
        out = {name: self.clean(p).cast(self.output_type)}
        out.update(self.derived(name, p))
        return out


@dataclass(frozen=True)
class Text(Rule):
    """Trimmed text; a blank value becomes '' and nothing is rejected."""

    can_reject = False

    def clean(self, t: Column) -> Column:
        return t


@dataclass(frozen=True)
class Url(Rule):
    """Keeps a well-formed HTTP(S) URL unchanged, else NULL."""

    def clean(self, t: Column) -> Column:
        return F.when(is_url(t), t)


@dataclass(frozen=True)
class BoundedInt(Rule):
    """A run of ``min_digits``..``max_digits`` ASCII digits worth ``lo``..``hi``."""

    min_digits: int = 1
    max_digits: int = 3
    lo: int = 0
    hi: int = 100
    output_type = IntegerType()

    def clean(self, t: Column) -> Column:
        # The shape check is the only regular expression; the cast (which
        # ignores a final line break) only runs on matching values.
        shape = t.rlike(rf"(?d)^[0-9]{{{self.min_digits},{self.max_digits}}}$")
        n = t.try_cast("int")
        return F.when(shape & n.between(self.lo, self.hi), n)

    def accepted_texts(self, most: int = 1000) -> list[str]:
        """Every trimmed text that the rule accepts, or none if there may be more than ``most``.

        Looking a text up among them is faster than parsing it."""
        lengths, numbers = range(self.min_digits, self.max_digits + 1), range(max(self.lo, 0), self.hi + 1)
        if 2 * len(lengths) * len(numbers) > most:
            return []
        texts = [f"{n:0{length}}" for length in lengths for n in numbers if n < 10**length]
        return texts + [f"{text}\n" for text in texts]


@dataclass(frozen=True)
class Integer(Rule):
    """An integer whose fraction is dropped, if it fits a signed 32-bit int.

    ``signed=True`` allows a leading ``+``/``-`` and whitespace on both sides;
    otherwise the value must start with a digit and only trailing whitespace is
    allowed.
    """

    signed: bool = False
    output_type = IntegerType()

    def clean(self, t: Column) -> Column:
        if self.signed:
            shape = r"(?d)^\s*[+-]?[0-9]+(?:\.[0-9]*)?\s*$"
        else:
            shape = r"(?d)^[0-9]+(?:\.[0-9]*)?\s*$"
        # Casting ignores surrounding whitespace; the text before the first
        # dot is the signed integer part.
        return F.when(t.rlike(shape), F.substring_index(t, ".", 1).try_cast("int"))


@dataclass(frozen=True)
class Date(Rule):
    """A date written like ``Jul 1, 2004``: English month abbreviation in any
    case, a 1-2 digit day, a comma and a 4-digit year 0001-9999.  Nothing may
    follow, not even a line break; impossible dates give NULL."""

    output_type = DateType()

    SHAPE = r"^[A-Za-z]{3} [0-9]{1,2}, (?!0000)[0-9]{4}\z"

    def clean(self, t: Column) -> Column:
        return F.when(t.rlike(self.SHAPE), F.try_to_date(t, "MMM d, yyyy"))


# "€", ASCII digits with at most one dot and at least one digit, then an
# optional upper-case unit.
MONEY_PATTERN = r"(?d)^€(?:[0-9]+\.?[0-9]*|\.[0-9]+)[KM]?$"


@dataclass(frozen=True)
class Money(Rule):
    """A euro amount converted to thousands (``unit="K"``) or millions (``"M"``).

    ``rounding="exact"`` reads the number as ``decimal(24,6)`` (half up; more
    than 18 integer digits are rejected), scales it exactly and rounds half up
    to 2 decimals, returned as double.  ``rounding="float32"`` reproduces 32-bit
    float arithmetic: parse to float, scale as double, narrow to float, round
    to 2 decimals, narrow to float again.
    """

    unit: str = "M"
    rounding: str = "exact"

    def __post_init__(self):
        if self.unit not in MONEY_FACTORS:
            raise ValueError(f"unit must be 'K' or 'M', not {self.unit!r}")
        if self.rounding not in ("exact", "float32"):
            raise ValueError(f"rounding must be 'exact' or 'float32', not {self.rounding!r}")

    @property
    def output_type(self) -> DataType:
        return FloatType() if self.rounding == "float32" else DoubleType()

    def clean(self, t: Column) -> Column:
        factors = MONEY_FACTORS[self.unit]
        # Once the shape matched, dropping the currency sign, the unit and a
        # final line break leaves the number.
        number = F.translate(t, "€KM\n", "")

        def by_unit(cast):
            return (
                F.when(t.contains("K"), cast(factors["K"]))
                .when(t.contains("M"), cast(factors["M"]))
                .otherwise(cast(factors[""]))
            )

        if self.rounding == "exact":
            n = number.try_cast("decimal(24,6)")
            factor = by_unit(lambda f: F.lit(Decimal(f)).cast("decimal(10,6)"))
            value = F.round(n * factor, 2).cast("double")
        else:
            n = number.try_cast("float").cast("double")
            scaled = (n * by_unit(lambda f: F.lit(float(f)))).cast("float").cast("double")
            value = F.round(scaled, 2).cast("float")
        return F.when(t.rlike(MONEY_PATTERN), value)


@dataclass(frozen=True)
class Category(Rule):
    """Keeps the value, in its original case, when its lower-case form is one
    of ``values``."""

    values: Sequence[str] = ()

    def __post_init__(self):
        # Rules are compared and hashed (columns sharing a rule share work),
        # so the values are kept as a tuple whatever sequence was given.
        object.__setattr__(self, "values", tuple(v.lower() for v in self.values))

    def clean(self, t: Column) -> Column:
        return F.when(F.lower(t).isin(*self.values), t)


@dataclass(frozen=True)
class DigitCode(Rule):
    """Keeps a code of ``min_len``..``max_len`` ASCII digits as text, leading
    zeros included."""

    min_len: int = 1
    max_len: int = 8

    def clean(self, t: Column) -> Column:
        return F.when(t.rlike(rf"(?d)^[0-9]{{{self.min_len},{self.max_len}}}$"), t)


@dataclass(frozen=True)
class Measure(Rule):
    """A decimal number directly followed by a lower-case ``unit`` (e.g. ``cm``),
    between ``lo`` and ``hi`` inclusive, rounded half up to 2 decimals.

    The range check is exact, before rounding: it compares the integer part and
    whether any fractional digit is non-zero, so no digit string is too long.
    """

    unit: str = "cm"
    lo: int = 120
    hi: int = 240
    output_type = DoubleType()

    def prepare(self, raw: Column) -> Column:
        """The number as text (digits and at most one dot), or NULL when the
        value is not a number directly followed by the unit."""
        t = trimmed(raw)
        shape = t.rlike(rf"(?d)^(?:[0-9]+\.?[0-9]*|\.[0-9]+){re.escape(self.unit)}$")
        return F.when(shape, F.translate(t, self.unit + "\n", ""))

    def clean(self, number: Column) -> Column:
        int_part = F.substring_index(number, ".", 1)
        frac = F.when(number.contains("."), F.substring_index(number, ".", -1)).otherwise(F.lit(""))
        whole = F.when(int_part == "", F.lit(0)).otherwise(int_part.try_cast("int"))
        frac_nonzero = F.translate(frac, "0", "") != ""
        in_range = (whole >= self.lo) & ((whole < self.hi) | ((whole == self.hi) & ~frac_nonzero))
        # Half-up rounding to 2 places only depends on the first 3 decimals.
        three = F.concat(whole.cast("string"), F.lit("."), F.rpad(frac, 3, "0"))
        value = F.round(three.try_cast("decimal(12,3)"), 2).cast("double")
        return F.when(in_range, value)


@dataclass(frozen=True)
class YearRange(Rule):
    """A year range like ``2004 ~ 2021``.

    The cleaned text drops every double quote and ASCII whitespace character.
    ``<name>_start`` and ``<name>_end`` are 1 January of the 1-4 digit year on
    each side of the only separator; year 0 and anything else give NULL, and
    the order of the two years is not checked.
    """

    separator: str = "~"
    can_reject = False

    def prepare(self, raw: Column) -> Column:
        """The compact text, shared by all three outputs."""
        return F.regexp_replace(trimmed(raw), r'["\s]', "")

    def clean(self, s: Column) -> Column:
        return s

    def derived(self, name: str, s: Column) -> dict[str, Column]:
        parts = F.split(s, re.escape(self.separator), -1)
        two = F.size(parts) == 2

        def first_of_january(year: Column) -> Column:
            y = F.when(two & year.rlike("^[0-9]{1,4}$"), year.try_cast("int"))
            return F.make_date(F.nullif(y, F.lit(0)), F.lit(1), F.lit(1))

        return {
            f"{name}_start": first_of_january(F.get(parts, 0)),
            f"{name}_end": first_of_january(F.get(parts, 1)),
        }


@dataclass(frozen=True)
class Custom(Rule):
    """A user-supplied rule: ``fn`` maps the trimmed column to the cleaned one."""

    fn: Callable[[Column], Column] | None = None
    result_type: DataType = StringType()
    can_reject_values: bool = True

    @property
    def output_type(self) -> DataType:
        return self.result_type

    @property
    def can_reject(self) -> bool:
        return self.can_reject_values

    def clean(self, t: Column) -> Column:
        return self.fn(t)


# The parameterised rules behind the player profile.
TRIM = Text()
URL = Url()
RATING = BoundedInt(1, 3, 0, 100)
STARS = BoundedInt(1, 1, 0, 5)
AGE = BoundedInt(2, 2, 16, 65)
TOTAL = Integer(signed=False)
INDEX = Integer(signed=True)
DATE = Date()
MONEY_THOUSANDS = Money("K")
MONEY_MILLIONS = Money("M")
MONEY_THOUSANDS_F32 = Money("K", "float32")
MONEY_MILLIONS_F32 = Money("M", "float32")
WORK_RATE = Category(values=WORK_RATES)
FOOT = Category(values=FEET)
POSITION = Category(values=POSITIONS)
VERSION = DigitCode(6, 6)
PLAYER_ID = DigitCode(1, 8)
HEIGHT = Measure("cm", 120, 240)
WEIGHT = Measure("kg", 40, 115)
CONTRACT = YearRange("~")
