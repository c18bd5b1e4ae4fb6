"""Edge cases of every rule, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from colscrub.functions import rules as R

NL = "\n"


def run(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    out = df.select(rule.outputs("x", F.col("raw"))["x"].alias("x")).collect()
    return [r.x for r in out]


def check(spark, rule, accepted, rejected):
    inputs = list(accepted) + list(rejected)
    got = run(spark, rule, inputs)
    expected = list(accepted.values()) + [None] * len(rejected)
    assert dict(zip(inputs, got)) == dict(zip(inputs, expected))


def test_trim(spark, ansi):
    check(spark, R.TRIM, {"  A. Test ": "A. Test", "\tA\n": "\tA\n", "\u00a0A": "\u00a0A", "   ": ""}, [])
    assert run(spark, R.TRIM, [None]) == [None]


def test_url(spark, ansi):
    accepted = {
        "https://example.com/p/1?x=2": "https://example.com/p/1?x=2",
        " HTTP://EXAMPLE.COM ": "HTTP://EXAMPLE.COM",
        "http://localhost:8080": "http://localhost:8080",
        "http://999.999.999.999/": "http://999.999.999.999/",
        "https://example.com./": "https://example.com./",
        "https://example.com/#top": "https://example.com/#top",
        "https://example.com" + NL: "https://example.com" + NL,
    }
    rejected = [
        "https://example.com#top", "https://example.com?", "ftp://example.com", "example.com",
        "https://example.technology", "https://u:p@example.com", "https://example.com/a b",
        "http://-a.com", "http://[::1]/", "https://example.com\r", "",
    ]
    check(spark, R.URL, accepted, rejected)


def test_rating(spark, ansi):
    check(
        spark, R.RATING,
        {"0": 0, "100": 100, " 85 ": 85, "007": 7, "85" + NL: 85},
        ["101", "-1", "85+2", "85.0", "0085", "\t85", "", "85\r", None],
    )


def test_total(spark, ansi):
    check(
        spark, R.TOTAL,
        {"429": 429, "0": 0, "99999": 99999, "12.7": 12, "12.": 12, "12 \t": 12},
        ["429+3", "12abc", "1e3", "1,234", "-5", "2147483648", ".5", ""],
    )


def test_date(spark, ansi):
    check(
        spark, R.DATE,
        {"Jul 1, 2004": dt.date(2004, 7, 1), " jUL 01, 2004 ": dt.date(2004, 7, 1), "Feb 29, 2020": dt.date(2020, 2, 29)},
        ["Feb 30, 2020", "July 1, 2004", "Jul 1, 04", "Jul 1,2004", "Jul 1, 2004" + NL, "2004-07-01", "N/A",
         "Jan 1, 0000", "Jan 0, 2004"],
    )


def test_money_millions(spark, ansi):
    check(
        spark, R.MONEY_MILLIONS,
        {"€67.5M": 67.5, "€500K": 0.5, "€500": 0.0, "€0": 0.0, "€125K": 0.13, "€525K": 0.53,
         "€975K": 0.98, "€5000": 0.01, "€5M" + NL: 5.0},
        ["€1.2.3M", "€.", "€5m", "$5M", "€1,000", "€-5M", "€1B", "EUR 5M", "€1000000000000000000M"],
    )


def test_money_thousands(spark, ansi):
    check(
        spark, R.MONEY_THOUSANDS,
        {"€560K": 560.0, "€500": 0.5, "€1.1M": 1100.0, "€0": 0.0, "€.5K": 0.5, "€5.K": 5.0},
        ["560K", "$5M", "€1,000", "€5m", "€1.2.3M", "€.", "€-5M"],
    )


def test_money_float32(spark, ansi):
    got = dict(zip(["€525K", "€975K", "€5000", "€67.5M"],
                   run(spark, R.MONEY_MILLIONS_F32, ["€525K", "€975K", "€5000", "€67.5M"])))
    assert got["€525K"] == pytest.approx(0.52, abs=1e-6)
    assert got["€975K"] == pytest.approx(0.98, abs=1e-6)
    assert got["€5000"] == 0.0
    assert got["€67.5M"] == pytest.approx(67.5, abs=1e-6)


def test_float32_differs_from_exact_on_48_amounts(spark):
    """Of the amounts 0K..999K in millions, 48 round differently in 32-bit floats."""
    values = [f"€{i}K" for i in range(1000)]
    exact = run(spark, R.MONEY_MILLIONS, values)
    f32 = run(spark, R.MONEY_MILLIONS_F32, values)
    differ = [v for v, e, f in zip(values, exact, f32) if round(e, 2) != round(f, 2)]
    assert len(differ) == 48 and "€525K" in differ


def test_stars(spark, ansi):
    check(spark, R.STARS, {"0": 0, "5": 5, " 3 ": 3}, ["6", "05", "4 ★", "", "\t4"])


def test_categories(spark, ansi):
    check(spark, R.FOOT, {"Left": "Left", " RIGHT ": "RIGHT"}, ["Both", "R", ""])
    check(spark, R.POSITION, {"ST": "ST", "gk": "gk", "LCB": "LCB", " CAM ": "CAM"}, ["SW", "ST CF", ""])
    check(spark, R.WORK_RATE, {"High": "High", "medium": "medium", " Low": "Low"}, ["High/Low", "N/A", ""])


def test_index(spark, ansi):
    check(
        spark, R.INDEX,
        {" 7 ": 7, "-5": -5, "+5": 5, "12.7": 12, "12.0": 12, "\t3\t": 3, "-2147483648": -2147483648},
        [".5", "n/a", "", "12abc", "2147483648"],
    )


def test_digit_codes(spark, ansi):
    check(spark, R.VERSION, {"210024": "210024", "000001": "000001", "260001" + NL: "260001" + NL},
          ["21002", "2100245", "v260001", "26 0001"])
    check(spark, R.PLAYER_ID, {"158023": "158023", "00000042": "00000042"}, ["123456789", "12a", "x123", "123.0"])


def test_age(spark, ansi):
    check(spark, R.AGE, {"16": 16, "65": 65, " 27 ": 27}, ["15", "66", "9", "016", "27.0", ""])


def test_height_weight(spark, ansi):
    check(
        spark, R.HEIGHT,
        {"170cm": 170.0, "120cm": 120.0, "240cm": 240.0, "170.456cm": 170.46, "170.cm": 170.0,
         "0170cm": 170.0, "240.000cm": 240.0, "170.005cm": 170.01},
        ["119.99cm", "241cm", "170 cm", "170CM", "5'7\"", "1.7.0cm", "240.0000000000000000000001cm",
         "119.9999999999999999999999cm", "cm", ".cm"],
    )
    check(spark, R.WEIGHT, {"72kg": 72.0, "40kg": 40.0, "115kg": 115.0, "72.5kg": 72.5},
          ["39kg", "116kg", "159lbs", "72 kg"])


def contract(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    outs = R.CONTRACT.outputs("team_contract", F.col("raw"))
    rows = df.select(*[e.alias(n) for n, e in outs.items()]).collect()
    return {v: tuple(r) for v, r in zip(values, rows)}


def test_year_range(spark, ansi):
    d = dt.date
    expected = {
        "2004 ~ 2021": ("2004~2021", d(2004, 1, 1), d(2021, 1, 1)),
        '\n"2018 ~ 2022"\r\n': ("2018~2022", d(2018, 1, 1), d(2022, 1, 1)),
        "2004 ~": ("2004~", d(2004, 1, 1), None),
        "~ 2021": ("~2021", None, d(2021, 1, 1)),
        "Free": ("Free", None, None),
        "Jun 30, 2021 On Loan": ("Jun30,2021OnLoan", None, None),
        "2004~2010~2021": ("2004~2010~2021", None, None),
        "2021 ~ 2004": ("2021~2004", d(2021, 1, 1), d(2004, 1, 1)),
        "21 ~ 22": ("21~22", d(21, 1, 1), d(22, 1, 1)),
        "2004 ~ 999999": ("2004~999999", d(2004, 1, 1), None),
        "0 ~ 2021": ("0~2021", None, d(2021, 1, 1)),
        "   ": ("", None, None),
        "2021 - 2025": ("2021-2025", None, None),
        "\u00a02021 ~ 2025": ("\u00a02021~2025", None, d(2025, 1, 1)),
        None: (None, None, None),
    }
    assert contract(spark, list(expected)) == expected


def test_category_from_any_sequence_is_hashable(spark):
    rule = R.Category(values=["Left", "RIGHT"])
    assert rule == R.FOOT and hash(rule) == hash(R.FOOT)
    check(spark, rule, {"left": "left", "Right": "Right"}, ["both"])
