"""Data-quality reports against brute-force pandas versions over the same
rows, plus the laws each report promises."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from colscrub import Custom, clean_table
from colscrub.functions.rules import AGE, RATING, STARS, TOTAL
from colscrub.operators import quality
from colscrub.plans import queries
from colscrub.profiles import PLAYER_COLUMNS

FOLDERS = ["small", "odd"]


@pytest.fixture(scope="module")
def frames(spark, small, odd):
    out = {}
    for name, folder in (("small", small), ("odd", odd)):
        raw = queries.player_rows(spark, folder)
        out[name] = (folder, raw.toPandas(), clean_table(raw).toPandas())
    return out


def rejected_mask(raw: pd.DataFrame, clean: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({c: raw[c].notna() & clean[c].isna() for c in PLAYER_COLUMNS})


@pytest.mark.parametrize("which", FOLDERS)
def test_reject_counts_by_column(spark, frames, which):
    folder, raw, clean = frames[which]
    got = queries.reject_counts_by_column(spark, folder).toPandas().set_index("column_name")
    rej = rejected_mask(raw, clean)
    assert list(got.index) == list(PLAYER_COLUMNS)
    for c in PLAYER_COLUMNS:
        assert got.loc[c, "rows"] == len(raw)
        assert got.loc[c, "raw_nulls"] == raw[c].isna().sum()
        assert got.loc[c, "rejected"] == rej[c].sum()
    assert (got.raw_nulls + got.rejected <= got.rows).all()
    for c in ("full_name", "short_name", "team_name", "team_contract"):
        assert got.loc[c, "rejected"] == 0


@pytest.mark.parametrize("which", FOLDERS)
def test_reject_rate_by_file(spark, frames, which):
    folder, raw, clean = frames[which]
    got = queries.reject_rate_by_file(spark, folder).toPandas().set_index("file_name").sort_index()
    per_row = rejected_mask(raw, clean).sum(axis=1)
    want = pd.DataFrame({"file_name": raw.file_name, "n": per_row}).groupby("file_name").agg(
        rows=("n", "size"), rows_with_reject=("n", lambda s: (s > 0).sum()), rejected_cells=("n", "sum")
    )
    assert got[["rows", "rows_with_reject", "rejected_cells"]].astype("int64").equals(want.astype("int64"))
    by_column = queries.reject_counts_by_column(spark, folder).toPandas()
    assert got.rejected_cells.sum() == by_column.rejected.sum()


def test_reject_rate_by_file_checks_columns_under_one_rule_together(spark, capsys):
    def checks(columns: int) -> int:
        names = [f"total_{i}" for i in range(columns)]
        rows = spark.createDataFrame([("a.csv", *["7"] * columns)], ["file_name", *names])
        quality.reject_rate_by_file(rows, dict.fromkeys(names, TOTAL)).explain()
        return capsys.readouterr().out.count("RLIKE")

    assert 0 < checks(9) == checks(2)


def test_reject_rate_by_file_takes_custom_python_rules_and_numbers(spark):
    short = Custom(F.udf(lambda text: text if text and len(text) < 3 else None))
    rows = spark.createDataFrame([("a.csv", "xx", "xxx", 7, "101"), ("a.csv", None, "x", 7, "7\n")], ["file_name", "a", "b", "c", "d"])
    got = quality.reject_rate_by_file(rows, {"a": short, "b": short, "c": RATING, "d": RATING}).first()
    assert (got.rows, got.rows_with_reject, got.rejected_cells) == (2, 1, 2)


@pytest.mark.parametrize("rule", [RATING, STARS, AGE])
def test_accepted_texts_are_those_that_the_rule_keeps(spark, rule):
    texts = [f"{n:0{length}}{end}" for length in range(1, 5) for n in range(120) for end in ("", "\n", "\n\n", "\r", ".0")]
    rows = spark.createDataFrame([(t,) for t in {*texts, "", "+5", "-1", "\t5"}], ["text"])
    kept = rows.where(rule.clean(F.col("text")).isNotNull())
    assert {r.text for r in kept.collect()} == set(rule.accepted_texts())


@pytest.mark.parametrize("which", FOLDERS)
def test_top_rejected_values(spark, frames, which):
    folder, raw, clean = frames[which]
    got = queries.top_rejected_values(spark, folder).toPandas()
    rej = rejected_mask(raw, clean)
    want = []
    for c in PLAYER_COLUMNS:
        counts = raw.loc[rej[c], c].value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))[:10]
        want += [(c, i + 1, v, n) for i, (v, n) in enumerate(ranked)]
    got_rows = sorted(map(tuple, got[["column_name", "rank", "raw", "rows"]].itertuples(index=False)))
    assert got_rows == sorted(want)


@pytest.mark.parametrize("which", FOLDERS)
def test_column_profile(spark, frames, which):
    folder, _, clean = frames[which]
    got = queries.column_profile(spark, folder).toPandas().set_index("column_name")
    cols = [c for c in clean.columns if c != "file_name"]
    assert sorted(got.index) == sorted(cols) and len(cols) == 81
    for c in cols:
        s = clean[c]
        assert got.loc[c, "non_null"] == s.notna().sum()
        assert got.loc[c, "non_null"] + got.loc[c, "nulls"] == len(clean)
        values = s.dropna()
        assert got.loc[c, "distinct_values"] == values.map(str).nunique() or got.loc[c, "distinct_values"] == values.nunique()
        if pd.api.types.is_numeric_dtype(s) and len(values):
            assert got.loc[c, "min_number"] == pytest.approx(values.min())
            assert got.loc[c, "max_number"] == pytest.approx(values.max())
        elif c in ("joined", "loan_date_end", "team_contract_start", "team_contract_end") and len(values):
            assert got.loc[c, "min_date"] == values.min() and got.loc[c, "max_date"] == values.max()
        else:
            assert pd.isna(got.loc[c, "min_number"])


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_column_profile_within_bounds(spark, frames, which):
    folder, _, clean = frames[which]
    got = queries.approx_column_profile(spark, folder).toPandas().set_index("column_name")
    assert len(got) == 63
    for c, row in got.iterrows():
        values = np.sort(clean[c].dropna().astype(float).to_numpy())
        exact = len(np.unique(values))
        assert abs(row.approx_distinct - exact) <= 0.05 * exact
        if len(values) == 0:
            assert pd.isna(row.approx_median)
            continue
        assert row.approx_median in set(values)
        lo = np.searchsorted(values, row.approx_median, "left")
        hi = np.searchsorted(values, row.approx_median, "right") - 1
        middle = (len(values) - 1) / 2
        assert min(abs(lo - middle), abs(hi - middle)) <= 0.01 * len(values) or lo <= middle <= hi


@pytest.mark.parametrize("which", FOLDERS)
def test_repeated_ids_per_version(spark, frames, which):
    folder, _, clean = frames[which]
    got = queries.repeated_ids_per_version(spark, folder).toPandas()
    keyed = clean[clean.id.notna() & clean.update_version.notna()]
    row_cols = [c for c in clean.columns if c != "file_name"]
    as_text = keyed[row_cols].astype(str)
    want = []
    for (i, v), g in keyed.groupby(["id", "update_version"]):
        if len(g) > 1:
            distinct = len(as_text.loc[g.index].drop_duplicates())
            want.append((i, v, len(g), distinct, g.file_name.nunique()))
    got_rows = sorted(map(tuple, got[["id", "update_version", "rows", "distinct_rows", "files"]].itertuples(index=False)))
    assert got_rows == sorted(want)


def test_repeated_ids_without_shuffling_whole_rows(spark, monkeypatch, capsys):
    rows = [("1", "a", "x", "f"), ("1", "a", None, "g"), ("1", "a", "x", "g"), ("1", "b", "x", "f"), ("2", "a", "x", "f"), (None, "a", "x", "f")]
    table = spark.createDataFrame(rows, "id string, update_version string, name string, file_name string")
    monkeypatch.setattr(quality, "KEY_BITS", 1)  # all keys share a bit
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.repeated_ids_per_version(table)
        assert [tuple(row) for row in found.collect()] == [("1", "a", 3, 2, 2)]
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out


def exact_amount(t: str, unit: str):
    factors = {"K": {"": "0.001", "K": "1", "M": "1000"}, "M": {"": "0.000001", "K": "0.001", "M": "1"}}[unit]
    suffix = t[-1] if t[-1] in "KM" else ""
    n = Decimal(t[1:len(t) - len(suffix)]).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return float((n * Decimal(factors[suffix])).quantize(Decimal("0.01"), ROUND_HALF_UP))


def float32_amount(t: str, unit: str):
    factors = {"K": {"": 0.001, "K": 1.0, "M": 1000.0}, "M": {"": 0.000001, "K": 0.001, "M": 1.0}}[unit]
    suffix = t[-1] if t[-1] in "KM" else ""
    x = float(np.float32(float(np.float32(t[1:len(t) - len(suffix)])) * factors[suffix]))
    rounded = float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    return float(np.float32(rounded))


@pytest.mark.parametrize("which", FOLDERS)
def test_money_rounding_differences(spark, frames, which):
    import re

    folder, raw, _ = frames[which]
    got = queries.money_rounding_differences(spark, folder).toPandas()
    shape = re.compile(r"^€([0-9]+\.?[0-9]*|\.[0-9]+)([KM]?)\n?\Z")
    want = []
    for c, unit in (("value", "M"), ("release_clause", "M"), ("wage", "K")):
        counts = raw[c].value_counts()
        for v, n in counts.items():
            t = v.strip(" ")
            if not shape.match(t):
                continue
            t = t.rstrip("\n")
            e, f = exact_amount(t, unit), float32_amount(t, unit)
            if Decimal(repr(e)).quantize(Decimal("0.01")) != Decimal(repr(f)).quantize(Decimal("0.01"), ROUND_HALF_UP):
                want.append((c, v, n))
    assert sorted(map(tuple, got[["column_name", "raw", "rows"]].itertuples(index=False))) == sorted(want)
    if which == "small":
        assert (got.exact != got.float32.astype(float).round(2)).all()
