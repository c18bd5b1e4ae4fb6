"""CSV sources and sinks, and the CSV cleaning job."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import io
import os

import pytest
from pyspark.sql import functions as F
from colscrub.plans import queries
from colscrub.sources.csv_texts import header_check, read_players_csv
from oracle_compare import rows

# A made-up upload: quotes, a doubled quote, a comma and a line break inside
# quoted fields, a short record and a column without a rule.
SMALL_CSV = (
    "index,full_name,age,value,wage,joined,team_contract,note\n"
    '0,"  Ana ""Rocket"" Test ",27,€67.5M,€560K,"Jul 1, 2004","\n'
    '2004 ~ 2021", keep me\n'
    '1,"Test, Bo",15,€500K,€500,N/A,Free,\n'
    "2,Cy Test,30\n"
)


def write(folder, name, text, newline="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))
    return path


# Made-up uploads for the text-table parser: a byte-order mark, CRLF, a
# subset of columns in another order, unknown and case-shifted headers, a
# dotted header, a header-only file, short and long records, no final line
# break, "" for an empty string.
UPLOADS = [
    ("full.csv", "\ufeffindex,full_name,age,value\r\n0,Ana,27,€1M\r\n1,\"Bo\r\nB\",30,\"\"\r\n"),
    ("subset.csv", "age,Age,def,a.b,price,index\n31,x,y,z,€2K,7\n32\n33,1,2,3,4,5,6"),
    ("empty.csv", "index,full_name,note\n"),
    ("quoted.csv", '"index","full_name"\n"5","Cy ""C"" Test"\n'),
    ("blank.csv", ""),
]


@pytest.fixture
def uploads(spark):
    return spark.createDataFrame(UPLOADS, "file_name string, body string")


def test_header_check(uploads):
    got = {r.file_name: r for r in header_check(uploads).collect()}
    assert set(got) == {f for f, _ in UPLOADS}
    full, subset, empty, quoted = got["full.csv"], got["subset.csv"], got["empty.csv"], got["quoted.csv"]
    assert (full.unknown_headers, full.missing_columns, full.records, full.short_records, full.long_records) == ([], 75, 2, 0, 0)
    assert (subset.unknown_headers, subset.missing_columns, subset.records) == (["Age", "def", "a.b"], 77, 3)
    assert (subset.short_records, subset.long_records) == (1, 1)
    assert (empty.unknown_headers, empty.missing_columns, empty.records) == (["note"], 77, 0)
    assert (quoted.missing_columns, quoted.records) == (77, 1)
    blank = got["blank.csv"]
    assert (blank.unknown_headers, blank.missing_columns, blank.records) == ([], 79, 0)


def test_read_players_csv(uploads):
    out = read_players_csv(uploads)
    got = {(r.file_name, r["index"]): r for r in out.collect()}
    assert len(got) == 6
    assert got[("full.csv", "0")].full_name == "Ana" and got[("full.csv", "0")].value == "€1M"
    assert got[("full.csv", "1")].full_name == "Bo\r\nB" and got[("full.csv", "1")].value == ""
    assert got[("subset.csv", "7")].age == "31" and got[("subset.csv", "7")].full_name is None
    assert got[("subset.csv", "5")].age == "33"
    assert got[("quoted.csv", "5")].full_name == 'Cy "C" Test'
    short = [r for r in out.collect() if r.file_name == "subset.csv" and r.age == "32"]
    assert len(short) == 1 and short[0]["index"] is None


def test_uploads_shape_matches_parsed_records(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts = spark.read.parquet(f"{folder}/csv_texts.parquet")
    report = header_check(texts)
    parsed = read_players_csv(texts).groupBy("file_name").count()
    joined = report.join(parsed, "file_name", "left").select(
        "records", F.coalesce("count", F.lit(0)).alias("parsed")
    )
    assert all(r.records == r.parsed for r in joined.collect())
    assert report.count() == texts.count()


def brute_force_records(texts):
    """Records of every file mapped onto the player columns, by plain Python."""
    import csv
    import io

    from colscrub.profiles import PLAYER_COLUMNS

    out = []
    for file_name, body in texts:
        body = body[1:] if body.startswith("\ufeff") else body
        records = [r for r in csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL) if r]
        if not records:
            continue
        header = ["" if h is None else h for h in records[0]]
        for rec in records[1:]:
            row = []
            for c in PLAYER_COLUMNS:
                i = header.index(c) if c in header else None
                row.append(rec[i] if i is not None and i < len(rec) else None)
            out.append(tuple(row) + (file_name,))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_read_players_csv_against_plain_python(spark, data_root, which):
    texts = spark.read.parquet(f"{data_root / which}/csv_texts.parquet")
    want = brute_force_records([(r.file_name, r.body) for r in texts.collect()])
    got = read_players_csv(texts).collect()
    assert rows(got) == rows(want)


def test_clean_uploads_cleans_every_record(spark, data_root):
    from colscrub.sources.csv_texts import clean_uploads_query, read_players_csv_query

    folder = str(data_root / "sf0.01")
    cleaned = clean_uploads_query(spark, folder)
    assert cleaned.count() == read_players_csv_query(spark, folder).count()
    assert len(cleaned.columns) == 82 and cleaned.schema["age"].dataType.typeName() == "integer"


def test_repeated_header_names(spark):
    # Made-up upload whose header repeats a player column and an unknown name.
    texts = spark.createDataFrame(
        [("dup.csv", "index,note,index,note,age\n1,a,2,b,30\n")], "file_name string, body string"
    )
    report = header_check(texts).first()
    assert report.unknown_headers == ["note", "note"] and report.missing_columns == 77
    row = read_players_csv(texts).first()
    assert row["index"] == "1" and row.age == "30"


def test_suggested_rules(spark, data_root):
    """Against the files read by plain Python, with every rule applied value by value."""
    from collections import Counter

    from colscrub.operators.suggestions import CANDIDATES
    from colscrub.operators.value_counts import rule_value_counts
    from colscrub.profiles import GENERIC_RULES
    from colscrub.sources.csv_texts import suggested_rules_query

    folder = str(data_root / "odd")
    files, values = Counter(), {}
    for r in spark.read.parquet(f"{folder}/csv_texts.parquet").collect():
        records = [x for x in csv.reader(io.StringIO(r.body.removeprefix("\ufeff"), newline="")) if x]
        header = records[0] if records else []
        files.update(set(header))
        for i, name in enumerate(header):
            values.setdefault(name, Counter()).update(x[i] for x in records[1:] if i < len(x) and x[i])
    every = spark.createDataFrame([(v,) for v in {v for c in values.values() for v in c}], "raw string")
    accepted = {n: {r.raw for r in rule_value_counts(every, {"raw": GENERIC_RULES[n]}).where("cleaned is not null").collect()} for n in CANDIDATES}
    want = {}
    for name, counts in values.items():
        total = sum(counts.values())
        by_rule = {n: sum(c for v, c in counts.items() if v in accepted[n]) for n in CANDIDATES}
        rule = next((n for n in CANDIDATES if total and by_rule[n] >= 0.9 * total), None)
        want[name] = (files[name], total, rule, by_rule.get(rule, 0))
    got = {r.column_name: tuple(r)[1:] for r in suggested_rules_query(spark, folder).collect()}
    assert got == want and {r for _, _, r, _ in want.values()} >= {"performance", "trim", "url"}


def test_column_values_of_short_and_repeated_columns(spark):
    from colscrub.sources.csv_texts import column_values

    # Made-up upload with a repeated name, a short record, an extra field and an empty string.
    texts = spark.createDataFrame([("x.csv", 'a,b,a\n1,2,3,4\n1,""\n'), ("y.csv", "c\n"), ("z.csv", "")], "file_name string, body string")
    assert sorted((tuple(r) for r in column_values(texts).where("rows > 0 or column_name = 'c'").collect()), key=str) == [
        ("x.csv", "a", "1", 2), ("x.csv", "a", "3", 1), ("x.csv", "a", None, 1), ("x.csv", "b", "2", 1), ("x.csv", "b", None, 1), ("y.csv", "c", None, 0),
    ]
