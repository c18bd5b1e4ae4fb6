"""CSV files held as text in a table: one row per uploaded file.

Uploads do not share one header: files hold all player columns or a subset
in any order, and some add columns of their own.  Each file is therefore
parsed against its own header.  Parsing runs inside the Spark tasks that hold
the file rows (``mapInPandas``, Arrow batches), with Python's C-implemented
``csv`` tokenizer; the parser maps each record onto the requested columns by
header name, so no join or shuffle is needed to line records up with their
header.  Everything after tokenizing - alignment checks, counting, cleaning -
is ordinary Spark.

Dialect: comma separated, ``"`` quoting with doubled quotes inside, line
breaks (LF or CRLF) inside quoted fields, a leading byte-order mark ignored,
blank lines skipped (in a file of one column they are records without a value).  An empty field is NULL and ``""`` is the empty string.
A record with fewer fields than the header is padded with NULL; extra fields
are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from colscrub.operators.suggestions import suggest_rules
from colscrub.operators.table import clean_table
from colscrub.plans.scratch import materialise
from colscrub.profiles import GENERIC_RULES, PLAYER_COLUMNS, PLAYERS
from colscrub.sources.tables import read_table

BOM = "\ufeff"
# Records per Arrow batch handed back to Spark; bounds the memory a large
# file needs while it is parsed.
BATCH_RECORDS = 4096


def _records_schema(columns: Sequence[str]) -> StructType:
    return StructType(
        [
            StructField("file_name", StringType()),
            StructField("record_no", LongType()),
            StructField("n_fields", IntegerType()),
            StructField("header_len", IntegerType()),
            StructField("header", ArrayType(StringType())),
        ]
        + [StructField(f"v{i}", StringType()) for i in range(len(columns))]
    )


def _tokenizer():
    """A function from a file's text to its records.  It pickles by value and needs only Python."""
    bom = BOM

    def tokenize(body):
        import csv
        import io
        import sys

        csv.field_size_limit(sys.maxsize)  # the default fails the job on one long field
        body = body.removeprefix(bom)
        yield from csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL)

    return tokenize


def _parser(columns: Sequence[str], name_col: str, body_col: str, batch_records: int = BATCH_RECORDS):
    """The per-partition parse function handed to ``mapInPandas``.

    It is self-contained (stdlib ``csv`` and pandas only) so that it pickles
    by value and the executors need nothing but Python and pandas.
    """
    width = len(columns)
    names = ["file_name", "record_no", "n_fields", "header_len", "header"] + [f"v{i}" for i in range(width)]
    tokenize = _tokenizer()

    def parse(batches):
        rows = []
        for batch in batches:
            for file_name, body in zip(batch[name_col], batch[body_col]):
                # A file without a header line still gets its header row
                # (with no names), so every file is reported.
                records = tokenize(body or "")
                header = ["" if h is None else h for h in next(filter(None, records), [])]
                # With one column a blank line is a record without a value.
                records = ([None] if not r else r for r in records) if len(header) == 1 else filter(None, records)
                position = {}
                for i, h in enumerate(header):
                    position.setdefault(h, i)
                picks = [position.get(c) for c in columns]
                rows.append((file_name, 0, len(header), len(header), header) + (None,) * width)
                for no, rec in enumerate(records, start=1):
                    n = len(rec)
                    values = tuple(rec[p] if p is not None and p < n else None for p in picks)
                    rows.append((file_name, no, n, len(header), None) + values)
                    if len(rows) >= batch_records:
                        yield pd.DataFrame.from_records(rows, columns=names)
                        rows = []
        if rows:
            yield pd.DataFrame.from_records(rows, columns=names)

    return parse


def csv_records(
    texts: DataFrame,
    columns: Sequence[str] = (),
    name_col: str = "file_name",
    body_col: str = "body",
) -> DataFrame:
    """Tokenize every file of ``texts`` (name in ``name_col``, text in
    ``body_col``): one row per record, the file's name as ``file_name``.

    Record 0 is the header (``header`` holds its names); data records are
    numbered from 1.  Each row carries ``n_fields`` and ``header_len``, and
    one string column ``v<i>`` per requested column name: the record's field
    under that header name (first occurrence), NULL if the file lacks the
    column or the record is too short.
    """
    columns = list(columns)
    source = texts.select(F.col(name_col), F.col(body_col))
    return source.mapInPandas(_parser(columns, name_col, body_col), _records_schema(columns))


def read_players_csv(texts: DataFrame, columns: Sequence[str] = PLAYER_COLUMNS) -> DataFrame:
    """The data records of every file as raw player rows: the ``columns`` as
    strings (NULL where a file lacks one) and the file's name."""
    records = csv_records(texts, columns)
    return records.where(F.col("record_no") > 0).select(
        *[F.col(f"v{i}").alias(c) for i, c in enumerate(columns)], F.col("file_name")
    )


def header_check(
    texts: DataFrame,
    known: Sequence[str] = PLAYER_COLUMNS,
    generic: Sequence[str] = tuple(GENERIC_RULES),
) -> DataFrame:
    """Per file: header names that match no known column or generic rule name
    (file order, repeats kept), how many known columns the header lacks, and
    the number of data records, short records and long records."""
    records = csv_records(texts)
    recognised = list(known) + [g for g in generic if g not in known]
    per_file = records.groupBy("file_name").agg(
        F.max_by("header", F.col("record_no") == 0).alias("header"),
        F.count_if(F.col("record_no") > 0).alias("records"),
        F.count_if((F.col("record_no") > 0) & (F.col("n_fields") < F.col("header_len"))).alias("short_records"),
        F.count_if((F.col("record_no") > 0) & (F.col("n_fields") > F.col("header_len"))).alias("long_records"),
    )
    known_arr = F.array(*[F.lit(c) for c in known])
    recognised_arr = F.array(*[F.lit(c) for c in recognised])
    present = F.array_distinct(F.filter("header", lambda h: F.array_contains(known_arr, h)))
    return per_file.select(
        "file_name",
        F.filter("header", lambda h: ~F.array_contains(recognised_arr, h)).alias("unknown_headers"),
        (F.lit(len(set(known))) - F.size(present)).cast("int").alias("missing_columns"),
        "records",
        "short_records",
        "long_records",
    )


def column_values(texts: DataFrame, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """Every distinct value under each header name of any file: ``file_name``, ``column_name``, ``value``
    and ``rows``.  Empty fields, quoted or not, and fields missing from short records are NULL.

    A header name without records gives one row with 0 ``rows``.  Values are counted while a
    file is parsed, at most ``BATCH_RECORDS`` records at a time."""
    tokenize = _tokenizer()

    def count(batches):
        for batch in batches:
            for file_name, body in zip(batch[name_col], batch[body_col]):
                records = tokenize(body or "")
                header = ["" if h is None else h for h in next(filter(None, records), [])]
                found = Counter(dict.fromkeys(((h, None) for h in header), 0))
                records = ([None] if not r else r for r in records) if len(header) == 1 else filter(None, records)
                for no, record in enumerate(records, start=1):
                    found.update((h, v or None) for h, v in zip_longest(header, record[: len(header)]))
                    if no % BATCH_RECORDS == 0:
                        yield pd.DataFrame([(file_name, *key, n) for key, n in found.items()], columns=names)
                        found.clear()
                yield pd.DataFrame([(file_name, *key, n) for key, n in found.items()], columns=names)

    names = ["file_name", "column_name", "value", "rows"]
    return texts.select(name_col, body_col).mapInPandas(count, "file_name string, column_name string, value string, rows long")


def read_csv_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_texts")


def header_check_query(spark: SparkSession, folder: str) -> DataFrame:
    """Header and record-shape report of every uploaded CSV file."""
    return header_check(read_csv_texts(spark, folder))


def read_players_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw player rows of every uploaded CSV file."""
    return read_players_csv(read_csv_texts(spark, folder))


def clean_uploads_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded CSV file parsed by its own header and cleaned by the
    player profile: one typed row per data record."""
    return clean_table(read_players_csv(read_csv_texts(spark, folder)), PLAYERS)


def suggested_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """For every header name of the uploaded files, the generic cleaning rule that fits its values."""
    values = materialise(column_values(read_csv_texts(spark, folder)), "column-values")
    files = values.groupBy("column_name").agg(F.count_distinct("file_name").alias("files"))
    return files.join(suggest_rules(values), "column_name").select("column_name", "files", "non_null", "rule", "accepted")
