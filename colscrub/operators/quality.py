"""Data-quality reports over a cleaned feed.

A cell is *rejected* when its raw value is not NULL but its cleaned value is
NULL.  The reports below count and list rejects without materialising the
cleaned table: each evaluates the rules inside its own scan, so the cleaning
expressions fuse with the (map-side, partial) aggregation.  Per-column
reports work on narrow chunks of columns, one union branch per chunk, each
reading only its own Parquet columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscrub.functions.rules import BoundedInt, Custom, Rule
from colscrub.operators.table import col, positional, row_print
from colscrub.operators.value_counts import by_column, raw_value_counts
from colscrub.profiles import PLAYER_PROFILE


# Columns per narrow chunk in the per-column reports.
CHUNK_COLUMNS = 8

# Bits that mark repeated keys: 8 MB, however many keys there are.
KEY_BITS = 2**26


def chunks(items: list, size: int = CHUNK_COLUMNS) -> list[list]:
    return [items[i: i + size] for i in range(0, len(items), size)]


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _bound(df: DataFrame, profile: Mapping[str, Rule]):
    """(name, key, rule) for each input column that has a rule, plus the
    positional frame."""
    names, keys, work = positional(df)
    bound = [(n, k, profile[n]) for n, k in zip(names, keys) if n in profile]
    return bound, names, keys, work


def rejected(raw: Column, rule: Rule) -> Column:
    """True when ``rule`` turns a non-NULL ``raw`` value into NULL."""
    if not rule.can_reject:
        return F.lit(False)
    return raw.isNotNull() & rule.clean(rule.prepare(raw)).isNull()


def _rejected_cells(cells: list[Column], rule: Rule) -> Column:
    """How many of a row's ``cells`` the rule rejects."""
    if len(cells) == 1 or isinstance(rule, Custom):  # a custom rule may call Python, which arrays can't
        return reduce(lambda a, b: a + b, [rejected(c, rule).cast("int") for c in cells])
    texts = rule.accepted_texts() if isinstance(rule, BoundedInt) else []

    def is_rejected(raw: Column) -> Column:
        return raw.isNotNull() & ~rule.prepare(raw).isin(texts) if texts else rejected(raw, rule)

    return F.size(F.filter(F.array(*[c.cast("string") for c in cells]), is_rejected))


def reject_count_aggregates(
    df: DataFrame, profile: Mapping[str, Rule] = PLAYER_PROFILE
) -> tuple[DataFrame, list[Column], list[tuple[str, list[tuple[str, str]]]]]:
    """The pieces of a per-column reject count: the positional frame, the
    aggregate expressions (``rows`` and two counters per column) and the
    layout that turns the one aggregated row into one row per column."""
    bound, _, _, work = _bound(df, profile)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for _, key, rule in bound:
        raw = F.col(key)
        aggs.append(F.count_if(raw.isNull()).alias(f"{key}_nulls"))
        aggs.append(F.count_if(rejected(raw, rule)).alias(f"{key}_rejected"))
    fields = [
        (name, [("rows", "rows"), ("raw_nulls", f"{key}_nulls"), ("rejected", f"{key}_rejected")])
        for name, key, _ in bound
    ]
    return work, aggs, fields


def columns_to_rows(one_row: DataFrame, fields: list[tuple[str, list[tuple[str, str]]]]) -> DataFrame:
    """Turn a one-row frame of per-column results into one row per column.

    ``fields`` is ``[(column name, [(output name, source column), ...]), ...]``.
    """
    structs = [
        F.struct(F.lit(name).alias("column_name"), *[F.col(src).alias(out) for out, src in outs])
        for name, outs in fields
    ]
    return one_row.select(F.inline(F.array(*structs)))


def reject_counts_by_column(df: DataFrame, profile: Mapping[str, Rule] = PLAYER_PROFILE) -> DataFrame:
    """Per column with a rule: ``rows`` (all rows), ``raw_nulls`` and ``rejected``.

    The columns are counted in narrow chunks, each a global aggregation over
    only its own columns: a columnar scan reads every column once overall,
    each task folds its rows into two counters per column, and the generated
    code of every stage stays small enough to be compiled to machine code.
    """
    bound = [c for c in df.columns if c in profile]
    parts = []
    for chunk in chunks(bound):
        work, aggs, fields = reject_count_aggregates(df.select(*[col(c) for c in chunk]), profile)
        parts.append(columns_to_rows(work.agg(*aggs), fields))
    return union_all(parts)


def reject_rate_by_file(
    df: DataFrame, profile: Mapping[str, Rule] = PLAYER_PROFILE, file_column: str = "file_name"
) -> DataFrame:
    """Per feed file: ``rows``, ``rows_with_reject`` and ``rejected_cells``.

    Each row's reject count is computed in the scan; the per-file aggregation
    is partial on the map side, so a file holding a third of the rows still
    ships one partial row per task.  Cells under the same rule are checked as one
    array: an expression for each of many columns makes a method too long for
    Java to compile.
    """
    bound, names, keys, work = _bound(df, profile)
    file_key = keys[names.index(file_column)]
    sharing: dict[Rule, list[Column]] = {}
    for _, key, rule in bound:
        if rule.can_reject:
            sharing.setdefault(rule, []).append(F.col(key))
    n = reduce(lambda a, b: a + b, [_rejected_cells(cells, rule) for rule, cells in sharing.items()], F.lit(0))
    per_row = work.select(F.col(file_key).alias(file_column), n.alias("n"))
    return per_row.groupBy(file_column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("n") > 0).alias("rows_with_reject"),
        F.sum(F.col("n").cast("bigint")).alias("rejected_cells"),
    )


def rejected_value_counts(df: DataFrame, profile: Mapping[str, Rule] = PLAYER_PROFILE) -> DataFrame:
    """``(column_name, raw, rows)`` for every distinct rejected raw value.

    Rejected cells are unpivoted chunk by chunk (see
    :func:`reject_counts_by_column`) and counted with one hash aggregation,
    partial on the map side.
    """
    bound = [c for c in df.columns if c in profile and profile[c].can_reject]
    parts = []
    for chunk in chunks(bound):
        sub, _, _, work = _bound(df.select(*[col(c) for c in chunk]), profile)
        picked = work.select(
            *[F.when(rejected(F.col(key), rule), F.col(key)).alias(key) for _, key, rule in sub]
        )
        keys = [key for _, key, _ in sub]
        name_of = F.create_map(*[x for name, key, _ in sub for x in (F.lit(key), F.lit(name))])
        long = picked.unpivot(ids=[], values=keys, variableColumnName="key", valueColumnName="raw")
        parts.append(
            long.where(F.col("raw").isNotNull()).select(name_of[F.col("key")].alias("column_name"), "raw")
        )
    return union_all(parts).groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("rows"))


def top_rejected_values(
    df: DataFrame, profile: Mapping[str, Rule] = PLAYER_PROFILE, k: int = 10
) -> DataFrame:
    """Per column, the ``k`` most frequent rejected raw values.

    Ranked by rows descending, then raw ascending (code-point order), with
    ranks 1..k.  The rank filter becomes a window group limit: every map task
    keeps only its own top ``k`` per column before the shuffle, so no column's
    full list of rejected values ever meets in one task.
    """
    counts = rejected_value_counts(df, profile)
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("raw").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "column_name", F.col("rank").cast("int").alias("rank"), "raw", "rows"
    )


def repeated_ids_per_version(
    clean: DataFrame,
    id_column: str = "id",
    version_column: str = "update_version",
    file_column: str = "file_name",
) -> DataFrame:
    """Keys ``(id, version)`` held by more than one cleaned row.

    ``rows`` counts every row, ``distinct_rows`` distinct rows over all
    cleaned columns but the file name (NULL equal to NULL), ``files`` distinct
    files.  The distinct counts aggregate first on ``(key, row)`` and
    ``(key, file)``, which spreads a hot key over many tasks before the final,
    per-key merge of small partial counts.

    Repeated keys are found first, from the two key columns alone.  Each marks a bit in
    maps that are small enough for every task to hold, so nearly only their rows are
    cleaned, and a short print of each is shuffled in place of the row.
    """
    row_cols = [c for c in clean.columns if c != file_column]
    keyed = clean.where(col(id_column).isNotNull() & col(version_column).isNotNull())
    key = [col(id_column), col(version_column)]
    bit = F.pmod(F.xxhash64(*key), F.lit(KEY_BITS))
    repeated = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(bit.alias("bit"))
    marks = F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("key marks")
    maps = repeated.groupBy(F.bitmap_bucket_number("bit").alias("key bucket")).agg(marks)
    place = F.bitmap_bit_position(bit)
    byte = F.substring(col("key marks"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    return (
        keyed.join(F.broadcast(maps), (F.bitmap_bucket_number(bit) == col("key bucket")) & marked, "left_semi")
        .select(*key, row_print(row_cols).alias("row print"), col(file_column).alias("row file"))
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(col("row print")).alias("distinct_rows"),
            F.count_distinct(col("row file")).alias("files"),
        )
        .where(F.col("rows") > 1)  # another key may share the bit of a repeated one
    )


def money_rounding_differences(
    df: DataFrame, exact: Mapping[str, Rule], float32: Mapping[str, Rule]
) -> DataFrame:
    """Distinct raw amounts whose exact and 32-bit float results are both
    non-NULL and differ as 2-decimal amounts."""
    counts = raw_value_counts(df, exact)
    cn = F.col("column_name")
    raw = F.col("raw")
    e = by_column(cn, exact, lambda r: r.clean(r.prepare(raw)).cast(r.output_type))
    f = by_column(cn, float32, lambda r: r.clean(r.prepare(raw)).cast(r.output_type))
    out = counts.select("column_name", "raw", e.alias("exact"), f.alias("float32"), "rows")
    differ = F.col("exact").cast("decimal(38,2)") != F.col("float32").cast("decimal(38,2)")
    return out.where(F.col("exact").isNotNull() & F.col("float32").isNotNull() & differ)

