"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from colscrub.plans.scratch import materialise as materialise

#: Rows handled at once inside a Python worker.  Arrow batches are cut to this
#: size, so that a worker holds few decoded texts at a time.
SLICE_ROWS = 500

_TEXT = "text to read"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and back quotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def hash128(*columns: Column) -> Column:
    """A 128-bit fingerprint, wide enough to stand for equality at any corpus size."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(7), *columns, F.lit(11)).alias("b"))


KEY_PARTS = ("no_id", "id", "print")


def document_key(df: DataFrame, doc_id: str, text: str) -> Column:
    """Identifies a document of ``df`` by id and text; never null, so that it can be joined on.
    Rows that repeat both are one document.  Ids that aren't numbers are compared as text."""
    number = isinstance(df.select(quoted(doc_id)).schema[0].dataType, NumericType)
    known = F.coalesce(quoted(doc_id), F.lit(0)) if number else F.coalesce(quoted(doc_id).cast("string"), F.lit(""))
    parts = (quoted(doc_id).isNull(), known, F.xxhash64(quoted(text)))
    return F.struct(*[part.alias(name) for name, part in zip(KEY_PARTS, parts, strict=True)])


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    result: str,
    function: Callable[[list[str | None]], dict[str, Sequence]],
) -> DataFrame:
    """Apply ``function`` to slices of a text column.

    ``function`` takes the texts of up to ``SLICE_ROWS`` rows and returns the
    values of each column of the ``result`` schema (DDL).  The output has the
    ``keep`` columns, then the result columns; a kept column with the name of a
    result column is replaced by it.
    """
    added = StructType.fromDDL(result)
    keep = [c for c in keep if c not in added.names]
    source = df.select(*[quoted(c) for c in keep], quoted(text).cast("string").alias(_TEXT))
    schema = StructType([*source.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                made = function(part.column(len(keep)).to_pylist())
                columns = [part.column(i) for i in range(len(keep))]
                columns += [pa.array(made[f.name], type=t) for f, t in zip(added.fields, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *added.names])

    return source.mapInArrow(run, schema)
