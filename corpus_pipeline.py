"""From raw documents to tokens: the stages of the corpus pipeline.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscrub.llm.common import materialise, read_table
from colscrub.llm.decontamination import remove_contaminated
from colscrub.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from colscrub.llm.line_dedup import remove_repeated_lines
from colscrub.llm.piece_transducer import default_model, encode_texts
from colscrub.llm.shingle_join import remove_similar


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is null or has no letter, and label those without a label.

    If no row has a label to learn from, the others stay, labelled as undetermined."""
    held = {c: f"column {i}" for i, c in enumerate(docs.columns)}  # so that no column has the name of a result
    found = identify_languages(docs.toDF(*held.values()), learn_languages(docs), list(held.values()), held["text"])
    found = found.where((F.col("lang_pred") != UNDETERMINED) | F.col(held["text"]).rlike(r"\p{L}"))
    return found.withColumn(held["lang"], F.coalesce(held["lang"], "lang_pred")).select(*held.values()).toDF(*held)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of passages; a document that was all copies stays, with an empty text."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return remove_similar(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of what is left, with the columns that describe each document."""
    return encode_texts(docs, default_model(), [c for c in docs.columns if c != "text"])


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_passages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_copies),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each writes its result for the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
