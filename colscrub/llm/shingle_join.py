"""Near-duplicate documents by an exact Jaccard join on word shingles.

A document is the set of its five-word shingles (with fewer words, the whole
sequence), after lower-casing A-Z.  Two documents link if their sets have a
Jaccard similarity of 75 % or more; documents without words link with nothing.

1. Documents with equal sets form one class and are handled as one.
2. All shingles get one global order, the rarest first, by a sketch of fixed size
   that counts every document.  Linked sets share a shingle among the first
   quarter of either set (plus one), so only those shingles pair up classes.
3. For each candidate pair the order is cut into fragments (vertical
   partitioning).  The overlap in each fragment is counted by itself, and the sums
   decide exactly.

Large groups of near copies must not give all pairs.  So first each class is
compared with one other class per shared shingle, and what links becomes a
component.  Then only pairs that share a shingle but are in different components
are compared.  No link between components is lost, and a link inside one changes
nothing.

Fingerprints of 64 bits name the classes: among a billion different sets, two share
a name with a chance of 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscrub.llm.common import SLICE_ROWS, map_texts, materialise, quoted, read_table
from colscrub.operators.components import connected_components

WORDS = 5
PERCENT = 75
FRAGMENTS = 4
SKETCH_BITS = 20
SKETCH_PARTS = 64
#: Keys are sent to every executor up to this number; beyond it both sides are shuffled.
MOST_SENT = 1_000_000

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def _mix(x: np.ndarray, factor: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """The set of a text as ascending 64-bit hashes."""
    words = (text or "").encode().lower().split()
    n = len(words)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=n)
    size = min(n, WORDS)
    if not size:
        return hashes
    total = np.full(n - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += hashes[k : n - size + 1 + k] * _MULTIPLIERS[k]
    return np.unique(_mix(total, 0xFF51AFD7ED558CCD))


def shingle_sketch(df: DataFrame, text: str) -> np.ndarray:
    """Counts of documents by the first bits of their shingles' hashes, over all documents."""
    width = 1 << SKETCH_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, task = np.zeros(width, dtype=np.int64), 0
        for batch in batches:
            for value in batch.column(0):
                places = (shingles(value.as_py()) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
                np.add.at(counts, places, 1)
                task += len(places)
        parts = [p.tobytes() for p in counts.reshape(SKETCH_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_PARTS)), pa.array([task % 997] * SKETCH_PARTS), pa.array(parts)], names=["part", "some", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width // SKETCH_PARTS, dtype=np.int64)
        for batch in batches:
            for value in batch.column("counts"):
                total += np.frombuffer(value.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([0]), pa.array([total.tobytes()])], names=["part", "some", "counts"])

    schema = "part long, some long, counts binary"
    # In two steps, so that no task adds up the counts of all others.
    sums = df.select(quoted(text)).mapInArrow(count, schema).groupBy("part", "some").applyInArrow(add, schema).groupBy("part").applyInArrow(add, schema)
    out = np.zeros((SKETCH_PARTS, width // SKETCH_PARTS), dtype=np.int64)
    for row in sums.collect():
        out[row.part] = np.frombuffer(row.counts, dtype=np.int64)
    return out.ravel()


def _name(tokens: np.ndarray) -> int:
    """The fingerprint of a set, the same whatever the order."""
    return int(_mix(tokens, 0xC4CEB9FE1A85EC53).sum(dtype=np.uint64).astype(np.int64))


def shingle_sets(df: DataFrame, keep: list[str], text: str) -> DataFrame:
    """The ``keep`` columns with ``node`` (name of the class), ``n_shingles`` and ``first`` (its rarest shingles)."""
    sketch = df.sparkSession.sparkContext.broadcast(shingle_sketch(df, text))

    def run(texts):
        made = {"node": [], "n_shingles": [], "first": []}
        for value in texts:
            tokens = shingles(value)
            n = len(tokens)
            rarest = np.argsort(sketch.value[(tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], kind="stable")
            made["node"].append(_name(tokens) if n else None)
            made["n_shingles"].append(n)
            made["first"].append((tokens[rarest[: n + (PERCENT * n // -100) + 1 if n else 0]] >> np.uint64(16)).astype(np.int64))
        return made

    return map_texts(df, text, keep, "node long, n_shingles long, first array<long>", run)


def _sent(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MOST_SENT else df


def verified(pairs: DataFrame, df: DataFrame, nodes: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Of ``pairs`` (a, b, n_a, n_b) those that link, by overlaps counted per fragment."""
    pairs = materialise(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    ids = materialise(nodes.join(wanted, "node", "left_semi").select(F.col("doc_id").alias("one id")).distinct(), "ids")
    rows = df.select(quoted(doc_id).alias("id"), quoted(text).alias("text")).join(_sent(ids), F.col("id").eqNullSafe(F.col("one id")), "left_semi")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                names, places, parts = [], [], []
                for value in batch.column(0).slice(start, SLICE_ROWS):
                    tokens = shingles(value.as_py())
                    if len(tokens):
                        edges = np.searchsorted(tokens >> np.uint64(32), np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**32 // FRAGMENTS))
                        names += [_name(tokens)] * FRAGMENTS
                        places += range(FRAGMENTS)
                        parts += [p.astype(np.int64) for p in np.split(tokens, edges)]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(places, pa.int32()), pa.array(parts, pa.list_(pa.int64()))], names=["node", "fragment", "tokens"])

    fragments = rows.select("text").mapInArrow(cut, "node long, fragment int, tokens array<long>").groupBy("node", "fragment").agg(F.any_value("tokens").alias("tokens"))
    side = lambda name: fragments.select(F.col("node").alias(name), "fragment", F.col("tokens").alias(f"tokens_{name}"))
    both = pairs.withColumn("fragment", F.explode(F.array(*map(F.lit, range(FRAGMENTS))))).join(side("a"), ["a", "fragment"]).join(side("b"), ["b", "fragment"])
    shared = both.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("shared"))
    sums = shared.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return materialise(sums.where(100 * F.col("shared") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"), "links")


def _close(pairs: DataFrame) -> DataFrame:
    """Pairs of classes that may link, each once, for members ``a`` and ``b`` of a shingle's group.

    If the shingle is the first that two sets share, the overlap is at most one more
    than what follows it in either.  Pairs of very different size fail this too.
    """
    after = lambda side: F.col(f"{side}.n") - F.col(f"{side}.place")
    possible = (100 + PERCENT) * F.least(after("a"), after("b")) >= PERCENT * (F.col("a.n") + F.col("b.n"))
    ordered = pairs.where(possible & (F.col("a.node") != F.col("b.node"))).select(
        F.when(F.col("a.node") > F.col("b.node"), F.struct("a", "b")).otherwise(F.struct(F.col("b").alias("a"), F.col("a").alias("b"))).alias("pair")
    )
    return ordered.select("pair.*").select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")).distinct()


def similar_documents(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``df``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links.

    A row without words is its own component.  Rows without an id take part in
    links but name no component; one linked only with such rows has none.
    """
    rows = df.select(quoted(doc_id).alias("doc_id"), quoted(text).alias("text"))
    sets = materialise(shingle_sets(rows, ["doc_id"], "text"), "sets")
    used = sets.where("node is not null")
    nodes = materialise(used.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "classes")
    # Copies repeat the shingles of their class; they are summed up in the grouping.
    tokens = used.select(F.posexplode("first").alias("place", "token"), "node", F.col("n_shingles").alias("n"))
    member = ("place", "n", "node")
    groups = materialise(
        tokens.groupBy("token").agg(F.count("*").alias("size"), F.min(F.struct(*member)).alias("low"), F.max(F.struct(*member)).alias("high")).where("low.node <> high.node"), "shared"
    )
    # Groups of two are one pair.  In larger ones each member is first compared with the one that has
    # the fewest rarer shingles before this one: a text from which the others were copied has none of its own.
    larger = groups.where("size > 2")
    members = materialise(tokens.join(_sent(larger.select("token")), "token").distinct(), "members")
    twos = groups.where("size = 2").select(F.col("high").alias("a"), F.col("low").alias("b"))
    stars = members.join(larger, "token").select(F.struct(*member).alias("a"), F.col("low").alias("b"))
    links = verified(_close(twos.union(stars)), rows, nodes, "doc_id", "text")
    roots = materialise(connected_components(links), "roots")

    # What shares a shingle across components is still open.
    placed = materialise(members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    counts = placed.groupBy("token", "root").agg(F.count("*").alias("size"))
    main = counts.groupBy("token").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1")
    mixed = placed.join(main, "token")
    # The smaller set of a pair must hold the rest of the overlap after the first shared shingle, so that shingle
    # is among its first seventh.  Letters made from one form share later ones only and never meet.
    early = mixed.where((100 + PERCENT) * F.col("place") <= (100 - PERCENT) * F.col("n"))
    side = lambda some, name: some.select("token", F.struct(*member).alias(name), F.col("root").alias(f"root_{name}"))
    open_pairs = [
        side(early.where("root <> main"), "a").join(side(mixed, "b"), "token"),
        side(early.where("root = main"), "a").join(side(mixed.where("root <> main"), "b"), "token"),
    ]
    pairs = open_pairs[0].union(open_pairs[1]).where("root_a <> root_b and a.n <= b.n").select("a", "b")
    more = verified(_close(pairs), rows, nodes, "doc_id", "text")
    if not more.isEmpty():
        roots = materialise(connected_components(links.union(more)), "roots")

    classes = nodes.select("node", F.col("doc_id").alias("lowest")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = classes.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = classes.join(names, "root").select("node", "component_id")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return sets.select("doc_id", "n_shingles", "node").join(named, "node", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def remove_similar(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one document of each component, the one with the smallest id.

    Of rows that repeat both id and text one stays.  Rows without an id stay.
    """
    found = materialise(similar_documents(df, doc_id, text), "components")
    extra = found.where("doc_id <> component_id").select(F.col("doc_id").alias("extra id")).distinct()
    left = df.join(extra, quoted(doc_id) == F.col("extra id"), "left_anti")
    repeated = found.groupBy(F.col("doc_id").alias("extra id")).count().where("count > 1 and `extra id` is not null").drop("count")
    if repeated.isEmpty():
        return left
    again = quoted(doc_id) == F.col("extra id")
    return left.join(repeated, again, "left_anti").union(left.join(repeated, again, "left_semi").dropDuplicates([doc_id, text]))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar_documents(read_table(spark, folder, "documents"))
