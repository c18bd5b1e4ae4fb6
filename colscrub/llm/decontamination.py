"""Finding benchmark questions in a corpus, with changed numbers, names and units too.

Windows of eight words of the corpus are joined with those of the benchmark by hash,
in two forms.  The lower-cased words find verbatim text in any letter case.  The
template words find text with other values: numbers in digits or words, units after the
form of a measure, and capitalised words become typed placeholders, and other words their
lower case.  Two checks follow on the matched places.  The words must really be
equal in that form, and placeholders must be filled consistently: at one alignment,
each value of the benchmark text always stands for the same value in the document.
A document holds an item if the windows found in either form make up a large enough
share of the item's windows.

Items may share a prompt, which is then in many documents.  So a document and an item only
meet through the item's rarest windows: so many that one of them must be in a document
that holds the needed share.

Template windows with more placeholders than plain words, or of fewer than
``SHORTEST`` words, match almost anything.  Such windows are found by their
lower-cased words only.  Items shorter than a window count as one window of their
own length, so an item of one word is found in every text with that word.  Null and
empty texts match nothing.  Rows that repeat both id and text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colscrub.llm.common import KEY_PARTS, document_key, materialise, quoted, read_table

WINDOW = 8
#: Words that a window needs for its placeholders to be used.
SHORTEST = 5
#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.5
#: Benchmark windows are sent to every executor up to this number; beyond it both sides are shuffled.
MOST_SENT = 1_000_000

PUNCTUATION = ".,;:!?\"'()[]{}"
UNITS = (
    "mm cm m km mg g kg t ml l s min h w kw v a hz inch inches foot feet yard yards mile miles ounce ounces pound pounds "
    "gram grams kilogram kilograms meter meters metre metres kilometer kilometers kilometre kilometres liter liters litre litres "
    "second seconds minute minutes hour hours day days week weeks month months year years percent dollar dollars euro euros cent cents"
).split()


NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen half twice"
).split()


def words(text: Column) -> Column:
    """The words of a text without punctuation."""
    plain = F.translate(F.coalesce(text, F.lit("")), PUNCTUATION, "")
    return F.filter(F.split(plain, r"[ \t\n\r\x0B\f]+"), lambda w: w != "")


def template(word: Column) -> Column:
    """A word with numbers, names and units replaced by placeholders."""
    lower = F.lower(word)
    first = F.substring(word, 1, 1)
    return (
        F.when(first.between("0", "9") | (first.isin(*"+-$€£") & F.substring(word, 2, 1).between("0", "9")), F.lit("<number>"))
        .when(lower.isin(*NUMBER_WORDS), F.lit("<number>"))
        .when(first != F.substring(lower, 1, 1), F.lit("<name>"))
        .when(lower.isin(*[u for u in UNITS if len(u) > 1]), F.lit("<unit>"))
        .otherwise(lower)
    )


def _windows(hashes: Column, length: int) -> Column:
    """A hash for each window of ``length`` hashed words, by start."""
    starts = F.sequence(F.lit(1), F.size(hashes) - length + 1)
    return F.transform(F.when(F.size(hashes) >= length, starts), lambda i: F.xxhash64(F.slice(hashes, i, length)))


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The windows of each item, once as lower-cased words (``exact``) and, if ``usable``, once as template words:
    ``item``, ``item_start``, ``length``, ``window``, its words and their form, and ``n_usable`` and ``n_windows`` of the item."""
    templates = F.transform("item_words", template)
    placeholders = F.size(F.filter("templates", lambda t: t.startswith("<")))
    rows = (
        items.select(quoted(item_id).alias("item"), words(quoted(text)).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
        .select("item", "length", "words", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("item_start"))
        .select("item", "length", "item_start", F.slice("words", F.col("item_start") + 1, F.col("length")).alias("item_words"))
        .distinct()
        .withColumn("templates", templates)
        .withColumn("usable", (F.col("length") >= SHORTEST) & (2 * placeholders <= F.col("length")))
    )
    sizes = rows.groupBy(F.col("item").alias("of")).agg(
        F.count_distinct(F.when(F.col("usable"), F.col("item_start"))).alias("n_usable"),
        F.count_distinct(F.struct("item_start", "usable")).alias("n_windows"),
    )
    forms = F.array(
        F.struct(F.lit(True).alias("exact"), F.transform("item_words", F.lower).alias("item_form")),
        F.struct(F.lit(False).alias("exact"), F.col("templates").alias("item_form")),
    )
    return (
        rows.withColumn("form", F.explode(forms))
        .select("item", "length", "item_start", "item_words", "usable", "form.*")
        .where(F.col("exact") | F.col("usable"))
        .withColumn("window", F.xxhash64(F.transform("item_form", lambda w: F.xxhash64(w))))
        .join(sizes, F.col("item").eqNullSafe(F.col("of")))
        .drop("of")
    )


def leading_windows(known: DataFrame, least_share: float) -> DataFrame:
    """The rarest windows of each item, of which a document with ``least_share`` of the item's usable
    windows, or of all, holds at least one: ``exact``, ``length``, ``window`` and ``item``."""
    common = known.groupBy("exact", "window").agg(F.count_distinct("item").alias("items"))
    starts = known.join(common, ["exact", "window"]).groupBy("item", "item_start", "usable").agg(F.max("items").alias("items"))
    rarest = lambda *by: F.row_number().over(Window.partitionBy("item", *by).orderBy("items", "item_start"))
    size = lambda *by: F.count("*").over(Window.partitionBy("item", *by))
    needed = lambda n: F.floor((1 - least_share) * n + 1e-9) + 1
    leads = starts.select(
        F.col("item").alias("of"), F.col("item_start").alias("at"), "usable",
        (rarest() <= needed(size())).alias("of_all"), (F.col("usable") & (rarest("usable") <= needed(size("usable")))).alias("of_usable"),
    ).where("of_all or of_usable")
    same = F.col("item").eqNullSafe(F.col("of")) & (F.col("item_start") == F.col("at"))
    return known.join(leads.drop("usable"), same, "left_semi").select("exact", "length", "window", "item").distinct()


def find_benchmark_items(df: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", least_share: float = LEAST_SHARE) -> DataFrame:
    """One row for each document and item it holds: the parts of ``document_key`` in ``key``,
    ``item``, and ``n_found`` of ``n_windows`` windows, counted over the item's usable windows or over all, whichever share is larger."""
    known = materialise(benchmark_windows(items), "benchmark-windows")
    hashes = known.select("window").distinct()
    kinds = sorted((r.exact, r.length) for r in known.select("exact", "length").distinct().collect())
    if hashes.count() <= MOST_SENT:
        hashes = F.broadcast(hashes)
    found = F.array(
        *[
            F.struct(F.lit(exact).alias("exact"), F.lit(n).alias("length"), _windows(F.col("lowered" if exact else "templates"), n).alias("windows"))
            for exact, n in kinds or [(True, WINDOW)]
        ]
    )
    places = (
        df.select(document_key(df, doc_id, text).alias("key"), words(quoted(text)).alias("words"))
        .select(
            "key",
            F.transform("words", lambda w: F.xxhash64(template(w))).alias("templates"),
            F.transform("words", lambda w: F.xxhash64(F.lower(w))).alias("lowered"),
        )
        .select("key", F.explode(found).alias("found"))
        .select("key", "found.exact", "found.length", F.posexplode("found.windows").alias("start", "window"))
        .join(hashes, "window")
        .groupBy("key")
        .agg(F.collect_set(F.struct("exact", "length", "start", "window")).alias("places"))
    )
    # Back to the texts of the documents with a match, for the words at the matched places.
    places = places.select(*[F.col(f"key.{part}").alias(f"key {part}") for part in KEY_PARTS], "places")
    rows = df.select(document_key(df, doc_id, text).alias("key"), quoted(text).alias("text"))
    same = [F.col(f"key.{part}") == F.col(f"key {part}") for part in KEY_PARTS]
    held = materialise(
        rows.join(places, same[0] & same[1] & same[2])
        .select("key", words(F.col("text")).alias("words"), "places")
        .select("key", "words", F.explode("places").alias("place"))
        .select("key", "place.*", F.slice("words", F.col("place.start") + 1, F.col("place.length")).alias("words")),
        "benchmark-places",
    )
    pairs = held.join(leading_windows(known, least_share), ["exact", "length", "window"]).select("key", F.col("item").alias("met")).distinct()
    matched = (
        pairs.join(known, F.col("met").eqNullSafe(F.col("item")))
        .join(held, ["key", "exact", "length", "window"])
        .where(F.when(F.col("exact"), F.transform("words", F.lower)).otherwise(F.transform("words", template)) == F.col("item_form"))
    )
    slots = F.filter(
        F.zip_with("item_words", "words", lambda a, b: F.struct(F.lower(a).alias("item"), F.lower(b).alias("document"), template(a).alias("type"))),
        lambda s: s.type.startswith("<"),
    )
    filled = F.array_distinct(F.flatten(F.collect_set(slots)))
    aligned = (
        matched.groupBy("key", "item", "n_usable", "n_windows", "exact", (F.col("start") - F.col("item_start")).alias("shift"))
        .agg(filled.alias("filled"), F.collect_set(F.struct("item_start", "usable")).alias("item_places"))
        .where(F.col("exact") | (F.size("filled") == F.size(F.array_distinct(F.transform("filled", lambda s: F.struct(s.item, s.type))))))
    )
    of = lambda n, total: F.when(total > 0, F.struct((n / total).alias("share"), n.alias("n_found"), total.alias("n_windows")))
    all_places = F.array_distinct(F.flatten(F.collect_list("item_places")))
    usable_places = F.size(F.array_distinct(F.transform(F.filter("all_places", lambda p: p.usable), lambda p: p.item_start)))
    return (
        aligned.groupBy("key", "item", "n_usable", "n_windows")
        .agg(all_places.alias("all_places"))
        .select("key", "item", F.greatest(of(usable_places, F.col("n_usable")), of(F.size("all_places"), F.col("n_windows"))).alias("best"))
        .where(F.col("best.share") >= least_share)
        .select("key", "item", "best.n_found", "best.n_windows")
    )


def remove_contaminated(df: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = SHORTEST) -> DataFrame:
    """``df`` without the documents that hold a benchmark item of at least ``least_words`` words.

    Shorter items occur in documents that have nothing to do with them."""
    items = items.where(F.size(words(F.col("text"))) >= least_words)
    found = materialise(find_benchmark_items(df, items, doc_id, text).select("key").distinct(), "contaminated")
    found = found.select(*[F.col(f"key.{part}").alias(f"key {part}") for part in KEY_PARTS])
    key = document_key(df, doc_id, text)
    same = [key[part] == F.col(f"key {part}") for part in KEY_PARTS]
    return df.join(found, same[0] & same[1] & same[2], "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it found."""
    found = find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    doc_id = F.when(~F.col("key.no_id"), F.col("key.id")).alias("doc_id")
    return found.select(doc_id, F.col("item").alias("item_id"), "n_found", "n_windows", (F.col("n_found") / F.col("n_windows")).alias("share"))
