"""Benchmark questions, verbatim and with other values, and documents that hold none."""

import random

from colscrub.llm.decontamination import find_benchmark_items, remove_contaminated

ITEM = "Anna has 12 apples and gives 5 of them to her brother Tom before they walk 3 miles home together."
OTHER = "Maria has 40 apples and gives 7 of them to her brother Paul before they walk 9 kilometers home together."
MIXED = "Maria has 40 apples and gives 7 of them to her brother Paul. " * 2


def test_items_in_documents(spark):
    items = spark.createDataFrame([(1, ITEM), (2, "tiny item"), (3, None), (4, "five plain words of text"), (None, "A B C D E F G H I J")], "item_id long, text string")
    texts = {
        1: "intro words " + ITEM + " more words",
        2: "before\n" + OTHER.replace("kilometers", "yards") + "\nafter",
        3: "Anna has apples. They walk home together with her brother and talk of many other things on the way.",
        4: "here are Five plain words of text.",
        5: None,
        6: "",
        7: "LOUD WORDS " * 50,
        8: "tiny item",
    }
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, ITEM, None), (1, texts[1], "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, item string")
    found = {(None if r.key.no_id else r.key.id, r.item) for r in find_benchmark_items(df, items).collect()}
    assert found == {(1, 1), (2, 1), (None, 1), (4, 4), (8, 2)}
    left = remove_contaminated(df, items)
    assert left.columns == df.columns and sorted(r.doc_id for r in left.collect()) == [3, 5, 6, 7, 8]  # two words are no reason to drop a document
    assert remove_contaminated(df, items.limit(0)).count() == len(rows)
    assert find_benchmark_items(df.limit(0), items).count() == 0


def test_placeholders_must_be_filled_consistently(spark):
    item = "the box of Ann holds 4 red balls and 4 blue balls while the bag holds 4 green balls"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = [(1, item.replace("4", "9")), (2, item.replace("4", "9", 1).replace("4", "8", 1))]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert [r.key.id for r in found] == [1]


def test_text_in_another_case(spark):
    item = "The river rises in the hills and runs south. It passes two old mills. Then it meets the sea near a small harbour."
    items = spark.createDataFrame([(1, item), (2, ITEM)], "item_id long, text string")
    docs = [
        (1, item.lower()),
        (2, "so they say: " + item.lower() + " and so on"),
        (3, item.replace("It", "it")),
        (4, item.lower().replace("river", "road").replace("two", "no").replace("meets", "leaves")),
        (5, "Notice: " + item.upper()),
        (6, ITEM.upper()),
        (7, ITEM.lower()),
    ]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.key.id, r.item) for r in found) == [(1, 1), (2, 1), (3, 1), (5, 1), (6, 2), (7, 2)]


def test_items_of_values_or_few_words(spark):
    texts = {1: "12 30 42 54 = 7 8 15 23 31", 2: "Ada Ben Cleo Dan Eve Finn Gus Hal Ida Jon", 3: "Name three primes"}
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    docs = [(i, f"so: {t} ok") for i, t in texts.items()] + [(4, "13 31 44 57 = 6 9 15 24 33"), (5, "Kim Lea Max Ned Ola Pia Quin Ron Sue Tom"), (6, "name two primes")]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.key.id, r.item) for r in found) == [(1, 1), (2, 2), (3, 3)]


def test_numbers_in_words(spark):
    item = "A farmer has twelve goats and sells five of them, then buys three sheep at the market near the river."
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    other = item.replace("twelve", "ninety").replace("five", "7").replace("three", "eleven")
    found = find_benchmark_items(spark.createDataFrame([(1, other), (2, "five goats and twelve sheep")], "doc_id long, text string"), items)
    assert [r.key.id for r in found.collect()] == [1]


def test_a_prompt_that_items_and_documents_share(spark):
    """Made-up questions behind one prompt; a document with the prompt alone, or with another question, holds none."""
    prompt = "Read the question below with care and then write down only the final answer as a plain word."
    draw = random.Random(3)
    question = lambda: " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(30))
    questions = [question() for _ in range(400)]
    items = spark.createDataFrame([(i, f"{prompt} {q}") for i, q in enumerate(questions)], "item_id long, text string")
    docs = [(i, f"{prompt} {questions[i] if i < 10 else question()}") for i in range(400)]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert sorted((r.key.id, r.item) for r in found.collect()) == [(i, i) for i in range(10)]
