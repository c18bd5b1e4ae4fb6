"""Passage removal against a plain Python version, and odd rows."""

import random

from colscrub.llm.line_dedup import deduplicated_lines, remove_repeated_lines

SCHEMA = "doc_id long, text string, lang string, start int, key string"


def expected(rows):
    """The same rule over (id, text) pairs in id order."""
    first, windows = {}, []
    for i, text in rows:
        lines = [k for k, x in enumerate(text.split("\n")) if x.strip(" \t\r\x0b\f")]
        parts = text.split("\n")
        for s in range(max(len(lines) - 2, min(len(lines), 1))):
            w = tuple(parts[k] for k in lines[s : s + 3])
            first.setdefault(w, (i, s))
            windows.append((i, w, s, lines[s : s + 3]))
    cut, cut_within, keep = set(), set(), set()
    for i, w, s, places in windows:
        if first[w] != (i, s):
            (cut_within if first[w][0] == i else cut).update((i, k) for k in places)
        elif sum(x[1] == w for x in windows) > 1:
            keep.update((i, k) for k in places)
    cut |= cut_within - keep
    return {i: "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in cut) for i, text in rows}


def test_matches_plain_version(spark):
    draw = random.Random(5)
    rows = [(i, "\n".join(draw.choice(["a", "b", "c", "", " ", "a b"]) for _ in range(draw.randrange(12)))) for i in range(60)]
    df = spark.createDataFrame([(i, t, "en", 1, "k") for i, t in rows], SCHEMA)
    out = remove_repeated_lines(df)
    assert out.columns == df.columns
    assert {r.doc_id: r.text for r in out.collect()} == expected(rows)


def test_odd_rows(spark):
    passage = "one\ntwo\nthree\nfour"
    rows = [(None, passage), (1, passage), (1, passage), (2, None), (3, ""), (4, "own\n" + passage + "\nend"), (5, "x\n" * 3000)]
    out = remove_repeated_lines(spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)).collect()
    texts = {}
    for r in out:
        texts.setdefault(r.doc_id, []).append(r.text)
    assert len(out) == len(rows)
    # A missing id comes last in the order, and repeated rows are one document.
    assert texts == {None: [""], 1: [passage] * 2, 2: [None], 3: [""], 4: ["own\nend"], 5: ["x\n" * 3]}
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_passage_in_a_text_that_is_copied_itself(spark):
    passage = "one\ntwo\nthree\nfour"
    around = f"a\nb\n{passage}\nc\nd"
    rows = [(1, passage), (2, around), (3, around)]
    out = remove_repeated_lines(spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA))
    assert {r.doc_id: r.text for r in out.collect()} == {1: passage, 2: "a\nb\nc\nd", 3: ""}


def test_copies_of_short_texts(spark):
    rows = [(1, "one line"), (2, "one line"), (3, "two\n\nlines"), (4, "two\nlines"), (5, "two"), (6, "one line\nmore"), (7, " ")]
    out = remove_repeated_lines(spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA))
    assert {r.doc_id: r.text for r in out.collect()} == dict(rows) | {2: "", 4: ""}


def test_no_python_in_plan(spark, small, capsys):
    deduplicated_lines(spark, small).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
