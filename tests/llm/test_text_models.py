"""Language identification, quality rules and the learned quality score on small made-up texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from colscrub.llm.language_id import UNDETERMINED, encode, identify_languages, learn_languages, letter_classes, parse_table, suffix_automaton
from colscrub.llm.quality_model import document_quality, document_statistics, isotonic, learn_quality, score_quality
from colscrub.llm.quality_rules import LineRules, apply_quality_rules, judge, repeated_window_words

EN = "the cat sat on the mat and then the dog went to the park with another friend of theirs "
DE = "der hund und die katze gingen durch den wald und schliefen dann unter einem großen baum "


def test_automaton_phrases_match_longest_substrings():
    learned, text = "abracadabra", "cadabrabracadab"
    classes, width = letter_classes([learned])
    table = parse_table(suffix_automaton(encode(learned, classes).tolist()), width)
    state = phrases = 0
    for c in encode(text, classes):
        move = int(table[state + c])
        phrases, state = phrases + (move & 1), move >> 1
    expected, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in learned:
            end += 1
        expected, at = expected + (end < len(text)), end
    assert phrases == expected


def test_languages(spark):
    rows = [(i, EN[i:] + str(i), "en") for i in range(20)] + [(30 + i, DE[i:] + str(i), "de") for i in range(20)]
    model = learn_languages(spark.createDataFrame([*rows, (99, None, "fr"), (98, "text", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    new = [(1, "The dog sat with the cat", "en"), (1, "die katze und der Hund", "de"), (2, None, "und"), (3, "12 !? 34", "und"), (None, EN * 5000, "en"), (5, "", "und"), (6, "漢字", None)]
    df = spark.createDataFrame([(i, t, 2.5) for i, t, _ in new], "doc_id long, text string, score double")
    out = identify_languages(df, model, ["doc_id", "score", "text"]).collect()
    for row, (_, text, language) in zip(out, new, strict=True):
        assert row.text == text and 0 <= row.score <= 1
        assert language is None or row.lang_pred == language
    nothing = learn_languages(df.limit(0).withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in identify_languages(df, nothing, []).collect()} == {UNDETERMINED}


def test_repeated_windows():
    assert repeated_window_words([]) == repeated_window_words([b"a", b"b", b"c"]) == 0
    assert repeated_window_words(b"a b c x a b c".split()) == 6
    assert repeated_window_words([b"a"] * 5) == 5


@pytest.mark.parametrize(
    ("text", "kept"),
    [
        (EN * 4, False),  # the same windows again and again
        (" ".join(f"word{i}" for i in range(80)) + ".", True),
        ("\n".join(f"menu{i} | entry{i} | page{i} |" for i in range(30)), False),
        (" ".join(f"LOUD{i}!!" for i in range(80)), False),
        ("too short.", False),
        (None, False),
    ],
)
def test_verdicts(text, kept):
    assert judge(text, LineRules())[6] is kept


def test_rule_counts(spark):
    text = "one two x\n\none two x\r\n#&é"
    row = apply_quality_rules(spark.createDataFrame([(None, text, 4)], "doc_id long, text string, n_words int"), ["doc_id", "n_words"]).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (5, 19, 2, 0, 0)
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0


def test_isotonic():
    assert isotonic(np.ones(5), np.array([0.0, 0.5, 0.25, 1.0, 0.5])).tolist() == [0, 0.375, 0.375, 0.75, 0.75]


def test_quality_on_held_out_rows(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).join(labels, "doc_id").where("held_out").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([[(g > b) + (g == b) / 2 for b in bad] for g in good]) > 0.95


def test_quality_of_odd_rows(spark):
    stats = document_statistics(spark.createDataFrame([(None, None, "x"), (1, "", None), (1, "a " * 200_000, "x")], "doc_id long, text string, score string"), ["doc_id"])
    assert [r.score for r in score_quality(stats, learn_quality(stats.limit(0).withColumn("label", F.lit(1.0))), ["doc_id"]).collect()] == [0.5] * 3
    model = learn_quality(stats.withColumn("label", F.lit(1.0)))
    assert all(0 <= r.score <= 1 for r in score_quality(stats, model, ["doc_id"]).collect())
