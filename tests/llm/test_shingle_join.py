"""Components of the shingle join against all pairs compared by brute force."""

import random
from itertools import combinations

import pytest

from colscrub.llm.shingle_join import remove_similar, similar_documents


def expected(rows):
    """Component of each row, over plain sets of word tuples."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low[find(i)] = min(low.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), low[find(i)]) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, seed):
    draw = random.Random(seed)
    shared = " ".join(draw.choice("abcdefgh") * 3 for _ in range(40))
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "two words"), (1004, "Two WORDS"), (1005, "two words"), (1004, "Two WORDS")]
    for k in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([8, 30, 80]))]
        for _ in range(draw.choice([1, 2, 9])):
            words = list(base)
            for _ in range(draw.randrange(0, 4)):
                words[draw.randrange(len(words))] = f"n{draw.randrange(9999)}"
            rows.append((draw.randrange(10**6) * 50 + len(rows), " ".join(words) + (" " + shared if k % 3 == 0 else "")))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    assert sorted(tuple(r) for r in similar_documents(df).collect()) == expected(rows)
    left = remove_similar(df)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({c for _, _, c in expected(rows)})


def test_odd_rows(spark):
    text = "one two three four five six seven"
    df = spark.createDataFrame([(None, text), (5, text), (5, "other text"), (None, None), (None, "alone")], "doc_id long, text string")
    rows = [tuple(r) for r in similar_documents(df).collect()]
    assert sorted(rows, key=str) == sorted([(None, 3, 5), (5, 3, 5), (5, 1, 5), (None, 0, None), (None, 1, None)], key=str)
    assert similar_documents(df.limit(0)).count() == 0


def test_letters_from_one_form(spark):
    """Made-up letters that share most of their text: some enough to link, most not."""
    draw = random.Random(8)
    form = [f"f{i}" for i in range(80)]
    own = lambda n: [f"o{draw.randrange(10**9)}" for _ in range(n)]
    rows = [(i, " ".join(form + own(draw.choice([4, 9, 12, 13, 14, 20, 25])))) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in similar_documents(df).collect()) == expected(rows)
