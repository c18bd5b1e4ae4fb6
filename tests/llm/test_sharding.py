"""Shards fit their limit, split no more than needed, and cover every row."""

from colscrub.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, shard int, bits string, depth int, prefix string"


def shards(spark, rows, limit):
    df = spark.createDataFrame([(i, t, 1, "x", i, "p") for i, t in rows], SCHEMA)
    return assign_shards(df, limit, ["doc_id", "bits", "depth", "prefix"]).collect()


def test_shards_fit_and_are_needed(spark):
    rows = [(i, "x" * (i % 90)) for i in range(3000)]
    out = shards(spark, rows, 1000)
    assert len(out) == len(rows) and all(r.depth == r.doc_id for r in out)
    size = {}
    for r in out:
        size[r.shard] = size.get(r.shard, 0) + r.bytes
    assert all(size[r.shard] == r.shard_bytes <= 1000 and not r.oversized for r in out)
    for name in size:
        assert not any(other != name and other.startswith(name) for other in size)
        # What a shard was split from was over the limit.
        assert sum(b for other, b in size.items() if other.startswith(name[:-1])) > 1000


def test_odd_rows(spark):
    one = shards(spark, [(1, "abc"), (None, None), (2, "")], 100)
    assert {r.shard for r in one} == {"*"} and len(one) == 3
    mixed = shards(spark, [(7, "same text")] * 40 + [(8, "y" * 500), (9, "z"), (None, "é")], 100)
    assert len(mixed) == 43
    assert len({r.shard for r in mixed if r.doc_id == 7}) == 1
    assert {r.doc_id for r in mixed if r.oversized} == {7, 8}
    assert shards(spark, [], 100) == []
