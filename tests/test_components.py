"""Connected components of small graphs."""

from colscrub.operators.components import connected_components


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (300, 7), (7, 300)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in (*range(200, 260), 300)}}
