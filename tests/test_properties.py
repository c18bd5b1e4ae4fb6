"""Properties over arbitrary text: no rule throws, the row count never
changes, and every non-NULL result lies within the rule's bounds."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from colscrub import clean_table
from colscrub.profiles import PLAYER_COLUMNS

TEXT = st.one_of(
    st.none(),
    st.text(max_size=12),
    st.from_regex(r"\A[ \t\n€$.,0-9KMkgcmx~\"-]{0,10}\Z"),
    st.sampled_from(["€1.5M", "170cm", "72kg", "Jul 1, 2004", "2004 ~ 2021", "85", "https://a.bc/", "High"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[TEXT] * 12), min_size=1, max_size=60))
def test_rules_never_throw_and_stay_in_bounds(spark, ansi, values):
    columns = ["index", "age", "overall_rating", "total_stats", "weak_foot", "height", "weight",
               "value", "wage", "joined", "team_contract", "profile_url"]
    assert set(columns) <= set(PLAYER_COLUMNS)
    df = spark.createDataFrame(values, ", ".join(f"{c} string" for c in columns))
    out = clean_table(df).collect()
    assert len(out) == len(values)
    for r in out:
        assert r.age is None or 16 <= r.age <= 65
        assert r.overall_rating is None or 0 <= r.overall_rating <= 100
        assert r.total_stats is None or r.total_stats >= 0
        assert r.weak_foot is None or 0 <= r.weak_foot <= 5
        assert r.height is None or 120 <= r.height <= 240
        assert r.weight is None or 40 <= r.weight <= 115
        assert r.value is None or r.value >= 0
        assert r.wage is None or r.wage >= 0
        assert r.joined is None or 1 <= r.joined.year <= 9999
    for v, r in zip(values, out):
        raw_contract = v[columns.index("team_contract")]
        assert (r.team_contract is None) == (raw_contract is None)
