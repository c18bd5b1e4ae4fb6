"""Every job with expected-result SQL returns what the SQL returns, on the small
tables and on the odd ones (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from colscrub.plans import queries
from colscrub.plans.oracle import sql_texts
from oracle_compare import assert_same

JOBS = {
    "select_column": queries.select_full_name,
    "clean_table": queries.clean_players,
    "clean_column": queries.clean_value_column,
    "clean_custom_rule": queries.clean_players_float32_money,
}
SQL = sql_texts()


def job(name):
    return JOBS.get(name) or getattr(queries, name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_expected_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same(job(name)(spark, folder), folder, SQL[name])
