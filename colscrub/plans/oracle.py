"""Expected-result SQL for the jobs in :mod:`colscrub.plans.queries`.

Each ``sql/<job>.sql`` file states, in DuckDB's dialect over views named
after the tables (``player_rows``, ``csv_texts``, ...), what the job of the
same name returns.  The SQL is an independent statement of the result: it is
used to test the Spark jobs, never to run them.
"""

from __future__ import annotations

import re
from importlib import resources


FOLDER = resources.files("colscrub.plans") / "sql"


def shared_sql(name: str) -> str:
    """A subquery that several statements use, from ``sql/shared``."""
    return (FOLDER / "shared" / f"{name}.sql").read_text(encoding="utf-8")


def sql_texts() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has expected-result SQL.

    ``{name}`` in a statement stands for the shared subquery of that name."""
    return {
        entry.name[: -len(".sql")]: re.sub(r"\{([a-z_]+)\}", lambda m: shared_sql(m[1]), entry.read_text(encoding="utf-8"))
        for entry in FOLDER.iterdir()
        if entry.name.endswith(".sql")
    }
