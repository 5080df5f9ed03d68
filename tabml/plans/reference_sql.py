"""Loader for the reference SQL kept beside the jobs.

Each ``<name>.sql`` file in this folder states, in plain SQL over views
named after the input tables, what the job of the same name returns.  A
file may use another one's result by writing ``{{other_name}}``.  The
test suite runs them in an independent engine and compares the rows.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of ``name``; ``{{other}}`` stands for the SQL of ``other`` as a subquery."""
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
