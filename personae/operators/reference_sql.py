"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside a query's code is a DuckDB statement over
views named after the input tables.  It says what the query returns, not
how the Spark plan computes it; the tests compare the two.  ``@name@`` in a
statement stands for the statement of another query.
"""

from __future__ import annotations

import re
from importlib import resources

PACKAGES = ["personae.operators", "personae.sources", "personae.plans", "personae.streaming"]


def reference_sql() -> dict[str, str]:
    """Query name -> reference statement."""
    out = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    def whole(text: str) -> str:
        return re.sub(r"@(\w+)@", lambda m: f"({whole(out[m[1]])})", text)
    return {name: whole(out[name]) for name in sorted(out)}
