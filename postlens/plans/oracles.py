"""Reference SQL (DuckDB dialect) that states what deterministic queries
return, used to test them.  Each ``.sql`` file in ``postlens/sql`` is named
after the query it states and reads the tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map query name -> SQL text for every reference SQL file."""
    folder = resources.files("postlens") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
