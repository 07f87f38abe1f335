"""Reference SQL definitions of the queries, stored in the ``sql`` directory next to each query's code.

They are written in the DuckDB dialect and favour clarity over scalability. The tests compare the Spark jobs
against them. An optional first line ``-- uses: a, b`` declares the definitions that a file depends on.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.+)\n")


def definition(name: str) -> str:
    """Build a self-contained SQL statement over the source tables for the named definition."""
    ctes: dict[str, str] = {}
    _add_step(name, ctes)
    cte_list = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_list}\nSELECT * FROM {name}"


def _add_step(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL definition named {name}")
    sql = path.read_text(encoding="utf-8")
    if uses_match := _USES_PATTERN.match(sql):
        for dependency in uses_match.group(1).split(", "):
            _add_step(dependency, ctes)
    ctes[name] = sql
