"""Result SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``sql/<query>.sql`` file states one query's result over the input
tables registered as views under their names; shared steps live in
``sql/_<step>.sql`` files and are prepended as common table expressions
when a query names them in its first line (``-- uses: step, step``).
The test suite runs these through DuckDB and compares with Spark.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("saleswright.plans") / "sql"


def _read(name: str) -> str:
    return (_SQL / name).read_text(encoding="utf-8").strip()


def oracle_sql_for(query: str) -> str:
    text = _read(f"{query}.sql")
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    steps = [s.strip() for s in first[len("-- uses:"):].split(",") if s.strip()]
    body = "\n".join(text.splitlines()[1:])
    ctes = ",\n".join(f"{step} AS (\n{_read('_' + step + '.sql')}\n)" for step in steps)
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    names = sorted(
        entry.name[:-4]
        for entry in _SQL.iterdir()
        if entry.name.endswith(".sql") and not entry.name.startswith("_")
    )
    return {name: oracle_sql_for(name) for name in names}
