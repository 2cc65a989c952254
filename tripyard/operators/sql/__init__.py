"""Reference SQL for the queries, as plain DuckDB/ANSI SQL over the input tables.

Each ``<query>.sql`` states what a query returns, independently of the
DataFrame code; the tests run it with DuckDB over the same Parquet tables
(registered as views ``green_trips``, ``green_trips_legacy``, ``taxi_zones``)
and compare. Files starting with ``_`` are shared common table expressions
that a query file names with a ``-- uses: <name>`` line.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def reference_sql(query: str) -> str:
    """The full SQL of one query, with the shared CTEs it uses prepended."""
    return expand_sql(_text(f"{query}.sql"))


def expand_sql(body: str) -> str:
    """Prepend the shared CTEs named by ``-- uses:`` lines of a SQL text."""
    ctes = []
    for line in body.splitlines():
        if line.startswith("-- uses:"):
            ctes += [c.strip() for c in line.split(":", 1)[1].split(",") if c.strip()]
    if not ctes:
        return body
    parts = [_text(f"_{c}.sql").strip().rstrip(",") for c in ctes]
    lines = [ln for ln in body.splitlines() if not ln.startswith("-- uses:")]
    return "WITH " + ",\n".join(parts) + "\n" + "\n".join(lines)


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by query name."""
    names = sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: reference_sql(n) for n in names}
