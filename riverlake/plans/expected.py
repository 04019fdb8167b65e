"""Expected-result SQL, in DuckDB's dialect, that states what each job returns.

Each ``sql/<name>.sql`` file is one SELECT over the landed tables (registered
as views under their table names) or over other expected-result queries named on
its ``-- uses:`` line.  ``expected_sql`` inlines those as a WITH clause.  The
tests run these statements in DuckDB and compare the answers with the Spark
jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _load(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def expected_names() -> list[str]:
    """Names of all expected-result queries."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def expected_sql(name: str) -> str:
    """The self-contained statement for ``name``, its dependencies inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        uses, _ = _load(n)
        for u in uses:
            if u not in order:
                visit(u)
        if n not in order:
            order.append(n)

    visit(name)
    *deps, last = order
    _, body = _load(last)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_load(d)[1]}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
