"""Reference SQL for the queries whose result can be stated in plain SQL.

Each ``sql/<name>.sql`` file states what one query returns, over the raw
tables registered as views under their table names. A file may build on
others, named in a first-line comment ``-- uses: a, b``; :func:`reference_sql`
inlines those as common table expressions. The statements are written for
DuckDB and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    m = _USES.search(_text(name))
    return [d.strip() for d in m.group(1).split(",")] if m else []


def _ordered_dependencies(name: str) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        for d in _uses(n):
            if d not in seen:
                visit(d)
                seen.append(d)

    visit(name)
    return seen


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, sources: dict[str, str] | None = None) -> str:
    """The self-contained statement for ``name``.

    ``sources`` replaces base tables by subqueries, e.g. a prefix of the
    messages, throughout the statement and its dependencies.
    """
    deps = _ordered_dependencies(name)
    body = _text(name).strip().rstrip(";")
    ctes = [f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps]
    sources = sources or {}
    if sources:
        rename = lambda text: _rename_sources(text, sources)
        ctes = [f"source_{t} AS (\n{q}\n)" for t, q in sources.items()] + [rename(c) for c in ctes]
        body = rename(body)
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


def _rename_sources(text: str, sources: dict[str, str]) -> str:
    for table in sources:
        text = re.sub(rf"\b(FROM|JOIN) {table}\b", rf"\1 source_{table}", text)
    return text
