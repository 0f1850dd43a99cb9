"""Reference SQL for the jobs, as DuckDB text over the landed tables.

Each ``.sql`` file beside an operator module holds one SELECT named after the
table it computes; a ``-- uses:`` line names the tables it builds on.  This
module chains a file and everything it uses into one ``WITH`` query, which
the tests run in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_FOLDERS = ("sources", "operators", "plans", "streaming")


@lru_cache(maxsize=None)
def _index() -> dict[str, Path]:
    found = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            found[path.stem] = path
    return found


def available() -> list[str]:
    """Names of all tables with reference SQL."""
    return sorted(_index())


def _block(name: str) -> tuple[list[str], str]:
    text = _index()[name].read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """One DuckDB query computing ``name`` from the landed tables."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"cycle in reference SQL: {' -> '.join(path + (n,))}")
        for dep in _block(n)[0]:
            visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{_block(n)[1]}\n)" for n in order]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
