"""Jobs over the landed tables, one function per report or check.

Each job takes ``(spark, base_dir)``: the session and the folder that holds one
Parquet dataset per table.  Some jobs ship a DuckDB statement of what they
compute, kept beside the code as ``<job>.sql``; ``reference_sql`` returns it as
one statement over views named like the tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PACKAGE = _HERE.parent
_SHARED = "costed_facts"


def _sql_files() -> dict[str, Path]:
    return {p.stem: p for p in _PACKAGE.rglob("*.sql") if p.stem != _SHARED}


def reference_sql_names() -> list[str]:
    return sorted(_sql_files())


def reference_sql(name: str) -> str:
    """The DuckDB statement for job ``name``, with the shared costing definitions."""
    files = _sql_files()
    if name not in files:
        raise FileNotFoundError(name)
    body = files[name].read_text().strip().rstrip(";")
    shared = (_HERE / f"{_SHARED}.sql").read_text().strip()
    shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    if body[:4].upper() == "WITH":
        return f"WITH {shared},\n{body[4:].lstrip()}"
    return f"WITH {shared}\n{body}"
