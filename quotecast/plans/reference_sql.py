"""Reference SQL kept beside the jobs, used to test them against DuckDB.

Each ``<name>.sql`` in this folder states, over the raw input tables
registered as views under their own names, what the job ``<name>`` returns.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
