"""Reference SQL (DuckDB dialect) stating what several operators return.

Each ``<name>.sql`` file computes one operator's result directly from the
stored tables in the simplest join-first form, independent of the Spark plan.
The test suite runs them in DuckDB over the same Parquet files and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
