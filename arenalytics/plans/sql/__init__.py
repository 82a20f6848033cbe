"""Plain-SQL statements of query results, used to check the Spark jobs."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in this folder."""
    return (HERE / f"{name}.sql").read_text()


def available() -> dict[str, str]:
    """Every stored statement, by name."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
