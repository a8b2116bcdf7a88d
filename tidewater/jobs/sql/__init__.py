"""SQL statements that state what some jobs return, for checking them.

Each ``<job>.sql`` file is plain SQL over the job's tables registered under
their own names. ``load(name)`` returns its text.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
