"""Reference SQL for the ready-made runs, written for DuckDB over the store tables.

Each file states what one run returns, over views named after the store
tables.  ``{{name}}`` inlines another file as a subquery, so the fact
definitions are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    """Runs with a statement; files starting with ``_`` are shared subqueries."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + load(m.group(1)).rstrip().rstrip(";") + ")", text)
