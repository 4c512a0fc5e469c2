"""Reference SQL (DuckDB dialect) that states what some queries return.

Each file is named for the query whose result it describes and is used by the
tests as an independent check of the Spark plan.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
