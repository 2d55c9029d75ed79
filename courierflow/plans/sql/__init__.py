"""Reference SQL, written independently of the DataFrame code, stating what some
jobs return. Each file runs in DuckDB over the tables registered as views under
their own names, and the tests compare it with the job's result."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql"))
