"""DuckDB reference SQL for queries whose result SQL can state.

Each ``NAME.sql`` file computes the result of the job of the same name over
the raw tables registered as views under their table names.  The tests run
the job and its SQL on the same rows and compare.  ``{{NAME}}`` stands for
another file's query.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"(\n{reference_sql(m[1])}\n)", text)


def all_queries() -> dict[str, str]:
    return {p.name[:-4]: reference_sql(p.name[:-4])
            for p in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
