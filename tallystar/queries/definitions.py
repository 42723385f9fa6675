"""What the ready-made jobs return, stated in plain DuckDB SQL.

The files in ``sql/`` use the most literal form of each rule, with global windows and every
selection tested against every incident. That makes them an independent check of the jobs, which
are written for scale. A line ``-- uses: a, b`` names other files that a statement builds on.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def exists(name: str) -> bool:
    """Whether there is a statement of this name."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """A self-contained statement over views named after the input tables."""
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        text = (_SQL_DIR / f"{part}.sql").read_text(encoding="utf-8")
        for names in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
            for used in names.split(", "):
                include(used)
        parts[part] = text

    include(name)
    body = parts.pop(name)
    if not parts:
        return body
    views = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in parts.items()
    )
    return f"WITH {views}\nSELECT * FROM (\n{body})"
