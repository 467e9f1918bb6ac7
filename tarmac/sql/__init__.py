"""Independent SQL stating what some jobs return, written for DuckDB over the raw tables.

Each ``<job>.sql`` file is a standalone query over views named like the raw
tables.  A line ``-- include: other`` is replaced by ``other AS (<other.sql>),``
so staged models are written once and reused as common table expressions.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- include:"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    out = []
    for line in text.splitlines():
        if line.strip().startswith(_INCLUDE):
            dep = line.strip()[len(_INCLUDE):].strip()
            out.append(f"{dep} AS (\n{sql_text(dep).strip().rstrip(';')}\n),")
        else:
            out.append(line)
    return "\n".join(out)
