"""Reference SQL for DuckDB stating what some jobs return.

Each ``<job>.sql`` file is one statement over views named like the tables.
Shared sub-queries are written once (``catalog_view.sql`` and
``scoring_inputs.sql``) and inserted where a file names them in braces.
The library never runs these statements; tests compare each job with its
statement.
"""

from __future__ import annotations

from importlib import resources

_SHARED = ("catalog_view", "scoring_inputs")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The statement for job ``name`` with its shared sub-queries inserted."""
    text = _read(name)
    for shared in _SHARED:
        marker = "{" + shared + "}"
        if marker in text:
            text = text.replace(marker, _read(shared))
    return text


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "scoring_inputs")
