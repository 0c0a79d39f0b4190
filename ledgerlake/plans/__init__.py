"""Jobs over raw landings: layer builds, store maintenance, profiles and reports.

Each job module sits beside the DuckDB queries (``*.sql``) that state the
same results independently; the test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB query that states what the job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def has_expected_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
