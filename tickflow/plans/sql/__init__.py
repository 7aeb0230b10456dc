"""SQL (DuckDB dialect) stating the expected result of reports that plain SQL can state exactly."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
