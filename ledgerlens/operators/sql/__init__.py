"""Reference SQL for the analyses, written independently of the DataFrame code.

Each ``<name>.sql`` file states in plain SQL (DuckDB dialect) what the analysis of the
same name returns, over the stored tables registered as views under their own names.
The test suite runs both and compares the rows. Exact rounding of ratios is spelled
out with integer arithmetic on cents, so the SQL does not depend on how an engine
rounds a binary double.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the analyses that have reference SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of analysis ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
