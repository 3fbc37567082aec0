"""Access to the reference SQL (DuckDB dialect) that defines the output of the exact jobs.

The queries favor readability over speed. The jobs never run them; the tests compare the results.
"""

from importlib.resources import files


def read_sql_definition(package: str, name: str) -> str:
    """Return the text of ``<package>/sql/<name>.sql``."""
    return (files("evenkeel") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
