"""Independent SQL statements of what the queries return, written apart from the Spark plans.

Each ``<query>.sql`` file states what one query returns in plain SQL (DuckDB
dialect) over the source tables registered as views under their names.  A
file whose first line is ``-- over: star`` is a query on the retail star: it
is prefixed with the common table expressions of ``star.sql``, and its body
is either a ``SELECT`` or further ``, name AS (...)`` expressions followed by
one.  The test suite compares every query with its statement.
"""

from __future__ import annotations

from importlib import resources

STAR_MARKER = "-- over: star"
# Results with floating means or engine-specific math: compared with rounding.
ROUNDED_MARKER = "-- compare: rounded"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "star.sql"
    )


def is_exact(name: str) -> bool:
    """Whether the statement's result is expected to match bit for bit."""
    return ROUNDED_MARKER not in _read(name).splitlines()[:3]


def star_ctes() -> str:
    """The common table expressions of the retail star."""
    return _read("star")


def statement(name: str) -> str:
    """The full SQL statement of query ``name``."""
    body = _read(name)
    if body.lstrip().startswith(STAR_MARKER):
        return "WITH\n" + star_ctes() + "\n" + body
    return body
