"""Reference SQL (DuckDB dialect) stating what each query returns.

The statements are written independently of the Spark code - JSON functions
instead of ``from_json``, a join against the rule table instead of a
compiled CASE expression - so a mistake in one is caught by the other.  Each
``<query>.sql`` file is a SELECT over the tables registered as views under
their own names; ``shared_ctes.sql`` holds the decoding and labelling steps
they have in common and is put in front of every statement as a WITH list.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = __name__


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def reference_sql(query: str) -> str:
    """The full DuckDB statement for ``query``."""
    shared = _read("shared_ctes.sql").strip().rstrip(",")
    body = _read(f"{query}.sql").strip().rstrip(";")
    return f"WITH {shared}\nSELECT * FROM (\n{body}\n) AS result"


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(
        p.name[:-4]
        for p in resources.files(_PACKAGE).iterdir()
        if p.name.endswith(".sql") and p.name != "shared_ctes.sql"
    )
    return {name: reference_sql(name) for name in names}
