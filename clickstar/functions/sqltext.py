"""Helpers to write values into Spark SQL text safely."""


def sql_string(value: str | None) -> str:
    """A Spark SQL string literal for ``value`` (NULL for None)."""
    if value is None:
        return "CAST(NULL AS STRING)"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
