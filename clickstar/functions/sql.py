"""SQL functions ``parse_user_agent`` and ``get_tld`` for analysts' queries.

Both are SQL user-defined functions whose bodies are native expressions built
from the rule table and the domain catalog, so a query that calls them plans
with no Python evaluation step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.agents import AgentRules
from clickstar.functions.sqltext import sql_string
from clickstar.functions.urls import _HOST, _OUTER_SPACE


def parse_user_agent_body(rules: AgentRules, ua: str = "ua") -> str:
    """SQL expression giving the six agent columns as a struct."""
    browser = rules.label_struct_sql("browser", ua)
    os = rules.label_struct_sql("os", ua)
    return (
        "named_struct("
        f"'browser_family', ({browser}).family, "
        f"'browser_version', ({browser}).version, "
        f"'os_family', ({os}).family, "
        f"'os_version', ({os}).version, "
        f"'browser_key', sha2(concat(({browser}).family, ({browser}).version), 256), "
        f"'os_key', sha2(concat(({os}).family, ({os}).version), 256))"
    )


def catalog_map_sql(catalog: DataFrame) -> str:
    """A ``map(tld, country_name)`` literal of the domain catalog."""
    rows = (
        catalog.select(F.lower("tld").alias("tld"), "country_name")
        .where(F.col("tld").isNotNull())
        .dropDuplicates(["tld"])
        .collect()
    )
    if not rows:
        return "map_from_arrays(CAST(array() AS ARRAY<STRING>), CAST(array() AS ARRAY<STRING>))"
    keys = ", ".join(sql_string(r["tld"]) for r in rows)
    values = ", ".join(sql_string(r["country_name"]) for r in rows)
    return f"map_from_arrays(array({keys}), array({values}))"


def get_tld_body(catalog_map: str, url: str = "url") -> str:
    """SQL expression giving ``struct<tld, country_name>`` for a page URL."""
    cleaned = f"lower(regexp_replace({url}, {sql_string(_OUTER_SPACE)}, ''))"
    host = f"regexp_replace(regexp_extract({cleaned}, {sql_string(_HOST)}, 1), '\\\\.+$', '')"
    label = f"substring_index({host}, '.', -1)"
    return (
        "named_struct("
        f"'tld', CASE WHEN {url} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN map_contains_key({catalog_map}, {label}) THEN {label} ELSE '' END, "
        f"'country_name', try_element_at({catalog_map}, {label}))"
    )


def register_sql_functions(spark: SparkSession, rules: AgentRules, catalog: DataFrame) -> None:
    """Register ``parse_user_agent(text)`` and ``get_tld(text)`` for SQL."""
    ua_type = (
        "STRUCT<browser_family: STRING, browser_version: STRING, os_family: STRING, "
        "os_version: STRING, browser_key: STRING, os_key: STRING>"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION parse_user_agent(ua STRING) RETURNS {ua_type} "
        f"RETURN {parse_user_agent_body(rules, 'ua')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION get_tld(url STRING) "
        "RETURNS STRUCT<tld: STRING, country_name: STRING> "
        f"RETURN {get_tld_body(catalog_map_sql(catalog), 'url')}"
    )
