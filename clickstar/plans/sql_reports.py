"""The traffic reports as SQL statements on a warehouse's tables, named as analysts name them.

The statements expect the views of ``register_star_views`` and the function
``hour_of_day``.  A stored dimension may repeat a key, so each is reduced to
one row per key before a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickstar.functions.times import register_hour_of_day

COUNTRIES = "(SELECT tld, min(struct(country_name)).country_name AS country_name FROM dim_tld GROUP BY tld)"
BROWSERS = "(SELECT browser_key, min(struct(browser_family)).browser_family AS browser_family FROM dim_browser GROUP BY browser_key)"
SYSTEMS = "(SELECT os_key, min(struct(os_family)).os_family AS os_family FROM dim_os GROUP BY os_key)"

TOP_PRODUCTS = """
SELECT product_id AS item, count(*) AS view_count
FROM fact_event WHERE date_key = :day AND product_id IS NOT NULL
GROUP BY product_id ORDER BY view_count DESC, item LIMIT 10"""

TOP_COUNTRIES = f"""
SELECT country_name AS item, count(*) AS view_count
FROM fact_event JOIN {COUNTRIES} USING (tld)
WHERE date_key = :day AND country_name IS NOT NULL
GROUP BY country_name ORDER BY view_count DESC, item LIMIT 10"""

TOP_REFERRERS = """
SELECT referrer_url AS item, count(*) AS view_count
FROM fact_event WHERE date_key = :day AND referrer_url <> ''
GROUP BY referrer_url ORDER BY view_count DESC, item LIMIT 5"""

STORE_VIEWS_BY_COUNTRY = f"""
SELECT store_id AS item, count(*) AS view_count
FROM fact_event JOIN {COUNTRIES} USING (tld)
WHERE country_name = :country GROUP BY store_id"""

PRODUCT_HOURLY_VIEWS = """
SELECT hour_of_day(local_time) AS hour_of_day, count(*) AS view_count
FROM fact_event WHERE date_key = :day AND product_id = :product_id
GROUP BY hour_of_day(local_time)"""

BROWSER_OS_HOURLY_VIEWS = f"""
SELECT hour_of_day(local_time) AS hour_of_day, browser_family AS item, os_family, count(*) AS view_count
FROM fact_event LEFT JOIN {BROWSERS} USING (browser_key) LEFT JOIN {SYSTEMS} USING (os_key)
WHERE date_key = :day GROUP BY hour_of_day(local_time), browser_family, os_family"""

REPORTS = {
    "top_products": TOP_PRODUCTS,
    "top_countries": TOP_COUNTRIES,
    "top_referrers": TOP_REFERRERS,
    "store_views_by_country": STORE_VIEWS_BY_COUNTRY,
    "product_hourly_views": PRODUCT_HOURLY_VIEWS,
    "browser_os_hourly_views": BROWSER_OS_HOURLY_VIEWS,
}


def run_sql_reports(
    spark: SparkSession, day: dt.date | None = None, country: str = "Viet Nam", product_id: str = "90736"
) -> DataFrame:
    """All six reports in one table: report, hour_of_day, item, os_family, view_count."""
    register_hour_of_day(spark)
    args = {"day": day or dt.date.today(), "country": country, "product_id": product_id}
    columns = {"hour_of_day": "int", "item": "string", "os_family": "string", "view_count": "bigint"}
    out = None
    for name, statement in REPORTS.items():
        rows = spark.sql(statement, args={k: v for k, v in args.items() if f":{k}" in statement})
        present = [c if c in rows.columns else f"CAST(NULL AS {t}) AS {c}" for c, t in columns.items()]
        rows = rows.selectExpr(f"'{name}' AS report", *present)
        out = rows if out is None else out.unionByName(rows)
    return out
