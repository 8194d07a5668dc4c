"""Clickstream analytics on Spark.

Decode web-shop click events from a broker log or stream, label them with
browser, operating system and the country of the shop site, load them into a
star schema (one fact table, three insert-only dimensions), and answer the
traffic questions a BI team asks of it.  Everything is expressed with the
DataFrame API so Catalyst and the Tungsten engine plan and run the work; the
same operators serve batch tables and Structured Streaming micro-batches.
"""

from clickstar.schema import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
)

__all__ = ["EVENT_FIELDS", "EVENT_SCHEMA", "FACT_COLUMNS", "FACT_SCHEMA"]
