"""The warehouse fact table and views derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.json_types import STRICT_JSON, followed_by_an_object
from clickstar.functions.times import date_key_of
from clickstar.schema import FACT_COLUMNS


def fact_event(enriched: DataFrame) -> DataFrame:
    """The 17 fact columns of each enriched event; nothing is filtered.

    ``date_key`` is the local day of ``local_time`` (NULL when it names none);
    the user agent itself is not stored, only its two surrogate keys.
    """
    return enriched.withColumn("date_key", date_key_of("local_time")).select(*FACT_COLUMNS)


def option_items(facts: DataFrame) -> DataFrame:
    """One row per chosen product option: id, date_key, pos, option_id, option_label.

    ``option`` is JSON text: a list gives its object elements with their
    positions in the list, and a lone object counts as a one-element list.
    Other elements, NULL and any other text give no rows, and neither does a
    text in which an object repeats a key.
    """
    parsed = F.from_json(followed_by_an_object(F.col("option")), "array<variant>", STRICT_JSON)
    values = facts.select("id", "date_key", F.explode(F.when(F.size(parsed) == 2, F.slice(parsed, 1, 1))).alias("value"))
    is_a = lambda kind, value: F.schema_of_variant(value).startswith(kind)
    elements = F.when(is_a("ARRAY", "value"), F.col("value").cast("array<variant>")).when(is_a("OBJECT", "value"), F.array("value"))
    items = values.select("id", "date_key", F.posexplode(elements).alias("pos", "element")).where(is_a("OBJECT", "element"))
    text = lambda key: F.try_variant_get("element", f"$.{key}", "string").alias(key)
    return items.select("id", "date_key", F.col("pos").cast("int").alias("pos"), text("option_id"), text("option_label"))
