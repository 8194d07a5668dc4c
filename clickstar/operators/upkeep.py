"""Upkeep of a stored star schema: merge small files, erase visitors, repair dimensions.

Each function writes new files beside the old ones and then switches all
readers in one step, so a run that fails part way loses nothing and can be repeated.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.dims import dedup_by_key
from clickstar.sinks.warehouse import ParquetWarehouse, by_day, day_name

FILES_AT_ONCE = 10_000  # written between two switches


def days_to_compact(warehouse: ParquetWarehouse, target_bytes: int) -> list[tuple[str, int]]:
    """Days with more files than their size asks for, each with the number that it should have."""
    wanted = F.ceil(F.sum("bytes") / target_bytes).cast("int").alias("wanted")
    days = warehouse.fact_files().groupBy("day").agg(F.count(F.lit(1)).alias("files"), wanted)
    return [(r["day"], r["wanted"]) for r in days.where("files > wanted").orderBy("day").collect()]


def in_files(facts: DataFrame, files: dict[str, int]) -> DataFrame:
    """Deal the facts of each day to as many tasks as it shall have files, all of one size."""
    first = dict(zip(files, accumulate(files.values(), initial=0)))
    task = by_day(first) + F.monotonically_increasing_id() % by_day(files)
    return facts.repartitionById(sum(files.values()), task.cast("int"))


def compact_days(warehouse: ParquetWarehouse, target_bytes: int = 128 << 20) -> None:
    """Merge the small files of each day into files of about ``target_bytes``; no row changes.

    Days that have no more files than they need are left alone, so running
    this again rewrites nothing.  A first run over a long history switches
    readers every few thousand files.
    """
    while days := days_to_compact(warehouse, target_bytes):
        while days:
            at_once = max(1, sum(total <= FILES_AT_ONCE for total in accumulate(files for _, files in days)))
            files, days = dict(days[:at_once]), days[at_once:]
            warehouse.rewrite_days(list(files), lambda facts: in_files(facts, files))


def erase_visitors(warehouse: ParquetWarehouse, addresses: DataFrame) -> None:
    """Erase email, ip and device_id from all facts of the visitors with the given addresses.

    ``addresses`` needs the column email; NULL and '' are no addresses.  They match
    in any case, otherwise exactly.  A visitor's facts are those with the address and
    those of every device that was ever used with it.  Nothing else changes, so
    every count stays, and only the days of these facts are rewritten.  Erased
    values remain in the replaced folders of earlier runs, which
    ``warehouse.replaced_facts`` lists, until those are deleted.
    """
    wanted = addresses.where("email <> ''").select(F.lower("email").alias("_address")).distinct()
    asked = lambda facts: facts.join(wanted, F.lower("email") == F.col("_address"), "left")
    devices = asked(warehouse.facts()).where("_address IS NOT NULL AND device_id IS NOT NULL")
    devices = devices.select(F.col("device_id").alias("_device")).distinct()
    marked = lambda facts: asked(facts).join(devices, F.col("device_id") == F.col("_device"), "left")
    concerned = F.col("_address").isNotNull() | F.col("_device").isNotNull()

    def erase(facts: DataFrame) -> DataFrame:
        erased = {c: F.when(~concerned, F.col(c)) for c in ("email", "ip", "device_id")}
        return marked(facts).withColumns(erased).select(facts.columns)

    days = marked(warehouse.facts()).where(concerned).select(day_name().alias("day")).distinct()
    warehouse.rewrite_days([row["day"] for row in days.collect()], erase)


def repair_dimensions(warehouse: ParquetWarehouse, catalog: DataFrame) -> None:
    """Leave one row per key in each dimension, add domains that only facts name, and take country names from the catalog.

    A domain that the catalog lacks keeps its stored name.  Browser and OS keys that only facts
    name are not added, since a key does not tell its labels.  All three
    dimensions change in one step; facts never do.
    """
    repaired = {
        name: dedup_by_key(warehouse.dimension(name), f"{name}_key", [f"{name}_family", f"{name}_version"]) for name in ("browser", "os")
    }
    used = warehouse.facts().where("tld IS NOT NULL").select("tld").distinct()
    stored = dedup_by_key(warehouse.dimension("tld"), "tld", ["country_name"])
    known = dedup_by_key(catalog, "tld", ["country_name"]).select("tld", F.col("country_name").alias("_name"), F.lit(True).alias("_known"))
    named = stored.join(used, "tld", "full").join(known, "tld", "left")
    repaired["tld"] = named.withColumn("country_name", F.when(F.col("_known"), F.col("_name")).otherwise(F.col("country_name")))
    warehouse.replace_dimensions(repaired)
