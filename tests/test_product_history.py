"""One product's facts are found on all days, in a small share of the stored rows.  All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from clickstar.operators.upkeep import compact_days
from clickstar.plans.reports import product_history
from clickstar.schema import FACT_SCHEMA
from clickstar.sinks.warehouse import ParquetWarehouse

ROWS, PRODUCTS, DAYS = 400_000, 1_000, 2


def made_up_facts(spark):
    """Facts of all products in mixed order over two days and none."""
    values = {
        "id": F.col("n").cast("string"),
        "product_id": (F.xxhash64("n") % PRODUCTS).cast("string"),
        "date_key": F.when(F.col("n") % 100 > 0, F.date_add(F.lit("2025-02-01").cast("date"), (F.col("n") % DAYS).cast("int"))),
    }
    columns = [values.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in FACT_SCHEMA]
    return spark.range(ROWS).withColumnRenamed("id", "n").select(*columns)


def rows_scanned(df):
    """Rows that the scan passes on, after it skipped pages."""
    leaf = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("compacted", [False, True])
def test_a_product_is_found_in_a_small_share_of_the_rows(spark, tmp_path, compacted):
    facts = made_up_facts(spark)
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.write_facts(facts.where("id < 300000"), "early", cluster_by_day=True)
    warehouse.write_facts(facts.where("id >= 300000"), "late")
    if compacted:
        compact_days(warehouse)
    found = product_history(warehouse.facts(), "77")
    ids = sorted(row["id"] for row in found.collect())
    assert ids == sorted(row["id"] for row in facts.where("product_id = '77'").collect()) and len(ids) > 100
    assert rows_scanned(found) < ROWS / 2
    assert product_history(warehouse.facts(), "no such product").count() == 0
