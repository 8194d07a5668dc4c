"""Compaction, erasure and repair of a stored star schema, also when they stop part way.  All rows are made up for the test."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickstar.operators.upkeep import compact_days, days_to_compact, erase_visitors, in_files, repair_dimensions
from clickstar.schema import DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA
from clickstar.sinks.warehouse import ParquetWarehouse

DAYS = (dt.date(2025, 2, 1), dt.date(2025, 2, 2), None)


def fact(i, **values):
    row = dict.fromkeys(FACT_COLUMNS) | {"id": str(i), "ip": f"10.0.0.{i}", "date_key": DAYS[i % 3], "tld": "de"} | values
    return tuple(row[c] for c in FACT_COLUMNS)


@pytest.fixture
def loaded(spark, tmp_path):
    """A warehouse of five loads with three facts each, one of them twice."""
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    loads = [spark.createDataFrame([fact(i + load) for i in (0, 1, 2, 2)], FACT_SCHEMA).coalesce(1) for load in range(5)]
    for number, rows in enumerate(loads):
        warehouse.write_facts(rows, f"load-{number}")
    return warehouse, loads


def rows(table):
    return Counter(map(tuple, table.collect()))


def stop(*args):
    raise RuntimeError("stopped before the switch")


def test_compaction_leaves_one_file_a_day_and_the_same_facts(loaded):
    warehouse, _ = loaded
    before = rows(warehouse.facts())
    assert warehouse.fact_files().count() == 15
    compact_days(warehouse)
    files = warehouse.fact_files().collect()
    assert {f.date_key for f in files} == set(DAYS) and len(files) == 3 and sum(f.facts for f in files) == 20
    assert rows(warehouse.facts()) == before
    compact_days(warehouse)
    assert sorted(f.path for f in warehouse.fact_files().collect()) == sorted(f.path for f in files)


def test_a_large_day_gets_several_equal_files(spark, tmp_path):
    facts = spark.range(4000).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields[:-1]], F.lit(DAYS[0]).alias("date_key"))
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.write_facts(in_files(facts, {"2025-02-01": 4}), "large")
    assert [f.facts for f in warehouse.fact_files().collect()] == [1000] * 4


def test_loads_run_again_after_a_compaction_change_nothing(loaded):
    warehouse, loads = loaded
    compact_days(warehouse)
    before = rows(warehouse.facts())
    later = ParquetWarehouse(warehouse.spark, warehouse.root)
    for number, again in enumerate(loads):
        later.write_facts(again, f"load-{number}")
    assert rows(later.facts()) == before
    later.write_facts(loads[0], "load-new")
    assert rows(later.facts()) == before + rows(loads[0])
    compact_days(later)
    assert later.fact_files().count() == 3 and rows(warehouse.facts()) == before + rows(loads[0])


def test_a_compaction_that_stops_before_the_switch_changes_nothing(loaded, monkeypatch):
    warehouse, _ = loaded
    before = rows(warehouse.facts())
    monkeypatch.setattr(warehouse, "_switch", stop)
    with pytest.raises(RuntimeError):
        compact_days(warehouse)
    assert rows(warehouse.facts()) == before and len(days_to_compact(warehouse, 1 << 20)) == 3
    monkeypatch.undo()
    compact_days(warehouse)
    assert rows(warehouse.facts()) == before and warehouse.fact_files().count() == 3


def test_a_load_that_writes_during_a_replacement_is_noticed(loaded):
    warehouse, loads = loaded

    def meanwhile(facts):
        warehouse.write_facts(loads[0], "load-meanwhile")
        return facts

    with pytest.raises(RuntimeError, match="another load"):
        warehouse.rewrite_days(["2025-02-01"], meanwhile)
    assert warehouse.facts().count() == 24


VISITORS = [
    fact(1, email="Ann@x.example", device_id="a"),
    fact(2, email=None, device_id="a"),
    fact(3, email="bo@x.example", device_id="a"),
    fact(4, email="bo@x.example", device_id="b"),
    fact(5, email="ann@X.example", device_id=None),
    fact(6, email="", device_id=None),
]


def test_erasure_reaches_every_device_of_an_address_and_nobody_else(spark, tmp_path, monkeypatch):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.write_facts(spark.createDataFrame(VISITORS, FACT_SCHEMA), "visitors")
    asked = spark.createDataFrame([("ANN@x.example",), ("",), (None,)], "email string")
    monkeypatch.setattr(warehouse, "_switch", stop)
    with pytest.raises(RuntimeError):
        erase_visitors(warehouse, asked)
    assert rows(warehouse.facts()) == Counter(VISITORS)
    monkeypatch.undo()
    for _ in range(2):
        erase_visitors(warehouse, asked)
        got = {r.id: (r.email, r.ip, r.device_id) for r in warehouse.facts().collect()}
        assert got == {"4": ("bo@x.example", "10.0.0.4", "b"), "6": ("", "10.0.0.6", None), **dict.fromkeys("1235", (None,) * 3)}
    # No file below the fact table holds an erased value, but for those of the run that stopped, which held none either.
    everything = spark.read.parquet(warehouse.path("fact_event"))
    assert everything.where("lower(email) = 'ann@x.example' OR device_id = 'a'").count() == 0


def test_folders_of_earlier_runs_are_listed_not_deleted(spark, loaded):
    warehouse, _ = loaded
    later = ParquetWarehouse(spark, warehouse.root)
    compact_days(later)
    assert later.replaced_facts().count() == 15 and later.facts().count() == 20


def test_repaired_dimensions_change_together(spark, tmp_path, monkeypatch):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    dims = {
        "browser": [("k", "B", "2"), ("k", "A", "9"), (None, None, None), (None, None, None)],
        "os": [("o", "O", "")],
        "tld": [("cz", "Czech Republic"), ("xx", "Kept"), ("eu", "Old"), ("", None)],
    }
    facts = spark.createDataFrame([fact(1, tld="fr"), fact(2, tld=None), fact(3, tld="yy")], FACT_SCHEMA)
    warehouse.initialize(facts, {name: spark.createDataFrame(r, DIMENSIONS[name][2]) for name, r in dims.items()})
    catalog = spark.createDataFrame([("cz", "Czechia"), ("fr", "France"), ("eu", None), ("us", "Unused")], DIMENSIONS["tld"][2])
    stored = lambda: {name: rows(warehouse.dimension(name)) for name in dims}
    monkeypatch.setattr(warehouse, "_switch", stop)
    with pytest.raises(RuntimeError):
        repair_dimensions(warehouse, catalog)
    assert stored() == {name: Counter(r) for name, r in dims.items()}
    monkeypatch.undo()
    expected = {
        "browser": Counter([("k", "A", "9"), (None, None, None)]),
        "os": Counter(dims["os"]),
        "tld": Counter([("cz", "Czechia"), ("xx", "Kept"), ("eu", None), ("", None), ("fr", "France"), ("yy", None)]),
    }
    for _ in range(2):
        repair_dimensions(warehouse, catalog)
        assert stored() == expected
    warehouse.append_dimension("os", spark.createDataFrame([("p", "P", "1")], DIMENSIONS["os"][2]))
    assert warehouse.dimension("os").count() == 2
