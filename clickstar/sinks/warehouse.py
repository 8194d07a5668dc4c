"""Where the star schema lives: Parquet folders or a JDBC database.

Both stores offer the same operations to the loader: read a dimension's
stored rows, append new dimension rows, write one load's facts and
quarantined records, and read the fact table back.

Parquet layout under ``root``::

    fact_event/date_key=<day>/load_id=<load>/part-*.parquet
    dim_browser/  dim_os/  dim_tld/        (append-only files)
    quarantine/load_id=<load>/part-*.parquet
    switches/                              (one small file per replacement)

Stored files are replaced without a moment in which rows are missing: the new
ones are written beside them under a *version* of their own, which readers do
not see, and then one small file in ``switches`` names the versions that count.  A
replacement that stops before that file changes nothing.  For facts the version heads the
name of the load, day by day, so readers still prune by folder.

Facts are written with a dynamic partition overwrite on ``(date_key,
load_id)``: a load that runs again - a retried or replayed micro-batch -
replaces exactly its own files, NULL days included, and never touches other
loads.  Reports filtering one day read one ``date_key`` folder.  Within a file
the facts are ordered by product, so a query for one product reads only the
pages that hold it, whatever its days.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.schema import DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA
from clickstar.sources.jdbc import jdbc_columns, quoted, read_jdbc_partitions, read_jdbc_table, transaction, write_jdbc
from clickstar.sources.tables import read_or_empty

LOAD_ID = "load_id"

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("raw_text", T.StringType(), True),
    ]
)

LOAD_ID_TYPE = "VARCHAR(200)"  # in a database, where it is compared

# Which version of a table, or of one day of the facts, counts since a switch, and the loads that it took in.
SWITCHES = "number bigint, table_name string, part string, version string, loads array<string>"
VERSION_MARK = "~"
VERSION_OF_LOAD = f"^(r[0-9a-f]{{12}}{VERSION_MARK})?"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # how folders name a NULL day


def day_name() -> Column:
    """A fact's day as the folder of its facts names it."""
    return F.coalesce(F.col("date_key").cast("string"), F.lit(NO_DAY))


def by_day(values: Mapping[str, object]) -> Column:
    """The value for a fact's day, from a mapping by day name; NULL for other days."""
    return F.try_element_at(F.create_map(*[F.lit(x) for item in sorted(values.items()) for x in item]), day_name())


def _with_field(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(name, T.StringType(), True)])


def register_star_views(warehouse: ParquetWarehouse | JdbcWarehouse) -> None:
    """Let SQL statements name the tables fact_event, dim_browser, dim_os and dim_tld of a warehouse."""
    warehouse.facts().createOrReplaceTempView("fact_event")
    for name in ("browser", "os", "tld"):
        warehouse.dimension(name).createOrReplaceTempView(f"dim_{name}")


class ParquetWarehouse:
    """The star schema as Parquet folders under one root path.

    Loads may run at any time; replacements (``rewrite_days``,
    ``replace_dimensions``) one after another, and none during a load that
    writes the same days or dimensions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()  # folders written by this object

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, table: str, schema: T.StructType | str) -> DataFrame:
        return read_or_empty(self.spark, self.path(table), schema)

    # -- versions ------------------------------------------------------------

    def _versions(self, table: str) -> dict[str, str]:
        """The version that counts for each replaced part of a table."""
        switches = self._read("switches", SWITCHES).where(F.col("table_name") == table)
        last = switches.groupBy("part").agg(F.max(F.struct("number", "version")).alias("last"))
        return {row["part"]: row["last"]["version"] for row in last.collect()}

    def _switch(self, replaced: list[tuple[str, str, str, list[str]]]) -> None:
        """Let readers see new versions (table, part, version, loads taken in), all in one step."""
        number = (self._read("switches", SWITCHES).agg(F.max("number")).first()[0] or 0) + 1
        rows = self.spark.createDataFrame([(number, *row) for row in replaced], SWITCHES)
        rows.coalesce(1).write.mode("append").parquet(self.path("switches"))

    def _folders(self, pattern: str) -> set[str]:
        """The stored folders that match a path pattern under the root."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(pattern))
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return {str(status.getPath()) for status in found or []}

    def _drop_replaced(self, folders: set[str]) -> None:
        """Delete those replaced folders that this object wrote itself."""
        for folder in self._made & folders:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.remove(folder)

    def _day_version(self) -> Column:
        """The version that counts for the day of each fact."""
        versions = self._versions("fact_event")
        return F.coalesce(by_day(versions), F.lit("")) if versions else F.lit("")

    # -- reads ---------------------------------------------------------------

    def _all_facts(self) -> DataFrame:
        return self._read("fact_event", _with_field(FACT_SCHEMA, LOAD_ID))

    def _current_facts(self) -> DataFrame:
        # Both sides depend on folder names alone, so replaced files are not even opened.
        return self._all_facts().where(F.regexp_extract(LOAD_ID, VERSION_OF_LOAD, 1) == self._day_version())

    def facts(self) -> DataFrame:
        """The fact table: the 17 fact columns, every load."""
        return self._current_facts().select(*FACT_COLUMNS)

    def fact_files(self) -> DataFrame:
        """The data files of the fact table: day (a name), date_key, path, bytes and facts."""
        rows = self._current_facts().select(day_name().alias("day"), "date_key", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
        return rows.groupBy("day", "date_key", "path", "bytes").agg(F.count(F.lit(1)).alias("facts"))

    def fact_digests(self) -> DataFrame:
        """A digest of the fact files of each day (day, digest), from their names alone; any write to a day changes it."""
        if not self._folders("fact_event"):
            return self.spark.createDataFrame([], "day string, digest string")
        # Listed as binary files, none is opened.
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.path("fact_event"))
        day = F.regexp_extract("path", "/date_key=([^/]*)/", 1)
        names = F.sum(F.xxhash64(F.element_at(F.split("path", "/"), -1)).cast("decimal(38,0)")).cast("string")
        return files.groupBy(day.alias("day")).agg(F.concat_ws(":", F.count(F.lit(1)), names).alias("digest"))

    def replaced_facts(self) -> DataFrame:
        """Folders of facts that no reader sees any more (date_key, load_id); they may be deleted."""
        replaced = F.regexp_extract(LOAD_ID, VERSION_OF_LOAD, 1) != self._day_version()
        return self._all_facts().where(replaced).select("date_key", LOAD_ID).distinct()

    def _dimension_table(self, name: str) -> str:
        return f"dim_{name}" + "".join(f"-{version}" for version in self._versions(f"dim_{name}").values())

    def dimension(self, name: str) -> DataFrame:
        """Stored rows of dimension ``browser``, ``os`` or ``tld``."""
        schema = DIMENSIONS[name][2]
        return self._read(self._dimension_table(name), schema).select(*schema.fieldNames())

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", _with_field(QUARANTINE_SCHEMA, LOAD_ID)).select(*QUARANTINE_SCHEMA.fieldNames())

    # -- writes --------------------------------------------------------------

    def append_dimension(self, name: str, rows: DataFrame) -> None:
        rows.select(*DIMENSIONS[name][2].fieldNames()).write.mode("append").parquet(self.path(self._dimension_table(name)))

    def replace_dimensions(self, dims: Mapping[str, DataFrame]) -> None:
        """Put new rows in the place of whole dimensions; readers see all of them change in one step."""
        version = uuid.uuid4().hex[:12]
        old = [self._dimension_table(name) for name in dims]
        for name, rows in dims.items():
            self._write_dimension(f"dim_{name}-{version}", name, rows)
        self._switch([(f"dim_{name}", "", version, []) for name in dims])
        self._drop_replaced(set().union(*map(self._folders, old)))

    def _write_dimension(self, table: str, name: str, rows: DataFrame) -> None:
        earlier = self._folders(table)
        rows.select(*DIMENSIONS[name][2].fieldNames()).write.mode("overwrite").parquet(self.path(table))
        self._made |= self._folders(table) - earlier

    def clustered_by_day(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows by (date_key, product_id), for a write that spans many days.

        Without it every task would write a small file into every day it holds;
        with it each day's rows land in a few tasks and adaptive execution sizes
        the files.  A busy day is split by product, and a per-row position breaks
        ties, so even one product with a third of the rows is spread over many tasks.
        """
        numbered = rows.withColumn("_row", F.monotonically_increasing_id())
        return numbered.repartitionByRange("date_key", "product_id", "_row").drop("_row")

    def write_facts(self, facts: DataFrame, load_id: str, cluster_by_day: bool = False) -> None:
        """Write one load's facts, replacing that load's earlier files if any.

        ``cluster_by_day`` clusters the rows first (``clustered_by_day``).  A micro-batch
        covers a day or two and is written as it is.

        Days that were rewritten since they took this load in keep their facts.
        """
        rows = facts.select(*FACT_COLUMNS)
        taken_in = self._read("switches", SWITCHES).where(F.array_contains("loads", load_id)).select("part").distinct()
        closed = [row["part"] for row in taken_in.collect()]
        if closed:
            rows = rows.where(~day_name().isin(closed))
        if cluster_by_day:
            rows = self.clustered_by_day(rows)
        self._write_fact_files(rows.withColumn(LOAD_ID, F.concat(self._day_version(), F.lit(load_id))), load_id)

    def _write_fact_files(self, rows: DataFrame, load_id: str) -> None:
        folders = f"fact_event/date_key=*/{LOAD_ID}=*{load_id}"
        earlier = self._folders(folders)
        (
            rows.sortWithinPartitions("date_key", LOAD_ID, "product_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date_key", LOAD_ID)
            .parquet(self.path("fact_event"))
        )
        self._made |= self._folders(folders) - earlier

    def _loads_of(self, days: list[str]) -> dict[str, list[str]]:
        rows = self._current_facts().where(day_name().isin(days)).groupBy(day_name().alias("day")).agg(F.sort_array(F.collect_set(LOAD_ID)).alias("loads"))
        return {row["day"]: row["loads"] for row in rows.collect()}

    def rewrite_days(self, days: list[str], change: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``change(facts)`` in the place of the facts of some days, given by name.

        The facts keep their days.  Readers see all days change in one step; a run
        that fails before it changes nothing and can be repeated.  The days take in their
        loads: one that runs again later leaves them as they are.  Replaced folders
        are deleted if this object wrote them; ``replaced_facts`` lists the others.
        """
        loads = self._loads_of(days)
        if not loads:
            return
        version = f"r{uuid.uuid4().hex[:12]}{VERSION_MARK}"
        rows = change(self.facts().where(day_name().isin(days)))
        self._write_fact_files(rows.withColumn(LOAD_ID, F.lit(version)), version)
        if self._loads_of(days) != loads:
            raise RuntimeError("another load wrote to these days meanwhile; repeat the replacement")
        plain = lambda load: load.split(VERSION_MARK, 1)[-1]
        self._switch([("fact_event", day, version, sorted({plain(x) for x in held} - {""})) for day, held in loads.items()])
        self._drop_replaced(set().union(*[self._folders(f"fact_event/date_key={day}/{LOAD_ID}={x}") for day, held in loads.items() for x in held]))

    def write_quarantine(self, rejected: DataFrame, load_id: str) -> None:
        (
            rejected.select(*QUARANTINE_SCHEMA.fieldNames())
            .withColumn(LOAD_ID, F.lit(load_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_ID)
            .parquet(self.path("quarantine"))
        )

    def initialize(self, facts: DataFrame | None, dims: Mapping[str, DataFrame], load_id: str = "initial") -> None:
        """Start the warehouse from an existing star schema (a migration).

        Facts become load ``load_id`` (None starts with no facts); dimension
        rows are copied unchanged, repeated all-NULL rows included.
        """
        if facts is not None:
            self.write_facts(facts, load_id, cluster_by_day=True)
        for name, rows in dims.items():
            self._write_dimension(f"dim_{name}", name, rows)


class JdbcWarehouse:
    """The star schema as tables of a relational database reached over JDBC.

    Facts and quarantined records carry their load in a column ``load_id``; rows
    that were there before it have none and are never touched.  A load's
    rows first go to a table of their own, in parallel.  One database transaction
    then puts them in the place of that load's earlier rows, so a load that fails
    anywhere can be repeated, and one that runs again with new labels replaces
    its own facts only.  Dimension rows are inserted once, because every load
    first reads the stored keys.

    ``before_commit`` is called with the table's name when a transaction has made
    its changes; an error that it raises undoes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        prefix: str = "",
        before_commit: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.prefix = prefix
        self.before_commit = before_commit

    def table(self, name: str) -> str:
        return f"{self.prefix}{name}"

    def _quoted(self, column: str) -> str:
        return quoted(self.spark, self.url, column)

    def _columns(self, table: str) -> list[str]:
        return jdbc_columns(self.spark, self.url, table, self.properties)

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        return read_jdbc_table(self.spark, self.url, table, self.properties, schema)

    def facts(self) -> DataFrame:
        """The fact table; each of its days is read by a task of its own."""
        table = self.table("fact_event")
        if not self._columns(table):
            return self.spark.createDataFrame([], FACT_SCHEMA)
        days = self._read(f"(SELECT DISTINCT {self._quoted('date_key')} FROM {table}) stored_days", T.StructType([FACT_SCHEMA["date_key"]]))
        return self._facts_of([row["date_key"] for row in days.collect()])

    def _facts_of(self, days: list[dt.date | None]) -> DataFrame:
        column = self._quoted("date_key")
        where = [f"{column} IS NULL" if day is None else f"{column} = {{d '{day.isoformat()}'}}" for day in days]
        return read_jdbc_partitions(self.spark, self.url, self.table("fact_event"), self.properties, FACT_SCHEMA, where)

    def facts_between(self, first_day: dt.date, last_day: dt.date) -> DataFrame:
        """The facts of a range of days, both included; the database selects them, one query a day."""
        return self._facts_of([first_day + dt.timedelta(n) for n in range((last_day - first_day).days + 1)])

    def dimension(self, name: str) -> DataFrame:
        return self._read(self.table(f"dim_{name}"), DIMENSIONS[name][2])

    def quarantine(self) -> DataFrame:
        return self._read(self.table("quarantine"), QUARANTINE_SCHEMA)

    def append_dimension(self, name: str, rows: DataFrame) -> None:
        write_jdbc(rows.select(*DIMENSIONS[name][2].fieldNames()), self.url, self.table(f"dim_{name}"), self.properties)

    def _prepare(self, name: str, schema: T.StructType) -> None:
        """Create a table that is missing, or add the column of loads to one that lacks it."""
        table, with_load = self.table(name), _with_field(schema, LOAD_ID)
        stored = self._columns(table)
        if LOAD_ID in stored:
            return
        if not stored:
            write_jdbc(self.spark.createDataFrame([], with_load), self.url, table, self.properties, column_types=f"{LOAD_ID} {LOAD_ID_TYPE}")
        index = f"{table.replace('.', '_')}_by_load"
        with transaction(self.spark, self.url, self.properties) as run:
            if stored:
                run(f"ALTER TABLE {table} ADD COLUMN {self._quoted(LOAD_ID)} {LOAD_ID_TYPE}")
            run(f"CREATE INDEX {index} ON {table} ({self._quoted(LOAD_ID)})")

    def _replace_load(self, name: str, rows: DataFrame, load_id: str) -> None:
        """Put rows in the place of those that the load wrote to the table before."""
        self._prepare(name, rows.schema)
        table = self.table(name)
        incoming = f"{table}_{hashlib.sha256(load_id.encode()).hexdigest()[:8]}"
        sent = Observation()
        rows = rows.withColumn(LOAD_ID, F.lit(load_id)).observe(sent, F.count(F.lit(1)).alias("rows"))
        write_jdbc(rows, self.url, incoming, self.properties, "overwrite", f"{LOAD_ID} {LOAD_ID_TYPE}")
        columns = ", ".join(map(self._quoted, rows.columns))
        with transaction(self.spark, self.url, self.properties) as run:
            run(f"DELETE FROM {table} WHERE {self._quoted(LOAD_ID)} = '{load_id}'")
            added = run(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {incoming}")
            if added != sent.get["rows"]:  # a task that was lost after its rows arrived has sent them twice
                raise RuntimeError(f"{added} rows of {name} arrived instead of {sent.get['rows']}; repeat the load")
            if self.before_commit is not None:
                self.before_commit(name)
        with transaction(self.spark, self.url, self.properties) as run:
            run(f"DROP TABLE {incoming}")

    def clustered_by_day(self, rows: DataFrame) -> DataFrame:
        """The rows as they are; the database places them itself."""
        return rows

    def write_facts(self, facts: DataFrame, load_id: str, cluster_by_day: bool = False) -> None:
        self._replace_load("fact_event", facts.select(*FACT_COLUMNS), load_id)

    def write_quarantine(self, rejected: DataFrame, load_id: str) -> None:
        self._replace_load("quarantine", rejected.select(*QUARANTINE_SCHEMA.fieldNames()), load_id)

    def initialize(self, facts: DataFrame | None, dims: Mapping[str, DataFrame], load_id: str = "initial") -> None:
        if facts is not None:
            self.write_facts(facts, load_id)
        for name, rows in dims.items():
            self.append_dimension(name, rows)
