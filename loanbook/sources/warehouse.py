"""The warehouse: catalog tables in layers, each readable by name.

A warehouse at ``hdfs:///warehouse/lending`` has one database per layer, named
after its folder: ``lending_core.fact_loan``, ``lending_mart.loan_status``.
Names belong to one location, so a run elsewhere never touches them.

Tables are ordinary Parquet tables of Spark's catalog, written in two ways:

* *replaced* tables are written to a new folder, to which the table's location
  is then moved.  Readers see the old rows or the new ones.
* *growing* tables are partitioned by ``load``, and Spark lists a partition
  only once all its files are there.  A load that is already listed is not
  added again, which makes a repeated step harmless.

Folders that no table points to any more are kept; removing them is an
operator's decision.  For names that outlast a session, the session needs a
lasting catalog, such as a Hive metastore.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("raw", "core", "mart", "reconciliation")


class Warehouse:
    """The tables of the warehouse at ``root``, on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = re.sub(r"\W+", "_", self.root.rsplit("/", 1)[-1]).lower()

    # -- names -----------------------------------------------------------------
    def table(self, layer: str, name: str) -> str:
        """The full name under which a table can be read."""
        return f"{self.name}_{layer}.{name}"

    def create_layers(self, layers=LAYERS) -> None:
        """Create the layers' databases if absent; refuse names that belong to another location."""
        for layer in layers:
            database, folder = f"{self.name}_{layer}", f"{self.root}/{layer}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
            holder = self.spark.catalog.getDatabase(database).locationUri
            if holder.split(":", 1)[-1].lstrip("/") != folder.split(":", 1)[-1].lstrip("/"):
                raise ValueError(f"database {database} belongs to the warehouse at {holder}")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """The table's rows, without the number of the load that brought them."""
        return self.spark.table(self.table(layer, name)).drop("load")

    def _property(self, layer: str, name: str, key: str) -> str | None:
        if not self.exists(layer, name):
            return None
        listed = {row.key: row.value for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.table(layer, name)}").collect()}
        return listed.get(key) or None

    # -- replaced tables -------------------------------------------------------
    def replace(self, df: DataFrame, layer: str, name: str, made_from: str = "", on_event=None) -> int:
        """Make ``df`` the whole of a table; returns its number of rows.

        ``made_from`` names the inputs (see ``signature``), for ``is_made_from``.
        """
        self.create_layers((layer,))
        table, folder, counted = self.table(layer, name), f"{self.root}/{layer}/{name}/{uuid.uuid4().hex}", Observation()
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
        rows = counted.get.get("rows", 0)
        if on_event:
            on_event("written", layer, name)
        set_properties = lambda inputs: self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('made_from' = '{inputs}', 'rows' = '{rows}')")
        if self.exists(layer, name) and self.spark.table(table).schema == self.spark.read.parquet(folder).schema:
            set_properties("")  # until the rows are there, nothing is known of their inputs
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
        set_properties(made_from)
        return rows

    def is_made_from(self, layer: str, name: str, inputs: str) -> bool:
        """True if the table was last replaced by a build from the same inputs."""
        return bool(inputs) and self._property(layer, name, "made_from") == inputs

    def rows(self, layer: str, name: str) -> int:
        """The number of rows, from the table's last write if it recorded them."""
        counted = self._property(layer, name, "rows")
        return int(counted) if counted is not None else self.read(layer, name).count()

    # -- growing tables --------------------------------------------------------
    def loads(self, layer: str, name: str) -> list[str]:
        """The partitions of a growing table, such as ``load=given.1f0c...``."""
        if not self.exists(layer, name):
            return []
        return [row.partition for row in self.spark.sql(f"SHOW PARTITIONS {self.table(layer, name)}").collect()]

    def has_load(self, layer: str, name: str, load: str) -> bool:
        return any(f"load={load}." in part for part in self.loads(layer, name))

    def read_load(self, layer: str, name: str, load: str) -> DataFrame:
        """The rows that one load brought."""
        return self.spark.table(self.table(layer, name)).where(F.col("load").startswith(f"{load}.")).drop("load")

    def add(self, df: DataFrame, layer: str, name: str, load: str, by: str | None = None, key: str | None = None) -> bool:
        """Add ``df``'s rows to a growing table, once for each ``load``; False if they were there.

        The table is created on first use: partitioned by column ``by`` too,
        and bucketed by ``key``, so that looking keys up in it needs no shuffle
        of its rows.
        """
        if self.has_load(layer, name, load):
            return False
        self.exchange(df.withColumn("load", F.lit(load)), layer, name, [], by, key)
        return True

    def exchange(self, df: DataFrame, layer: str, name: str, older: list[str], by: str | None = None, key: str | None = None) -> None:
        """Add ``df``, whose column load names each row's load, and take the partitions ``older`` out.

        Each attempt has partitions of its own, so files that a stopped one
        left are never read.  After a stop between the two steps both sets are
        there, until the exchange is run again.
        """
        self.create_layers((layer,))
        table, buckets = self.table(layer, name), int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if not self.exists(layer, name):
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)
            partitions = f"PARTITIONED BY ({by + ', ' if by else ''}load)"
            bucketed = f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS" if key else ""
            location = f"{self.root}/{layer}/{name}/{uuid.uuid4().hex}"
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {partitions} {bucketed} LOCATION '{location}'")
        rows = df.withColumn("load", F.concat("load", F.lit(f".{uuid.uuid4().hex}"))).select(*self.spark.table(table).columns)
        if key:
            rows = rows.repartition(buckets, key)
        rows.write.insertInto(table)
        self.drop_loads(layer, name, older)

    def drop_loads(self, layer: str, name: str, parts: list[str]) -> None:
        """Take partitions (as ``loads`` lists them) out of a growing table; their files stay."""
        for part in parts:
            spec = ", ".join("{} = '{}'".format(*item.split("=", 1)) for item in part.split("/"))
            self.spark.sql(f"ALTER TABLE {self.table(layer, name)} DROP IF EXISTS PARTITION ({spec})")


def signature(frames, *options) -> str:
    """A short name for the files behind ``frames`` and for ``options``; empty if a frame does not come from files.

    It changes whenever a file is added, removed or rewritten.
    """
    total = 0
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    for place, frame in enumerate(frames, 1):
        try:
            files = frame.select(file.alias("file")).distinct()
        except AnalysisException:
            return ""
        total += place * (files.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0] or 0)
    return uuid.uuid5(uuid.NAMESPACE_URL, repr((int(total), *map(str, options)))).hex
