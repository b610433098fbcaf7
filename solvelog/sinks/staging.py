"""The staging table: Parquet files partitioned by created_date under one folder.

It is always read with the fixed staging schema (an empty table has no data files to infer
from), and a filter on created_date prunes partitions. Appends are range-partitioned on
(created_date, page_id) so that a day holding a large share of a batch is split over several
write tasks instead of landing in one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog import storage
from solvelog.schemas import STAGING_COLUMNS, STAGING_SCHEMA

# Rows per output file; bounds file size whatever the skew of a day.
MAX_RECORDS_PER_FILE = 1_000_000


def spread_by_day(rows: DataFrame, key: str) -> DataFrame:
    """Rows arranged for writing by day: few tasks write to one day, but a hot day has several."""
    # An explicit task count: adaptive execution would otherwise merge a small batch into
    # one task, which then writes every day's file alone (file count, not bytes, is the cost).
    setting = rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    tasks = int(setting) if setting.isdigit() else 200
    return rows.repartitionByRange(tasks, F.col("created_date"), F.col(key))


class StagingTable:
    """Staging rows under `path`, and before them those of `base`, an earlier table that is read in
    place and never written."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def ensure(self, seed: DataFrame | None = None) -> bool:
        """Create the table if it is absent, optionally importing existing staging rows.

        Returns True when the table was created by this call. The rows are written beside the table's
        folder, which appears only when all are there; an import that breaks off leaves no table.
        """
        if self.exists():
            return False
        rows = seed if seed is not None else self.spark.createDataFrame([], STAGING_SCHEMA)
        unfinished = f"{self.path}-import-{uuid.uuid4().hex}"
        self._write(rows.select(*STAGING_COLUMNS), "append", path=unfinished)
        storage.rename_own(self.spark, unfinished, self.path)
        return True

    def register(self, database: str, name: str) -> str:
        """Make the table queryable by name in the session catalog (database created if absent);
        returns the qualified name. Partitions present in the folder are recovered into the catalog."""
        qualified = f"`{database}`.`{name}`"
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString().upper()}" for field in STAGING_SCHEMA.fields
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet "
            f"PARTITIONED BY (created_date) LOCATION '{self.path}'"
        )
        self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        return qualified

    def read(self) -> DataFrame:
        return self.own() if self.base is None else self.base.select(*STAGING_COLUMNS).union(self.own())

    def own(self) -> DataFrame:
        """The rows under this table's own folder."""
        if not self.exists():
            return self.spark.createDataFrame([], STAGING_SCHEMA)
        return (
            self.spark.read.schema(STAGING_SCHEMA)
            .option("basePath", self.path)
            .parquet(self.path)
            .select(*STAGING_COLUMNS)
        )

    def read_days(self, days: list) -> DataFrame:
        """The table's own rows of the given created_date partitions (a static partition filter)."""
        return self.own().where(F.col("created_date").isin(list(days)))

    def days(self) -> list[dt.date]:
        """The created_date partitions present, from the folder listing alone (no data read)."""
        found = []
        for name in storage.list_dirs(self.spark, self.path):
            if name.startswith("created_date=") and name != "created_date=__HIVE_DEFAULT_PARTITION__":
                found.append(dt.date.fromisoformat(name.split("=", 1)[1]))
        return sorted(found)

    def newest_day(self) -> dt.date | None:
        """The newest created_date: of the own rows by listing the folder, without reading data; of an
        earlier table by its one column."""
        earlier = self.base.agg(F.max("created_date")).first()[0] if self.base is not None else None
        for day in reversed(self.days()):
            if earlier is not None and day <= earlier:
                break
            if storage.has_data_files(self.spark, f"{self.path}/created_date={day.isoformat()}"):
                return day
        return earlier

    def append(self, rows: DataFrame) -> None:
        """Append rows. An empty DataFrame writes nothing but empty commit markers."""
        self._write(rows.select(*STAGING_COLUMNS), "append")

    def replace_partitions(self, rows: DataFrame, scratch: str, days: list | None = None) -> None:
        """Replace created_date partitions with `rows`.

        Every partition present in `rows` is overwritten. When `days` lists the partitions being
        replaced, those of them left without any row are emptied as well (a partition overwrite
        alone cannot produce an empty partition). `rows` usually derives from this table, so it is
        first written to `scratch` (which the caller owns) and the partitions are then overwritten
        from that copy.
        """
        copy = f"{scratch.rstrip('/')}/replace-{uuid.uuid4().hex}"
        rows.select(*STAGING_COLUMNS).write.mode("overwrite").parquet(copy)
        staged = self.spark.read.schema(STAGING_SCHEMA).parquet(copy)
        self._write(staged, "overwrite", dynamic=True)
        if days:
            kept = {r[0] for r in staged.select("created_date").distinct().collect()}
            emptied = sorted(set(days) - kept)
            if emptied:
                self._empty_partitions(emptied, scratch)
        storage.delete_own(self.spark, copy)

    def _empty_partitions(self, days: list, scratch: str) -> None:
        """Overwrite the given partitions with no rows, through a static partition overwrite on
        a catalog table over this folder (the table is external; dropping it keeps the data)."""
        database = "solvelog_maintenance"
        name = f"staging_{uuid.uuid4().hex[:12]}"
        qualified = self.register(database, name)
        columns = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in STAGING_SCHEMA.fields
            if f.name != "created_date"
        )
        try:
            for day in days:
                self.spark.sql(
                    f"INSERT OVERWRITE {qualified} PARTITION (created_date = DATE '{day.isoformat()}') "
                    f"SELECT {columns} WHERE false"
                )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")

    def _write(self, rows: DataFrame, mode: str, dynamic: bool = False, path: str | None = None) -> None:
        writer = (
            spread_by_day(rows, "page_id")
            .write.mode(mode)
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy("created_date")
        )
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path or self.path)
