"""Tables kept as numbered, complete snapshots.

Each update writes a whole new folder `v=<version>-<attempt>`; the newest folder holding a
_SUCCESS marker is the current table. Writing version n twice is detected and skipped, which
makes a replayed stream batch harmless, and an unfinished attempt is simply never read.

A table may also be all of its versions together, each adding rows: then a version's rows and the record
that it was added appear in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from solvelog import storage


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    def _attempts(self) -> dict[int, list[str]]:
        """Snapshot folders by version, from one listing (completeness not checked yet)."""
        found: dict[int, list[str]] = {}
        for name in sorted(storage.list_dirs(self.spark, self.path)):
            if name.startswith("v="):
                found.setdefault(int(name[2:].split("-", 1)[0]), []).append(name)
        return found

    def _complete(self, names: list[str]) -> str | None:
        for name in names:
            if storage.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                return name
        return None

    def complete_versions(self, after: int | None = None, before: int | None = None) -> dict[int, str]:
        """Complete snapshots with after < version < before; only those folders are checked."""
        found: dict[int, str] = {}
        for version, names in self._attempts().items():
            if (after is not None and version <= after) or (before is not None and version >= before):
                continue
            name = self._complete(names)
            if name is not None:
                found[version] = name
        return found

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        """The newest complete snapshot (below `before`), checking versions from the newest down."""
        attempts = self._attempts()
        for version in sorted(attempts, reverse=True):
            if before is not None and version >= before:
                continue
            name = self._complete(attempts[version])
            if name is not None:
                return version, name
        return None

    def current_version(self) -> int | None:
        found = self.latest()
        return found[0] if found else None

    def has(self, version: int) -> bool:
        return self._complete(self._attempts().get(version, [])) is not None

    def read(self, version: int | None = None) -> DataFrame:
        if version is None:
            found = self.latest()
            name = found[1] if found else None
        else:
            name = self._complete(self._attempts().get(version, []))
        if name is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}").select(*self.schema.fieldNames())

    def read_all(self, after: int | None = None) -> DataFrame:
        """The rows of every complete version (after the given one), with their `version`."""
        names = self.complete_versions(after=after).values()
        if not names:
            return self.spark.createDataFrame([], self.schema).withColumn("version", F.lit(0).cast("long"))
        rows = self.spark.read.schema(self.schema).option("basePath", self.path)
        version = F.substring_index("v", "-", 1).cast("long").alias("version")
        return rows.parquet(*[f"{self.path}/{name}" for name in names]).select(*self.schema.fieldNames(), version)

    def write(self, rows: DataFrame, version: int) -> bool:
        """Store `rows` as `version`; False when that version is complete already."""
        if self.has(version):
            return False
        folder = f"{self.path}/v={version:020d}-{uuid.uuid4().hex}"
        writer = rows.select(*self.schema.fieldNames()).write.mode("errorifexists")
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(folder)
        return True
