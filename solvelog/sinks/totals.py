"""Running-totals tables: one row per key with its running count, kept as snapshots.

Plain Parquet has no in-place MERGE, and a table cannot be overwritten while it is read, so an
update writes the merged totals as the next snapshot. Snapshot n is always built from the newest
complete snapshot before n, so re-applying n (a replayed stream batch) finds it complete and
does nothing: every batch is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelog.operators.merge import merge_add
from solvelog.schemas import totals_schema
from solvelog.sinks.snapshots import SnapshotTable


class TotalsTable(SnapshotTable):
    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, totals_schema(key))
        self.key = key

    def seed(self, rows: DataFrame) -> bool:
        """Store the starting totals as version 0 unless a snapshot exists already."""
        if self.latest() is not None:
            return False
        return self.write(rows, 0)

    def apply(self, delta: DataFrame, version: int, null_safe: bool = False) -> bool:
        """Merge `delta` (one row per key) into the totals as snapshot `version` (> 0).

        Returns False when that version is already complete (a replay), True when written.
        """
        if self.has(version):
            return False
        base = self.latest(before=version)
        if base is None:
            raise FileNotFoundError("totals must be seeded before a delta is applied")
        merged = merge_add(self.read(base[0]), delta, self.key, null_safe=null_safe)
        return self.write(merged, version)
