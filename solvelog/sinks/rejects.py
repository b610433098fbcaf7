"""The rejects table: rows that could not be loaded, with a reason, kept once each.

Each reject carries a reject_id naming its origin (a landed line and position, or a page row).
New rejects are anti-joined on reject_id before they are appended, so re-running a load or
replaying a stream batch never records the same reject twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solvelog import storage

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("reject_id", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("page_id", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("raw_json", T.StringType()),
    ]
)
REJECT_COLUMNS = [f.name for f in REJECTS_SCHEMA.fields]


def line_reject_id(response_id: str = "response_id", position: str | None = "position"):
    """Identity of a reject from a landed line: the line id and the page position (or -1)."""
    pos = F.coalesce(F.col(position), F.lit(-1)) if position else F.lit(-1)
    return F.concat_ws(":", F.lit("line"), F.col(response_id).cast("string"), pos.cast("string"))


def row_reject_id(raw_json: str = "raw_json", fetched_at: str = "fetched_at"):
    """Identity of a reject from a stored page row: a hash of its content and fetch time."""
    return F.concat_ws(
        ":", F.lit("row"), F.sha2(F.concat_ws("|", F.col(raw_json), F.col(fetched_at).cast("string")), 256)
    )


class RejectsTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return self.spark.createDataFrame([], REJECTS_SCHEMA)
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(self.path)

    def add(self, rejects: DataFrame) -> None:
        """Append rejects whose reject_id is not stored yet (and each new id once)."""
        rows = rejects.select(*REJECT_COLUMNS).dropDuplicates(["reject_id"])
        if storage.exists(self.spark, self.path):
            rows = rows.join(self.read().select("reject_id"), "reject_id", "left_anti")
        rows.write.mode("append").parquet(self.path)
