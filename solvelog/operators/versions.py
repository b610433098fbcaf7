"""Page versions: picking the newest copy of each page and listing what changed between versions.

The newest copy per key is chosen with max_by inside a hash aggregate, which pre-aggregates in
every task, so a page fetched very many times is still reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per non-null `key`: the row with the greatest `order` tuple (ties: any one of them).

    Returns `key` plus `columns` of the winning row.
    """
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    ordering = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(payload, ordering).alias("_w"))
    return agg.select(key, *[F.col("_w")[c].alias(c) for c in columns if c != key])
