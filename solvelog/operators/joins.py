"""Key membership joins between a batch and a much larger stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored_matches(batch_keys: DataFrame, stored_keys: DataFrame, key: str = "key") -> DataFrame:
    """The distinct keys of `batch_keys` that also occur in `stored_keys`.

    Both may hold nulls and repeats. Spark picks the join from the size of the batch, so the batch
    should be a stored table, whose size is known.
    """
    batch = batch_keys.select(key).where(F.col(key).isNotNull())
    stored = stored_keys.select(key).where(F.col(key).isNotNull())
    return stored.join(batch, key, "left_semi").distinct()
