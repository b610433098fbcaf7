"""Additive upsert of counts into running totals (MERGE ... WHEN MATCHED UPDATE total + delta
WHEN NOT MATCHED INSERT), expressed as one full outer join.

Cases: a key on both sides gets target + delta (a null stored total stays null); a target-only
row is kept unchanged, repeats included; a delta-only row is inserted. With null_safe=False a null
key never matches, so null rows of both sides survive; with null_safe=True null matches null,
which makes repeated merges of any split of the input equal one merge of all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_add(
    target: DataFrame,
    delta: DataFrame,
    key: str,
    value: str = "question_solved",
    null_safe: bool = False,
) -> DataFrame:
    t = target.select(
        F.col(key).alias("_t_key"), F.col(value).alias("_t_val"), F.lit(True).alias("_in_t")
    )
    d = delta.select(
        F.col(key).alias("_d_key"), F.col(value).alias("_d_val"), F.lit(True).alias("_in_d")
    )
    on = t["_t_key"].eqNullSafe(d["_d_key"]) if null_safe else t["_t_key"] == d["_d_key"]
    joined = t.join(d, on, "full")
    in_t = F.col("_in_t").isNotNull()
    in_d = F.col("_in_d").isNotNull()
    return joined.select(
        F.when(in_t, F.col("_t_key")).otherwise(F.col("_d_key")).alias(key),
        F.when(in_t & in_d, F.col("_t_val") + F.col("_d_val"))
        .when(in_t, F.col("_t_val"))
        .otherwise(F.col("_d_val"))
        .cast("bigint")
        .alias(value),
    )
