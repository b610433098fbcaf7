"""Row filters. Each is written as a range on the stored column so Parquet can skip row groups
(and, on the staging table, partitions) instead of evaluating a function per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvelog.constants import PLACEHOLDER_TAG, REPORT_CUTOFF
from solvelog.functions.dates import date_lit, wall_clock


def created_after(df: DataFrame, bound: str, inclusive: bool = False, ts: str = "created_at") -> DataFrame:
    """Rows created after a wall-clock bound ('2024-06-30' means its midnight). Nulls are dropped."""
    b = wall_clock(bound)
    return df.where(F.col(ts) >= b if inclusive else F.col(ts) > b)


def date_after(df: DataFrame, cutoff: str = REPORT_CUTOFF, ts: str = "created_at") -> DataFrame:
    """Rows whose calendar date is strictly after `cutoff`: the whole cutoff day and nulls drop.

    Stated as created_at >= midnight after the cutoff, which Parquet can push down.
    """
    first_kept = F.date_add(date_lit(cutoff), 1).cast("timestamp_ntz")
    return df.where(F.col(ts) >= first_kept)


def day_range(df: DataFrame, first: str, last: str, day: str = "created_date") -> DataFrame:
    """Rows whose day column lies in [first, last]; on the staging table this prunes partitions."""
    return df.where((F.col(day) >= date_lit(first)) & (F.col(day) <= date_lit(last)))


def exclude_value(df: DataFrame, col: str = "company", value: str = PLACEHOLDER_TAG) -> DataFrame:
    """Rows whose column is not null and not exactly `value` (variants such as 'n/a' stay)."""
    return df.where(F.col(col) != F.lit(value))
