"""Writable tables: the day-partitioned staging table, the rejects table and running totals."""
