"""solvelog: a Spark-native engine for loading and reporting on a log of solved practice questions.

Landed paged-API responses (or already-structured page rows) are decoded with fixed schemas,
flattened into typed staging rows, validated (bad pages go to a rejects table with a reason),
loaded once each into a day-partitioned staging table, and reported on: counts per day,
difficulty, company tag and platform, additive merges into running totals, and page-history
and data-quality reports. Everything runs as DataFrame plans on Spark, in batch or with
Structured Streaming.
"""

__all__ = ["constants", "schemas"]
