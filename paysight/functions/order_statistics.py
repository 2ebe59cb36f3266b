"""Exact order statistics of large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _log_bucket(x: Column) -> Column:
    """A monotone bucket of a double on a logarithmic grid (256 buckets per doubling)."""
    return (F.signum(x) * F.floor(F.log2(F.abs(x) + F.lit(1.0)) * F.lit(256.0))).cast("long")


def percentile_95(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, p95): each group's value at 0-based position floor(0.95 x (n - 1)) of its n
    non-null values in ascending order.

    Values are counted per logarithmic bucket, running counts over the (bounded) buckets
    locate the bucket that holds the position, and only its distinct values are scanned.
    """
    v = rows.where(F.col(value).isNotNull()).select(F.col(key), F.col(value).alias("_v"), _log_bucket(F.col(value)).alias("_b"))
    running = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = v.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_c")).withColumn("_end", F.sum("_c").over(running))
    at = F.floor(F.lit(0.95) * (F.sum("_c").over(Window.partitionBy(key)) - 1)).cast("long")
    buckets = buckets.withColumn("_at", at)
    target = buckets.where((F.col("_end") - F.col("_c") <= F.col("_at")) & (F.col("_at") < F.col("_end")))
    target = target.select(key, "_b", (F.col("_at") - F.col("_end") + F.col("_c")).alias("_at"))
    running = Window.partitionBy(key).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = v.join(target, [key, "_b"]).groupBy(key, "_v", "_at").agg(F.count(F.lit(1)).alias("_c")).withColumn("_end", F.sum("_c").over(running))
    return values.where((F.col("_end") - F.col("_c") <= F.col("_at")) & (F.col("_at") < F.col("_end"))).select(key, F.col("_v").alias("p95"))
