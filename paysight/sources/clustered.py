"""Catalog tables in which a payment and its disputes lie in the same bucket.

Payments and disputes are stored in as many buckets by transaction_id, each bucket sorted. Jobs that
remove copies of payments or join them to disputes then need no shuffle of either.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paysight.sources.tables import CATALOG, copies_removed

CLUSTERED = ("payments", "disputes")


def save_clustered(spark: SparkSession, tables: Mapping[str, DataFrame], database: str, location: str, buckets: int = 200) -> str:
    """Replace the tables of a database, without copies of payments. Returns its name as a data
    folder, which every job takes. The database is created at `location` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, df in tables.items():
        if name in CLUSTERED:
            df = copies_removed(df) if name == "payments" else df
            writer = df.repartition(buckets, "transaction_id").write.bucketBy(buckets, "transaction_id").sortBy("transaction_id")
        else:
            writer = df.write
        writer.format("parquet").mode("overwrite").saveAsTable(f"`{database}`.`{name}`")
    return f"{CATALOG}{database}"
