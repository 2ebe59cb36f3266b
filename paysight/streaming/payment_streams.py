"""Daily payment metrics, kept current as payments and disputes arrive.

Payments and disputes are file sources of one streaming query. A payment counts when its first copy
arrives, and a dispute when both it and its payment have arrived. Every batch writes the sums of
what it counted, by day, state and rail, to a part of its own in the stored table. The metrics are
the totals over the parts, so a report reads sums and never the history. A batch that is repeated
after a failure replaces its own parts.

What has arrived is kept in tables too, not in streaming state, which costs several updates of a
key-value store for every payment. A batch looks up its payments and disputes in those of earlier
batches by a join on transaction_id; it counts nothing of theirs again. Late rows count, however
late they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.sources.schemas import PAYMENTS_SCHEMAS

GROUP = ["day", "state_code", "transaction_type"]
SUMS = {"volume": "bigint", "success_count": "bigint", "gmv": "decimal(22,2)", "dispute_count": "bigint"}
PART_SCHEMA = "day date, state_code string, transaction_type string, " + ", ".join(f"{name} {kind}" for name, kind in SUMS.items())
PAID_SCHEMA = "transaction_id bigint, day date, state_code string, transaction_type string, status string, amount decimal(12,2)"
DISPUTED_SCHEMA = "transaction_id bigint, disputes bigint"


def _arriving(spark: SparkSession, table: str, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(PAYMENTS_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*GROUP).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()])


def update_daily_metrics(
    spark: SparkSession, payments: str, disputes: str, store: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Count what has arrived in the folders payments and disputes since the last call with the same
    store and checkpoint; return the metrics (see daily_metrics)."""
    paid = _arriving(spark, "payments", payments, files_per_batch).select(
        F.lit(True).alias("paid"), "transaction_id", F.to_date("transaction_ts").alias("day"), "state_code", "transaction_type", "status", "amount"
    )
    disputed = _arriving(spark, "disputes", disputes, files_per_batch).select(F.lit(False).alias("paid"), "transaction_id")
    query = paid.unionByName(disputed, allowMissingColumns=True).writeStream.foreachBatch(lambda batch, n: _count(batch, n, store))
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return daily_metrics(spark, store)


def _count(batch: DataFrame, number: int, store: str) -> None:
    """Add to the store what arrived in a batch, and the sums of what can be counted since."""
    spark = batch.sparkSession

    def kept(name: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, batch bigint").parquet(f"{store}/{name}")

    earlier, current = F.col("batch") < number, F.col("batch") == number
    new = batch.where("paid").drop("paid").dropDuplicates(["transaction_id"])
    if number > 0:
        known = kept("payments", PAID_SCHEMA).where(earlier).select(F.col("transaction_id").alias("known"))
        new = new.join(known, F.col("transaction_id").eqNullSafe(F.col("known")), "left_anti")
    new.write.mode("overwrite").parquet(f"{store}/payments/batch={number}")
    disputed = batch.where("not paid").groupBy("transaction_id").agg(F.count("*").alias("disputes"))
    disputed.write.mode("overwrite").parquet(f"{store}/disputes/batch={number}")

    payments, disputes = kept("payments", PAID_SCHEMA), kept("disputes", DISPUTED_SCHEMA)
    success, none = F.col("status") == "SUCCESS", F.lit(0).cast("bigint")
    counted = payments.where(current).select(
        *GROUP, F.lit(1).cast("bigint").alias("volume"), F.when(success, 1).otherwise(0).cast("bigint").alias("success_count"),
        F.when(success, F.col("amount")).otherwise(0).cast("decimal(22,2)").alias("gmv"), none.alias("dispute_count"),
    )
    for paid, against in ((payments.where(earlier | current), disputes.where(current)), (payments.where(current), disputes.where(earlier))):
        found = paid.select("transaction_id", *GROUP).join(against.select("transaction_id", "disputes"), "transaction_id")
        counted = counted.unionByName(found.select(
            *GROUP, none.alias("volume"), none.alias("success_count"), F.lit(0).cast("decimal(22,2)").alias("gmv"), F.col("disputes").alias("dispute_count")
        ))
    _totals(counted).write.mode("overwrite").parquet(f"{store}/sums/batch={number}")


def daily_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Volume, successful payments, their amount and disputes for each day, state and rail with a payment."""
    return _totals(spark.read.schema(PART_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{store}/sums"))
