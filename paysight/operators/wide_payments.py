"""The wide payments table: one row per payment with everything reports ask about it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.operators.metrics import with_payment_disputes
from paysight.sources.tables import lookup, unique_payments

# A key is hot when it holds over 1 in HOT_SHARE rows, so there are fewer hot keys than that.
HOT_SHARE = 1000


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys that hold over 1 in HOT_SHARE of all rows: fewer than HOT_SHARE of them."""
    bound = rows.count() / HOT_SHARE
    return rows.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > bound).select(key)


def with_attributes(rows: DataFrame, row_id: str, key: str, attributes: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Left join of `attributes` (unique in `key`) to `rows` (unique in `row_id`).

    Rows without a key match nothing, and rows of a hot key take their attributes from a
    broadcast of the hot keys alone. Both kinds are spread over all tasks by their row id
    instead of meeting in the task of their key.
    """
    names = [c for c in attributes.columns if c != key]
    spread = F.col(key).isNull()
    if hot is not None:
        known = hot.join(attributes, key, "left").select(key, F.struct(*names).alias("_hot"))
        rows = rows.join(F.broadcast(known), key, "left")
        spread = spread | F.col("_hot").isNotNull()
    rows = rows.withColumn("_spread", spread).withColumn("_at", F.when(spread, F.col(row_id)).otherwise(F.col(key)))
    cold = attributes.select(F.lit(False).alias("_spread"), F.col(key).alias("_at"), *names)
    joined = rows.join(cold, ["_spread", "_at"], "left").drop("_spread", "_at")
    if hot is None:
        return joined
    return joined.withColumns({c: F.coalesce(F.col(f"_hot.{c}"), F.col(c)) for c in names}).drop("_hot")


def keyed_payments(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per transaction_id with its month, disputes, and what its user, merchant and card say.

    States, categories and banks are still keys: rows stay narrow while they are shuffled.
    """
    users = tables["users"].select("user_id", F.col("state_code").alias("user_state"), "user_segment")
    merchants = tables["merchants"].select("merchant_id", "merchant_name", "category_id", "settlement_bank_id")
    cards = tables["cards"].select("card_id", F.col("bank_id").alias("issuing_bank_id"))

    columns = ["transaction_ts", "amount", "status", "transaction_type", "state_code", "user_id", "merchant_id", "card_id"]
    pay = unique_payments(tables["payments"], columns)
    pay = with_payment_disputes(pay, tables["disputes"])
    pay = with_attributes(pay, "transaction_id", "card_id", cards)
    pay = with_attributes(pay, "transaction_id", "user_id", users)
    pay = with_attributes(pay, "transaction_id", "merchant_id", merchants, hot_keys(tables["payments"], "merchant_id"))
    return pay.drop("card_id", "user_id", "merchant_id").withColumn("month", F.trunc("transaction_ts", "month"))


def enriched_payments(pay: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of keyed_payments with the names that their keys stand for.

    Nothing is lost or doubled: what has no match is null, and a payment without disputes
    counts 0. The lookup tables are broadcast, so the rows stay where they are.
    """
    states = lookup(tables["states"], "states")
    banks = lookup(tables["banks"], "banks")
    categories = lookup(tables["merchant_categories"], "merchant_categories")
    pay = pay.join(states.select("state_code", F.col("state_name").alias("payment_state"), F.col("region").alias("payment_region")), "state_code", "left")
    pay = pay.join(states.select(F.col("state_code").alias("user_state"), F.col("region").alias("user_region")), "user_state", "left")
    pay = pay.join(categories.select("category_id", "category_name", "category_group"), "category_id", "left")
    for key, name in (("settlement_bank_id", "settlement_bank"), ("issuing_bank_id", "issuing_bank")):
        pay = pay.join(banks.select(F.col("bank_id").alias(key), F.col("bank_name").alias(name)), key, "left")
    return pay.select(
        "transaction_id",
        "transaction_ts",
        "month",
        "amount",
        "status",
        "transaction_type",
        "payment_state",
        "payment_region",
        "user_region",
        "user_segment",
        "merchant_name",
        "category_name",
        "category_group",
        "settlement_bank",
        "issuing_bank",
        F.coalesce("dispute_count", F.lit(0)).cast("long").alias("dispute_count"),
    )
