"""Synthetic-data jobs.

Each job takes (spark, data_dir, seed, ...). Unless told otherwise, the generated tables
have as many users, merchants and payments as the stored ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators import synth as N
from paysight.session import work_dir, written
from paysight.sources.store import replace_tables
from paysight.sources.tables import read_table, unique_payments

# The columns whose values are drawn by weight.
REPORTED_COLUMNS = {
    "users": ["user_segment"],
    "cards": ["card_type", "card_network"],
    "payments": ["transaction_type", "status"],
    "disputes": ["status"],
}


def _sizes(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    return read_table(spark, data_dir, "users").count(), read_table(spark, data_dir, "merchants").count()


def synth_payment_dimensions(
    spark: SparkSession, data_dir: str, seed: int = 42, table: str = "users", n_users: int | None = None, n_merchants: int | None = None
) -> DataFrame:
    """One of the six synthetic dimension tables (`table`: states, banks, merchant_categories,
    users, merchants or cards), by default for as many users and merchants as are stored."""
    if n_users is None or n_merchants is None:
        stored_users, stored_merchants = _sizes(spark, data_dir)
        n_users, n_merchants = n_users or stored_users, n_merchants or stored_merchants
    return _dimensions(spark, n_users, n_merchants, seed)[table]


def _dimensions(spark: SparkSession, n_users: int, n_merchants: int, seed: int) -> dict[str, DataFrame]:
    lookups = N.synth_lookups(spark, seed=seed)
    return lookups | N.synth_dimensions(spark, *lookups.values(), n_users, n_merchants, seed)


def synth_payments_dataset(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    n_users: int | None = None,
    n_merchants: int | None = None,
    n_payments: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Generate all eight payments tables into a store (default: under the session's shared
    checkpoint folder; see sources.store) and report how their values are distributed.

    Sizes default to the stored tables'. Amount ranges come from the stored payments and
    dispute reasons from the stored disputes. Equal seeds and sizes give equal tables.
    """
    stored_users, stored_merchants = _sizes(spark, data_dir)
    n_users, n_merchants = n_users or stored_users, n_merchants or stored_merchants
    payments = read_table(spark, data_dir, "payments")
    n_payments = n_payments or unique_payments(payments, []).count()
    # Tables that others are drawn from are written first; else each draw would generate them anew.
    tables = {name: written(df, f"synthetic-{name}") for name, df in _dimensions(spark, n_users, n_merchants, seed).items()}
    ranges = N.amount_ranges(payments, read_table(spark, data_dir, "merchants"))
    dimensions = (tables[name] for name in ("users", "merchants", "cards", "states"))
    tables["payments"] = written(N.synth_payments(*dimensions, ranges, n_payments, seed), "synthetic-payments")
    tables["disputes"] = N.synth_disputes(tables["payments"], read_table(spark, data_dir, "disputes"), seed)
    folder = replace_tables(spark, store_dir or f"{work_dir(spark)}/synthetic_store", tables)
    return N.value_shares({name: read_table(spark, folder, name) for name in tables}, REPORTED_COLUMNS)


def _stored_dimensions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Users, merchants, cards, states and amount ranges of the stored tables."""
    tables = [read_table(spark, data_dir, name) for name in ("users", "merchants", "cards", "states")]
    return [*tables, N.amount_ranges(read_table(spark, data_dir, "payments"), tables[1])]


def synth_payments(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """As many synthetic payments as stored ones, for the stored users, merchants and cards."""
    n = read_table(spark, data_dir, "payments").count()
    return N.synth_payments(*_stored_dimensions(spark, data_dir), n, seed)


def continue_payment_history(
    spark: SparkSession, data_dir: str, seed: int = 42, year: int = 2027, n_payments: int | None = None
) -> DataFrame:
    """A further year of payments for the stored users, merchants and cards, by default as many as
    are stored, with ids above theirs."""
    stored = read_table(spark, data_dir, "payments").agg(F.count_distinct("transaction_id"), F.coalesce(F.max("transaction_id"), F.lit(0))).first()
    days = (dt.date(year + 1, 1, 1) - dt.date(year, 1, 1)).days
    n = stored[0] if n_payments is None else n_payments
    return N.synth_payments(*_stored_dimensions(spark, data_dir), n, seed, dt.date(year, 1, 1), days, stored[1] + 1)


def synth_disputes(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Disputes for exactly 2% (rounded down) of the stored successful payments."""
    return N.synth_disputes(read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "disputes"), seed)
