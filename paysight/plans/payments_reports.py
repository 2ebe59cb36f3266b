"""Payments reports: the gold analytics questions and the glossary-driven reports.

Each job takes (spark, data_dir, **parameters) and returns a DataFrame over the
stored tables. Payment rows sharing a transaction_id are copies and count once.
Each *_SQL constant states the same result in DuckDB SQL over views named after the
tables; the tests run both and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.functions.rounding import cents, percent_half_up, ratio_half_up
from paysight.operators import metrics as M
from paysight.sources.tables import read_lookup, read_table, unique_payments

DEFAULT_AS_OF = dt.date(2026, 8, 10)

# Reusable DuckDB fragments: unique payments, and exact half-up rounding of
# 100 x num / den to p places.
_P = "WITH p AS (SELECT DISTINCT * FROM payments) "


def _pct_sql(num: str, den: str, places: int) -> str:
    s = 10**places
    return (
        f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * ((2 * abs({num})::HUGEINT * 100 * {s} + ({den})) "
        f"// (2 * ({den})::HUGEINT)) / {float(s)} END)"
    )


def _r(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _lk(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_lookup(spark, data_dir, name)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ["payments", "disputes", "users", "merchants", "cards", "states", "banks", "merchant_categories"]
    return {n: _r(spark, data_dir, n) for n in names}


# ---- Lookups and counts on single tables ---------------------------------------------


def south_states(spark: SparkSession, data_dir: str, region: str = "South") -> DataFrame:
    """States of one region with their names, by state code."""
    return (
        _r(spark, data_dir, "states")
        .where(F.col("region") == region)
        .select("state_code", "state_name")
        .orderBy("state_code")
    )


SOUTH_STATES_SQL = "SELECT state_code, state_name FROM states WHERE region = 'South' ORDER BY state_code"


def discretionary_categories(spark: SparkSession, data_dir: str, group: str = "Discretionary") -> DataFrame:
    """Merchant categories of one category group, by name."""
    return (
        _r(spark, data_dir, "merchant_categories")
        .where(F.col("category_group") == group)
        .select("category_name")
        .orderBy("category_name")
    )


DISCRETIONARY_CATEGORIES_SQL = (
    "SELECT category_name FROM merchant_categories WHERE category_group = 'Discretionary' ORDER BY category_name"
)


def all_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bank with its code, by bank name."""
    return _r(spark, data_dir, "banks").select("bank_name", "bank_code").orderBy("bank_name", "bank_code")


ALL_BANKS_SQL = "SELECT bank_name, bank_code FROM banks ORDER BY bank_name, bank_code"


def premium_users(spark: SparkSession, data_dir: str, segment: str = "Premium") -> DataFrame:
    """Number of users in one segment."""
    return _r(spark, data_dir, "users").agg(F.count_if(F.col("user_segment") == segment).alias("premium_users"))


PREMIUM_USERS_SQL = "SELECT count(*) FILTER (WHERE user_segment = 'Premium') AS premium_users FROM users"


def open_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of disputes with status OPEN, whether or not their payment exists."""
    return _r(spark, data_dir, "disputes").agg(F.count_if(F.col("status") == "OPEN").alias("open_disputes"))


OPEN_DISPUTES_SQL = "SELECT count(*) FILTER (WHERE status = 'OPEN') AS open_disputes FROM disputes"


def card_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct card networks, sorted."""
    return _r(spark, data_dir, "cards").select("card_network").distinct().orderBy("card_network")


CARD_NETWORKS_SQL = "SELECT DISTINCT card_network FROM cards ORDER BY card_network"


def merchant_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of merchants, active or not."""
    return _r(spark, data_dir, "merchants").agg(F.count(F.lit(1)).alias("merchant_count"))


MERCHANT_COUNT_SQL = "SELECT count(*) AS merchant_count FROM merchants"


def payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment volume: the number of distinct payments of any status."""
    pay = unique_payments(_r(spark, data_dir, "payments"), [])
    return pay.agg(F.count(F.lit(1)).alias("transaction_count"))


PAYMENT_VOLUME_SQL = "SELECT count(DISTINCT transaction_id) AS transaction_count FROM payments"


# ---- Joins to dimensions -----------------------------------------------------------------


def merchant_categories_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant with its category name and group, by merchant name."""
    m = _r(spark, data_dir, "merchants").select("merchant_name", "category_id")
    c = _lk(spark, data_dir, "merchant_categories")
    return (
        m.join(c, "category_id")
        .select("merchant_name", "category_name", "category_group")
        .orderBy("merchant_name", "category_name", "category_group")
    )


MERCHANT_CATEGORIES_SQL = (
    "SELECT m.merchant_name, c.category_name, c.category_group FROM merchants m "
    "JOIN merchant_categories c ON c.category_id = m.category_id "
    "ORDER BY m.merchant_name, c.category_name, c.category_group"
)


def merchant_settlement_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant with the name of its settlement bank, by merchant name."""
    m = _r(spark, data_dir, "merchants").select("merchant_name", F.col("settlement_bank_id").alias("bank_id"))
    b = _lk(spark, data_dir, "banks").select("bank_id", "bank_name")
    return m.join(b, "bank_id").select("merchant_name", "bank_name").orderBy("merchant_name", "bank_name")


MERCHANT_SETTLEMENT_BANKS_SQL = (
    "SELECT m.merchant_name, b.bank_name FROM merchants m JOIN banks b ON b.bank_id = m.settlement_bank_id "
    "ORDER BY m.merchant_name, b.bank_name"
)


def premium_users_states(spark: SparkSession, data_dir: str, segment: str = "Premium") -> DataFrame:
    """Users of one segment with their home state's name and region, by name."""
    u = _r(spark, data_dir, "users").where(F.col("user_segment") == segment).select("full_name", "state_code")
    s = _lk(spark, data_dir, "states")
    return (
        u.join(s, "state_code")
        .select("full_name", "state_name", "region")
        .orderBy("full_name", "state_name", "region")
    )


PREMIUM_USERS_STATES_SQL = (
    "SELECT u.full_name, s.state_name, s.region FROM users u JOIN states s ON s.state_code = u.state_code "
    "WHERE u.user_segment = 'Premium' ORDER BY u.full_name, s.state_name, s.region"
)


def open_dispute_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open disputes with their reason and the disputed payment's amount, largest first."""
    d = _r(spark, data_dir, "disputes").where(F.col("status") == "OPEN").select("transaction_id", "reason")
    p = M.disputed_payments(_r(spark, data_dir, "payments"), d, ["amount"])
    return d.join(p, "transaction_id").select("reason", "amount").orderBy(F.col("amount").desc(), "reason")


OPEN_DISPUTE_AMOUNTS_SQL = (
    _P + "SELECT d.reason, p.amount FROM disputes d JOIN p ON p.transaction_id = d.transaction_id "
    "WHERE d.status = 'OPEN' ORDER BY p.amount DESC, d.reason"
)


def issuer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (issuing bank name, card network) pairs, sorted."""
    pairs = _r(spark, data_dir, "cards").select("bank_id", "card_network").distinct()
    b = _lk(spark, data_dir, "banks").select("bank_id", "bank_name")
    return pairs.join(b, "bank_id").select("bank_name", "card_network").distinct().orderBy("bank_name", "card_network")


ISSUER_NETWORKS_SQL = (
    "SELECT DISTINCT b.bank_name, c.card_network FROM cards c JOIN banks b ON b.bank_id = c.bank_id "
    "ORDER BY b.bank_name, c.card_network"
)


def merchants_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of merchants per category group."""
    per_cat = _r(spark, data_dir, "merchants").groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    c = _lk(spark, data_dir, "merchant_categories")
    return (
        per_cat.join(c, "category_id")
        .groupBy("category_group")
        .agg(F.sum("n").cast("long").alias("merchant_count"))
        .orderBy("category_group")
    )


MERCHANTS_PER_GROUP_SQL = (
    "SELECT c.category_group, count(*) AS merchant_count FROM merchants m "
    "JOIN merchant_categories c ON c.category_id = m.category_id GROUP BY c.category_group ORDER BY c.category_group"
)


# ---- Payment metrics ------------------------------------------------------------------------


def _volume_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    pay = unique_payments(_r(spark, data_dir, "payments"), ["merchant_id"])
    return pay.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"))


def top_merchants_by_volume(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top merchant names by payment volume; merchants sharing a name add up.

    Payments are counted per merchant_id before the join, so the hot marketplace
    merchant is one pre-aggregated row, not a skewed join key.
    """
    m = _r(spark, data_dir, "merchants").select("merchant_id", "merchant_name")
    return (
        _volume_per_merchant(spark, data_dir)
        .join(m, "merchant_id")
        .groupBy("merchant_name")
        .agg(F.sum("n").cast("long").alias("txn_count"))
        .orderBy(F.col("txn_count").desc(), "merchant_name")
        .limit(n)
    )


TOP_MERCHANTS_BY_VOLUME_SQL = (
    _P + "SELECT m.merchant_name, count(*) AS txn_count FROM p JOIN merchants m ON m.merchant_id = p.merchant_id "
    "GROUP BY m.merchant_name ORDER BY txn_count DESC, m.merchant_name LIMIT 5"
)


def region_most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region (of users' home states) with the most active users."""
    per_region = M.active_users(_r(spark, data_dir, "users"), _r(spark, data_dir, "states"), ["region"])
    return per_region.orderBy(F.col("active_users").desc(), "region").limit(1)


REGION_MOST_ACTIVE_USERS_SQL = (
    "SELECT s.region, count(*) AS active_users FROM users u JOIN states s ON s.state_code = u.state_code "
    "WHERE u.is_active GROUP BY s.region ORDER BY active_users DESC, s.region LIMIT 1"
)


def success_rate_by_rail(spark: SparkSession, data_dir: str, rails: tuple[str, ...] = ("UPI", "CARD")) -> DataFrame:
    """Success rate in percent per listed rail; pending payments count in the denominator."""
    pay = _r(spark, data_dir, "payments").where(F.col("transaction_type").isin(list(rails)))
    pay = unique_payments(pay, ["transaction_type", "status"])
    return (
        pay.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == M.SUCCESS).alias("s"))
        .select("transaction_type", percent_half_up(F.col("s"), F.col("n"), 2).alias("success_rate_pct"))
        .orderBy("transaction_type")
    )


SUCCESS_RATE_BY_RAIL_SQL = (
    _P + "SELECT transaction_type, "
    + _pct_sql("count(*) FILTER (WHERE status = 'SUCCESS')", "count(*)", 2)
    + " AS success_rate_pct FROM p WHERE transaction_type IN ('UPI', 'CARD') GROUP BY transaction_type "
    "ORDER BY transaction_type"
)


def total_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross merchandise value: the exact sum of amount over successful payments."""
    pay = unique_payments(_r(spark, data_dir, "payments").where(F.col("status") == M.SUCCESS), ["amount"])
    return pay.agg(F.sum("amount").cast("decimal(22,2)").alias("gmv"))


TOTAL_GMV_SQL = _P + "SELECT sum(amount)::DECIMAL(22,2) AS gmv FROM p WHERE status = 'SUCCESS'"


def dispute_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputes (all, including orphans) per hundred successful payments, 4 places."""
    counts = M.success_and_dispute_counts(_r(spark, data_dir, "payments"), _r(spark, data_dir, "disputes"))
    return counts.select(percent_half_up(F.col("dispute_count"), F.col("success_count"), 4).alias("dispute_rate_pct"))


DISPUTE_RATE_SQL = (
    _P + "SELECT " + _pct_sql("(SELECT count(*) FROM disputes)", "(SELECT count(*) FROM p WHERE status = 'SUCCESS')", 4)
    + " AS dispute_rate_pct"
)


def mean_amount_per_rail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean payment amount per rail over all statuses, rounded half up to 2 places."""
    pay = unique_payments(_r(spark, data_dir, "payments"), ["transaction_type", "amount"])
    return (
        pay.groupBy("transaction_type")
        .agg(M.mean_amount_half_up(2).alias("avg_amount"))
        .orderBy("transaction_type")
    )


MEAN_AMOUNT_PER_RAIL_SQL = (
    _P + "SELECT transaction_type, CASE WHEN count(*) > 0 THEN "
    "((2 * sum(amount * 100)::HUGEINT + count(*)) // (2 * count(*))) / 100.0 END AS avg_amount "
    "FROM p GROUP BY transaction_type ORDER BY transaction_type"
)


def active_users_in_region(spark: SparkSession, data_dir: str, region: str = "South") -> DataFrame:
    """Number of active users whose home state lies in one region (0 when none)."""
    states = _r(spark, data_dir, "states").where(F.col("region") == region)
    per_region = M.active_users(_r(spark, data_dir, "users"), states, [])
    return per_region.select(F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("active_users"))


ACTIVE_USERS_IN_REGION_SQL = (
    "SELECT count(*) AS active_users FROM users u JOIN states s ON s.state_code = u.state_code "
    "WHERE u.is_active AND s.region = 'South'"
)


def gmv_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """GMV per region of the state where the payment happened, largest first."""
    pay = unique_payments(_r(spark, data_dir, "payments").where(F.col("status") == M.SUCCESS), ["state_code", "amount"])
    # States is a broadcast lookup, so the join is map-side and needs no pre-aggregation.
    s = _lk(spark, data_dir, "states").select("state_code", "region")
    return (
        pay.join(s, "state_code")
        .groupBy("region")
        .agg(F.sum("amount").cast("decimal(22,2)").alias("gmv"))
        .orderBy(F.col("gmv").desc(), "region")
    )


GMV_BY_REGION_SQL = (
    _P + "SELECT s.region, sum(p.amount)::DECIMAL(22,2) AS gmv FROM p JOIN states s ON s.state_code = p.state_code "
    "WHERE p.status = 'SUCCESS' GROUP BY s.region ORDER BY gmv DESC, s.region"
)


def failed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of payments that failed, in percent, 2 places."""
    pay = unique_payments(_r(spark, data_dir, "payments"), ["status"])
    return pay.agg(
        percent_half_up(F.count_if(F.col("status") == "FAILED"), F.count(F.lit(1)), 2).alias("failed_pct")
    )


FAILED_SHARE_SQL = _P + "SELECT " + _pct_sql("count(*) FILTER (WHERE status = 'FAILED')", "count(*)", 2) + " AS failed_pct FROM p"


def disputes_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of disputes per reason, most first."""
    return (
        _r(spark, data_dir, "disputes")
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("dispute_count"))
        .orderBy(F.col("dispute_count").desc(), "reason")
    )


DISPUTES_BY_REASON_SQL = (
    "SELECT reason, count(*) AS dispute_count FROM disputes GROUP BY reason ORDER BY dispute_count DESC, reason"
)


def top_settlement_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settlement bank whose merchants received the most payments, any status."""
    m = _r(spark, data_dir, "merchants").select("merchant_id", F.col("settlement_bank_id").alias("bank_id"))
    b = _lk(spark, data_dir, "banks").select("bank_id", "bank_name")
    per_bank = (
        _volume_per_merchant(spark, data_dir).join(m, "merchant_id").groupBy("bank_id").agg(F.sum("n").alias("n"))
    )
    return (
        per_bank.join(b, "bank_id")
        .groupBy("bank_name")
        .agg(F.sum("n").cast("long").alias("txn_count"))
        .orderBy(F.col("txn_count").desc(), "bank_name")
        .limit(1)
    )


TOP_SETTLEMENT_BANK_SQL = (
    _P + "SELECT b.bank_name, count(*) AS txn_count FROM p JOIN merchants m ON m.merchant_id = p.merchant_id "
    "JOIN banks b ON b.bank_id = m.settlement_bank_id GROUP BY b.bank_name ORDER BY txn_count DESC, b.bank_name LIMIT 1"
)


def group_volume(spark: SparkSession, data_dir: str, group: str = "Essential") -> DataFrame:
    """Payment volume at merchants whose category is in one category group."""
    cats = _lk(spark, data_dir, "merchant_categories").where(F.col("category_group") == group).select("category_id")
    m = _r(spark, data_dir, "merchants").select("merchant_id", "category_id").join(cats, "category_id")
    joined = _volume_per_merchant(spark, data_dir).join(m, "merchant_id")
    return joined.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("transaction_count"))


GROUP_VOLUME_SQL = (
    _P + "SELECT count(*) AS transaction_count FROM p JOIN merchants m ON m.merchant_id = p.merchant_id "
    "JOIN merchant_categories c ON c.category_id = m.category_id WHERE c.category_group = 'Essential'"
)


def volume_per_rail(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    """Payment volume per rail, most first; `filters` narrow it before grouping."""
    pay = M.narrow(_r(spark, data_dir, "payments"), filters)
    pay = unique_payments(pay, ["transaction_type"])
    return (
        pay.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .orderBy(F.col("transaction_count").desc(), "transaction_type")
    )


VOLUME_PER_RAIL_SQL = (
    _P + "SELECT transaction_type, count(*) AS transaction_count FROM p GROUP BY transaction_type "
    "ORDER BY transaction_count DESC, transaction_type"
)


def volume_for_rail(spark: SparkSession, data_dir: str, value: str = "UPI") -> DataFrame:
    """Follow-up: volume per rail narrowed to one rail."""
    return volume_per_rail(spark, data_dir, {"transaction_type": value})


VOLUME_FOR_RAIL_SQL = (
    _P + "SELECT transaction_type, count(*) AS transaction_count FROM p WHERE transaction_type = 'UPI' "
    "GROUP BY transaction_type ORDER BY transaction_count DESC"
)


def gmv_per_group(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    """GMV per merchant category group, largest first; `filters` narrow it before grouping."""
    pay = unique_payments(_r(spark, data_dir, "payments").where(F.col("status") == M.SUCCESS), ["merchant_id", "amount"])
    per_merchant = pay.groupBy("merchant_id").agg(F.sum("amount").alias("gmv"))
    m = _r(spark, data_dir, "merchants").select("merchant_id", "category_id")
    c = M.narrow(_lk(spark, data_dir, "merchant_categories"), filters)
    return (
        per_merchant.join(m, "merchant_id")
        .join(c, "category_id")
        .groupBy("category_group")
        .agg(F.sum("gmv").cast("decimal(22,2)").alias("gmv"))
        .orderBy(F.col("gmv").desc(), "category_group")
    )


GMV_PER_GROUP_SQL = (
    _P + "SELECT c.category_group, sum(p.amount)::DECIMAL(22,2) AS gmv FROM p JOIN merchants m "
    "ON m.merchant_id = p.merchant_id JOIN merchant_categories c ON c.category_id = m.category_id "
    "WHERE p.status = 'SUCCESS' GROUP BY c.category_group ORDER BY gmv DESC, c.category_group"
)


def gmv_for_group(spark: SparkSession, data_dir: str, value: str = "Essential") -> DataFrame:
    """Follow-up: GMV per group narrowed to one group."""
    return gmv_per_group(spark, data_dir, {"category_group": value})


GMV_FOR_GROUP_SQL = (
    _P + "SELECT c.category_group, sum(p.amount)::DECIMAL(22,2) AS gmv FROM p JOIN merchants m "
    "ON m.merchant_id = p.merchant_id JOIN merchant_categories c ON c.category_id = m.category_id "
    "WHERE p.status = 'SUCCESS' AND c.category_group = 'Essential' GROUP BY c.category_group"
)


def disputes_per_status(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    """Number of disputes per dispute status, most first; `filters` narrow it before grouping."""
    return (
        M.narrow(_r(spark, data_dir, "disputes"), filters)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("dispute_count"))
        .orderBy(F.col("dispute_count").desc(), "status")
    )


DISPUTES_PER_STATUS_SQL = (
    "SELECT status, count(*) AS dispute_count FROM disputes GROUP BY status ORDER BY dispute_count DESC, status"
)


def disputes_for_status(spark: SparkSession, data_dir: str, value: str = "OPEN") -> DataFrame:
    """Follow-up: disputes per status narrowed to one status."""
    return disputes_per_status(spark, data_dir, {"status": value})


DISPUTES_FOR_STATUS_SQL = "SELECT status, count(*) AS dispute_count FROM disputes WHERE status = 'OPEN' GROUP BY status"


# ---- Reports outside the gold set ----------------------------------------------------------


def last_quarter_state_volume(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, filters: dict | None = None
) -> DataFrame:
    """Volume per payment state in the last full calendar quarter before `as_of`.

    The quarter bounds are literals, so the range filter reaches the Parquet scan
    (row-group statistics; partition pruning when payments are stored by month).
    """
    pay = M.narrow(M.last_quarter(_r(spark, data_dir, "payments"), as_of), filters)
    pay = unique_payments(pay, ["state_code"])
    return (
        pay.groupBy("state_code")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .orderBy(F.col("transaction_count").desc(), "state_code")
    )


LAST_QUARTER_STATE_VOLUME_SQL = (
    _P + "SELECT state_code, count(*) AS transaction_count FROM p WHERE transaction_ts >= TIMESTAMP '2026-04-01' "
    "AND transaction_ts < TIMESTAMP '2026-07-01' GROUP BY state_code ORDER BY transaction_count DESC, state_code"
)


def last_quarter_one_state(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, state: str = "KS"
) -> DataFrame:
    """Follow-up: last quarter's volume per state narrowed to one state."""
    return last_quarter_state_volume(spark, data_dir, as_of, {"state_code": state})


LAST_QUARTER_ONE_STATE_SQL = (
    _P + "SELECT state_code, count(*) AS transaction_count FROM p WHERE transaction_ts >= TIMESTAMP '2026-04-01' "
    "AND transaction_ts < TIMESTAMP '2026-07-01' AND state_code = 'KS' GROUP BY state_code"
)


def _disputed_payments(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Dispute counts per payment joined to the payment's columns (disputes without a payment drop)."""
    return M.disputed_payments(_r(spark, data_dir, "payments"), _r(spark, data_dir, "disputes"), columns)


def disputes_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputes per merchant category name, through the disputed payment's merchant."""
    per_merchant = (
        _disputed_payments(spark, data_dir, ["merchant_id"]).groupBy("merchant_id").agg(F.sum("dispute_count").alias("n"))
    )
    m = _r(spark, data_dir, "merchants").select("merchant_id", "category_id")
    c = _lk(spark, data_dir, "merchant_categories").select("category_id", "category_name")
    return (
        per_merchant.join(m, "merchant_id")
        .join(c, "category_id")
        .groupBy("category_name")
        .agg(F.sum("n").cast("long").alias("dispute_count"))
        .orderBy(F.col("dispute_count").desc(), "category_name")
    )


DISPUTES_BY_CATEGORY_SQL = (
    _P + "SELECT c.category_name, count(*) AS dispute_count FROM disputes d JOIN p ON p.transaction_id = d.transaction_id "
    "JOIN merchants m ON m.merchant_id = p.merchant_id JOIN merchant_categories c ON c.category_id = m.category_id "
    "GROUP BY c.category_name ORDER BY dispute_count DESC, c.category_name"
)


def category_dispute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by dispute rate: disputes per hundred successful payments.

    Successes and disputes are counted per merchant separately, then combined, so
    neither side inflates the other; every category appears, even with no merchants.
    """
    succeeded = unique_payments(_r(spark, data_dir, "payments").where(F.col("status") == M.SUCCESS), ["merchant_id"])
    s = succeeded.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("s")).withColumn("d", F.lit(0).cast("long"))
    d = _disputed_payments(spark, data_dir, ["merchant_id"]).groupBy("merchant_id").agg(F.sum("dispute_count").alias("d"))
    per_merchant = s.unionByName(d.withColumn("s", F.lit(0).cast("long")))
    m = _r(spark, data_dir, "merchants").select("merchant_id", "category_id")
    per_cat = per_merchant.join(m, "merchant_id").groupBy("category_id").agg(F.sum("s").alias("s"), F.sum("d").alias("d"))
    c = _lk(spark, data_dir, "merchant_categories").select("category_id", "category_name")
    out = c.join(per_cat, "category_id", "left").select(
        "category_name",
        F.coalesce(F.col("s"), F.lit(0)).cast("long").alias("success_count"),
        F.coalesce(F.col("d"), F.lit(0)).cast("long").alias("dispute_count"),
    )
    out = out.withColumn("dispute_rate_pct", percent_half_up(F.col("dispute_count"), F.col("success_count"), 4))
    # The ranking window runs over one row per category (a fixed, small table).
    w = Window.orderBy(F.col("dispute_rate_pct").desc_nulls_last())
    out = out.withColumn(
        "rank", F.when(F.col("dispute_rate_pct").isNotNull(), F.rank().over(w)).cast("int")
    )
    return out.orderBy(F.col("rank").asc_nulls_last(), "category_name")


CATEGORY_DISPUTE_RATES_SQL = (
    _P + ", s AS (SELECT m.category_id, count(*) AS n FROM p JOIN merchants m ON m.merchant_id = p.merchant_id "
    "WHERE p.status = 'SUCCESS' GROUP BY m.category_id), "
    "d AS (SELECT m.category_id, count(*) AS n FROM disputes d JOIN p ON p.transaction_id = d.transaction_id "
    "JOIN merchants m ON m.merchant_id = p.merchant_id GROUP BY m.category_id), "
    "r AS (SELECT c.category_name, coalesce(s.n, 0) AS success_count, coalesce(d.n, 0) AS dispute_count, "
    + _pct_sql("coalesce(d.n, 0)", "coalesce(s.n, 0)", 4)
    + " AS dispute_rate_pct FROM merchant_categories c LEFT JOIN s ON s.category_id = c.category_id "
    "LEFT JOIN d ON d.category_id = c.category_id) "
    "SELECT category_name, success_count, dispute_count, dispute_rate_pct, "
    "CASE WHEN dispute_rate_pct IS NOT NULL THEN (1 + (SELECT count(*) FROM r r2 "
    "WHERE r2.dispute_rate_pct > r.dispute_rate_pct))::INTEGER END AS rank FROM r ORDER BY rank NULLS LAST, category_name"
)


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and GMV per calendar quarter, with the change on the previous quarter in percent."""
    pay = unique_payments(_r(spark, data_dir, "payments"), ["transaction_ts", "status", "amount"])
    per_q = pay.groupBy(F.trunc("transaction_ts", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.when(F.col("status") == M.SUCCESS, F.col("amount"))).cast("decimal(22,2)").alias("gmv"),
    )
    prev = per_q.select(
        F.add_months("quarter_start", 3).alias("quarter_start"),
        F.col("transaction_count").alias("prev_transaction_count"),
        F.col("gmv").alias("prev_gmv"),
    )
    out = per_q.join(prev, "quarter_start", "left")
    return out.select(
        "quarter_start",
        "transaction_count",
        "gmv",
        "prev_transaction_count",
        "prev_gmv",
        percent_half_up(F.col("transaction_count") - F.col("prev_transaction_count"), F.col("prev_transaction_count"), 2).alias(
            "volume_change_pct"
        ),
        ratio_half_up(cents(F.col("gmv") - F.col("prev_gmv")) * F.lit(100), cents(F.col("prev_gmv")), 2).alias(
            "gmv_change_pct"
        ),
    ).orderBy("quarter_start")


QUARTERLY_TREND_SQL = (
    _P + ", q AS (SELECT date_trunc('quarter', transaction_ts)::DATE AS quarter_start, count(*) AS transaction_count, "
    "sum(amount) FILTER (WHERE status = 'SUCCESS')::DECIMAL(22,2) AS gmv FROM p GROUP BY 1) "
    "SELECT q.quarter_start, q.transaction_count, q.gmv, r.transaction_count AS prev_transaction_count, "
    "r.gmv AS prev_gmv, "
    + _pct_sql("(q.transaction_count - r.transaction_count)", "r.transaction_count", 2)
    + " AS volume_change_pct, "
    + _pct_sql("((q.gmv - r.gmv) * 100)::HUGEINT", "(r.gmv * 100)::HUGEINT", 2)
    + " AS gmv_change_pct FROM q LEFT JOIN q r ON r.quarter_start = (q.quarter_start - INTERVAL 3 MONTH)::DATE "
    "ORDER BY q.quarter_start"
)


def transacting_users(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 5, 12), end: dt.date = dt.date(2026, 8, 10)
) -> DataFrame:
    """Users with at least one payment in [start, end), with their active flag reported."""
    pay = _r(spark, data_dir, "payments").where(M.in_period(F.col("transaction_ts"), start, end))
    per_user = unique_payments(pay, ["user_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("payment_count"))
    u = _r(spark, data_dir, "users").select("user_id", "is_active")
    # One row per user and no order: the output grows with the users, so no global sort.
    return per_user.join(u, "user_id").select("user_id", "is_active", "payment_count")


TRANSACTING_USERS_SQL = (
    _P + "SELECT u.user_id, u.is_active, count(*) AS payment_count FROM p JOIN users u ON u.user_id = p.user_id "
    "WHERE p.transaction_ts >= TIMESTAMP '2026-05-12' AND p.transaction_ts < TIMESTAMP '2026-08-10' "
    "GROUP BY u.user_id, u.is_active"
)


def issuer_card_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card payment volume per issuing bank (the card's bank, not the merchant's), most first."""
    pay = unique_payments(_r(spark, data_dir, "payments").where(F.col("card_id").isNotNull()), ["card_id"])
    per_card = pay.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"))
    c = _r(spark, data_dir, "cards").select("card_id", "bank_id")
    b = _lk(spark, data_dir, "banks").select("bank_id", "bank_name")
    per_bank = per_card.join(c, "card_id").groupBy("bank_id").agg(F.sum("n").alias("n"))
    return (
        per_bank.join(b, "bank_id")
        .groupBy("bank_name")
        .agg(F.sum("n").cast("long").alias("transaction_count"))
        .orderBy(F.col("transaction_count").desc(), "bank_name")
    )


ISSUER_CARD_VOLUME_SQL = (
    _P + "SELECT b.bank_name, count(*) AS transaction_count FROM p JOIN cards c ON c.card_id = p.card_id "
    "JOIN banks b ON b.bank_id = c.bank_id GROUP BY b.bank_name ORDER BY transaction_count DESC, b.bank_name"
)


def monthly_rail_state_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly scorecard per payment state and rail: volume, GMV, success rate, disputes, dispute rate.

    Disputed payments are counted apart, so the payments themselves are never joined.
    """
    keys = [F.trunc("transaction_ts", "month").alias("month"), "state_code", "transaction_type"]
    pay = unique_payments(
        _r(spark, data_dir, "payments"), ["transaction_ts", "state_code", "transaction_type", "status", "amount"]
    )
    paid = pay.withColumn("dispute_count", F.lit(0).cast("long")).groupBy(*keys).agg(*M.payment_measures()).drop("dispute_count")
    disputed = _disputed_payments(spark, data_dir, ["transaction_ts", "state_code", "transaction_type"])
    disputed = disputed.groupBy(*keys).agg(F.sum("dispute_count").alias("dispute_count"))
    g = paid.join(disputed, ["month", "state_code", "transaction_type"], "left").fillna(0, ["dispute_count"])
    return g.select(
        "month",
        "state_code",
        "transaction_type",
        F.col("volume"),
        F.col("gmv").cast("decimal(22,2)").alias("gmv"),
        percent_half_up(F.col("success_count"), F.col("volume"), 2).alias("success_rate_pct"),
        F.col("dispute_count").cast("long").alias("dispute_count"),
        percent_half_up(F.col("dispute_count"), F.col("success_count"), 4).alias("dispute_rate_pct"),
    ).orderBy("month", "state_code", "transaction_type")


MONTHLY_RAIL_STATE_METRICS_SQL = (
    _P + ", d AS (SELECT transaction_id, count(*) AS n FROM disputes GROUP BY transaction_id), "
    "g AS (SELECT date_trunc('month', p.transaction_ts)::DATE AS month, p.state_code, p.transaction_type, "
    "count(*) AS volume, sum(p.amount) FILTER (WHERE p.status = 'SUCCESS')::DECIMAL(22,2) AS gmv, "
    "count(*) FILTER (WHERE p.status = 'SUCCESS') AS s, coalesce(sum(d.n), 0) AS dispute_count "
    "FROM p LEFT JOIN d ON d.transaction_id = p.transaction_id GROUP BY 1, 2, 3) "
    "SELECT month, state_code, transaction_type, volume, gmv, "
    + _pct_sql("s", "volume", 2)
    + " AS success_rate_pct, dispute_count::BIGINT AS dispute_count, "
    + _pct_sql("dispute_count", "s", 4)
    + " AS dispute_rate_pct FROM g ORDER BY month, state_code, transaction_type"
)


def payments_metric_report(
    spark: SparkSession,
    data_dir: str,
    metric: str = "gmv",
    by: tuple[str, ...] = ("region", "transaction_type"),
    filters: dict | None = None,
    period: tuple[dt.datetime, dt.datetime] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Any glossary metric over chosen dimensions, with follow-up filters, a half-open period
    (such as operators.metrics.last_quarter_bounds gives) and an optional number of rows."""
    return M.metric_report(_tables(spark, data_dir), metric, by, filters, period, limit)


def chargeback_window_check(spark: SparkSession, data_dir: str, window_days: int = 20) -> DataFrame:
    """Disputes per reason and status against the chargeback window: opened on or after
    the payment day and at most `window_days` later (within), later than that (late),
    or before the payment day (early); disputes whose payment is missing are counted
    apart, as are resolution dates set while a dispute is OPEN.

    Disputes are joined to unique payments on transaction_id.
    """
    d = read_table(spark, data_dir, "disputes").select("transaction_id", "reason", "status", "opened_date", "resolved_date")
    p = M.disputed_payments(read_table(spark, data_dir, "payments"), d, ["transaction_ts"])
    j = d.join(p, "transaction_id", "left")
    lag_days = F.datediff(F.col("opened_date"), F.to_date("transaction_ts"))
    return (
        j.groupBy("reason", "status")
        .agg(
            F.count(F.lit(1)).alias("disputes"),
            F.count_if(lag_days.between(0, window_days)).alias("within_window"),
            F.count_if(lag_days > window_days).alias("opened_late"),
            F.count_if(lag_days < 0).alias("opened_before_payment"),
            F.count_if(F.col("transaction_ts").isNull()).alias("payment_missing"),
            F.count_if((F.col("status") == "OPEN") & F.col("resolved_date").isNotNull()).alias("open_with_resolution"),
        )
        .orderBy("reason", "status")
    )


CHARGEBACK_WINDOW_CHECK_SQL = (
    _P + ", j AS (SELECT d.reason, d.status, d.resolved_date, p.transaction_ts, "
    "datediff('day', p.transaction_ts::DATE, d.opened_date) AS lag FROM disputes d "
    "LEFT JOIN p ON p.transaction_id = d.transaction_id) "
    "SELECT reason, status, count(*) AS disputes, count(*) FILTER (WHERE lag BETWEEN 0 AND 20) AS within_window, "
    "count(*) FILTER (WHERE lag > 20) AS opened_late, count(*) FILTER (WHERE lag < 0) AS opened_before_payment, "
    "count(*) FILTER (WHERE transaction_ts IS NULL) AS payment_missing, "
    "count(*) FILTER (WHERE status = 'OPEN' AND resolved_date IS NOT NULL) AS open_with_resolution "
    "FROM j GROUP BY reason, status ORDER BY reason, status"
)


# The general report at its defaults: GMV per region of the payment's state and rail.
PAYMENTS_METRIC_REPORT_SQL = (
    _P + "SELECT s.region, p.transaction_type, sum(p.amount) FILTER (WHERE p.status = 'SUCCESS')::DECIMAL(22,2) AS value "
    "FROM p JOIN states s ON s.state_code = p.state_code GROUP BY s.region, p.transaction_type "
    "ORDER BY value DESC NULLS LAST, s.region, p.transaction_type"
)
