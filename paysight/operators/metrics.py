"""Glossary metrics over payments, as reusable DataFrame operators.

Every metric here is computed from additive partial measures (counts and exact
decimal sums), so a report can aggregate payments once at the grain of the keys it
needs, join the small aggregate to the dimension tables, and re-aggregate. Joining
the aggregate rather than raw payments keeps a hot merchant from skewing the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.functions.rounding import cents, percent_half_up, ratio_half_up
from paysight.sources.tables import lookup, unique_payments

SUCCESS = "SUCCESS"

# Where each dimension comes from. A dimension is either a payment column, a
# column derived from the payment timestamp, or an attribute reached through a
# foreign key of the payment (the join key) on a dimension table.
PAYMENT_DIMENSIONS: dict[str, tuple[str, str | None]] = {
    "state_code": ("state_code", None),
    "transaction_type": ("transaction_type", None),
    "status": ("status", None),
    "merchant_id": ("merchant_id", None),
    "user_id": ("user_id", None),
    "currency": ("currency", None),
    "month": ("transaction_ts", "month"),
    "quarter": ("transaction_ts", "quarter"),
    "year": ("transaction_ts", "year"),
}


def payment_dimension(name: str) -> Column:
    """The column expression of a payment-level dimension (time ones truncate the timestamp)."""
    column, unit = PAYMENT_DIMENSIONS[name]
    return F.col(column) if unit is None else F.trunc(F.col(column), unit)

# Dimension -> (payment key column, how the attribute is reached).
JOINED_DIMENSIONS: dict[str, str] = {
    "state_name": "state_code",
    "region": "state_code",
    "merchant_name": "merchant_id",
    "category_name": "merchant_id",
    "category_group": "merchant_id",
    "settlement_bank": "merchant_id",
    "merchant_state": "merchant_id",
    "user_segment": "user_id",
    "user_state": "user_id",
    "user_region": "user_id",
    "issuing_bank": "card_id",
    "card_network": "card_id",
    "card_type": "card_id",
}

METRICS = ("volume", "gmv", "success_rate", "failure_rate", "pending_rate", "dispute_count", "dispute_rate", "active_users")
# What active users can be counted by: all of the user's own, places being the home state.
USER_DIMENSIONS = ("user_segment", "state_code", "state_name", "region")


def last_quarter_bounds(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The calendar quarter before the one holding `as_of`, as half-open bounds."""
    q_start_month = 3 * ((as_of.month - 1) // 3) + 1
    this_q = dt.date(as_of.year, q_start_month, 1)
    prev_month = this_q.month - 3
    prev_year = this_q.year
    if prev_month < 1:
        prev_month += 12
        prev_year -= 1
    lo = dt.datetime(prev_year, prev_month, 1)
    hi = dt.datetime(this_q.year, this_q.month, 1)
    return lo, hi


def in_period(ts: Column, lo: dt.datetime | dt.date, hi: dt.datetime | dt.date) -> Column:
    """Half-open time range on a timestamp column; literal bounds reach the Parquet scan."""
    lo_ts = lo if isinstance(lo, dt.datetime) else dt.datetime(lo.year, lo.month, lo.day)
    hi_ts = hi if isinstance(hi, dt.datetime) else dt.datetime(hi.year, hi.month, hi.day)
    return (ts >= F.lit(lo_ts).cast("timestamp_ntz")) & (ts < F.lit(hi_ts).cast("timestamp_ntz"))


def last_quarter(payments: DataFrame, as_of: dt.date) -> DataFrame:
    lo, hi = last_quarter_bounds(as_of)
    return payments.where(in_period(F.col("transaction_ts"), lo, hi))


def equals_all(filters: Mapping[str, object] | None) -> Column | None:
    """AND of column = value equalities, the follow-up narrowing of a report."""
    cond = None
    for column, value in (filters or {}).items():
        term = F.col(column) == F.lit(value)
        cond = term if cond is None else cond & term
    return cond


def narrow(df: DataFrame, filters: Mapping[str, object] | None) -> DataFrame:
    """Add equality conditions to a report's input, before any grouping or limit."""
    cond = equals_all(filters)
    return df if cond is None else df.where(cond)


def capped(df: DataFrame, limit: int | None = None, default: int = 200, ceiling: int = 1000) -> DataFrame:
    """The assistant's row cap, opt-in: `default` rows when no limit is given, at most `ceiling`."""
    n = default if limit is None else min(int(limit), ceiling)
    return df.limit(n)


def payment_measures() -> list[Column]:
    """Additive per-group measures of payments: counts per status, GMV and its cents."""
    is_success = F.col("status") == F.lit(SUCCESS)
    return [
        F.count(F.lit(1)).alias("volume"),
        F.count_if(is_success).alias("success_count"),
        F.count_if(F.col("status") == F.lit("FAILED")).alias("failed_count"),
        F.count_if(F.col("status") == F.lit("PENDING")).alias("pending_count"),
        F.sum(F.when(is_success, F.col("amount"))).alias("gmv"),
        F.sum(F.coalesce(F.col("dispute_count"), F.lit(0))).alias("dispute_count"),
    ]


def rollup_measures() -> list[Column]:
    """Re-aggregate partial measures produced by payment_measures."""
    return [
        F.sum("volume").alias("volume"),
        F.sum("success_count").alias("success_count"),
        F.sum("failed_count").alias("failed_count"),
        F.sum("pending_count").alias("pending_count"),
        F.sum("gmv").cast("decimal(22,2)").alias("gmv"),
        F.sum("dispute_count").alias("dispute_count"),
    ]


def disputes_per_payment(disputes: DataFrame) -> DataFrame:
    """Number of dispute rows per transaction_id (a payment can be disputed more than once)."""
    return disputes.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("dispute_count"))


def with_payment_disputes(payments_u: DataFrame, disputes: DataFrame) -> DataFrame:
    """Attach each unique payment's dispute count (a left join on transaction_id; small
    dispute counts are broadcast at run time by adaptive execution)."""
    return payments_u.join(disputes_per_payment(disputes), "transaction_id", "left")


def disputed_payments(payments: DataFrame, disputes: DataFrame, columns: list[str]) -> DataFrame:
    """Each disputed payment once, with `columns` and its dispute_count.

    Payments without a dispute drop out before copies are removed, so little is shuffled when
    the disputes are small enough to be broadcast at run time.
    """
    counts = disputes_per_payment(disputes)
    disputed = payments.join(counts.select("transaction_id"), "transaction_id", "left_semi")
    return unique_payments(disputed, columns).join(counts, "transaction_id")


def derived_value(metric: str) -> Column:
    """The metric's value from rolled-up partial measures."""
    if metric == "volume":
        return F.col("volume")
    if metric == "gmv":
        return F.col("gmv")
    if metric == "success_rate":
        return percent_half_up(F.col("success_count"), F.col("volume"), 2)
    if metric == "failure_rate":
        return percent_half_up(F.col("failed_count"), F.col("volume"), 2)
    if metric == "pending_rate":
        return percent_half_up(F.col("pending_count"), F.col("volume"), 2)
    if metric == "dispute_count":
        return F.col("dispute_count")
    if metric == "dispute_rate":
        return percent_half_up(F.col("dispute_count"), F.col("success_count"), 4)
    raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")


def _dimension_table(tables: Mapping[str, DataFrame], key: str, dims: list[str]) -> DataFrame:
    """A table keyed by `key` holding the requested joined dimensions."""
    if key == "state_code":
        st = lookup(tables["states"], "states")
        return st.select("state_code", "state_name", "region")
    if key == "merchant_id":
        m = tables["merchants"].select(
            "merchant_id",
            "merchant_name",
            "category_id",
            "settlement_bank_id",
            F.col("state_code").alias("merchant_state"),
        )
        cats = lookup(tables["merchant_categories"], "merchant_categories")
        banks = lookup(tables["banks"], "banks")
        if {"category_name", "category_group"} & set(dims):
            m = m.join(cats.select("category_id", "category_name", "category_group"), "category_id")
        if "settlement_bank" in dims:
            m = m.join(
                banks.select(F.col("bank_id").alias("settlement_bank_id"), F.col("bank_name").alias("settlement_bank")),
                "settlement_bank_id",
            )
        return m
    if key == "user_id":
        u = tables["users"].select("user_id", "user_segment", F.col("state_code").alias("user_state"))
        if "user_region" in dims:
            st = lookup(tables["states"], "states")
            u = u.join(st.select(F.col("state_code").alias("user_state"), F.col("region").alias("user_region")), "user_state")
        return u
    if key == "card_id":
        c = tables["cards"].select("card_id", "bank_id", "card_network", "card_type")
        if "issuing_bank" in dims:
            banks = lookup(tables["banks"], "banks")
            c = c.join(banks.select("bank_id", F.col("bank_name").alias("issuing_bank")), "bank_id")
        return c
    raise ValueError(key)


def metric_report(
    tables: Mapping[str, DataFrame],
    metric: str,
    by: list[str] | tuple[str, ...] = (),
    filters: Mapping[str, object] | None = None,
    period: tuple[dt.datetime, dt.datetime] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Any glossary metric over any dimensions, narrowed by follow-up filters.

    Filters are ANDed in before grouping: filters on payment columns go into the scan,
    filters on joined attributes apply to the pre-aggregated rows (each carries one
    value of every attribute), so both are exact. Payments are de-duplicated, reduced
    to partial measures at the grain of the keys the dimensions need, joined to the
    dimension tables, then rolled up. Unmatched keys drop out as in an inner join.
    Output: the `by` columns then `value`, ordered by value descending then the keys.
    """
    by = list(by)
    filters = dict(filters or {})
    needed = by + list(filters)
    if metric == "active_users":
        return _active_user_report(tables, by, filters, period, limit)
    unknown = [d for d in needed if d not in PAYMENT_DIMENSIONS and d not in JOINED_DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions {unknown}")
    if metric in ("dispute_count", "dispute_rate") and not needed and period is None:
        # Over everything, disputes count even if their payment is missing.
        return success_and_dispute_counts(tables["payments"], tables["disputes"]).select(derived_value(metric).alias("value"))

    pay = tables["payments"]
    if period is not None:
        pay = pay.where(in_period(F.col("transaction_ts"), *period))
    pay_filters = {k: v for k, v in filters.items() if k in PAYMENT_DIMENSIONS}
    for column, value in pay_filters.items():
        pay = pay.where(payment_dimension(column) == F.lit(value))
    read = {PAYMENT_DIMENSIONS[d][0] if d in PAYMENT_DIMENSIONS else JOINED_DIMENSIONS[d] for d in needed}
    pay = unique_payments(pay, sorted(read | {"status"} | ({"amount"} if metric == "gmv" else set())))
    if metric != "gmv":
        pay = pay.withColumn("amount", F.lit(None).cast("decimal(12,2)"))
    if metric in ("dispute_count", "dispute_rate"):
        pay = with_payment_disputes(pay, tables["disputes"])
    else:
        pay = pay.withColumn("dispute_count", F.lit(0).cast("long"))

    joined = [d for d in needed if d in JOINED_DIMENSIONS]
    keys = sorted({JOINED_DIMENSIONS[d] for d in joined})
    grain = [d for d in dict.fromkeys(by) if d in PAYMENT_DIMENSIONS]
    grain_cols = [payment_dimension(d).alias(d) for d in grain] + [F.col(k) for k in keys if k not in grain]
    if "card_id" in keys:
        pay = pay.where(F.col("card_id").isNotNull())
    part = pay.groupBy(*grain_cols).agg(*payment_measures())

    for key in keys:
        dims_here = [d for d in joined if JOINED_DIMENSIONS[d] == key]
        part = part.join(_dimension_table(tables, key, dims_here).select(key, *dict.fromkeys(dims_here)), key)
    joined_filters = {k: v for k, v in filters.items() if k in JOINED_DIMENSIONS}
    part = narrow(part, joined_filters)

    out = part.groupBy(*by).agg(*rollup_measures()) if by else part.agg(*rollup_measures())
    return _largest_first(out.select(*by, derived_value(metric).alias("value")), by, limit)


def _largest_first(report: DataFrame, by: list[str], limit: int | None) -> DataFrame:
    report = report.orderBy(F.col("value").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in by])
    return report if limit is None else report.limit(limit)


def _active_user_report(tables: Mapping[str, DataFrame], by: list[str], filters: Mapping[str, object], period, limit: int | None) -> DataFrame:
    """Active users per `by`. The flag is a present one, so there is no period to choose."""
    unknown = [d for d in [*by, *filters] if d not in USER_DIMENSIONS]
    if unknown or period is not None:
        raise ValueError(f"active users have no period and only the dimensions {USER_DIMENSIONS}; got {unknown or period}")
    places = {"state_name", "region"} & {*by, *filters}
    users = tables["users"].select("user_id", "user_segment", "state_code", "is_active")
    if places:
        users = users.join(lookup(tables["states"].select("state_code", "state_name", "region"), "states"), "state_code")
    return _largest_first(active_users(narrow(users, filters), by=by).withColumnRenamed("active_users", "value"), by, limit)


def active_users(users: DataFrame, states: DataFrame | None = None, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Users whose is_active flag is set (not recent activity), counted per `by`.

    `by` may name user columns or, with `states`, region/state_name of the home state.
    """
    by = list(by)
    active = users.where(F.col("is_active"))
    if states is None:
        return active.groupBy(*by).agg(F.count(F.lit(1)).alias("active_users"))
    # States is a broadcast lookup: the join is map-side, then one aggregation.
    st = lookup(states.select("state_code", "state_name", "region"), "states")
    joined = active.join(st, "state_code")
    return joined.groupBy(*by).agg(F.count(F.lit(1)).alias("active_users"))


def success_and_dispute_counts(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """One row: successful payments and all dispute rows, in a single aggregation over
    the union of both inputs (no join of two scalar results)."""
    succ = unique_payments(payments.where(F.col("status") == SUCCESS), []).select(
        F.lit(1).alias("is_success"), F.lit(0).alias("is_dispute")
    )
    disp = disputes.select(F.lit(0).alias("is_success"), F.lit(1).alias("is_dispute"))
    return succ.unionByName(disp).agg(
        F.coalesce(F.sum("is_success"), F.lit(0)).cast("long").alias("success_count"),
        F.coalesce(F.sum("is_dispute"), F.lit(0)).cast("long").alias("dispute_count"),
    )


def mean_amount_half_up(places: int = 2) -> Column:
    """Exact mean of a decimal(…,2) amount column, rounded half up, as a double."""
    return ratio_half_up(cents(F.sum("amount")), F.count(F.lit(1)) * F.lit(100), places)
