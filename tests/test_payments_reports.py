import datetime as dt

import pytest

from paysight.operators.metrics import last_quarter_bounds
from paysight.plans import payments_reports as R

from .oracle import assert_same, duck, rows_of, sql_rows

CASES = [
    (R.south_states, R.SOUTH_STATES_SQL),
    (R.discretionary_categories, R.DISCRETIONARY_CATEGORIES_SQL),
    (R.all_banks, R.ALL_BANKS_SQL),
    (R.premium_users, R.PREMIUM_USERS_SQL),
    (R.open_disputes, R.OPEN_DISPUTES_SQL),
    (R.card_networks, R.CARD_NETWORKS_SQL),
    (R.merchant_count, R.MERCHANT_COUNT_SQL),
    (R.payment_volume, R.PAYMENT_VOLUME_SQL),
    (R.merchant_categories_list, R.MERCHANT_CATEGORIES_SQL),
    (R.merchant_settlement_banks, R.MERCHANT_SETTLEMENT_BANKS_SQL),
    (R.premium_users_states, R.PREMIUM_USERS_STATES_SQL),
    (R.open_dispute_amounts, R.OPEN_DISPUTE_AMOUNTS_SQL),
    (R.issuer_networks, R.ISSUER_NETWORKS_SQL),
    (R.merchants_per_group, R.MERCHANTS_PER_GROUP_SQL),
    (R.top_merchants_by_volume, R.TOP_MERCHANTS_BY_VOLUME_SQL),
    (R.region_most_active_users, R.REGION_MOST_ACTIVE_USERS_SQL),
    (R.success_rate_by_rail, R.SUCCESS_RATE_BY_RAIL_SQL),
    (R.total_gmv, R.TOTAL_GMV_SQL),
    (R.dispute_rate, R.DISPUTE_RATE_SQL),
    (R.mean_amount_per_rail, R.MEAN_AMOUNT_PER_RAIL_SQL),
    (R.active_users_in_region, R.ACTIVE_USERS_IN_REGION_SQL),
    (R.gmv_by_region, R.GMV_BY_REGION_SQL),
    (R.failed_share, R.FAILED_SHARE_SQL),
    (R.disputes_by_reason, R.DISPUTES_BY_REASON_SQL),
    (R.top_settlement_bank, R.TOP_SETTLEMENT_BANK_SQL),
    (R.group_volume, R.GROUP_VOLUME_SQL),
    (R.volume_per_rail, R.VOLUME_PER_RAIL_SQL),
    (R.volume_for_rail, R.VOLUME_FOR_RAIL_SQL),
    (R.gmv_per_group, R.GMV_PER_GROUP_SQL),
    (R.gmv_for_group, R.GMV_FOR_GROUP_SQL),
    (R.disputes_per_status, R.DISPUTES_PER_STATUS_SQL),
    (R.disputes_for_status, R.DISPUTES_FOR_STATUS_SQL),
    (R.last_quarter_state_volume, R.LAST_QUARTER_STATE_VOLUME_SQL),
    (R.last_quarter_one_state, R.LAST_QUARTER_ONE_STATE_SQL),
    (R.disputes_by_category, R.DISPUTES_BY_CATEGORY_SQL),
    (R.category_dispute_rates, R.CATEGORY_DISPUTE_RATES_SQL),
    (R.quarterly_trend, R.QUARTERLY_TREND_SQL),
    (R.transacting_users, R.TRANSACTING_USERS_SQL),
    (R.issuer_card_volume, R.ISSUER_CARD_VOLUME_SQL),
    (R.monthly_rail_state_metrics, R.MONTHLY_RAIL_STATE_METRICS_SQL),
    (R.chargeback_window_check, R.CHARGEBACK_WINDOW_CHECK_SQL),
    (R.payments_metric_report, R.PAYMENTS_METRIC_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(rows_of(job(spark, data_dir)), sql_rows(duck(data_dir), sql), ordered="ORDER BY" in sql)


def test_followups_equal_rows_of_parent(spark, sf001):
    parent = {r["transaction_type"]: r for r in R.volume_per_rail(spark, sf001).collect()}
    for rail in ["UPI", "CARD", "NOPE"]:
        narrowed = R.volume_for_rail(spark, sf001, rail).collect()
        assert narrowed == ([parent[rail]] if rail in parent else [])
    groups = {r["category_group"]: r for r in R.gmv_per_group(spark, sf001).collect()}
    assert R.gmv_for_group(spark, sf001, "Essential").collect() == [groups["Essential"]]


def test_scorecard_adds_up(spark, sf001):
    card = R.monthly_rail_state_metrics(spark, sf001)
    tot = card.groupBy().sum("volume", "gmv").collect()[0]
    assert tot[0] == R.payment_volume(spark, sf001).collect()[0][0]
    assert tot[1] == R.total_gmv(spark, sf001).collect()[0][0]


def test_metric_report_matches_dedicated_reports(spark, sf001):
    by_region = R.payments_metric_report(spark, sf001, "gmv", ("region",))
    assert [tuple(r) for r in by_region.collect()] == [tuple(r) for r in R.gmv_by_region(spark, sf001).collect()]
    narrowed = R.payments_metric_report(spark, sf001, "volume", ("category_group",), {"category_group": "Essential"})
    assert narrowed.collect()[0]["value"] == R.group_volume(spark, sf001).collect()[0][0]


def test_each_metric_equals_its_own_report(spark, sf001):
    def overall(metric, **options):
        return R.payments_metric_report(spark, sf001, metric, (), **options).first()["value"]

    rails = {r["transaction_type"]: r["success_rate_pct"] for r in R.success_rate_by_rail(spark, sf001).collect()}
    by_rail = R.payments_metric_report(spark, sf001, "success_rate", ("transaction_type",)).collect()
    assert {r["transaction_type"]: r["value"] for r in by_rail if r["transaction_type"] in rails} == rails
    assert overall("volume") == R.payment_volume(spark, sf001).first()[0]
    assert overall("gmv") == R.total_gmv(spark, sf001).first()[0]
    assert overall("failure_rate") == R.failed_share(spark, sf001).first()[0]
    assert overall("dispute_rate") == R.dispute_rate(spark, sf001).first()[0]
    assert overall("dispute_count") == spark.read.parquet(f"{sf001}/disputes.parquet").count()
    assert overall("active_users", filters={"region": "South"}) == R.active_users_in_region(spark, sf001).first()[0]
    quarter = last_quarter_bounds(dt.date(2026, 8, 10))
    assert overall("volume", period=quarter) == R.last_quarter_state_volume(spark, sf001).groupBy().sum("transaction_count").first()[0]


def test_metric_report_returns_the_rows_asked_for(spark, sf001):
    users = spark.read.parquet(f"{sf001}/payments.parquet").select("user_id").distinct().count()
    assert users > 1000
    assert R.payments_metric_report(spark, sf001, "volume", ("user_id",), limit=5000).count() == min(users, 5000)


def test_last_quarter_bounds():
    assert last_quarter_bounds(dt.date(2026, 8, 10)) == (dt.datetime(2026, 4, 1), dt.datetime(2026, 7, 1))
    assert last_quarter_bounds(dt.date(2026, 2, 1)) == (dt.datetime(2025, 10, 1), dt.datetime(2026, 1, 1))
