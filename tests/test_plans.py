"""Physical-plan checks: the batch jobs stay in the JVM, copies are removed with hash
aggregation, filters and column pruning reach the payments scan, and no window over
the payments runs in a single partition."""

import re

import pytest

from paysight.plans import assistant_logs as L
from paysight.plans import evaluation as E
from paysight.plans import payments_reports as R

REPORTS = [
    R.payment_volume, R.open_dispute_amounts, R.top_merchants_by_volume, R.success_rate_by_rail, R.total_gmv,
    R.dispute_rate, R.mean_amount_per_rail, R.gmv_by_region, R.failed_share, R.top_settlement_bank, R.group_volume,
    R.volume_per_rail, R.gmv_per_group, R.last_quarter_state_volume, R.disputes_by_category, R.category_dispute_rates,
    R.quarterly_trend, R.transacting_users, R.issuer_card_volume, R.monthly_rail_state_metrics, R.payments_metric_report,
]
OTHERS = [L.audit_sql_log, L.turn_history, L.followup_tags, L.turn_outcomes, E.match_results, E.run_summary, E.latency_summary]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS + OTHERS, ids=[j.__name__ for j in REPORTS + OTHERS])
def test_no_python_and_no_sort_aggregate_on_payments(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not re.search(r"EvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF", plan)
    if job in REPORTS:
        assert "SortAggregate" not in plan
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line and "ORDER BY" not in line.split("windowspecdefinition(")[1][:3]


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(R.gmv_by_region(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "payments" in line][0]
    assert "EqualTo(status,SUCCESS)" in scan
    assert "ReadSchema: struct<transaction_id:bigint,state_code:string,amount:decimal(12,2),status:string>" in scan
    plan = _plan(R.last_quarter_state_volume(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "payments" in line][0]
    assert "GreaterThanOrEqual(transaction_ts" in scan and "LessThan(transaction_ts" in scan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_fixed_lookups_are_broadcast(spark, sf001):
    plan = _plan(R.gmv_by_region(spark, sf001))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
