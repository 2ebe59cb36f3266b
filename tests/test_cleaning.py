"""The clean store against plain Python, and reports from buckets against reports from files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from paysight.plans import dataset_jobs as D
from paysight.plans import payments_reports as R
from paysight.plans.catalog_jobs import payments_tables
from paysight.sources.clustered import save_clustered
from paysight.sources.schemas import FOREIGN_KEYS, PAYMENTS_SCHEMAS, PAYMENTS_TABLES, UNIQUE_KEYS, length_limit

from .oracle import assert_same, duck, rows_of, sql_rows


def plain_split(tables):
    """(clean rows, reasons) of each table, judged one row at a time."""
    clean, reasons = {}, {}
    for name in PAYMENTS_TABLES:
        rows = tables[name]
        if name == "payments":
            rows = list({tuple(r.items()): r for r in rows}.values())
        fields = PAYMENTS_SCHEMAS[name].fields
        key = fields[0].name
        keys, clean[name] = Counter(r[key] for r in rows), []
        lowest = {}
        for _, column in (u for u in UNIQUE_KEYS if u[0] == name):
            for r in rows:
                if r[key] is not None:
                    lowest[column, r[column]] = min(r[key], lowest.get((column, r[column]), r[key]))
        for r in rows:
            why = [f"primary_key:{key}"] if r[key] is None or keys[r[key]] > 1 else []
            why += [f"unique:{c}" for t, c in UNIQUE_KEYS if t == name and (r[c] is None or lowest[c, r[c]] != r[key])]
            why += [f"not_null:{f.name}" for f in fields if not f.nullable and r[f.name] is None]
            why += [f"length:{f.name}" for f in fields if length_limit(name, f.name) and len(r[f.name] or "") > length_limit(name, f.name)]
            for child, column, parent, parent_column in FOREIGN_KEYS:
                if child == name and r[column] is not None and r[column] not in {None, *clean[parent + ":" + parent_column]}:
                    why.append(f"foreign_key:{column}")
            if why:
                reasons.setdefault((name, None if r[key] is None else str(r[key])), []).append(sorted(why))
            else:
                clean[name].append(r)
        for f in fields:
            clean[f"{name}:{f.name}"] = {r[f.name] for r in clean[name]}
    return clean, reasons


def test_dispute_reports_from_buckets_move_no_payments(spark, sf001, scratch_dir):
    folder = save_clustered(spark, payments_tables(spark, sf001), "clustered_for_test", f"{scratch_dir}/db", 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (R.disputes_by_category, R.category_dispute_rates, R.dispute_rate, R.monthly_rail_state_metrics):
            assert rows_of(report(spark, folder)) == rows_of(report(spark, sf001))
        plan = D.with_payment_disputes(spark.table("clustered_for_test.payments").distinct(), spark.table("clustered_for_test.disputes"))
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Exchange" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clustered_report_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    for _ in range(2):
        assert_same(rows_of(D.cluster_payments_dataset(spark, data, buckets=4)), sql_rows(duck(data), D.CLUSTER_PAYMENTS_DATASET_SQL))
