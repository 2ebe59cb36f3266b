import glob
import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from paysight.plans import dataset_jobs as D
from paysight.plans.catalog_jobs import profile_columns
from paysight.sources.schemas import FOREIGN_KEYS, LENGTH_LIMITS, PAYMENTS_SCHEMAS, PAYMENTS_TABLES, UNIQUE_KEYS


def _pd(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def _brute_constraints(folder):
    t = {n: _pd(folder, n) for n in PAYMENTS_TABLES}
    out = {}

    def key(tab, col, rule):
        v = t[tab][col]
        dup = v.duplicated(keep=False) & v.notna()
        out[(tab, rule, f"{tab}.{col}")] = int(dup.sum() + v.isna().sum())

    for tab in PAYMENTS_TABLES:
        key(tab, PAYMENTS_SCHEMAS[tab].fields[0].name, "primary_key")
        for f in PAYMENTS_SCHEMAS[tab].fields:
            if not f.nullable:
                out[(tab, "not_null", f"{tab}.{f.name}")] = int(t[tab][f.name].isna().sum())
            lim = LENGTH_LIMITS.get(f"{tab}.{f.name}", LENGTH_LIMITS.get(f.name))
            if lim is not None:
                out[(tab, "length", f"{tab}.{f.name}")] = int((t[tab][f.name].dropna().str.len() > lim).sum())
    for tab, col in UNIQUE_KEYS:
        key(tab, col, "unique")
    for c, cc, p, pc in FOREIGN_KEYS:
        v = t[c][cc].dropna()
        out[(c, "foreign_key", f"{c}.{cc}")] = int((~v.isin(set(t[p][pc].dropna()))).sum())
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_constraints_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {(r.table_name, r.rule, r.column_name): r.violations for r in D.check_payment_constraints(spark, d).collect()}
    assert got == _brute_constraints(d)


def test_load_replaces_and_reports(spark, sf0001, scratch_dir):
    store = f"{scratch_dir}/store"
    first = {r.table_name: (r.row_count, r.max_id) for r in D.load_payments_dataset(spark, sf0001, store).collect()}
    again = {r.table_name: (r.row_count, r.max_id) for r in D.load_payments_dataset(spark, sf0001, store).collect()}
    assert first == again
    for name in PAYMENTS_TABLES:
        n = pq.read_metadata(f"{sf0001}/{name}.parquet").num_rows
        assert first[name][0] == n
    assert first["states"][1] is None
    assert first["payments"][1] == int(_pd(sf0001, "payments").transaction_id.max())


def _made_up_disputes(path, **changed):
    """One made-up dispute, with columns changed or (None) left out."""
    row = {"dispute_id": [1], "transaction_id": [1], "reason": ["r"], "status": ["OPEN"],
           "opened_date": [pd.Timestamp("2026-01-01").date()], "resolved_date": [pd.Timestamp("2026-01-02").date()]} | changed
    pd.DataFrame({c: v for c, v in row.items() if v is not None}).to_parquet(path)


# Made-up faults of one CSV file: (text to replace, replacement).
CSV_FAULTS = {
    "header": ("bank_id,bank_name", "bank_id,title"),
    "order": ("bank_id,bank_name", "bank_name,bank_id"),
    "missing field": (",Public", ""),
    "extra field": (",Public", ",Public,x"),
    "value": ("\n1,", "\none,"),
}


def test_wide_payments_are_written_by_month_and_replaced(spark, sf0001, scratch_dir):
    first = D.enriched_payments(spark, sf0001, f"{scratch_dir}/wide").count()
    assert D.enriched_payments(spark, sf0001, f"{scratch_dir}/wide").count() == first
    assert glob.glob(f"{scratch_dir}/wide/month=2025-*")


def test_profile_shows_the_stored_columns(spark, sf0001, scratch_dir):
    os.makedirs(f"{scratch_dir}/data")
    for name in PAYMENTS_TABLES:
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{scratch_dir}/data/{name}.parquet")
    _made_up_disputes(f"{scratch_dir}/data/disputes.parquet", dispute_id=["x"], reason=None)
    got = {r.column_name: r.data_type for r in profile_columns(spark, f"{scratch_dir}/data").collect() if r.table_name == "disputes"}
    assert got["dispute_id"] == "string" and "reason" not in got
