import hashlib
import math
import re

import pyarrow.parquet as pq
import pytest
from paysight.plans import catalog_jobs as CJ

TOKEN = re.compile(r"[^\W_]+")


def _py_counts(text, dim=384):
    counts = {}
    for tok in TOKEN.findall(text):
        d = hashlib.md5(tok.lower().encode("utf-8")).digest()
        b = int.from_bytes(d[:4], "little") % dim
        counts[b] = counts.get(b, 0) + (1 if d[4] % 2 == 0 else -1)
    return {b: c for b, c in counts.items() if c}


def test_catalog_jobs(spark, sf001):
    prof = CJ.profile_columns(spark, sf001).collect()
    assert len(prof) == 48
    nullable = {(r.table_name, r.column_name) for r in prof if r.nullable}
    assert nullable == {("payments", "card_id"), ("disputes", "resolved_date")}
    pay = [r for r in prof if r.table_name == "payments"]
    assert {r.row_count for r in pay} == {pq.read_metadata(f"{sf001}/payments.parquet").num_rows}
    assert {r.data_type for r in pay} >= {"bigint", "decimal(12,2)", "timestamp_ntz", "string"}
    assert CJ.key_edges(spark, sf001).count() == 22
    a = CJ.sample_rows(spark, sf001, n=3, seed=7).collect()
    b = CJ.sample_rows(spark, sf001, n=3, seed=7).collect()
    assert a == b and len(a) == 3
    docs = {r.title: r.content for r in CJ.table_documents(spark, sf001).collect()}
    assert len(docs) == 8 and "REFERENCED BY:" in docs["payments"] and "FOREIGN KEYS:" not in docs["states"]
    gl = CJ.glossary_documents(spark, sf001).collect()
    assert gl[0].content.startswith("TERM: ") and "\n\nDEFINITION: " in gl[0].content
