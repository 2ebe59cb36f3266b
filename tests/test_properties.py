"""Laws of the scoring and the audit, checked on generated and logged inputs."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysight.operators import scoring as S
from paysight.operators import sql_audit as A

CELLS = "label string, item_id string, side string, row_no int, col_pos int, col_name string, kind string, value string"

_value = st.one_of(
    st.tuples(st.just("int"), st.integers(-1000, 1000).map(str)),
    st.tuples(st.just("decimal"), st.decimals(-1000, 1000, places=3).map(str)),
    st.tuples(st.just("text"), st.text(alphabet="abcXYZ ,é'", max_size=6)),
    st.tuples(st.just("text"), st.none()),
)
_table = st.integers(1, 4).flatmap(lambda ncol: st.lists(st.lists(_value, min_size=ncol, max_size=ncol), min_size=1, max_size=8))


def _cells(item, side, rows, col_order, names):
    out = []
    for r, row in enumerate(rows):
        for pos, c in enumerate(col_order):
            kind, value = row[c]
            out.append(("run", item, side, r, pos, names[c], kind, value))
    return out


@settings(max_examples=15, deadline=None)
@given(tables=st.lists(_table, min_size=1, max_size=5), data=st.data())
def test_match_ignores_row_and_column_order(spark, tables, data):
    rows = []
    drops = {}
    for i, table in enumerate(tables):
        item = f"i{i}"
        ncol = len(table[0])
        order = data.draw(st.permutations(range(ncol)))
        shuffled = data.draw(st.permutations(table))
        rows += _cells(item, "gold", table, list(range(ncol)), [f"c{c}" for c in range(ncol)])
        rows += _cells(item, "agent", shuffled, order, [f"renamed{c}" for c in range(ncol)])
        # A second item whose agent answer lacks the last gold row.
        rows += _cells(item + "d", "gold", table, list(range(ncol)), [f"c{c}" for c in range(ncol)])
        rows += _cells(item + "d", "agent", table[:-1], list(range(ncol)), [f"c{c}" for c in range(ncol)])
        drops[item + "d"] = True
    got = {r.item_id: r.matched for r in S.match_results(spark.createDataFrame(rows, CELLS)).collect()}
    for item, matched in got.items():
        assert matched is (item not in drops)


def _shout_outside_quotes(sql):
    parts = re.split(r"('(?:[^']|'')*'|\"[^\"]*\")", sql)
    return "".join(p if p[:1] in "'\"" else p.upper() for p in parts)


def test_keyword_case_and_comments_change_no_verdict(spark, sf001):
    log = spark.read.parquet(f"{sf001}/agent_attempts.parquet")
    texts = [r.candidate_sql for r in A.distinct_sql(log).collect()]
    variants = []
    for t in texts:
        v = _shout_outside_quotes(t)
        v = re.sub(r"^(\s*\S+)", r"\1 /* note; DROP TABLE x */", v, count=1)
        variants.append((t, v))
    df = spark.createDataFrame(variants, "candidate_sql string, variant string")
    base = A.audit_frame(df, "candidate_sql", ["variant"]).select("candidate_sql", "variant", F.col("reason").alias("r0"))
    both = A.audit_frame(base, "variant", ["candidate_sql", "r0"]).select("candidate_sql", "r0", F.col("reason").alias("r1"))
    mismatches = [(r.candidate_sql, r.r0, r.r1) for r in both.collect() if r.r0 != r.r1]
    assert mismatches == []
