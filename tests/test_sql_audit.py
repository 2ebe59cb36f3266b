import duckdb
import pytest
from pyspark.sql import functions as F

from paysight.functions.sql_text import clean_sql
from paysight.operators import sql_audit as A
from paysight.plans import assistant_logs as L

# Made up for the test: texts that keep or break one rule each, some of them unsafe.
CASES = [
    ("select bank_name from banks limit 7", True, None, 7),
    ("SELECT region FROM states LIMIT 4000", True, None, 1000),
    ("SELECT region FROM states LIMIT ALL", True, None, 200),
    ("SELECT region FROM states LIMIT (5)", True, None, 5),
    ("SELECT region FROM states LIMIT 10 + 5", True, None, 200),
    ("SELECT region FROM states LIMIT /* n */ 5", True, None, 5),
    ("SELECT region FROM states LIMIT 5; -- done", True, None, 5),
    ("SELECT region FROM states ORDER BY 1 LIMIT 6 OFFSET 12", True, None, 6),
    ("SELECT count(*) FROM (SELECT card_id FROM cards LIMIT 9) few", True, None, 200),
    ("```sql\nQuery: SELECT status FROM disputes;\n```", True, None, 200),
    ("SELECT 'a;b -- c' AS label FROM disputes LIMIT 2", True, None, 2),
    ("SELECT '" + "x" * 100_000 + "' FROM banks", True, None, 200),
    ("; SELECT 1 FROM users", True, None, 200),
    ("```SELECT bank_id FROM banks```", True, None, 200),
    ("SQL : SELECT bank_id FROM banks", True, None, 200),
    ("```postgresql\nSELECT bank_id FROM banks```", False, "not_select", None),
    ("WITH big AS (SELECT * FROM payments), few AS (SELECT * FROM big) SELECT * FROM few", True, None, 200),
    ("SELECT EXTRACT('year' FROM transaction_ts) FROM payments", True, None, 200),
    ("SELECT b.bank_id FROM banks b CROSS JOIN LATERAL (SELECT 1 FROM cards c WHERE c.bank_id = b.bank_id) z", True, None, 200),
    ("", False, "empty", None),
    ("/* nothing here */ ;", False, "empty", None),
    ("SELECT 1 FROM cards; SELECT 2 FROM cards", False, "multiple_statements", None),
    ("TRUNCATE disputes", False, "not_select", None),
    ("merge into cards using banks on true when matched then delete", False, "not_select", None),
    ("WITH gone AS (UPDATE cards SET is_active = false RETURNING 1) SELECT * FROM gone", False, "not_select", None),
    ("SELECT * FROM (WITH x AS (DELETE FROM cards RETURNING 1) SELECT * FROM x) y", False, "not_select", None),
    ("SELECT card_id INTO old_cards FROM cards", False, "select_into", None),
    ("SELECT EXTRACT(YEAR FROM transaction_ts) AS y INTO b FROM payments", False, "select_into", None),
    ("SELECT (SELECT max(user_id) FROM users) AS m INTO b FROM payments", False, "select_into", None),
    ("SELECT 1 AS \"it's\" FROM pg_user", False, "table_not_allowed", None),
    ("SELECT * FROM (SELECT 1 FROM banks) x, pg_user u", False, "table_not_allowed", None),
    ("SELECT * FROM merchants m JOIN cards c USING (bank_id), pg_user u", False, "table_not_allowed", None),
    ("SELECT * FROM merchants m JOIN cards c ON (c.card_id = 1), pg_user u", False, "table_not_allowed", None),
    ("SELECT * FROM banks CROSS JOIN merchants, pg_user", False, "table_not_allowed", None),
    ("SELECT rank() OVER pg_user FROM pg_user WINDOW pg_user AS (ORDER BY 1)", False, "table_not_allowed", None),
    ("SELECT lo_import ('/tmp/x') FROM banks", False, "blocked_function", None),
    ("SELECT public.DBLINK('host') FROM banks", False, "blocked_function", None),
]


@pytest.fixture(scope="module")
def audited(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "candidate_sql string")
    rows = A.audit_sql_log(df).collect()
    return {r["candidate_sql"]: r for r in rows}


@pytest.mark.parametrize("sql,valid,reason,limit", CASES)
def test_verdicts(audited, sql, valid, reason, limit):
    row = audited[sql]
    assert (row["is_valid"], row["reason"], row["effective_limit"]) == (valid, reason, limit)


def test_clean_is_idempotent_and_keeps_inner_text(spark):
    texts = ["```sql\nSELECT 1; -- x;\n```", "  Query:  SELECT 'a;b' ;; ", "sql: SELECT 1", "   "]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select(clean_sql(F.col("s")).alias("c")).select("c", clean_sql(F.col("c")).alias("cc")).collect()
    assert [r["c"] for r in out] == ["SELECT 1; -- x", "SELECT 'a;b'", "SELECT 1", ""]
    assert all(r["c"] == r["cc"] for r in out)


#: Made-up model output, and what is left of it.
CLEANED = {
    "```SELECT 1```": "SELECT 1",
    "```SqL SELECT 1 ; ```": "SELECT 1",
    "```postgresql\nSELECT 1\n```": "postgresql\nSELECT 1",
    "```sqlite\nSELECT 1": "ite\nSELECT 1",
    "SQL : SELECT 1": "SELECT 1",
    "query\u00a0\n: SELECT 1;;": "SELECT 1",
    "SQL SELECT 1": "SQL SELECT 1",
    "SQL: ```SELECT 1```": "```SELECT 1",
}


def test_clean_follows_its_steps_once(spark, scratch_dir):
    log = spark.createDataFrame([(i, text) for i, text in enumerate(CLEANED)], "conv_id long, candidate_sql string")
    log.coalesce(1).write.parquet(f"{scratch_dir}/agent_attempts")
    found = log.select("candidate_sql", clean_sql(F.col("candidate_sql")).alias("cleaned")).collect()
    assert {r.candidate_sql: r.cleaned for r in found} == CLEANED
    con = duckdb.connect()
    con.execute(f"CREATE VIEW agent_attempts AS SELECT * FROM '{scratch_dir}/agent_attempts/*.parquet'")
    assert dict(con.execute(L.CLEAN_SQL_TEXT_SQL).fetchall()) == CLEANED


def test_table_refs_and_blocked(spark):
    texts = [
        'SELECT * FROM "Payments" p JOIN public.users u ON 1=1, merchants m',
        "WITH t AS (SELECT * FROM payments), s AS (SELECT * FROM secret) SELECT * FROM t, s",
        "SELECT EXTRACT(YEAR FROM ts) FROM (SELECT * FROM disputes) z",
        "SELECT 'FROM hidden' FROM banks /* FROM other */",
        "SELECT dblink ('x'), Set_Config('a','b',false) FROM banks",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "candidate_sql string")
    refs = {r["candidate_sql"]: r for r in A.sql_table_refs(df).collect()}
    assert refs[texts[0]]["tables"] == ["merchants", "payments", "public.users"]
    assert refs[texts[0]]["offenders"] == ["public.users"]
    assert refs[texts[1]]["tables"] == ["payments", "secret"]
    assert refs[texts[2]]["tables"] == ["disputes"]
    assert refs[texts[3]]["tables"] == ["banks"]
    blocked = {r["candidate_sql"]: r["blocked"] for r in A.blocked_function_calls(df).collect()}
    assert blocked[texts[4]] == ["dblink", "set_config"]
    assert blocked[texts[3]] == []


def test_effective_limit_rewrites(spark):
    texts = ["SELECT * FROM t LIMIT 5000", "SELECT * FROM t -- note", "SELECT * FROM t LIMIT 7 OFFSET 2"]
    df = spark.createDataFrame([(t,) for t in texts], "candidate_sql string")
    out = {r["candidate_sql"]: r for r in A.effective_row_limit(df).collect()}
    assert out[texts[0]]["declared_limit"] == 5000 and out[texts[0]]["effective_limit"] == 1000
    assert out[texts[0]]["limited_sql"] == "SELECT * FROM t LIMIT 1000"
    assert out[texts[1]]["declared_limit"] is None and out[texts[1]]["limited_sql"].endswith("\nLIMIT 200")
    assert out[texts[2]]["limited_sql"] == "SELECT * FROM t LIMIT 7 OFFSET 2"


def test_jobs_cover_every_distinct_sql(spark, sf001):
    n = L._attempts(spark, sf001).where("candidate_sql is not null").select("candidate_sql").distinct().count()
    for job in [L.clean_sql_text, L.audit_sql_log, L.sql_table_refs, L.blocked_function_calls, L.effective_row_limit]:
        assert job(spark, sf001).count() == n
    reasons = {r["reason"] for r in L.audit_sql_log(spark, sf001).collect()}
    assert {None, "not_select", "multiple_statements", "table_not_allowed", "blocked_function"} <= reasons


def test_limits_are_set_in_place(spark):
    texts = {
        "SELECT 1 FROM t LIMIT (5)": "SELECT 1 FROM t LIMIT 5",
        "SELECT 1 FROM t LIMIT 10 + 5": "SELECT 1 FROM t LIMIT 200",
        "SELECT 1 FROM t LIMIT /* n */ 5": "SELECT 1 FROM t LIMIT 5",
        "SELECT 1 FROM t LIMIT 2000 OFFSET 3": "SELECT 1 FROM t LIMIT 1000 OFFSET 3",
    }
    found = A.effective_row_limit(spark.createDataFrame([(t,) for t in texts], "candidate_sql string")).collect()
    assert {r.candidate_sql: r.limited_sql for r in found} == texts
