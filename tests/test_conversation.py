import pyarrow.parquet as pq
import pytest

from paysight.operators import conversation as C
from paysight.plans import assistant_logs as L

ATT = (
    "conv_id bigint, turn bigint, attempt int, question string, reset_before boolean, candidate_sql string, "
    "validation_error string, execution_error string, failure_reason string, row_count bigint, explanation string"
)


def _brute_history(df):
    """Straightforward per-conversation loop: the expected behaviour, in plain Python."""
    df = df.drop_duplicates(["conv_id", "turn", "attempt"])
    last = df.sort_values("attempt").groupby(["conv_id", "turn"]).tail(1)
    out = {}
    for conv, g in last.sort_values("turn").groupby("conv_id"):
        hist = []
        for r in g.itertuples():
            if r.reset_before:
                hist = []
            out[(conv, r.turn)] = list(hist)
            failed = any(isinstance(x, str) for x in (r.validation_error, r.execution_error, r.failure_reason))
            sql = r.candidate_sql if isinstance(r.candidate_sql, str) else ""
            rc = 0 if failed else (None if r.row_count != r.row_count else int(r.row_count))
            expl = r.explanation if isinstance(r.explanation, str) else None
            hist.append((r.question, sql, rc, expl))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_plain_loop(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    df = pq.read_table(f"{sf001}/agent_attempts.parquet").to_pandas()
    want = _brute_history(df)
    got = {
        (r.conv_id, r.turn): list(zip(r.prior_questions, r.prior_sql, r.prior_row_counts, r.prior_explanations))
        for r in L.turn_history(spark, sf001).collect()
    }
    assert got == want
    texts = {(r.conv_id, r.turn): r.retrieval_text for r in L.retrieval_text(spark, sf001).collect()}
    last = df.drop_duplicates(["conv_id", "turn", "attempt"]).sort_values("attempt").groupby(["conv_id", "turn"]).tail(1)
    q = {(r.conv_id, r.turn): r.question for r in last.itertuples()}
    for key, hist in want.items():
        assert texts[key] == " ".join([h[0] for h in hist[-2:]] + [q[key]])


def test_followups_and_outcomes(spark):
    # Made-up log rows for the test.
    rows = [
        (1, 1, 0, "GMV by rail", False, "SELECT 1", None, None, None, 4, "ok"),
        (1, 2, 0, "Now only UPI and card", False, "SELECT 2", None, None, None, 1, "ok"),
        (1, 3, 0, "Restrict to open disputes please", True, None, None, None, "model down", None, None),
        (1, 4, 0, "just the essential ones", False, "SELECT 4", None, "timeout", None, None, None),
        (1, 4, 1, "just the essential ones", False, "SELECT 4", None, "timeout", None, None, None),
        (1, 4, 2, "just the essential ones", False, "SELECT 4", None, "timeout", None, None, None),
        (1, 5, 0, "only kestrel", False, "DROP x", "not_select", None, None, None, None),
        (1, 6, 0, "now nothing matches", False, "SELECT 6", None, "boom", None, None, None),
        (1, 6, 1, "now nothing matches", False, "SELECT 6", None, None, None, 3, "ok"),
        (1, 6, 1, "now nothing matches", False, "SELECT 6", None, None, None, 3, "ok"),
        (2, 1, 0, "x", False, "SELECT 1", None, "boom", None, None, None),
    ]
    df = spark.createDataFrame(rows, ATT)
    tags = {r.turn: (r.narrow_column, r.narrow_value, r.previous_sql) for r in C.followup_tags(df).collect()}
    assert tags == {
        2: ("transaction_type", "UPI", "SELECT 1"),
        5: ("state_code", "KS", "SELECT 4"),
        4: ("category_group", "Essential", ""),
    }
    out = {(r.conv_id, r.turn): (r.outcome, r.retry_count, r.reason, r.row_count) for r in C.turn_outcomes(df).collect()}
    assert out[(1, 1)] == ("success", 0, None, 4)
    assert out[(1, 3)] == ("hard_failure", 0, "model down", None)
    assert out[(1, 4)] == ("execution_failure", 2, "timeout", None)
    assert out[(1, 5)] == ("rejected", 0, "not_select", None)
    assert out[(1, 6)] == ("success", 1, None, 3)
    assert out[(2, 1)] == (None, None, None, None)
