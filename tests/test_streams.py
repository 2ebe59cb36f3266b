import os

import pyarrow.parquet as pq

from paysight.operators import conversation as C
from paysight.operators import sql_audit as A
from paysight.plans import stream_jobs as J
from paysight.streaming import attempt_streams as S


def _split(src, folder, parts):
    """Write the log as `parts` files in arrival order (file order is arrival order)."""
    t = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


def _batch_history(spark, path):
    return {tuple(r[:2]): tuple(r[2:]) for r in C.turn_history(spark.read.parquet(path)).collect()}


def test_history_stream_restart_equals_batch(spark, sf001, scratch_dir):
    src = f"{sf001}/agent_attempts.parquet"
    staged = f"{scratch_dir}/all"
    _split(src, staged, 6)
    live = f"{scratch_dir}/live"
    os.makedirs(live)
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    for i in range(3):
        os.link(f"{staged}/part-{i:03d}.parquet", f"{live}/part-{i:03d}.parquet")
    S.stream_turn_history(spark, live, sink, ckpt, files_per_batch=1)
    for i in range(3, 6):
        os.link(f"{staged}/part-{i:03d}.parquet", f"{live}/part-{i:03d}.parquet")
    out = S.stream_turn_history(spark, live, sink, ckpt, files_per_batch=2)
    got = {tuple(r[:2]): tuple(r[2:]) for r in out.collect()}
    assert got == _batch_history(spark, src)


def test_audit_stream_restart_equals_batch(spark, sf001, scratch_dir):
    src = f"{sf001}/agent_attempts.parquet"
    staged = f"{scratch_dir}/all"
    _split(src, staged, 4)
    live = f"{scratch_dir}/live"
    os.makedirs(live)
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    os.link(f"{staged}/part-000.parquet", f"{live}/part-000.parquet")
    S.stream_sql_audit(spark, live, sink, ckpt, files_per_batch=1)
    for i in range(1, 4):
        os.link(f"{staged}/part-{i:03d}.parquet", f"{live}/part-{i:03d}.parquet")
    out = S.stream_sql_audit(spark, live, sink, ckpt, files_per_batch=1).collect()
    attempts = spark.read.parquet(src)
    verdicts = {r.candidate_sql: r for r in A.audit_sql_log(attempts).collect()}
    keys = attempts.where("candidate_sql is not null").select("conv_id", "turn", "attempt", "candidate_sql").distinct().collect()
    want = {(k.conv_id, k.turn, k.attempt): verdicts[k.candidate_sql] for k in keys}
    assert len(out) == len(want)
    for r in out:
        v = want[(r.conv_id, r.turn, r.attempt)]
        assert (r.is_valid, r.reason, r.effective_limit) == (v.is_valid, v.reason, v.effective_limit)


def test_registered_stream_jobs_read_the_table(spark, sf0001):
    hist = J.stream_turn_history(spark, sf0001)
    assert {tuple(r[:2]) for r in hist.collect()} == set(_batch_history(spark, f"{sf0001}/agent_attempts.parquet"))
    assert J.stream_sql_audit(spark, sf0001).count() > 0


def test_stream_audit_matches_reference_sql(spark, sf0001):
    from paysight.plans import assistant_logs as L

    from .oracle import assert_same, duck, rows_of, sql_rows

    assert_same(rows_of(J.stream_sql_audit(spark, sf0001)), sql_rows(duck(sf0001), L.STREAM_SQL_AUDIT_SQL))


def test_registered_stream_jobs_read_a_folder(spark, sf0001, scratch_dir):
    _split(f"{sf0001}/agent_attempts.parquet", f"{scratch_dir}/agent_attempts.parquet", 3)
    assert J.stream_sql_audit(spark, scratch_dir).count() == J.stream_sql_audit(spark, sf0001).count() > 0
    hist = J.stream_turn_history(spark, scratch_dir)
    assert {tuple(r[:2]) for r in hist.collect()} == set(_batch_history(spark, f"{sf0001}/agent_attempts.parquet"))


def test_stream_audit_cleans_as_the_batch_does(spark, scratch_dir):
    # Made-up model output with fences and labels.
    texts = ["```SELECT bank_id FROM banks```", "```postgresql\nSELECT bank_id FROM banks```", "SQL : SELECT bank_id FROM banks"]
    log = spark.createDataFrame([(i, 1, 0, text) for i, text in enumerate(texts)], "conv_id long, turn long, attempt int, candidate_sql string")
    log.write.parquet(f"{scratch_dir}/log")
    out = S.stream_sql_audit(spark, f"{scratch_dir}/log", f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint")
    assert {r.conv_id: r.reason for r in out.collect()} == {0: None, 1: "not_select", 2: None}
