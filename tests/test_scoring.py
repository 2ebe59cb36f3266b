import json
import math
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from paysight.operators import scoring as S
from paysight.plans import evaluation as E

CELLS = "label string, item_id string, side string, row_no int, col_pos int, col_name string, kind string, value string"


def _cells(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def _py_token(kind, value):
    if value is None:
        return None
    if kind in ("decimal", "float"):
        try:
            d = float(value)
            if math.isfinite(d):
                t = f"{round(d, 2):.2f}"
                return "n:" + ("0.00" if t == "-0.00" else t)
        except ValueError:
            pass
    return "s:" + value


def _py_signatures(df: pd.DataFrame) -> dict:
    df = df.drop_duplicates(["label", "item_id", "side", "row_no", "col_pos"])
    out = {}
    for key, g in df.groupby(["label", "item_id", "side", "row_no"]):
        toks = [_py_token(k, v) for k, v in zip(g["kind"], g["value"])]
        strs = sorted(t for t in toks if t is not None)
        out[key] = json.dumps(strs + [None] * (len(toks) - len(strs)), separators=(",", ":"))
    return out


def test_signature_laws(spark):
    rows = [
        # same values, columns renamed and reordered
        ("r", "a", "gold", 0, 0, "x", "decimal", "1.234"),
        ("r", "a", "gold", 0, 1, "y", "text", "Delhi"),
        ("r", "a", "agent", 0, 0, "city", "text", "Delhi"),
        ("r", "a", "agent", 0, 1, "amt", "float", "1.23"),
        # int 5 against decimal 5.00
        ("r", "b", "gold", 0, 0, "n", "int", "5"),
        ("r", "b", "agent", 0, 0, "n", "decimal", "5.00"),
        # gold holds a row twice, agent once
        ("r", "c", "gold", 0, 0, "n", "text", "x"),
        ("r", "c", "gold", 1, 0, "n", "text", "x"),
        ("r", "c", "agent", 0, 0, "n", "text", "x"),
        # halfway value and null
        ("r", "d", "gold", 0, 0, "n", "float", "2.675"),
        ("r", "d", "gold", 0, 1, "m", "text", None),
        ("r", "d", "agent", 0, 0, "n", "float", "-0.001"),
    ]
    sig = {(r.item_id, r.side, r.row_no): r.signature for r in S.row_signatures(_cells(spark, rows)).collect()}
    assert sig[("a", "gold", 0)] == sig[("a", "agent", 0)] == '["n:1.23","s:Delhi"]'
    assert sig[("b", "gold", 0)] != sig[("b", "agent", 0)]
    assert sig[("d", "gold", 0)] == '["n:2.67",null]'
    assert sig[("d", "agent", 0)] == '["n:0.00"]'
    # Made-up text cell with an accented letter.
    accented = _cells(spark, [("r", "e", "gold", 0, 0, "n", "text", "café")])
    assert S.row_signatures(accented).collect()[0].signature == '["s:caf\\u00e9"]'
    m = {r.item_id: r for r in S.match_results(_cells(spark, rows)).collect()}
    assert m["a"].matched and not m["b"].matched and not m["c"].matched
    assert (m["c"].gold_rows, m["c"].agent_rows, m["c"].mode) == (2, 1, "exact")


def test_truncation_past_cap(spark):
    gold = [("r", "big", "gold", i, 0, "n", "int", str(i)) for i in range(51)]
    some = [("r", "big", "agent", i, 0, "n", "int", str(i)) for i in range(50)]
    only_gold = [("r2", "big", "gold", i, 0, "n", "int", str(i)) for i in range(51)]
    m = {r.label: r for r in S.match_results(_cells(spark, gold + some + only_gold)).collect()}
    assert m["r"].mode == "subset" and m["r"].matched
    assert m["r2"].matched and m["r2"].agent_rows == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_signatures_match_brute_force(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    df = pq.read_table(f"{sf001}/result_cells.parquet").to_pandas()
    want = _py_signatures(df)
    got = {(r.label, r.item_id, r.side, r.row_no): r.signature for r in E.row_signatures(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_match_results_brute_force(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    df = pq.read_table(f"{sf001}/result_cells.parquet").to_pandas()
    sigs = _py_signatures(df)
    by_item = {}
    for (label, item, side, _), s in sigs.items():
        by_item.setdefault((label, item), {"gold": Counter(), "agent": Counter()})[side][s] += 1
    want = {}
    for key, d in by_item.items():
        g, a = d["gold"], d["agent"]
        n_g = sum(g.values())
        if n_g == 0:
            continue
        ok = all(a[s] <= g[s] for s in a) if n_g > 50 else g == a
        want[key] = (n_g, sum(a.values()), ok)
    got = {(r.label, r.item_id): (r.gold_rows, r.agent_rows, r.matched) for r in E.match_results(spark, sf001).collect()}
    assert got == want


def test_recall_example(spark):
    df = spark.createDataFrame(
        [("r", "i", ["A", "B", "C"], ["C", "X", "A"]), ("r", "j", [], ["A"]), ("r", "k", ["A"], None)],
        "label string, item_id string, expected_titles array<string>, retrieved_titles array<string>",
    )
    got = {r.item_id: r.recall for r in S.retrieval_recall(df).collect()}
    assert got == {"i": 0.667, "j": None, "k": 0.0}


def test_latency_p95_index_rule(spark):
    df = spark.createDataFrame([("r", f"i{i}", float(i)) for i in range(12)], "label string, item_id string, latency_ms double")
    row = S.latency_summary(df).collect()[0]
    assert (row.n, row.p95_latency_ms, row.mean_latency_ms) == (12, 10.0, 5.5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latency_brute_force(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    df = pq.read_table(f"{sf001}/eval_results.parquet").to_pandas().drop_duplicates(["label", "item_id"])
    want = {}
    for label, g in df.dropna(subset=["latency_ms"]).groupby("label"):
        v = sorted(g["latency_ms"])
        want[label] = (len(v), v[math.floor(0.95 * (len(v) - 1))])
    got = {r.label: (r.n, r.p95_latency_ms) for r in E.latency_summary(spark, sf001).collect()}
    assert set(got) == set(want)
    for label, (n, p95) in want.items():
        assert got[label][0] == n and abs(got[label][1] - p95) <= 0.05 + 1e-9


def test_verdicts_and_summary(spark, sf001):
    v = E.item_verdicts(spark, sf001)
    items = pq.read_table(f"{sf001}/eval_results.parquet").to_pandas().drop_duplicates(["label", "item_id"])
    assert v.count() == len(items)
    for r in v.where("expected_reject").collect():
        assert r.executed_ok is None and r.result_correct is None
    s = {r.label: r for r in E.run_summary(spark, sf001).collect()}
    for label, g in items.groupby("label"):
        assert s[label].n_items == len(g)
        assert s[label].n_infra_errors == int(g["infra_error"].sum())
        assert s[label].infra_error_ids == sorted(g.loc[g["infra_error"], "item_id"])
    cats = E.category_breakdown(spark, sf001).collect()
    assert sum(r["items"] for r in cats) == len(items)
    cmp = E.compare_runs(spark, sf001).collect()
    overall = [r for r in cmp if r.scope == "overall"]
    assert len(overall) == 6


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_token_cost(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    out = {r.label: r for r in E.token_cost(spark, sf001, prices=[("hostedai", "large-v2", 1.0, 2.0)]).collect()}
    items = pq.read_table(f"{sf001}/eval_results.parquet").to_pandas().drop_duplicates(["label", "item_id"])
    for label, g in items.groupby("label"):
        pin = g.apply(lambda r: 1.0 if (r.provider, r.model) == ("hostedai", "large-v2") else 3.0, axis=1)
        pout = g.apply(lambda r: 2.0 if (r.provider, r.model) == ("hostedai", "large-v2") else 15.0, axis=1)
        cost = (g.input_tokens / 1e6 * pin + g.output_tokens / 1e6 * pout).sum()
        assert out[label].cost_usd == pytest.approx(cost)
        assert out[label].zero_cost == bool(g.provider.isin(["mock", "mock_tuned"]).all())


def test_thread_items(spark):
    df = spark.createDataFrame(
        [("a", None, "c"), ("b", "a", "c"), ("c", "b", "c"), ("d", "zz", "c"), ("x", "y", "c"), ("y", "x", "c"), ("z", "x", "c")],
        "item_id string, depends_on string, category string",
    )
    got = {r.item_id: (r.root_id, r.depth) for r in S.thread_items(df).collect()}
    assert got == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("d", 0), "x": (None, None), "y": (None, None), "z": (None, None)}


def test_save_eval_run_replaces_only_written_labels(spark, sf001, scratch_dir):
    store = f"{scratch_dir}/store"
    first = {r.label: r.items_written for r in E.save_eval_run(spark, sf001, store).collect()}
    again = {r.label: r.items_written for r in E.save_eval_run(spark, sf001, store).collect()}
    assert first == again
    stored = spark.read.parquet(f"{store}/item_verdicts")
    assert stored.count() == sum(first.values())
    assert spark.read.parquet(f"{store}/run_summary").count() == len(first)
