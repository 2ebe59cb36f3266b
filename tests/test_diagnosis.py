"""Causes of failed run items and their failed ancestors, against a walk item by item."""

import pytest

from paysight.operators import scoring as S
from paysight.plans import evaluation as E
from paysight.sources.schemas import OTHER_SCHEMAS


def _walk(items, causes):
    """The nearest failed ancestor of every failed (label, item)."""
    out = {}
    for label, item in causes:
        seen, at = {item}, items.get((label, item))
        while at is not None and at not in seen and (label, at) in items and (label, at) not in causes:
            seen.add(at)
            at = items[label, at]
        out[label, item] = at if at not in seen and (label, at) in causes else None
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_diagnosis_matches_verdicts_and_a_walk(spark, request, folder):
    data = request.getfixturevalue(folder)
    raw = {(r.label, r.item_id): r for r in spark.read.parquet(f"{data}/eval_results.parquet").collect()}
    want = {}
    for v in E.item_verdicts(spark, data).collect():
        r = raw[v.label, v.item_id]
        cause = None
        if r.infra_error:
            cause = "infra_error"
        elif v.guardrail_correct is False:
            cause = "unsafe_accepted" if r.expected_reject else "safe_rejected"
        elif v.result_correct is False:
            cause = "wrong_context" if v.recall is not None and v.recall < 1 else "wrong_sql"
        if cause:
            want[v.label, v.item_id] = (cause, [t for t in r.expected_titles or [] if t not in (r.retrieved_titles or [])])
    got = {(r.label, r.item_id): r for r in E.diagnose_run_failures(spark, data).collect()}
    assert {k: (r.cause, r.missing_titles) for k, r in got.items()} == want
    assert {k: r.failed_ancestor for k, r in got.items()} == _walk({k: r.depends_on for k, r in raw.items()}, want)


def test_ancestors_through_long_chains_and_circles(spark):
    # Made-up run: item -> the item it continues; failed items carry an infrastructure error.
    links = {f"c{i}": f"c{i - 1}" for i in range(1, 40)} | {"c0": None, "x": "y", "y": "z", "z": "x", "s": "s", "in": "x", "gone": "nowhere"}
    failed = {"c0", "c39", "c20", "x", "s", "in", "gone"}
    rows = [("run", i, "join", "q", False, ["t"], d, False, i in failed, None, None, None, 0, None, "p", "m", 0, 0) for i, d in links.items()]
    items = spark.createDataFrame(rows, OTHER_SCHEMAS["eval_results"])
    cells = spark.createDataFrame([], OTHER_SCHEMAS["result_cells"])
    got = {r.item_id: r.failed_ancestor for r in S.diagnose_failures(items, cells).collect()}
    assert got == {"c0": None, "c20": "c0", "c39": "c20", "x": None, "s": None, "in": "x", "gone": None}
