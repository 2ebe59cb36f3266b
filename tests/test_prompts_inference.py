import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from paysight.operators import inference as I
from paysight.plans import assistant_logs as L
from paysight.plans import evaluation as E


def test_model_errors_stay_on_their_rows(spark):
    def fussy(texts: pd.Series) -> pd.DataFrame:
        if any(t.startswith("bad") for t in texts):
            raise ValueError("cannot handle input")
        return pd.DataFrame({"output": [t.upper() for t in texts], "input_tokens": [len(t) for t in texts]})

    df = spark.createDataFrame([("ok",), ("bad one",), ("fine",)], "t string")
    rows = {r.t: r for r in I.map_model(df, fussy, "t", T.StringType(), keep=["t"]).collect()}
    assert rows["ok"].output == "OK" and rows["ok"].error is None and rows["ok"].input_tokens == 2
    assert rows["bad one"].output is None and "cannot handle" in rows["bad one"].error


def test_sql_prompts(spark, sf001):
    prompts = L.sql_prompts(spark, sf001).collect()
    n = pq.read_table(f"{sf001}/agent_attempts.parquet").to_pandas().drop_duplicates(["conv_id", "turn", "attempt"]).shape[0]
    assert len(prompts) == n
    retries = [p for p in prompts if p.attempt > 0]
    assert retries and all("FEEDBACK:" in p.prompt for p in retries)
    assert all(p.prompt.startswith("CONTEXT:\n[1] glossary: ") for p in prompts)
    assert any("HISTORY:\nnone" in p.prompt for p in prompts) and any("HISTORY:\n1. Q: " in p.prompt for p in prompts)


def test_result_digests(spark, sf001):
    d = E.result_digests(spark, sf001, n_rows=3).collect()
    assert d and all(r.preview is None or r.preview.count("\n") <= 2 for r in d)
    cells = pq.read_table(f"{sf001}/result_cells.parquet").to_pandas()
    agent = cells[cells.side == "agent"]
    counts = agent.groupby(["label", "item_id"]).row_no.nunique().to_dict()
    for r in d:
        assert r.row_count == counts.get((r.label, r.item_id), 0)
    # Answers without rows have no cells, but they are answers.
    items = pq.read_table(f"{sf001}/eval_results.parquet", columns=["label", "item_id", "agent_rejected"]).to_pandas().drop_duplicates()
    assert len(d) == items.agent_rejected.eq(False).sum() > len(counts)  # null is not an answer
