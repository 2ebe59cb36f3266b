"""Batch model inference with a caller-supplied function.

The function receives a pandas Series of inputs (texts or prompts) per Arrow batch
and returns a pandas DataFrame with an `output` column and, optionally,
`input_tokens`, `output_tokens` and `error`. A failing batch is retried row by row so
that one bad input yields an error on its own row instead of failing the job. Spark
partitions the work; the function is the only Python in the plan.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ModelFn = Callable[[pd.Series], pd.DataFrame]


def map_model(
    df: DataFrame, fn: ModelFn, input_col: str, output_type: T.DataType, keep: list[str] | None = None
) -> DataFrame:
    """Apply `fn` to `input_col` in Arrow batches; returns `keep` columns plus output,
    input_tokens, output_tokens and error."""
    keep = keep or []
    schema = T.StructType(
        [df.schema[c] for c in keep]
        + [
            T.StructField("output", output_type),
            T.StructField("input_tokens", T.LongType()),
            T.StructField("output_tokens", T.LongType()),
            T.StructField("error", T.StringType()),
        ]
    )

    def _normalise(res: pd.DataFrame, n: int) -> pd.DataFrame:
        out = pd.DataFrame({"output": list(res["output"])})
        for col in ("input_tokens", "output_tokens"):
            out[col] = list(res[col]) if col in res else [None] * n
        out["error"] = list(res["error"]) if "error" in res else [None] * n
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            inputs = pdf[input_col]
            try:
                res = _normalise(fn(inputs), len(pdf))
            except Exception:
                rows = []
                for value in inputs:
                    try:
                        rows.append(_normalise(fn(pd.Series([value])), 1).iloc[0].to_dict())
                    except Exception as exc:
                        rows.append({"output": None, "input_tokens": None, "output_tokens": None, "error": repr(exc)})
                res = pd.DataFrame(rows, columns=["output", "input_tokens", "output_tokens", "error"])
            for c in keep:
                res[c] = pdf[c].values
            yield res[[f.name for f in schema.fields]]

    return df.select(*dict.fromkeys(keep + [input_col])).mapInPandas(run, schema)


_TOKEN = re.compile(r"[^\W_]+")


def hashing_embedder(dim: int = 384) -> ModelFn:
    """A local embedding model: the signed hashing embedder in NumPy, returning unit
    vectors and the token count as input tokens. It needs no network or weights."""

    def embed(texts: pd.Series) -> pd.DataFrame:
        outputs, counts = [], []
        for text in texts:
            vec = np.zeros(dim, dtype=np.float64)
            tokens = _TOKEN.findall(text)
            for tok in tokens:
                d = hashlib.md5(tok.lower().encode("utf-8")).digest()
                vec[int.from_bytes(d[:4], "little") % dim] += 1.0 if d[4] % 2 == 0 else -1.0
            norm = math.sqrt(float(vec @ vec))
            outputs.append((vec / norm if norm > 0 else vec).astype(np.float32).tolist())
            counts.append(len(tokens))
        return pd.DataFrame({"output": outputs, "input_tokens": counts, "output_tokens": [0] * len(counts)})

    return embed
