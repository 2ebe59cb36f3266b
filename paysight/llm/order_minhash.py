"""Order MinHash: fingerprints whose likeness follows the edit distance of two texts.

Each of the signature's hash functions picks the few k-mers with the smallest values
among all k-mers of a text, numbered by occurrence so that repeats count (Marçais et
al., 2019). The picked k-mers are put back in text order and hashed as one tuple, so a
moved passage changes the signature as well as a changed one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.llm.frames import map_frames

K, PICKED, HASHES = 8, 2, 32
MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20)
SALTS = _random.integers(0, 1 << 32, HASHES, np.uint32)[:, None]
FACTORS = _random.integers(0, 1 << 31, HASHES, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def numbered_kmers(text: str, k: int = K) -> tuple[np.ndarray, np.ndarray]:
    """(hash, position) of every k-mer; equal k-mers hash differently by occurrence. Texts
    of less than 4k characters take shorter k-mers, so that a few edits leave some whole."""
    window = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
    k, width = min(k, max(1, len(window) // 4)), 1
    while width < k:
        step = min(width, k - width)  # two overlapping windows make up a wider one
        window = _mixed(window[:-step]) + window[step:]
        width += step
    # Position in the low bits: one sort brings repeats together, in text order.
    low = np.uint64(len(window).bit_length())
    window = np.sort(_mixed(window) >> low << low | np.arange(len(window), dtype=np.uint64))
    position = window & ((np.uint64(1) << low) - np.uint64(1))
    hashes = window >> low
    index = np.arange(len(window))
    first = np.ones(len(window), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    occurrence = index - np.maximum.accumulate(np.where(first, index, 0))
    return (_mixed(hashes + _mixed(occurrence.astype(np.uint64))) >> np.uint64(32)).astype(np.uint32), position


def signature(text: str | None) -> str:
    """HASHES groups of four hex digits; all zero for an empty or null text."""
    if not text:
        return "0000" * HASHES
    hashes, position = numbered_kmers(text)
    picked = np.empty((HASHES, min(PICKED, len(hashes))), np.int64)
    step = max(1, (1 << 17) // len(hashes))
    for at in range(0, HASHES, step):
        values = (hashes ^ SALTS[at : at + step]) * FACTORS[at : at + step]
        rows = np.arange(len(values))
        for i in range(picked.shape[1]):
            best = values.argmin(1)
            picked[at : at + step, i] = best
            values[rows, best] = np.uint32(0xFFFFFFFF)
    in_order = np.take_along_axis(picked, np.argsort(position[picked], 1), 1)
    out = np.zeros(HASHES, np.uint64)
    for i in range(picked.shape[1]):
        out = _mixed(out + hashes[in_order[:, i]])
    return np.maximum(out >> np.uint64(48), np.uint64(1)).astype(">u2").tobytes().hex()


def add_signatures(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """df with a signature column for each text column: {text column: new column}.

    The text columns are dropped. Equal texts have equal signatures; null counts as
    empty. A new name that df already has replaces that column.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, name in columns.items():
                batch[name] = [signature(t) for t in batch.pop(text)]
            yield batch

    kept = df.drop(*(set(columns.values()) - set(columns)))
    schema = kept.drop(*columns).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return map_frames(kept, each, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of the hash functions on which two signatures agree, 0 to 1."""
    at = F.sequence(F.lit(1), F.lit(4 * HASHES - 3), F.lit(4))
    return F.size(F.filter(at, lambda i: a.substr(i, F.lit(4)) == b.substr(i, F.lit(4)))) / F.lit(float(HASHES))
