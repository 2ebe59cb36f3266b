"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is a polynomial in its bytes, modulo two primes. Chunks are hashed
side by side and combined by shifting the left part by the length of the right part, so
a huge document needs no pass over one long hash state. Texts with equal fingerprints
are then compared chunk by chunk before they count as equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.frames import map_frames
from paysight.llm.shared_tables import stored

MODULI = (2_147_483_647, 2_147_483_629)  # the two largest primes below 2^31
BASE = 1_000_003
CHUNK = 1 << 16


def normalise(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; null counts as empty."""
    return (text or "").encode("utf-8", "replace").lower()


@lru_cache(maxsize=8)
def _powers(modulus: int) -> np.ndarray:
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * BASE % modulus)
    return np.array(out[::-1], np.uint64)


def combine(left: int, right: int, right_length: int, modulus: int) -> int:
    """Fingerprint of two adjoining stretches from those of each."""
    return (left * pow(BASE, right_length, modulus) + right) % modulus


def polynomial(data: bytes, modulus: int) -> int:
    """Fingerprint of data modulo one prime, chunk by chunk."""
    values, powers, out = np.frombuffer(data, np.uint8), _powers(modulus), 0
    for at in range(0, len(data), CHUNK):
        part = values[at : at + CHUNK].astype(np.uint64)
        out = combine(out, int((part * powers[CHUNK - len(part) :]).sum()) % modulus, len(part), modulus)
    return out


def fingerprint(data: bytes, moduli: tuple[int, ...] = MODULI) -> int:
    """The values modulo each prime, side by side in one signed long."""
    out = 0
    for modulus in moduli:
        out = out << 31 | polynomial(data, modulus)
    return out


def _unequal(docs: DataFrame, prints: DataFrame, moduli: tuple[int, ...]) -> DataFrame:
    """Fingerprints (print, n_bytes) that texts with different bytes share.

    Only documents whose fingerprint occurs more than once are read again. Of all copies
    of a chunk every task passes on the smallest and the largest, which differ if any do.
    """

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                data = normalise(text)
                parts = [data[at : at + CHUNK] for at in range(0, len(data), CHUNK)]
                if parts:
                    code = fingerprint(data, moduli)
                    yield pd.DataFrame({"print": code, "n_bytes": len(data), "chunk": range(len(parts)), "data": parts})

    shared = prints.groupBy("print", "n_bytes").agg(F.count("*").alias("n")).where("n > 1 and n_bytes > 0")
    ids = prints.join(shared, ["print", "n_bytes"]).select(F.col("doc_id").alias("id")).distinct()
    suspects = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    cut = suspects.select("text").mapInPandas(chunks, "print long, n_bytes long, chunk long, data binary")
    compared = cut.groupBy("print", "n_bytes", "chunk").agg(F.min("data").alias("low"), F.max("data").alias("high"))
    return compared.where("low <> high").select("print", "n_bytes").distinct()


def exact_duplicates(docs: DataFrame, moduli: tuple[int, ...] = MODULI) -> DataFrame:
    """One row per row of docs: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are, after lower-casing A-Z; null counts as empty.
    Of equal texts the largest doc_id stays (kept). Rows that repeat a doc_id with the
    same text share its decision; a null doc_id stays only where no equal text has an id.
    text_sha256 is the hex digest of the normalised text. Other columns are ignored.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [normalise(t) for t in batch["text"]]
            yield batch[["doc_id"]].assign(
                print=[fingerprint(d, moduli) for d in data],
                n_bytes=[len(d) for d in data],
                text_sha256=[hashlib.sha256(d).hexdigest() for d in data],
            )

    schema = docs.select("doc_id").schema.add("print", "long").add("n_bytes", "long").add("text_sha256", "string")
    prints = stored(map_frames(docs.select("doc_id", "text"), each, schema), "fingerprints")
    unequal = stored(_unequal(docs, prints, moduli), "unequal-fingerprints").withColumn("unequal", F.lit(True))
    # Where a fingerprint is shared by different texts, their digests tell them apart.
    keyed = prints.join(unequal, ["print", "n_bytes"], "left").withColumn("text_key", F.when(F.col("unequal"), F.col("text_sha256")).otherwise(""))
    keys = ["print", "n_bytes", "text_key"]
    groups = keyed.groupBy(*keys).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return keyed.join(groups, keys).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
