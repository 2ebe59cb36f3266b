"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Totals are sums of signed changes, so inserts, deletes and revised counts only ever append.
A batch is committed once: its rows are written first, then one line in the commit log makes
them count. Rows of an attempt that never got its line are ignored, and a batch that has one
is not written again, so a job can simply be repeated after a failure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.frames import map_frames
from paysight.llm.word_tokens import word_encoder

KEYS = ["source", "lang", "tokenizer"]
LOG_SCHEMA = "batch string, attempt string"


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, source, lang, tokens) for every row of docs; a null text has no tokens."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            texts = batch.pop("text").tolist()
            tokens = [len(ids) // 4 for at in range(0, len(texts), 100) for ids in encoder.encode(texts[at : at + 100])]
            yield batch.assign(tokens=tokens)

    kept = docs.select("doc_id", "source", "lang", "text")
    return map_frames(kept, each, kept.drop("text").schema.add("tokens", "long"))


def _log(spark: SparkSession, store: str) -> DataFrame:
    """Committed attempts, one per batch; no rows before the first commit."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{store}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], LOG_SCHEMA)
    # Should two jobs commit one batch at the same time, one attempt counts.
    return log.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def commit(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch of changes to the totals in store; False if it was committed before.

    changes has the keys source, lang and tokenizer, and old_tokens and new_tokens of one
    document per row: an insert has no old count, a delete no new one, a revision both. A
    row with neither changes nothing. Null keys are keys of their own.
    """
    spark = changes.sparkSession
    if _log(spark, store).where(F.col("batch") == batch).take(1):
        return False
    attempt = uuid.uuid4().hex
    tokens = F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
    documents = F.col("new_tokens").isNotNull().cast("long") - F.col("old_tokens").isNotNull().cast("long")
    sums = changes.groupBy(*KEYS).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))
    sums.withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{store}/changes")
    spark.createDataFrame([(batch, attempt)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/log")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """source, lang, tokenizer, documents, tokens: the sums of all committed batches.

    Keys whose documents have all been deleted are left out.
    """
    counted = spark.read.parquet(f"{store}/changes").join(_log(spark, store), ["batch", "attempt"])
    return counted.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")
