"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir) that works on all documents its predecessor
kept. All but the last return documents (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.corpus_jobs import tokenizer_path
from paysight.llm.line_dedup import drop_repeated_lines
from paysight.llm.packing import Limits, pack_documents
from paysight.llm.pii import redact
from paysight.llm.quality import score_quality
from paysight.llm.shared_tables import stored
from paysight.llm.simhash import near_duplicates

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _row_key() -> Column:
    """Tells documents apart even where ids are missing or repeated; only whole copies share one."""
    return F.xxhash64("doc_id", "text")


def _measured(docs: DataFrame) -> DataFrame:
    """The columns of documents, with n_chars of the present text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    keyed = docs.withColumn("row_key", _row_key())
    rejected = score_quality(keyed, labels, keep=["row_key"]).where("predicted = 0").select("row_key").distinct()
    return keyed.join(rejected, "row_key", "left_anti").select(*COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier documents have."""
    return _measured(drop_repeated_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    A document without an id stays only where none of its group has one.
    """
    keyed = docs.withColumn("row_key", _row_key())
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), words=4, max_distance=4)
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = keyed.select("row_key", "doc_id").join(groups.distinct(), "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    kept = keyed.join(first.select("first.row_key"), "row_key", "left_semi")
    return kept.dropDuplicates(["row_key"]).select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _measured(redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 1, Limits(2048, 256, 2048))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of sf_dir, each from its predecessor's written table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
