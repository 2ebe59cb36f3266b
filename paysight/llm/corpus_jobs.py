"""Jobs that apply the corpus operators to the stored tables."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.llm.byte_bpe import round_trip_digests
from paysight.llm.curriculum import mix_documents
from paysight.llm.exact_dedup import exact_duplicates
from paysight.llm.line_dedup import drop_repeated_lines
from paysight.llm.packing import Limits, pack_documents
from paysight.llm.pii import personal_data
from paysight.llm.quality import score_quality
from paysight.llm.ranked_search import best_documents
from paysight.llm.shared_tables import stored
from paysight.llm.simhash import near_duplicates
from paysight.llm.spelling import count_words, spelling_variants
from paysight.llm.token_totals import commit, count_tokens, totals
from paysight.session import work_dir


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, as counts and positions."""
    return personal_data(documents(spark, data_dir))


def pack_training_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    packed = pack_documents(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json", tokenizer_dir), 1, Limits(2048, 256, 2048))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def revised_token_totals(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents and tokens of the whole corpus per source, language and tokenizer, after four batches of deltas.

    Documents arrive with an estimate of a token for four characters; counting them revises the
    estimates. Documents labelled toxic are withdrawn, and then added again. There are two tokenizers:
    a subword vocabulary, and plain words.
    """
    docs = documents(spark, data_dir)
    subwords = count_tokens(docs.withColumn("text", F.coalesce("text", F.lit(""))), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    plain = docs.select("doc_id", "source", "lang", _matches(TOKENIZERS["words"]).alias("tokens"))
    counted = subwords.withColumn("tokenizer", F.lit("word_bpe_49k")).unionByName(plain.withColumn("tokenizer", F.lit("words")))
    counted = stored(counted, "token-counts")
    names = F.explode(F.array(F.lit("word_bpe_49k"), F.lit("words"))).alias("tokenizer")
    guess = docs.select("source", "lang", names, F.ceil(F.coalesce(F.char_length("text"), F.lit(0)) / 4).alias("guess"))
    none, keys = F.lit(None).cast("long"), ["source", "lang", "tokenizer"]
    store = f"{work_dir(spark)}/token-totals-{uuid.uuid4().hex}"
    commit(guess.select(*keys, none.alias("old_tokens"), F.col("guess").alias("new_tokens")), store, "arrived")
    revised = guess.select(*keys, F.col("guess").alias("old_tokens"), none.alias("new_tokens"))
    exact = counted.select(*keys, none.alias("old_tokens"), F.col("tokens").alias("new_tokens"))
    commit(revised.unionByName(exact), store, "counted")
    toxic = counted.join(_toxic(spark, data_dir), "doc_id", "left_semi")
    commit(toxic.select(*keys, F.col("tokens").alias("old_tokens"), none.alias("new_tokens")), store, "withdrawn")
    commit(toxic.select(*keys, none.alias("old_tokens"), F.col("tokens").alias("new_tokens")), store, "returned")
    return totals(spark, store)


#: Tokens as matches of a pattern: runs of letters and digits, alone or with every other visible character.
TOKENIZERS = {"words": r"[\p{L}\p{Nd}]+", "words_and_marks": r"(?U)[\p{L}\p{Nd}]+|[^\s\p{L}\p{Nd}]"}


def _matches(pattern: str) -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(pattern)), F.lit(0)).cast("long")


def _toxic(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic = 1").select("doc_id")


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens per language and tokenizer after each of four batches.

    The documents with even ids arrive first. Those with odd ids follow, and the first batch is
    delivered again, which changes nothing. Documents labelled toxic are then withdrawn, and added
    again at last. Each batch counts the tokens of its own documents only.
    """
    docs = documents(spark, data_dir)
    toxic = docs.join(_toxic(spark, data_dir), "doc_id", "left_semi")
    arriving, leaving = F.lit(1), F.lit(-1)
    even = F.col("doc_id") % 2 == 0
    batches = [[("1", docs.where(even), arriving)], [("2", docs.where(~even), arriving), ("1", docs.where(even), arriving)], [("3", toxic, leaving)], [("4", toxic, arriving)]]
    store, found = f"{work_dir(spark)}/token-totals-{uuid.uuid4().hex}", []
    for number, deliveries in enumerate(batches, start=1):
        for name, changed, sign in deliveries:
            counts = F.array(*[F.struct(F.lit(t).alias("tokenizer"), _matches(pattern).alias("tokens")) for t, pattern in TOKENIZERS.items()])
            counts = changed.select("lang", F.explode(counts).alias("c")).select(F.lit(None).cast("string").alias("source"), "lang", "c.*")
            old, new = F.when(sign < 0, F.col("tokens")), F.when(sign > 0, F.col("tokens"))
            commit(counts.select("source", "lang", "tokenizer", old.alias("old_tokens"), new.alias("new_tokens")), store, name)
        found.append(stored(totals(spark, store).select(F.lit(number).alias("batch"), "tokenizer", "lang", "documents", "tokens"), "totals-after-batch"))
    # Languages without a document after a batch have a row too.
    every = F.explode(F.sequence(F.lit(1), F.lit(len(batches)))).alias("batch")
    none = F.lit(0).cast("long")
    tokenizers = F.explode(F.array(*map(F.lit, TOKENIZERS))).alias("tokenizer")
    grid = docs.select("lang").distinct().select("lang", every).select("batch", tokenizers, "lang", none.alias("documents"), none.alias("tokens"))
    rows = reduce(DataFrame.unionByName, [*found, grid])
    return rows.groupBy("batch", "tokenizer", "lang").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


CORPUS_TOKEN_TOTALS_SQL = r"""
WITH t AS (SELECT DISTINCT doc_id FROM labels WHERE toxic = 1),
d AS (SELECT doc_id, lang, doc_id IN (SELECT doc_id FROM t) AS toxic, unnest([
    {'tokenizer': 'words', 'tokens': coalesce(len(regexp_extract_all(text, '[\pL\p{Nd}]+')), 0)},
    {'tokenizer': 'words_and_marks', 'tokens': coalesce(len(regexp_extract_all(text, '[\pL\p{Nd}]+|[^\t\n\x0B\f\r\x{85}\pZ\pL\p{Nd}]')), 0)}
]) AS c FROM documents),
b AS (SELECT d.*, batch, CASE batch WHEN 1 THEN doc_id % 2 = 0 WHEN 3 THEN NOT toxic ELSE true END AS present FROM d, range(1, 5) AS r(batch))
SELECT batch::INTEGER AS batch, c.tokenizer AS tokenizer, lang, count(*) FILTER (WHERE present) AS documents,
    coalesce(sum(c.tokens) FILTER (WHERE present), 0)::BIGINT AS tokens
FROM b GROUP BY ALL
"""


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, and which of each group stays."""
    return exact_duplicates(documents(spark, data_dir))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles, linked at up to four differing bits."""
    return near_duplicates(documents(spark, data_dir), words=4, max_distance=4)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    return score_quality(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"), threshold=0.3)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated and nearly repeated lines."""
    return drop_repeated_lines(documents(spark, data_dir))


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE of every document and back, as digests."""
    return round_trip_digests(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))


def source_schedules(docs: DataFrame) -> DataFrame:
    """(source, schedule) for mix_documents: the sources of docs, in code-point order and null last,
    weigh 1, 2, 3, 1, 2, 3 and so on. Those of weight 1 fade out during training, those of weight 3 fade in."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row for each source
    weight, tilt = place % 3 + 1, (place % 3 - 1) / 2
    ends = [F.struct(F.lit(t).alias("time"), (weight * (1 + side * tilt)).alias("weight")) for t, side in ((0.0, -1), (1.0, 1))]
    return docs.select("source").distinct().select("source", F.array(*ends).alias("schedule"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in the order of a training mix with weights that change over time, and how much of each it takes."""
    docs = documents(spark, data_dir)
    return mix_documents(docs, source_schedules(docs), max_repeats=3).drop("positions")


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of seven letters or more with their usual forms. One run in 31 is first misspelt, to have variants to find."""
    words = count_words(documents(spark, data_dir), min_length=7, drop_one_in=31)
    return spelling_variants(words.where("n >= 2"), ratio=10)


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that best match each benchmark item."""
    return best_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=50)
