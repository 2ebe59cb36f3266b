"""Every stage of the corpus pipeline on documents without ids and with repeated ids."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def texts(documents):
    return documents.where("text is not null and trim(text) <> ''").dropDuplicates(["text"]).select(*pipeline.COLUMNS)


@pytest.fixture(scope="module")
def without_own_ids(texts):
    """Half of the documents have no id, the others share one."""
    return texts.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.lit(-1).cast("long")))


def kept_texts(docs):
    return sorted(r.text for r in docs.select("text").collect())


def test_quality_is_decided_for_each_row(spark, texts, without_own_ids, sf0001):
    """The same texts stay with their ids, without ids and under one id."""
    kept = pipeline.keep_good_documents(spark, texts.union(without_own_ids), sf0001)
    own = kept_texts(kept.where("doc_id >= 0"))
    assert 0 < len(own) < texts.count()
    assert kept_texts(kept.where("doc_id is null or doc_id < 0")) == own


def test_near_duplicates_stay_apart_from_other_texts(spark, texts, without_own_ids, sf0001):
    """As many groups keep a document as with ids of their own."""
    expected = pipeline.keep_one_of_near_duplicates(spark, texts, sf0001).count()
    assert 1 < expected < texts.count()
    assert pipeline.keep_one_of_near_duplicates(spark, without_own_ids, sf0001).count() == expected


@pytest.mark.parametrize("stage", [pipeline.remove_repeated_lines, pipeline.redact_personal_data])
def test_rewriting_stages_keep_every_row(spark, without_own_ids, sf0001, stage):
    assert stage(spark, without_own_ids, sf0001).count() == without_own_ids.count()


def test_packing_takes_every_row(spark, texts, without_own_ids, sf0001):
    tokens = [pipeline.pack_sequences(spark, docs, sf0001).agg(F.sum(F.length("ids"))).first()[0] for docs in (texts, without_own_ids)]
    assert tokens[0] == tokens[1] > 0
