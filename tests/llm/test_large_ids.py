"""Ids too large for floating-point numbers stay apart and exact next to a row without an id."""

import os

import pytest

from paysight.llm import byte_bpe, exact_dedup, order_minhash, packing, pii, quality, simhash, token_totals

IDS = [2**60 + 1, 2**60 + 3, None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"mail ann{n}@example.com about text number {n} of three", "en", "a") for n, i in enumerate(IDS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").coalesce(1)


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


OPERATORS = {
    "personal_data": pii.personal_data,
    "redact": pii.redact,
    "pack_documents": lambda docs: packing.pack_documents(docs, file("word_bpe_49k.json"), 1, packing.Limits()).select("doc_id").distinct(),
    "count_tokens": lambda docs: token_totals.count_tokens(docs, file("word_bpe_49k.json")),
    "exact_duplicates": exact_dedup.exact_duplicates,
    "near_duplicates": lambda docs: simhash.near_duplicates(docs, words=4, max_distance=0),
    "score_quality": lambda docs: quality.score_quality(docs, docs.selectExpr("doc_id", "1 as quality")),
    "round_trip_digests": lambda docs: byte_bpe.round_trip_digests(docs, file("byte_bpe_50k.tiktoken")),
    "encode_documents": lambda docs: byte_bpe.encode_documents(docs, file("byte_bpe_50k.tiktoken")),
    "decode_documents": lambda docs: byte_bpe.decode_documents(byte_bpe.encode_documents(docs, file("byte_bpe_50k.tiktoken")), file("byte_bpe_50k.tiktoken")),
    "add_signatures": lambda docs: order_minhash.add_signatures(docs, {"text": "signature"}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_ids_stay_exact(docs, name):
    found = [r.doc_id for r in OPERATORS[name](docs).select("doc_id").collect()]
    assert sorted(found, key=str) == sorted(IDS, key=str)


def test_groups_name_exact_ids(docs):
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.exact_duplicates(docs).collect()} == {(i, i) for i in IDS}
    components = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs, words=4, max_distance=0).collect()}
    assert components == {(i, i) for i in IDS}


def test_other_columns_pass_through(spark):
    """Redaction keeps columns of any kind as they are."""
    kinds = "timestamp '2024-05-06 07:08:09' as a, timestamp_ntz '2024-05-06 07:08:09' as b, date '2024-05-06' as c, 1.50bd as d, array(1L, null) as e"
    rows = spark.sql(
        f"select 1L as doc_id, 'mail ann@example.com' as text, {kinds}, named_struct('x', 1, 'y', 'z') as f, map('k', 2) as g, cast(null as int) as h"
    )
    found, expected = pii.redact(rows).first().asDict(), rows.first().asDict()
    assert found.pop("text") == "mail [email]" and expected.pop("text")
    assert found == expected
