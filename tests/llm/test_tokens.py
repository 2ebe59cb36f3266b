"""Tokenisers, packing and token totals against the public libraries and plain sums."""

import hashlib
import os
import random
import uuid
from array import array
from collections import defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysight.llm import byte_bpe, token_totals
from paysight.llm.packing import Limits, pack_documents
from paysight.llm.word_tokens import WordEncoder

PIECES = ["a", "B", "é", "ß", "'s", "'", "1", "½", " ", "\n", "\t", "!!", ",", "́", "Σ", "İ", "中", "\x1c", "\xa0", "<|endoftext|>", "ing", "the", "𝄞", "　"]


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def odd_texts(n):
    rng = random.Random(n)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_word_ids_are_the_tokenizers(word_file, documents):
    tokenizer = Tokenizer.from_file(word_file)
    tokenizer.encode_special_tokens = True
    texts = odd_texts(5000) + [r.text for r in documents.select("text").collect()]
    found = [array("I", ids).tolist() for ids in WordEncoder(word_file).encode(texts)]
    assert found == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_byte_ids_are_the_librarys(ranks_file, documents):
    coder = byte_bpe.ByteBpe(ranks_file)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    for text in odd_texts(5000) + ["ab" * 3000, " " * 3000] + [r.text for r in documents.select("text").collect()]:
        ids = coder.encode(text)
        assert array("I", ids).tolist() == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_encoded_documents_decode(ranks_file, clashing, no_documents):
    encoded = byte_bpe.encode_documents(clashing, ranks_file)
    assert "text" not in encoded.columns and set(encoded.columns) == set(clashing.columns) - {"text"}
    back = byte_bpe.decode_documents(encoded, ranks_file)
    texts = lambda df: sorted((str(r.doc_id), r.text or "") for r in df.collect())
    assert texts(back) == texts(clashing)
    digests = byte_bpe.round_trip_digests(clashing, ranks_file).collect()
    assert len(digests) == 9 and all(r.is_exact for r in digests)
    assert {r.n_tokens for r in digests if r.doc_id in (3, 4)} == {0}
    assert byte_bpe.encode_documents(no_documents, ranks_file).count() == 0


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 40), Limits(100, 2, 100)])
def test_packing_keeps_every_token_once_within_all_limits(word_file, documents, limits):
    docs = documents.withColumn("loss_start", F.when(F.col("doc_id") % 2 == 0, 10))
    rows = pack_documents(docs, word_file, 1, limits, pool_tokens=20_000).collect()
    ids = dict(zip(*zip(*[(r.doc_id, r.text) for r in docs.collect()])))
    encoded = dict(zip(ids, WordEncoder(word_file).encode(list(ids.values()))))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        free = 10 if r.doc_id % 2 == 0 else 0
        assert r.loss_tokens == max(0, r.start + r.length - max(r.start, free))
    for doc, own in pieces.items():
        own.sort(key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == encoded[doc] + (1).to_bytes(4, "little")
        assert [r.start for r in own] == [sum(o.length for o in own[:i]) for i in range(len(own))]
    assert pieces.keys() == encoded.keys()
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(o.length for o in own[:i]) for i in range(len(own))]
        total = sum(r.length for r in own)
        assert total <= limits.tokens and len(own) <= limits.segments and sum(r.loss_tokens for r in own) <= limits.loss_tokens
        padding += 0 if total & (total - 1) == 0 else limits.tokens - total
    if limits == Limits():
        assert padding == 0


def test_packing_of_odd_rows(word_file, clashing, no_documents):
    rows = pack_documents(clashing, word_file).collect()
    assert [bytes(r.ids) for r in rows if r.doc_id == 4] == [(1).to_bytes(4, "little")]
    assert sum(r.start == 0 for r in rows) == 9
    assert sum(r.doc_id is None and r.start == 0 for r in rows) == 1
    assert pack_documents(no_documents, word_file).count() == 0
    with pytest.raises(ValueError):
        pack_documents(clashing, word_file, limits=Limits(2048, 0, 2048))


def test_token_totals_follow_deltas_once(spark, scratch_dir):
    store = f"{scratch_dir}/{uuid.uuid4().hex}"
    schema = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    arrived = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "en", "v1", None, 7), ("b", "de", "v1", None, 1)], schema)
    changed = spark.createDataFrame([("a", "en", "v1", 10, 12), ("b", "de", "v1", 1, None), ("a", "en", "v2", None, 9), ("c", "en", "v1", None, None)], schema)
    assert token_totals.commit(arrived, store, "1") and token_totals.commit(changed, store, "2")
    expected = {("a", "en", "v1", 2, 17), (None, "en", "v1", 1, 7), ("a", "en", "v2", 1, 9)}
    assert {tuple(r) for r in token_totals.totals(spark, store).collect()} == expected
    assert not token_totals.commit(arrived, store, "1")
    # An attempt that failed before its log line leaves rows that do not count.
    lost = spark.read.parquet(f"{store}/changes").withColumn("attempt", F.lit("lost"))
    lost.write.mode("append").parquet(f"{store}/changes")
    assert {tuple(r) for r in token_totals.totals(spark, store).collect()} == expected


def test_token_counts_of_odd_rows(word_file, clashing, no_documents):
    counts = {r.doc_id: r.tokens for r in token_totals.count_tokens(clashing, word_file).collect()}
    assert counts[3] == counts[4] == counts[6] == 0 and counts[1] > 5
    assert token_totals.count_tokens(no_documents, word_file).count() == 0


def test_digests_are_of_little_endian_ids(ranks_file, odd_documents):
    coder = byte_bpe.ByteBpe(ranks_file)
    for r in byte_bpe.round_trip_digests(odd_documents.where("doc_id = 7"), ranks_file).collect():
        text = odd_documents.where("doc_id = 7").first().text
        assert r.ids_sha256 == hashlib.sha256(coder.encode(text)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
