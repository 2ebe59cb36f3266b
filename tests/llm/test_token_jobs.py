"""Token totals kept by batches against full counts."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from paysight.llm import corpus_jobs

from ..oracle import assert_same, duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_totals_after_each_batch_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(rows_of(corpus_jobs.corpus_token_totals(spark, data)), sql_rows(duck(data), corpus_jobs.CORPUS_TOKEN_TOTALS_SQL))


def test_revised_totals_equal_a_full_count(spark, sf0001):
    """Withdrawn documents are back at the end, and every document counts for both tokenizers."""
    tokenizer = Tokenizer.from_file(corpus_jobs.tokenizer_path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    documents, tokens = Counter(), Counter()
    for r in corpus_jobs.documents(spark, sf0001).collect():
        words = "".join(c if c.isalpha() or c.isdecimal() else " " for c in r.text or "").split()
        for name, n in (("word_bpe_49k", len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)), ("words", len(words))):
            documents[r.source, r.lang, name] += 1
            tokens[r.source, r.lang, name] += n
    found = {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in corpus_jobs.revised_token_totals(spark, sf0001).collect()}
    assert found == {key: (n, tokens[key]) for key, n in documents.items()}
