"""Source mixing, spelling variants and ranked search against plain Python, on small and odd rows."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import paysight.llm.ranked_search as ranked_search
from paysight.llm.corpus_jobs import source_schedules
from paysight.llm.curriculum import mix_documents, training_order
from paysight.llm.ranked_search import best_documents
from paysight.llm.spelling import count_words, near_words, spelling_variants

LOWER = {i: i + 32 for i in range(65, 91)}
SCHEDULE = "source string, schedule array<struct<time:double,weight:double>>"


def shared_out(sizes, weights, cap):
    """Targets by resharing the excess until none is above its cap."""
    full, left = set(), sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in full and weights.get(s)]
        rest = left - sum(cap * sizes[s] for s in full)
        target = {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if target[s] > cap * sizes[s]}
        if not over:
            return {s: cap * sizes[s] if s in full else target.get(s, 0) for s in sizes}
        full |= over


def mixed_sources(spark, seed=2):
    """Made up for the test: sources of very different sizes, the second in reverse proportion to its weight."""
    rng, rows = random.Random(seed), []
    for source, n in (("a", 300), ("b", 3), ("c", 1), (None, 40), ("d", 5)):
        rows += [(len(rows) + i, " ".join(["word"] * rng.randint(0, 60)), source) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_give_their_targets_to_the_word(spark):
    docs = mixed_sources(spark)
    found = mix_documents(docs, source_schedules(docs)).collect()
    sizes = Counter()
    for r in found:
        sizes[r.source] += r.size
    expected = shared_out(sizes, {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}, 3)
    assert any(expected[s] == 3 * sizes[s] for s in sizes) and any(expected[s] < sizes[s] for s in sizes)
    for source, target in expected.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(r.target == pytest.approx(target) for r in own)
        assert sum(r.taken for r in own) == round(target)
        assert max(r.taken // r.size for r in own if r.size) - min(-(-r.taken // r.size) for r in own if r.size) <= 1
    assert all(r.taken <= 3 * r.size and r.size == len(d.text.split()) for r, d in zip(sorted(found), sorted(docs.collect())))
    again = mix_documents(docs.repartition(13), source_schedules(docs)).collect()
    assert again == found


def test_training_order_follows_the_schedules(spark):
    """At any time, each source has given the share of its words that its schedule's integral asks for."""
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "ab"[i % 2]) for i in range(4000)], "doc_id long, text string, source string")
    schedules = spark.createDataFrame([("a", [(0.0, 0.0), (0.5, 2.0), (1.0, 0.0)]), ("b", [(0.25, 1.0)])], SCHEDULE)
    mixed = mix_documents(docs, schedules)
    order = training_order(mixed).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    assert sum(r.words for r in order) == mixed.agg(F.sum("taken")).first()[0]
    integrals = {"a": lambda t: 2 * t * t if t < 0.5 else 1 - 2 * (1 - t) ** 2, "b": lambda t: t}
    for source, integral in integrals.items():
        own, given = [r for r in order if r.source == source], 0
        for r in own:
            assert given / r.target == pytest.approx(integral(r.position), abs=1e-6)
            given += r.words


def test_mix_of_odd_rows(spark, clashing, no_documents):
    found = mix_documents(clashing, source_schedules(clashing), keep=["lang"])
    rows = found.collect()
    assert len(rows) == 9 and "lang" in found.columns
    assert all(r.taken == 0 and r.position is None for r in rows if r.size == 0) and {r.doc_id for r in rows if r.size == 0} == {3, 4, 6}
    assert sum(r.taken for r in rows) == sum(r.size for r in rows)
    assert mix_documents(no_documents, source_schedules(no_documents)).count() == 0
    unknown = spark.createDataFrame([("b", [(0.0, 1.0)])], SCHEDULE)
    assert {r.source for r in mix_documents(clashing, unknown).where("taken > 0").collect()} == {"b"}


def edited(rng, word, letters):
    at = rng.randrange(len(word) + 1)
    return word[:at] + rng.choice(["", *letters]) + word[at + rng.randint(0, 1) :]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_spelling_variants_match_brute_force(spark):
    """Few letters, so that anagrams and runs of one letter abound."""
    rng, counts = random.Random(4), {}
    for _ in range(60):
        word, n = "".join(rng.choice("abé") for _ in range(rng.randint(7, 11))), rng.choice([3, 50, 4000])
        for _ in range(12):
            counts.setdefault(word, max(2, n))
            word, n = edited(rng, word, "abcé"), n // rng.choice([1, 9, 10, 11])
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, own in near.items():
        best = min(own, key=lambda b: (-counts[b], b), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = [tuple(r) for r in spelling_variants(words).collect()]
    assert len(found) == len(counts) and set(found) == expected
    assert any(form[w] and form[form[w]] for w in form)
    assert near_words(words).count() == sum(map(len, near.values()))


def test_words_of_odd_rows(clashing, no_documents):
    rows = clashing.collect()
    for drop in (0, 3):
        expected = Counter()
        for r in rows:
            for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
                word = run.translate(LOWER)
                h = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{word}".encode())
                if drop and h % drop == 0:
                    word = word[: h % len(word)] + word[h % len(word) + 1 :]
                if len(word) >= 4:
                    expected[word] += 1
        assert {r.word: r.n for r in count_words(clashing, 4, drop).collect()} == expected
    assert len(spelling_variants(count_words(clashing, 4)).collect()) == len(count_words(clashing, 4).collect())
    assert spelling_variants(count_words(no_documents)).count() == 0


def plain_search(docs, items, k):
    def terms(text):
        return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    n, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item in items:
        scores = []
        for doc, c in counts:
            score = 0
            for t in set(terms(item.text)) & c.keys():
                long = 50 + (50 * c.total() * n) // length
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * long))
            if score:
                scores.append((-score, doc is None, doc))
        out += [(item.item_id, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("k, postings, step, chars", [(7, 500, 3, 800), (50, 10**6, 512, 10**6)])
def test_search_matches_brute_force(spark, documents, sf0001, monkeypatch, k, postings, step, chars):
    """Also with tiny shards, steps and blocks of items."""
    for name, value in (("SHARD_POSTINGS", postings), ("STEP", step), ("BLOCK_CHARS", chars)):
        monkeypatch.setattr(ranked_search, name, value)
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").limit(9)
    docs = documents.union(documents.where("doc_id % 3 = 0").withColumn("doc_id", F.col("doc_id") + 2**60))
    found = best_documents(docs.repartition(5), items, k).collect()
    assert sorted(map(tuple, found), key=str) == plain_search(docs.collect(), items.collect(), k)


def test_search_of_odd_rows(spark, clashing, no_documents):
    rows = [(1, "line of TEXT, text"), (2, None), (3, ""), (None, "grüße"), (4, "row id"), (5, "unheard-of")]
    items = spark.createDataFrame(rows, "item_id long, text string").withColumn("score", F.lit("x"))
    found = best_documents(clashing, items).collect()
    assert sorted(map(tuple, found), key=str) == plain_search(clashing.collect(), items.collect(), 50)
    assert {r.item_id for r in found} >= {1, 4} and best_documents(no_documents, items).count() == 0
    assert best_documents(clashing, items.where("item_id > 9")).count() == 0
