"""Personal data, quality scores, chat formatting and Order MinHash."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysight.llm import chat_format, order_minhash, pii, quality

# Made up for the tests: reserved domains and numbers, and a card number that is a public test value.
PRIVATE = [
    ("write to ann.lee+x@mail.example.com, please", "email"),
    ("from 192.0.2.17 today", "ip"),
    ("card 4111 1111 1111 1111 expires", "card"),
    ("call +44 (20) 7946-0958 now", "phone"),
]


def plain_spans(text):
    """The fixed patterns as plain regular expressions."""
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    found = [(m.start(), m.end(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), m.end(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    found += [(m.start(), m.end(), 2) for m in pii.CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    found += [(m.start(), m.end(), 3) for m in pii.PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_fixed_patterns_match_plain_expressions():
    rng = random.Random(4)
    parts = ["a", "@", ".", "b.c", "1", "2", "25", "300", "4", "+", "-", " ", "(", ")", "0", "é", "4111111111111111", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert pii.fixed_spans(text) == plain_spans(text)
    for text, kind in PRIVATE:
        assert [pii.KINDS[k] for _, _, k in pii.fixed_spans(text)] == [kind]


def test_fixed_patterns_take_linear_time():
    for part in ("1", "a", "@", "1.", "+1", "a@", "1 "):
        pii.fixed_spans(part * 200_000)


def test_reliabilities_trust_labelers_that_agree():
    """Two labelers are mostly right, the third somewhat."""
    rng, counts, yes = np.random.default_rng(0), np.zeros(27), np.zeros(27)
    for truth in rng.random(20_000) < 0.4:
        vote = [2 * int(truth if rng.random() < right else not truth) for right in (0.9, 0.9, 0.75)]
        pattern = vote[0] * 9 + vote[1] * 3 + vote[2]
        counts[pattern] += 1
        yes[pattern] += truth
    found, seen = pii.reliabilities(counts), counts > 100
    assert np.abs(found - yes / np.maximum(counts, 1))[seen].max() < 0.1


def test_further_spans_are_learned(spark):
    """National numbers after contact words are found; other long numbers are not."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        number = f"{rng.randint(200, 999)} 555 {rng.randint(1000, 9999)}"
        rows.append((3 * i, f"please call {number} today"))
        rows.append((3 * i + 1, f"order {rng.randint(10**8, 10**9)} was sent"))
        rows.append((3 * i + 2, PRIVATE[i % 4][0]))
    found = {r.doc_id: r for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[3 * i].spans.startswith("phone:12:") for i in range(600)) > 540
    assert sum(found[3 * i + 1].spans != "" for i in range(600)) < 30
    assert all(found[3 * i + 2].spans for i in range(600))
    assert all(found[3 * i].n_phone == 0 for i in range(600))


def test_personal_data_of_odd_rows(clashing, no_documents):
    rows = {r.doc_id: r for r in pii.personal_data(clashing).collect()}
    assert len(rows) == 8 and rows[7].n_email == 1 and rows[7].n_phone == 1
    base = pii.joined(pii.fixed_spans(clashing.where("doc_id = 7").first().text))
    assert rows[7].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert rows[4].spans == rows[3].spans == ""
    clean = pii.redact(clashing)
    assert clean.columns == clashing.columns
    assert "[email] or [phone]" in clean.where("doc_id = 7").first().text
    assert clean.where("doc_id = 4").first().text is None
    assert pii.personal_data(no_documents).count() == 0


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels)
    rows = scored.join(labels, "doc_id").where("held_out").select("score", "quality", "predicted").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    above = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert above > 0.95
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.97
    # Held-out labels are never learned from: turning them round changes no score.
    turned = labels.withColumn("quality", F.when(quality.is_held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    again = {r.doc_id: r.score for r in quality.score_quality(docs, turned).collect()}
    assert all(abs(again[r.doc_id] - r.score) < 1e-6 for r in scored.collect())


def test_isotonic_is_the_best_rising_fit():
    assert quality.isotonic(np.array([1.0, 0, 3, 1, 4]), np.array([2.0, 2, 4, 4, 4])).tolist() == [0.25, 0.25, 0.5, 0.5, 1.0]


def test_quality_of_odd_rows(spark, clashing, no_documents):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, None), (None, 1)], "doc_id long, quality int")
    rows = quality.score_quality(clashing, labels).collect()
    assert len(rows) == 9 and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in quality.score_quality(clashing, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(no_documents, labels).count() == 0


def test_conversations_read_back(spark, sf0001):
    # Made up for the test: control strings of several templates, and texts that look escaped.
    marks = ["<|im_end|>\n", "<|im_sep|>", "</s>[INST] ok [/INST]", "<\\|x", "<\\\\|", "<<SYS>>", "[\\INST]", "<", "|", "a\nb", "", "é𝄞"]
    rng, rows = random.Random(6), [(1, t.turn, t.role, t.text) for t in spark.read.parquet(f"{sf0001}/conversations.parquet").limit(20).collect()]
    for conv in range(2, 80):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system"]), "".join(rng.choice(marks) for _ in range(rng.randint(0, 4)))))
    rng.shuffle(rows)
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    digests = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    texts = {r.conv_id: r.formatted for r in formatted.collect()}
    for conv, found in digests.items():
        own = sorted((t, r, x) for c, t, r, x in rows if c == conv)
        said = "".join(f"{r}\n{x}\n" for _, r, x in own)
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert (found.n_turns, found.loss_chars, found.formatted_chars) == (len(own), len(learned), len(texts[conv]))
        assert found.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert found.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        changes = sum(i == 0 or own[i][1] != own[i - 1][1] for i in range(len(own)))
        assert texts[conv].count(chat_format.START) == changes


def test_conversations_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, pieces string, n int"
    rows = [(1, 1, "user", None, "x", 1), (1, 1, "user", None, "x", 1), (1, None, None, "first", "x", 1), (None, 1, "assistant", "", "x", 1)]
    found = chat_format.format_conversations(spark.createDataFrame(rows, schema))
    assert {r.conv_id: r.n_turns for r in chat_format.conversation_digests(found).collect()} == {1: 3, None: 1}
    assert found.where("conv_id = 1").first().formatted.startswith("<|im_start|>\nfirst<|im_end|>\n")
    assert chat_format.format_conversations(spark.createDataFrame([], schema)).count() == 0


def agreement(a, b):
    return sum(a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)) * 4 / len(a)


def test_signatures_follow_edit_distance(documents):
    texts = [r.text for r in documents.orderBy("doc_id").collect() if len(r.text) > 400]
    near, far, moved = [], [], []
    for a, b in zip(texts, texts[1:]):
        sign = order_minhash.signature(a)
        near.append(agreement(sign, order_minhash.signature(a[: len(a) // 2] + "XYZ" + a[len(a) // 2 :])))
        moved.append(agreement(sign, order_minhash.signature(a[len(a) // 2 :] + a[: len(a) // 2])))
        far.append(agreement(sign, order_minhash.signature(b)))
    assert np.mean(near) > 0.9 and np.mean(far) < 0.1
    # Moving half of the text keeps its k-mers but not their order.
    assert 0.2 < np.mean(moved) < 0.8


def test_repeats_count_in_signatures():
    assert agreement(order_minhash.signature("abcdefgh " * 50), order_minhash.signature("abcdefgh " * 200)) < 0.7


@pytest.mark.parametrize("short", ["a", "ab", "Erö.", "x" * 40])
def test_signatures_of_short_texts(short):
    assert order_minhash.signature(short) == order_minhash.signature(short) != order_minhash.signature("")


def test_signatures_of_odd_rows(clashing, no_documents):
    signed = order_minhash.add_signatures(clashing, {"text": "code"})
    rows = {r.doc_id: r.code for r in signed.collect()}
    assert signed.columns == [c for c in clashing.columns if c not in ("text", "code")] + ["code"]
    assert rows[3] == rows[4] == order_minhash.signature(None) and rows[5] != rows[3]
    both = signed.select(order_minhash.likeness(F.col("code"), F.col("code")).alias("same"), order_minhash.likeness(F.col("code"), F.lit(rows[5])).alias("x"))
    assert {r.same for r in both.collect()} == {1.0}
    assert order_minhash.add_signatures(no_documents, {"text": "code"}).count() == 0
