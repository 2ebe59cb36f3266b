"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

The fixed patterns find e-mail addresses, IPv4 addresses, card numbers and international
phone numbers; what they find always counts. Looser patterns propose further spans, such
as national phone numbers or addresses written out with "at" and "dot". Three labelers vote
on every proposal: a pattern of its shape, a gazetteer and the words around it. Expectation
maximisation over the counts of vote patterns estimates how reliable each labeler is. The
resulting probabilities train the final classifier, which looks at a span's own features.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from paysight.llm.frames import map_frames
from paysight.llm.shared_tables import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LOOSE_NUMBER = re.compile(r"(?<![\w.])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}(?!\w)")
LOOSE_EMAIL = re.compile(r"(?:(?<=\s)|^)[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[A-Za-z0-9-]{2,63}){1,4}", re.I)
PHONE_SHAPE = re.compile(r"\(?[0-9]{2,5}\)?[\x20./-]{1,2}[0-9]{3,4}[\x20./-][0-9]{3,4}$")
MAIL_SHAPE = re.compile(r".*(\(at\)|\[at\]| at ).*(\(dot\)|\[dot\]| dot |\.)", re.I)

#: Gazetteers: common top-level domains, first digits of card issuers, trunk and toll-free prefixes.
TOP_LEVEL = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "in", "us"}
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "65", "81", "82")
DIAL_PREFIXES = ("00", "01", "02", "03", "06", "07", "08", "09", "555", "800", "888", "877")
CONTACT_WORDS = re.compile(r"\b(phone|tel|telephone|call|fax|mobile|cell|contact|mail|email|e-mail|reach|write|card|visa|telefon|handy|téléphone|portable|teléfono|móvil|correo)\b", re.I)
OTHER_WORDS = re.compile(r"\b(version|isbn|issn|order|invoice|page|figure|table|total|serial|part|release|build|rfc|doi|no)\b", re.I)

N_FEATURES = 512
Span = tuple[int, int, int]  # start, end, index in KINDS


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (1 + i % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """What the fixed patterns find, each kind leftmost and without overlaps, by start."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            last = match.end()
            found.append((start, last, 0))
        at = text.find("@", at + 1)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), 2))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def votes(text: str, start: int, end: int, kind: int) -> int:
    """The three labelers' votes (0 no, 1 abstains, 2 yes) as one number in base 3."""
    span, digits = text[start:end], re.sub(r"[^0-9]", "", text[start:end])
    if kind == 0:
        shape = 2 if MAIL_SHAPE.match(span) or "@" in span else 0
        listed = 2 if re.split(r"[^A-Za-z]+", span.lower().rstrip("."))[-1] in TOP_LEVEL else 0
    elif kind == 1:
        shape, listed = 2, 1
    elif kind == 2:
        shape = 2 if luhn(digits) else 0
        listed = 2 if digits.startswith(ISSUERS) else 0
    else:
        shape = 2 if span[0] == "+" or PHONE_SHAPE.match(span) else 0
        listed = 2 if digits.startswith(DIAL_PREFIXES) else 1
    before = text[max(0, start - 40) : start]
    context = 2 if CONTACT_WORDS.search(before) else 0 if OTHER_WORDS.search(before) else 1
    return shape * 9 + listed * 3 + context


def features(text: str, start: int, end: int, kind: int) -> list[int]:
    """Hashed features of a span: its shape, its separators, its length and the word before it."""
    span = text[start:end]
    shape = re.sub(r"[a-z]+", "a", re.sub(r"[0-9]", "0", span.lower()))
    previous = text[max(0, start - 20) : start].lower().split()[-1:]
    parts = (f"shape {shape}", f"marks {sorted(set(re.sub(r'[a-z0-9]', '', shape)))}", f"length {(end - start) // 2}", f"before {previous}")
    return [int.from_bytes(hashlib.blake2b(f"{kind} {p}".encode("utf-8", "replace"), digest_size=4).digest()) % N_FEATURES for p in parts]


def proposals(text: str, fixed: list[Span]) -> list[Span]:
    """Spans of the looser patterns that touch no fixed span and no earlier proposal."""
    loose = [(m.start(), m.end(), 0) for m in LOOSE_EMAIL.finditer(text)] if re.search(r"\bat\b", text, re.I) and re.search(r"\((?:at|dot)\)|\[(?:at|dot)\]| dot ", text, re.I) else []
    for m in LOOSE_NUMBER.finditer(text):
        n = sum(c.isdigit() for c in m[0])
        loose.append((m.start(), m.end(), 2 if n >= 13 else 3))
    out, ends, at = [], 0, 0
    for span in sorted(loose):
        while at < len(fixed) and fixed[at][1] <= span[0]:
            at += 1
        if span[0] >= ends and not any(f[0] < span[1] and f[1] > span[0] for f in fixed[at : at + 4]):
            out.append(span)
            ends = span[1]
    return out


@dataclass(frozen=True)
class SpanModel:
    """The final classifier: log-odds of each feature, and how sure it has to be."""

    prior: float
    weights: np.ndarray
    threshold: float = 0.9

    def accepts(self, own: list[int]) -> bool:
        return self.prior + sum(self.weights[f] for f in own) > np.log(self.threshold / (1 - self.threshold))


def reliabilities(counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a span is personal data, for each of the 27 vote patterns.

    Expectation maximisation with two classes, in which the labelers vote independently.
    counts has the number of spans per pattern. It starts from the majority vote.
    """
    patterns = np.array(list(product(range(3), repeat=3)))
    truth = 1 / (1 + np.exp(-2.0 * (patterns - 1).sum(1)))
    for _ in range(rounds):
        share = (counts * truth).sum() + 1, (counts * (1 - truth)).sum() + 1
        odds = np.full(27, np.log(share[0] / share[1]))
        for labeler in range(3):
            for vote in range(3):
                own = patterns[:, labeler] == vote
                yes = (counts * truth)[own].sum() + (1 + (vote == 2))
                no = (counts * (1 - truth))[own].sum() + (1 + (vote == 0))
                odds[own] += np.log(yes / (share[0] + 3)) - np.log(no / (share[1] + 3))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


SPANS = ArrayType(
    StructType([StructField(n, IntegerType()) for n in ("start", "stop", "kind", "votes")]).add("features", ArrayType(IntegerType()))
)


def _labelled(text: str, spans: list[Span]) -> list[tuple]:
    return [(s, e, k, votes(text, s, e, k), features(text, s, e, k)) for s, e, k in spans]


def propose(docs: DataFrame) -> DataFrame:
    """(doc_id, fixed, loose) for every row of docs: both kinds of spans, with the votes
    on them and their features. Positions are code points."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fixed, loose = [], []
            for text in batch["text"]:
                text = text or ""
                own = fixed_spans(text)
                fixed.append(_labelled(text, own))
                loose.append(_labelled(text, proposals(text, own)))
            yield batch[["doc_id"]].assign(fixed=fixed, loose=loose)

    schema = docs.select("doc_id").schema
    for name in ("fixed", "loose"):
        schema = schema.add(name, SPANS)
    return map_frames(docs.select("doc_id", "text"), each, schema)


def fit(proposed: DataFrame) -> SpanModel:
    """Fit the labelers' reliabilities and the classifier on what propose() returned.

    Only counts per vote pattern and per hashed feature reach the Spark driver.
    """
    spans = proposed.select(F.explode(F.concat("fixed", "loose")).alias("s")).select("s.votes", "s.features")
    counts = np.zeros(27)
    for row in spans.groupBy("votes").count().collect():
        counts[row.votes] = row["count"]
    truth = reliabilities(counts)
    weight = F.element_at(F.array(*[F.lit(float(t)) for t in truth]), F.col("votes") + 1)
    weighed = spans.select(weight.alias("yes"), F.explode("features").alias("feature"))
    yes, no = np.ones(N_FEATURES) * 0.5, np.ones(N_FEATURES) * 0.5
    for row in weighed.groupBy("feature").agg(F.sum("yes").alias("yes"), F.count("*").alias("n")).collect():
        yes[row.feature] += row.yes
        no[row.feature] += row.n - row.yes
    prior = float(np.log((counts @ truth + 1) / (counts @ (1 - truth) + 1)))
    # Shares of each class, with the features' overlap damped to half their weight.
    return SpanModel(prior, 0.5 * (np.log(yes / yes.sum()) - np.log(no / no.sum())))


def joined(spans: list[Span]) -> str:
    """kind:start:end by start, then kind in the order of KINDS."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in sorted(spans, key=lambda s: (s[0], s[2], s[1])))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and base_sha256 (hex digest of the joined list) cover the fixed patterns;
    spans lists these and the classifier's additions as kind:start:end, by start. A null
    text counts as empty. Other columns are ignored.
    """
    proposed = stored(propose(docs), "proposed-spans")
    model = fit(proposed)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for fixed, loose in zip(batch["fixed"], batch["loose"]):
                own = [(s["start"], s["stop"], s["kind"]) for s in fixed]
                more = [(s["start"], s["stop"], s["kind"]) for s in loose if model.accepts(s["features"])]
                kinds = [k for _, _, k in own]
                rows.append((*map(kinds.count, range(4)), hashlib.sha256(joined(own).encode()).hexdigest(), joined(own + more)))
            names = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
            yield pd.concat((batch[["doc_id"]], pd.DataFrame(rows, columns=names)), axis=1)

    schema = docs.select("doc_id").schema
    for name in ("n_email", "n_ip", "n_card", "n_phone"):
        schema = schema.add(name, "long")
    return map_frames(proposed, each, schema.add("base_sha256", "string").add("spans", "string"))


def redact(docs: DataFrame) -> DataFrame:
    """docs with every found span replaced by its kind in brackets, such as [email].

    All columns are kept; a null text stays null.
    """
    model = fit(stored(propose(docs), "proposed-spans"))

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        spans = fixed_spans(text)
        spans += [s for s in proposals(text, spans) if model.accepts(features(text, *s))]
        out, at = [], 0
        for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
            if start >= at:
                out += (text[at:start], f"[{KINDS[kind]}]")
            at = max(at, end)
        return "".join((*out, text[at:]))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[clean(t) for t in batch["text"]])

    return map_frames(docs, each, docs.schema)
