"""Ranked lexical search: the documents that best match each item of a query set.

Each task reads its documents in shards and indexes a shard by posting lists: for each term the
documents that hold it, in order, with the term's score in each. Sparse tables over a posting list
give the highest score in any stretch of it at once. An interval of documents can therefore score
no more than the sum of its terms' highest scores. The search takes intervals best first, scores
the document in which the highest single score lies, and goes on with the intervals before and
after it, until no interval can beat the documents found (range-maximum queries steering top-k
retrieval; Culpepper et al., 2010). Hundreds of intervals are taken at a time, as array operations.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.shared_tables import stored

#: Bytes that end a term become spaces, and A-Z become lower case. All other characters are part of terms.
_AS_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: Limits of one pass over the documents (characters of items), and of one shard's index (postings).
BLOCK_CHARS, SHARD_POSTINGS = 2_000_000, 1_000_000
#: Intervals taken at a time.
STEP = 512


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters, digits and non-ASCII characters in text, in UTF-8, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_AS_TERMS).split()


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that so many of the documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


@dataclass(frozen=True)
class Corpus:
    """Statistics of all documents: those with a term, all terms, and the weight of each term of the query set."""

    documents: int
    length: int
    weights: np.ndarray

    def gains(self, tf: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a term of weight 1 scores that occurs tf times in a document of n terms."""
        long = 50 + (50 * n * self.documents) // max(1, self.length)
        return (1_000_000_000 * tf) // (1000 * tf + 20 * long)


class Top:
    """The k best documents for one item: highest score first, then by id, those without an id last."""

    def __init__(self, k: int):
        self.k, self.bar = k, 1
        self.score, self.doc = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, doc: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.bar
        score, doc = np.concatenate((self.score, score[good])), np.concatenate((self.doc, doc[good]))
        order = np.lexsort((doc, -score))[: self.k]
        self.score, self.doc = score[order], doc[order]
        if len(order) == self.k:
            self.bar = int(self.score[-1])


class Shard:
    """Posting lists of some documents, which are numbered in order, with sparse tables of their gains."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, gain: np.ndarray, n_terms: int):
        order = np.lexsort((doc, term))
        self.ids, self.n_docs, self.doc = ids, len(ids), doc[order]
        self.keys = term[order].astype(np.int64) * self.n_docs + self.doc
        self.gain = gain[order].astype(np.int64)
        lists = np.bincount(term, minlength=n_terms)
        self.ends = np.cumsum(lists)
        self.starts = self.ends - lists
        # Row k: where the highest gain of the 2**k postings from here lies. Only stretches within one list are asked for.
        self.highest = [np.arange(len(self.doc), dtype=np.int32)]
        for k in range(int(lists.max(initial=1)).bit_length() - 1):
            a = self.highest[-1]
            b = np.concatenate((a[1 << k :], a[len(a) - min(1 << k, len(a)) :]))
            self.highest.append(np.where(self.gain[b] > self.gain[a], b, a))
        self.highest = np.stack(self.highest)

    def best_in(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(posting, gain) of the highest gain among the postings from low to before high; gain 0 for none."""
        if not len(self.doc):
            return np.zeros_like(low), np.zeros_like(low)
        some = high > low
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        a = self.highest[level, np.where(some, low, 0)]
        b = self.highest[level, np.where(some, high - (1 << level), 0)]
        best = np.where(self.gain[b] > self.gain[a], b, a)
        return best, np.where(some, self.gain[best], 0)

    def search(self, item: np.ndarray, weights: np.ndarray, top: Top) -> None:
        """Offer top all documents that may belong to it. item: numbers of the query's terms."""
        item = item[(self.ends > self.starts)[item]]
        weight = weights[item]
        # Each interval: first document, last + 1, and where its postings of each term start and end.
        docs = np.array([[0, self.n_docs]])
        low, high = self.starts[item][None, :], self.ends[item][None, :]
        best, gain = self.best_in(low, high)
        bound = (gain * weight).sum(1)
        while True:
            open_ = np.flatnonzero((bound >= top.bar) & (bound > 0))
            if not len(open_):
                return
            docs, low, high, best, gain, bound = (x[open_] for x in (docs, low, high, best, gain, bound))
            order = np.argsort(-bound, kind="stable")
            now, later = order[:STEP], order[STEP:]
            # The document of the highest single score splits its interval.
            peak = (gain[now] * weight).argmax(1)
            split = self.doc[best[now, peak]]
            ascending = np.argsort(split)  # sorted keys are found several times faster
            now, split = now[ascending], split[ascending]
            at = np.searchsorted(self.keys, item[:, None] * self.n_docs + split[None, :]).T
            at = np.clip(at, low[now], high[now])
            hit = (at < high[now]) & (self.doc[np.minimum(at, len(self.doc) - 1)] == split[:, None])
            top.offer(self.ids[split], (np.where(hit, self.gain[np.minimum(at, len(self.doc) - 1)], 0) * weight).sum(1))
            sides = np.concatenate((
                np.stack((docs[now, 0], split), 1), np.stack((split + 1, docs[now, 1]), 1)
            ))
            side_low, side_high = np.concatenate((low[now], at + hit)), np.concatenate((at, high[now]))
            side_best, side_gain = self.best_in(side_low, side_high)
            side_bound = (side_gain * weight).sum(1)
            docs, low, high, best, gain, bound = (
                np.concatenate((x[later], y))
                for x, y in ((docs, sides), (low, side_low), (high, side_high), (best, side_best), (gain, side_gain), (bound, side_bound))
            )


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The items as lists of (item_id, terms), each of a bounded size."""
    block, held = [], 0
    for row in items.groupBy("item_id").agg(F.collect_list("text").alias("texts")).toLocalIterator():
        block.append((row["item_id"], sorted({t for text in row["texts"] for t in terms(text)})))
        held += sum(map(len, row["texts"])) + 100
        if held > BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def _occurrences(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, term, tf): each document's number of terms, and how often it holds those in numbers."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, found, often = [], [0], [], []
            for text in batch["text"]:
                own = terms(text.as_py())
                counts = Counter(map(numbers.get, own))
                counts.pop(None, None)
                lengths.append(len(own))
                found += counts.keys()
                often += counts.values()
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, often)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "term", "tf"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, n long, term array<int>, tf array<int>")


def _holders(found: DataFrame, n_terms: int) -> np.ndarray:
    """For each term, how many documents hold it."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["term"].flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    out = np.zeros(n_terms, np.int64)
    for row in found.select("term").mapInArrow(each, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["term"]] = row["n"]
    return out


def _search_block(docs: DataFrame, block: list[tuple], k: int) -> DataFrame:
    numbers = {t: i for i, t in enumerate(sorted({t for _, own in block for t in own}))}
    wanted = [np.array([numbers[t] for t in own], np.int64) for _, own in block]
    found = stored(_occurrences(docs, numbers), "term-occurrences")
    documents, length = found.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([term_weight(documents, int(n)) for n in _holders(found, len(numbers))], np.int64)
    corpus = Corpus(documents, length, weights)
    last = np.iinfo(np.int64).max  # stands for a missing id, which comes last

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Top(k) for _ in wanted]

        def search(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            sizes = table["term"].combine_chunks().value_lengths().to_numpy()
            doc = np.repeat(np.arange(len(sizes)), sizes)
            term, tf = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("term", "tf"))
            gain = corpus.gains(tf, table["n"].to_numpy()[doc])
            shard = Shard(table["doc_id"].fill_null(last).to_numpy(), doc, term, gain, len(corpus.weights))
            for item, top in zip(wanted, best):
                shard.search(item, corpus.weights, top)

        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch["term"].flatten())
            if postings >= SHARD_POSTINGS:
                search(held)
                held, postings = [], 0
        if held:
            search(held)
        doc = np.concatenate([t.doc for t in best])
        columns = {
            "item": pa.array(np.repeat(np.arange(len(best)), [len(t.doc) for t in best])),
            "doc_id": pa.array(doc, mask=doc == last),
            "score": pa.array(np.concatenate([t.score for t in best])),
            "task": pa.array(np.full(len(doc), TaskContext.get().partitionId())),
        }
        yield pa.RecordBatch.from_pydict(columns)

    result = found.where(F.size("term") > 0).mapInArrow(each, "item long, doc_id long, score long, task long")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # The tasks' best meet in groups of tasks first, so that no item gathers the results of all.
    for group in (["item", F.floor(F.col("task") / 100)], ["item"]):
        result = result.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return result.select("item", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k documents of docs (doc_id, text) that score highest for each item of items (item_id, text).

    Columns: item_id, rank (from 1), doc_id, score. Equal scores are ranked by doc_id, and a row
    without an id comes after them. An item has fewer than k rows, or none, if fewer documents score
    above 0. Null and empty texts match nothing. Repeated rows of docs are documents of their own;
    texts of items with the same item_id are read as one. Other columns are ignored.

    A term counts once for each item. A document's score is the sum over the item's terms of the
    term's weight, which falls with the number of documents that hold it, times a part that grows
    with its occurrences and falls with the document's length.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in _blocks(items):
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item long, item_id {kind}")
        found = _search_block(docs, block, k).join(F.broadcast(ids), "item")
        result = result.unionByName(found.drop("item"))
    return result
