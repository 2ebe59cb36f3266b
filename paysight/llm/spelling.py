"""Spelling variants: words that differ by one letter, grouped under their usual form.

Words one letter apart have nearly the same letters. Seen as a binary vector over (letter,
occurrence), a word's letters differ from its neighbour's in at most two places: one letter was
replaced, or one was added. PartEnum signatures (Arasu et al., 2006) find such vectors by equality:
the letters are dealt into GROUPS groups, two differing places touch at most two of them, so some
choice of GROUPS - 2 groups holds the same letters in both words. Every choice is a signature.

Letters alone do not tell anagrams apart. But a single edit leaves one half of a word as it was, so
a signature also holds one of the two halves. Words that share a signature are then compared.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.shared_tables import stored

LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
GROUPS = 4
#: Letters that wait in a task until it hands on their words' counts.
HELD_LETTERS = 5_000_000

_RANDOM = np.random.default_rng(11)
#: A random odd number for each code point up to U+00FF, for each place in a word, and for each kind of signature.
_LETTER, _PLACE, _KIND = (_RANDOM.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1) for n in (256, 256, 256))


def count_words(docs: DataFrame, min_length: int = 7, drop_one_in: int = 0) -> DataFrame:
    """(word, n): how often each run of the letters A-Z, a-z and U+00C0 to U+00FF occurs in docs.

    Only A-Z are lower-cased, and words of fewer than min_length letters are left out. With
    drop_one_in, one run in so many loses a letter, chosen by a checksum of doc_id and run: made-up
    misspellings, on which the grouping can be measured. A null text has no words; repeated rows
    count each time.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{min_length},}}")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        held = 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own: Counter[str] = Counter()
                for run, n in Counter(runs.findall(text.as_py() or "")).items():
                    own[run.lower() if run.isascii() else run.translate(LOWER)] += n
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in own.items():
                    if drop_one_in:
                        h = zlib.crc32(word.encode(), start)
                        if h % drop_one_in == 0:
                            at = h % len(word)
                            word = word[:at] + word[at + 1 :]
                            if len(word) < min_length:
                                continue
                    if word not in counts:
                        held += len(word)
                    counts[word] += n
                if held > HELD_LETTERS:
                    yield out()
                    counts, held = Counter(), 0
        yield out()

    partial = docs.select("doc_id", "text").mapInArrow(each, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each word, in rows: those of its own length, and those with which it looks
    for words that lack one of its letters. Any two words one edit apart share a signature, of which
    one at least is of the first kind."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - starts[row]
    value = _LETTER[letters % 256]

    def summed(parts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(parts, starts) if len(words) else np.empty(0, np.uint64)

    # A sum of random numbers does not depend on the letters' order.
    groups = [summed(np.where(letters % GROUPS == g, value, np.uint64(0))) * _KIND[g] for g in range(GROUPS)]
    chosen = [sum(c) for c in combinations(groups, GROUPS - 2)]
    out = []
    for shorter in (sizes, sizes - 1):
        half = shorter // 2
        from_end = place - (sizes - (shorter - half))[row]
        first = summed(np.where(place < half[row], value * _PLACE[place % 256], np.uint64(0)))
        last = summed(np.where(from_end >= 0, value * _PLACE[from_end % 256], np.uint64(0)))
        halves = [end * _KIND[10 + i] + shorter.astype(np.uint64) * _KIND[12 + i] for i, end in enumerate((first, last))]
        mixed = [(end + letters_sum) * _KIND[20 + i] for i, letters_sum in enumerate(chosen) for end in halves]
        out.append(np.stack(mixed, 1).view(np.int64) if mixed else np.empty((0, 0), np.int64))
    return out[0], out[1]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of words (word, n) that differ by exactly one inserted,
    deleted or replaced letter, each pair in both directions. words must not repeat."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, more = signatures(batch["word"].to_pylist())
            lists = [pa.ListArray.from_arrays(np.arange(len(k) + 1, dtype=np.int32) * k.shape[1], k.ravel()) for k in (own, more)]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], *lists], ["word", "n", "own", "more"])

    signed = words.select("word", "n").mapInArrow(each, "word string, n long, own array<long>, more array<long>")
    own = signed.select(F.explode("own").alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    both = signed.select(F.explode(F.concat("own", "more")).alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    # Of two words of one length, each finds the other; one of the two meetings is enough.
    sizes = F.char_length("a"), F.char_length("b")
    once = (sizes[1] == sizes[0] + 1) | ((sizes[1] == sizes[0]) & (F.col("a") < F.col("b")))
    pairs = own.join(both, "key").where(once & (F.levenshtein("a", "b", 1) == 1)).drop("key").distinct()
    return pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )).alias("p")).select("p.*")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """One row per row of words (word, n): word, form, root, n, n_near, form_n.

    A word's form is the most frequent word one letter away (of equally frequent ones the first in
    code-point order), if that is at least ratio times as frequent; else null. root follows the
    forms to the last; it is the word itself where there is no form. n_near counts the words one
    letter away. words must not repeat; null and the empty word have no form.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in circles")
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words.where("word <> ''")).groupBy("word").agg(F.count("*").alias("n_near"), best)
    near = near.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    usual = F.col("near_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n")
    )
    found = stored(found, "word-forms")
    # Each form is ratio times as frequent as the word before, so a chain has few steps, and every round doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, ratio)))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
