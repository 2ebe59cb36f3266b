"""Exact, near and line duplicates against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paysight.llm import exact_dedup, line_dedup, simhash
from paysight.llm.components import connected_components
from paysight.llm.line_dedup import drop_repeated_lines, edit_distance


def classes(pairs, nodes):
    """Smallest member of each node's component, by plain search."""
    near = {n: {n} for n in nodes}
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for n in sorted(nodes):
        waiting = [n] if n not in out else []
        while waiting:
            m = waiting.pop()
            if m not in out:
                out[m] = n
                waiting += near[m]
    return out


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7)]
    links += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == classes(links, linked)


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text, words):
    tokens = bytes(text or "", "utf-8").lower().split()
    shingles = [b" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, documents):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    codes = {r.doc_id: plain_fingerprint(r.text, 4) for r in documents.select("doc_id", "text").collect()}
    assert {d: r.fingerprint for d, r in rows.items()} == {d: f"{c:016x}" for d, c in codes.items()}
    pairs = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 4]
    assert pairs
    assert {d: r.component_id for d, r in rows.items()} == classes(pairs, codes)


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_trees_lose_no_link(spark, max_distance):
    """Small shards force many boundaries; half of the codes are near another one."""
    rng = np.random.default_rng(max_distance)
    codes = rng.integers(0, 1 << 63, 1500, np.uint64)
    for i in range(750):
        for bit in rng.choice(64, rng.integers(0, max_distance + 2), replace=False):
            codes[i] ^= np.uint64(1) << np.uint64(bit)
        codes[i + 750] = codes[i] if i % 3 == 0 else codes[i + 750]
        for bit in rng.choice(64, rng.integers(1, max_distance + 2), replace=False) if i % 3 == 0 else []:
            codes[i + 750] ^= np.uint64(1) << np.uint64(bit)
    trees = simhash.build_trees(codes, len(codes), max_distance, shard_size=8)
    links = []
    for tree in trees:
        row, leaf, visits = tree.shards(codes)
        assert sorted(row[~visits]) == list(range(len(codes)))
        for shard in np.unique(leaf):
            own = leaf == shard
            a, b = simhash.shard_links(row[own], codes[row[own]], visits[own], max_distance)
            links += zip(a.tolist(), b.tolist())
    distance = np.bitwise_count(codes[:, None] ^ codes[None, :])
    i, j = np.nonzero(distance <= max_distance)
    nodes = range(len(codes))
    assert classes(links, nodes) == classes(zip(i.tolist(), j.tolist()), nodes)


def test_near_duplicates_of_odd_rows(clashing, no_documents):
    rows = simhash.near_duplicates(clashing).collect()
    assert len(rows) == 9
    zero = {r.doc_id for r in rows if r.fingerprint == "0" * 16}
    assert zero == {3, 4, 6}
    assert {r.component_id for r in rows if r.doc_id in zero} == {3}
    assert {r.component_id for r in rows if r.doc_id in (1, 2)} == {1}
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert simhash.near_duplicates(no_documents).count() == 0


def test_fingerprints_combine():
    rng = random.Random(2)
    data = rng.randbytes(3 * exact_dedup.CHUNK + 17)
    for modulus in exact_dedup.MODULI:
        plain = 0
        for byte in data:
            plain = (plain * exact_dedup.BASE + byte) % modulus
        assert exact_dedup.polynomial(data, modulus) == plain
        cut = rng.randrange(len(data))
        halves = (exact_dedup.polynomial(part, modulus) for part in (data[:cut], data[cut:]))
        assert exact_dedup.combine(*halves, len(data) - cut, modulus) == plain


@pytest.mark.parametrize("moduli", [exact_dedup.MODULI, (7,)])
def test_exact_duplicates_even_when_fingerprints_collide(documents, clashing, no_documents, moduli):
    for docs in (documents, clashing):
        plain = {}
        rows = [(r.doc_id, exact_dedup.normalise(r.text)) for r in docs.select("doc_id", "text").collect()]
        for doc, data in rows:
            plain.setdefault(data, []).append(doc)
        expected = []
        for doc, data in rows:
            ids = [d for d in plain[data] if d is not None]
            keep = max(ids) if ids else None
            expected.append((doc, keep, len(plain[data]), doc == keep, hashlib.sha256(data).hexdigest()))
        found = [tuple(r) for r in exact_dedup.exact_duplicates(docs, moduli).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
    assert exact_dedup.exact_duplicates(no_documents, moduli).count() == 0


def test_edit_distance_in_a_band(spark):
    rng, rows = random.Random(3), []
    for _ in range(800):
        a = [rng.choice("abé") for _ in range(rng.randint(1, 14))]
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randint(0, 1)] = [rng.choice("abé")] * rng.randint(0, 1)
        rows.append(sorted(("".join(a), "".join(b) or "a"), key=len))
    pairs = spark.createDataFrame(rows, "a string, b string")
    for k in (0, 1, 2, 5):
        found = pairs.where(F.char_length("b") - F.char_length("a") <= k)
        found = found.withColumn("banded", edit_distance(F.split("a", ""), F.split("b", ""), k)).withColumn("whole", F.levenshtein("a", "b"))
        assert found.where(f"(whole <= {k} and banded <> whole) or (whole > {k} and banded <= {k})").count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_repeated_lines_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base = ["".join(rng.choice("abcdefg é") for _ in range(rng.randint(10, 24))) for _ in range(30)]
    docs = []
    for doc in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = [rng.choice("abé")] * rng.randint(0, 1)
            lines.append("".join(line))
        docs.append((doc, "\n".join(lines + ["ok", "ok", f"{doc}", f"{doc}"])))
    first, holders, expected = {}, {}, {}
    for doc, text in docs:
        for at, line in enumerate(text.split("\n")):
            first.setdefault(line, (doc, at))
            holders.setdefault(line, set()).add(doc)
    lines = [x for x in first if len(x) >= 10]
    near = {b for a in lines for b in lines if first[a] < first[b] and edits(a, b) <= max_edits}
    for doc, text in docs:
        own = enumerate(text.split("\n"))
        kept = [x for at, x in own if x not in near and (first[x] == (doc, at) or (len(x) < 10 and len(holders[x]) == 1))]
        expected[doc] = "\n".join(kept)
    assert near
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), max_edits, 10).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert all(r.n_lines - r.n_copies - r.n_near == (len(r.text.split("\n"))) for r in found)


def test_reworded_lines_match_brute_force(spark):
    """Long lines with words replaced, added or dropped, at places that are hard to tell apart."""
    rng = random.Random(6)
    base = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in (13, 23, 24, 30, 36, 48, 60, 110, 130)]
    docs = []
    for doc in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, len(words) // 12 + 1)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 1)
        docs.append((doc, " ".join(words)))
    expected = set()
    for doc, text in docs:
        for _, earlier in docs[:doc]:
            a, b = earlier.split(" "), text.split(" ")
            allowed = min(min(len(a), len(b)) // 12 - 1, 8)
            if text == earlier or edits(a, b) <= allowed or (abs(len(text) - len(earlier)) < 2 and edits(earlier, text) <= 1):
                expected.add(doc)
                break
    assert 20 < len(expected) < 140
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.text == ""} == expected


def test_lines_that_quote_the_same_sentence_are_not_all_compared(spark, monkeypatch):
    compared, near = [], line_dedup._near

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return near(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_near", counted)
    rng = random.Random(7)
    quote = [f"quoted{i}" for i in range(14)]
    docs = [(n, " ".join([f"w{rng.randrange(10**6)}" for _ in range(20)] + quote)) for n in range(300)]
    docs.append((300, docs[7][1].replace("quoted5", "changed")))
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if not r.text} == {300}
    assert 0 < sum(compared) < len(docs)


def test_variants_with_different_words_changed_are_not_all_paired(spark, monkeypatch):
    """Variants differ from the first line in more words than allowed, and from each other in twice as many.
    Others repeat one word each."""
    paired, stored = [], line_dedup.stored

    def counted(df, name):
        table = stored(df, name)
        if name.startswith("pairs-with"):
            paired.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "stored", counted)
    rng = random.Random(8)
    docs = [[f"w{i}" for i in range(72)]]
    for _ in range(200):
        words = list(docs[0])
        for at in rng.sample(range(72), 9):
            words[at] = f"new{rng.randrange(10**6)}"
        docs.append(words)
    docs += [[f"often{i}"] * 160 + docs[0][:20] for i in range(50)]
    docs.append(docs[5][:-1] + ["changed"])
    rows = [(n, " ".join(words)) for n, words in enumerate(docs)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if not r.text} == {251}
    assert 0 < sum(paired) < len(docs)


def test_copies_of_short_lines_go(spark):
    """Boilerplate of any length goes; blank lines and marks within one document stay."""
    docs = [(1, "All rights reserved.\n\n{\n}\n}\nMenu"), (2, "A text.\n\nAll rights reserved.\nMenu\n "), (3, "All rights reserved.\n\n ")]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_copies) for r in found} == {1: (docs[0][1], 0), 2: ("A text.\n\n ", 2), 3: ("\n ", 1)}


def test_repeated_lines_of_odd_rows(clashing, no_documents):
    found = drop_repeated_lines(clashing)
    assert found.columns == clashing.columns + ["n_lines", "n_copies", "n_near"]
    texts = {r.doc_id: r.text for r in found.collect()}
    assert found.count() == 9 and texts[4] is None and texts[3] == "" and len(texts[5]) == 70_000
    assert texts[1].startswith("One line") and texts[2] == "SHORT\n"
    assert drop_repeated_lines(no_documents).count() == 0
