"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, one majority vote per bit over the hashes of all word
shingles. Two documents are linked when their fingerprints differ in at most
`max_distance` bits; linked documents form components.

The search works on distinct fingerprints, so copies cost nothing. A vantage-point tree
prunes badly when the search radius is a large share of the code's own spread, so the
fingerprint is cut into parts and the radius is shared out among them: if two codes
differ in at most d bits and the parts' radii r_i satisfy sum(r_i + 1) = d + 1, at least
one part differs in at most r_i bits. Each part has its own tree. A fingerprint is
indexed in one leaf (its shard) and visits further leaves only where the triangle
inequality allows a partner beyond a boundary. Shards are compared on all 64 bits, and
only a spanning set of links leaves a shard, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.components import connected_components
from paysight.llm.frames import map_frames
from paysight.llm.shared_tables import stored

SEED = 42
LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit code whose bit is set where over half of the hashes have it set."""
    n = len(hashes)
    starts = np.arange(0, n, 255)
    code = 0
    for low in range(8):
        # Each byte of the word counts one bit position; 255 hashes cannot overflow it.
        sums = np.add.reduceat((hashes >> np.uint64(low)) & LANES, starts)
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > n):
            code |= 1 << (8 * int(byte) + low)
    return code


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's word shingles; 0 for a text without words or a null text."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:last].tolist(), ends[min(words, len(tokens)) - 1 :].tolist())
    return majority_bits(np.fromiter((digest(joined[s:e], SEED) for s, e in spans), np.uint64, last))


def add_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, code) for every row of docs; the code is the fingerprint as a signed long."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(t, words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "code": codes})

    return map_frames(docs.select("doc_id", "text"), each, docs.select("doc_id").schema.add("code", "long"))


@dataclass(frozen=True)
class PartTree:
    """A complete vantage-point tree over some bits of the code. Node i has the children
    2i+1 (distance to its vantage at most its limit) and 2i+2."""

    shift: int
    bits: int
    radius: int
    depth: int
    vantages: np.ndarray
    limits: np.ndarray

    def values(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> np.uint64(self.shift)) & np.uint64((1 << self.bits) - 1)

    def shards(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of codes, leaf, visits): every code's own leaf, and the leaves that it
        has to visit. Of two partners parted by a boundary, the near side's visits."""
        x = self.values(codes)
        row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
        visits = np.zeros(len(x), bool)
        for _ in range(self.depth):
            distance = np.bitwise_count(x[row] ^ self.vantages[node]).astype(np.int64)
            limit = self.limits[node]
            near = np.where(visits, distance <= limit + self.radius, distance <= limit)
            far = distance > limit - self.radius
            beyond = np.where(visits, True, distance <= limit)
            row, node, visits = (
                np.concatenate((row[near], row[far])),
                np.concatenate((2 * node[near] + 1, 2 * node[far] + 2)),
                np.concatenate((visits[near], (visits | beyond)[far])),
            )
        return row, node, visits


def part_radii(max_distance: int, parts: int) -> list[int]:
    """Radii with sum(r + 1) = max_distance + 1; -1 marks a part that is not needed."""
    whole, more = divmod(max_distance + 1, parts)
    return [whole + (i < more) - 1 for i in range(parts)]


def build_trees(sample: np.ndarray, total: int, max_distance: int, parts: int = 3, shard_size: int = 512) -> list[PartTree]:
    """Trees deep enough for shards of about shard_size of total codes; limits are the
    medians of the sample's distances."""
    depth = max(0, int(np.ceil(np.log2(max(1, total) / shard_size))))
    rng = np.random.default_rng(SEED)
    trees, shift = [], 0
    for i, radius in enumerate(part_radii(max_distance, parts)):
        bits = 64 // parts + (i < 64 % parts)
        if radius >= 0:
            tree = PartTree(shift, bits, radius, depth, np.zeros(2**depth - 1, np.uint64), np.full(2**depth - 1, bits // 2))
            members = {0: tree.values(sample)}
            for node in range(2**depth - 1):
                own = members.pop(node)
                tree.vantages[node] = rng.integers(0, 1 << bits, dtype=np.uint64)
                distance = np.bitwise_count(own ^ tree.vantages[node])
                if len(own):
                    tree.limits[node] = int(np.median(distance))
                near = distance <= tree.limits[node]
                members[2 * node + 1], members[2 * node + 2] = own[near], own[~near]
            trees.append(tree)
        shift += bits
    return trees


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the classes of i[k] and j[k]; a class is labelled by its first row."""
    while True:
        a, b = labels[i], labels[j]
        if (a == b).all():
            return labels
        low = np.minimum(a, b)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def shard_links(nodes: np.ndarray, codes: np.ndarray, visits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between the shard's own rows and all its rows that are near."""
    order = np.argsort(visits, kind="stable")
    nodes, codes = nodes[order], codes[order]
    own = int((~visits).sum())
    labels = np.arange(len(nodes))
    step = max(1, 2_000_000 // max(1, own))
    for at in range(0, len(nodes), step):
        i, j = np.nonzero(np.bitwise_count(codes[at : at + step, None] ^ codes[None, :own]) <= max_distance)
        i += at
        apart = i > j
        if apart.any():
            labels = _merge(labels, i[apart], j[apart])
    moved = np.flatnonzero(labels != np.arange(len(nodes)))
    return nodes[moved], nodes[labels[moved]]


def near_links(codes: DataFrame, max_distance: int, sample_size: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all nodes whose codes differ in at most max_distance bits.

    codes has distinct rows (node, code). The trees' limits come from a sample of about
    sample_size codes, chosen by hash; every code is indexed and every code searches.
    """
    total = codes.count()
    share = min(1.0, sample_size / max(1, total))
    chosen = codes.where(F.pmod(F.xxhash64("code"), F.lit(1 << 30)) < int(share * (1 << 30))).select("code")
    sample = np.array([r.code for r in chosen.collect()], np.int64).view(np.uint64)
    trees = build_trees(sample, total, max_distance)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, node = batch["code"].to_numpy().view(np.uint64), batch["node"].to_numpy()
            for part, tree in enumerate(trees):
                row, leaf, visits = tree.shards(own)
                shard = leaf * len(trees) + part
                yield pd.DataFrame({"shard": shard, "node": node[row], "code": own[row].view(np.int64), "visits": visits})

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = shard_links(
            shard["node"].to_numpy(), shard["code"].to_numpy().view(np.uint64), shard["visits"].to_numpy(bool), max_distance
        )
        return pd.DataFrame({"a": a, "b": b})

    dealt = codes.select("node", "code").mapInPandas(deal, "shard long, node long, code long, visits boolean")
    return dealt.groupBy("shard").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per row of docs: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that links reach from the document. Null and
    empty texts have fingerprint zero and are linked like any other. A row without a
    doc_id belongs to the component of its fingerprint and never names one; if no row
    with that fingerprint has an id, its component_id is null. Other columns are ignored.
    """
    coded = stored(add_fingerprints(docs, words), "simhash")
    groups = stored(coded.groupBy("code").agg(F.min("doc_id").alias("node")), "simhash-codes")
    links = near_links(groups.where("node is not null"), max_distance)
    found = connected_components(links)
    named = groups.join(found, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return coded.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
