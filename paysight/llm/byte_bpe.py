"""Byte-level BPE encoding and decoding with a segment tree per piece of text.

A text is split by the vocabulary's pattern and every match is encoded by itself. The
leaves of a segment tree stand for the byte positions of a match; a leaf holds the merge
rank of the token that starts there with the live token after it. The root is then the
leftmost pair of the lowest rank, and a merge changes three leaves: the merged token's,
its left neighbour's and that of the token that went.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from paysight.llm.frames import map_frames

#: The split pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 500_000
NO_PAIR = 1 << 62


class ByteBpe:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, ranks_file: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the lowest-ranked pair merges first, the leftmost of equals."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        size = 1 << (n - 1).bit_length()
        after = list(range(1, n + 1))  # start of the token that follows the one at i
        before = list(range(-1, n))
        # A node is rank * 2^bits + position, so a plain minimum is also the leftmost.
        bits = size.bit_length()
        tree = [NO_PAIR] * (2 * size)
        for i in range(n - 1):
            rank = ranks.get(piece[i : i + 2])
            if rank is not None:
                tree[size + i] = rank << bits | i
        for node in range(size - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b

        def put(i: int, value: int) -> None:
            node = size + i
            if tree[node] == value:
                return
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                low = value if value < other else other
                if tree[node] == low:
                    return
                tree[node] = value = low

        def pair(i: int) -> int:
            middle = after[i]
            rank = ranks.get(piece[i : after[middle]]) if middle < n else None
            return NO_PAIR if rank is None else rank << bits | i

        while tree[1] != NO_PAIR:
            i = tree[1] & ((1 << bits) - 1)
            gone = after[i]
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            put(gone, NO_PAIR)
            put(i, pair(i))
            if before[i] >= 0:
                put(before[i], pair(before[i]))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : after[i]]])
            i = after[i]
        return out

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        pieces, known = self.split(text), self.known
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            new = set(pieces).difference(known)
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = set(pieces)
        for piece in new:
            ids = self.merge(piece.encode("utf-8", "replace"))
            known[piece] = b"".join([i.to_bytes(4, "little") for i in ids])
        return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids (as encode returns them) stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def byte_bpe(ranks_file: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """One encoder per worker process and vocabulary."""
    return ByteBpe(ranks_file, pattern)


def encode_documents(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """docs with the column ids (array of int) in place of its text column.

    A null or empty text has no ids. Every other column of docs is kept; a column that
    already has the name of ids is replaced.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = byte_bpe(ranks_file)
        for batch in batches:
            found = [array("I", coder.encode(t or "")) for t in batch.pop(text)]
            yield batch.assign(**{ids: found})

    kept = docs.drop(*({ids} - {text}))
    schema = kept.drop(text).schema.add(ids, ArrayType(IntegerType()))
    return map_frames(kept, each, schema)


def decode_documents(encoded: DataFrame, ranks_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """encoded with its texts again, in place of its ids; null ids give an empty text."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = byte_bpe(ranks_file)
        for batch in batches:
            found = ["" if i is None else coder.decode(array("I", i).tobytes()).decode("utf-8", "replace") for i in batch.pop(ids)]
            yield batch.assign(**{text: found})

    kept = encoded.drop(*({text} - {ids}))
    return map_frames(kept, each, kept.drop(ids).schema.add(text, "string"))


def round_trip_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode and decode every text of docs and return digests of both, not the ids.

    One row per row of docs: doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers), decoded_sha256 (of the decoded bytes), is_exact (the
    decoded bytes are the text's). A null text counts as empty.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = byte_bpe(ranks_file)
        for batch in batches:
            rows = []
            for t in batch["text"]:
                ids = coder.encode(t or "")
                back = coder.decode(ids)
                same = back == (t or "").encode("utf-8", "replace")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest(), same))
            names = ["n_tokens", "ids_sha256", "decoded_sha256", "is_exact"]
            yield pd.concat((batch[["doc_id"]], pd.DataFrame(rows, columns=names)), axis=1)

    schema = docs.select("doc_id").schema.add("n_tokens", "long").add("ids_sha256", "string")
    return map_frames(docs.select("doc_id", "text"), each, schema.add("decoded_sha256", "string").add("is_exact", "boolean"))
