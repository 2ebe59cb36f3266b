"""Packing of tokenised examples into training sequences under several limits at once.

This is vector bin packing: a sequence has room for tokens, for segments (pieces of
examples) and for loss-bearing tokens. Each sequence is filled by taking, among the
waiting pieces that fit whole, the one whose demand has the largest dot product with the
room left (Panigrahy et al., 2011). When none fits whole, a piece is cut to fill it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysight.llm.frames import map_frames
from paysight.llm.word_tokens import word_encoder


@dataclass(frozen=True)
class Limits:
    """Room of one sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Packer:
    """Packs the examples of one task. Waiting pieces are held in arrays, one row each:
    example, first token, length, and how many leading tokens bear no loss."""

    limits: Limits
    waiting: np.ndarray = field(default_factory=lambda: np.empty((0, 4), np.int64))
    sequences: int = 0

    def add(self, pieces: list[tuple[int, int, int, int]]) -> None:
        if pieces:
            self.waiting = np.concatenate((self.waiting, np.array(pieces, np.int64)))

    def fill(self, tokens: int) -> list[tuple[int, int, int, int, int]]:
        """One sequence of at most `tokens` tokens: rows of example, first token, length,
        sequence and offset."""
        full = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], np.float64)
        room = np.array([tokens, self.limits.segments, self.limits.loss_tokens], np.int64)
        wait, out, used = self.waiting, [], 0
        left = np.ones(len(wait), bool)
        demand = np.stack((wait[:, 2], np.ones(len(wait), np.int64), np.maximum(0, wait[:, 2] - wait[:, 3])), 1)
        while room[0] > 0 and room[1] > 0 and left.any():
            score = np.where(left & (demand <= room).all(1), (demand / full) @ (room / full), -1.0)
            best = int(score.argmax())
            if score[best] >= 0:
                length = int(wait[best, 2])
                left[best] = False
            else:
                # Nothing fits whole: cut the piece of which the most fits.
                most = np.where(left, np.minimum(room[0], np.minimum(wait[:, 2], wait[:, 3] + room[2])), 0)
                best = int(most.argmax())
                length = int(most[best])
                if not length:
                    break
            example, first, whole, free = (int(v) for v in wait[best])
            out.append((example, first, length, self.sequences, used))
            room -= (length, 1, max(0, length - free))
            used += length
            if length < whole:
                wait[best] = (example, first + length, whole - length, max(0, free - length))
                demand[best] = (whole - length, 1, max(0, whole - length - max(0, free - length)))
        self.waiting = wait[left]
        self.sequences += 1
        return out

    def finish(self) -> list[tuple[int, int, int, int, int]]:
        """Sequences for all that waits. The last ones take powers of two, which need no padding."""
        out = []
        while len(self.waiting):
            total = int(self.waiting[:, 2].sum())
            out += self.fill(min(self.limits.tokens, 1 << (total.bit_length() - 1)))
        return out


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, limits: Limits = Limits(), pool_tokens: int = 400_000
) -> DataFrame:
    """Tokenise docs (doc_id, text, and optionally loss_start) and pack them.

    One row per piece: doc_id, start (the document's tokens before it), length, ids
    (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (place in
    the sequence), loss_tokens. Every document ends with end_id, so a null or empty text
    is that one token. loss_start, where docs has it, is the number of leading tokens
    that bear no loss (a prompt); null means none. Repeated rows are packed as often as
    they occur; other columns are ignored.

    Every task packs what it reads, pool_tokens at a time, so nothing is shuffled and
    memory is bounded by the pool and the longest document. Ids of sequences are unique
    over tasks. A document lies in the sequences of one task.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    end = end_id.to_bytes(4, "little")
    columns = ["doc_id", "text"] + [c for c in docs.columns if c == "loss_start"]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = word_encoder(tokenizer_file), Packer(limits)
        task = TaskContext.get().partitionId() << 40
        held: dict[int, tuple] = {}
        pool, count = 0, 0

        def rows(pieces: list[tuple]) -> pd.DataFrame:
            out = []
            for example, first, length, sequence, offset in pieces:
                doc, ids, free = held[example]
                loss = max(0, first + length - max(first, free))
                out.append((doc, first, length, ids[4 * first : 4 * (first + length)], len(ids) // 4, task + sequence, offset, loss))
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
            columns = list(zip(*out)) or [()] * len(names)
            return pd.DataFrame({name: pd.Series(column, dtype=None if name != "doc_id" else object) for name, column in zip(names, columns)})

        for batch in batches:
            free = batch["loss_start"].fillna(0).astype(int) if "loss_start" in batch else [0] * len(batch)
            for at in range(0, len(batch), 400):
                texts = batch["text"].iloc[at : at + 400].tolist()
                for doc, ids, lead in zip(batch["doc_id"].iloc[at : at + 400], encoder.encode(texts), free[at : at + 400]):
                    held[count] = (None if pd.isna(doc) else int(doc), ids + end, int(lead))
                    packer.add([(count, 0, len(ids) // 4 + 1, int(lead))])
                    pool, count = pool + len(ids) // 4 + 1, count + 1
                if pool >= pool_tokens:
                    pieces = []
                    while pool >= pool_tokens // 4:
                        new = packer.fill(limits.tokens)
                        pool -= sum(p[2] for p in new)
                        pieces += new
                    yield rows(pieces)
                    waiting = set(packer.waiting[:, 0].tolist())
                    held = {k: v for k, v in held.items() if k in waiting}
        if held:
            yield rows(packer.finish())

    schema = StructType().add("doc_id", "long").add("start", "long").add("length", "long").add("ids", "binary")
    for name in ("doc_tokens", "sequence_id", "offset", "loss_tokens"):
        schema = schema.add(name, "long")
    return map_frames(docs.select(*columns).withColumn("doc_id", F.col("doc_id").cast("long")), each, schema)
