"""A quality score for documents: random Fourier features, ridge regression, calibration.

The inputs are plain statistics of a text. Random Fourier features turn a Gaussian kernel
over them into a linear model, whose normal equations are sums over partitions; only those
sums and a histogram of scores, both of fixed size, reach the Spark driver. Isotonic regression
turns raw scores into shares of good documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from paysight.llm.frames import map_frames
from paysight.llm.shared_tables import stored

#: Byte classes whose shares are statistics.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?",
    b"#$%&*", b"|", b"<>{}[]()=;/\\", b"\"'`", b"-_+~^@:", bytes(range(128, 256)),
]
N_STATISTICS = len(BYTE_CLASSES) + 9
_CLASS_OF = np.zeros((len(BYTE_CLASSES), 256))
for _i, _class in enumerate(BYTE_CLASSES):
    _CLASS_OF[_i, list(_class)] = 1


def statistics(text: str | None) -> list[float]:
    """Shares and logarithms that describe a whole text; all 0 for an empty or null one."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * N_STATISTICS
    shares = _CLASS_OF @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [x for x in data.split(b"\n") if x]
    n = len(words)
    return [
        *shares.tolist(),
        np.log1p(n) / 10,
        float(lengths.mean()) / 10,
        float(lengths.std()) / 10,
        float((lengths <= 3).mean()),
        float((lengths > 20).mean()),
        np.log1p(len(counts)) / np.log1p(n),
        counts.most_common(1)[0][1] / n,
        1 - len(set(lines)) / len(lines),
        np.log1p(n / len(lines)) / 10,
    ]


def add_statistics(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, the columns in keep, statistics) for every row of docs."""
    kept = ["doc_id", *keep]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[kept].assign(statistics=[statistics(t) for t in batch["text"]])

    return map_frames(docs.select(*kept, "text"), each, docs.select(*kept).schema.add("statistics", ArrayType(DoubleType())))


@dataclass(frozen=True)
class QualityModel:
    """Scores statistics; see fit()."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw scores, ascending
    shares: np.ndarray  # calibrated value at each step

    def features(self, values: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        inner = np.clip((values - self.centre) / self.scale, -5, 5) @ self.directions + self.phases
        return np.hstack((np.cos(inner) * np.sqrt(2 / len(self.phases)), np.ones((len(values), 1))))

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(values), self.steps, self.shares)


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Least-squares non-decreasing shares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for p, n in zip(positives, totals):
        blocks.append([p, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(k), p / n) for p, n, k in blocks])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64).reshape(-1, N_STATISTICS)


def fit(labelled: DataFrame, features: int = 200, gamma: float = 0.005, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on labelled (doc_id, statistics, label 0 or 1).

    A fifth of the rows, chosen by a hash of doc_id, is kept from the regression and
    calibrates its scores. Without labelled rows every score is 0.5.
    """
    labelled = labelled.withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0)
    at = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    sums = labelled.agg(F.count("*"), *map(F.avg, at), *map(F.stddev_pop, at)).first()
    rng = np.random.default_rng(seed)
    centre, scale = (np.array([v or 0.0 for v in part]) for part in (sums[1 : N_STATISTICS + 1], sums[N_STATISTICS + 1 :]))
    model = QualityModel(
        centre, np.maximum(scale, 1e-3), rng.normal(0, np.sqrt(2 * gamma), (N_STATISTICS, features)),
        rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.array([0.0]), np.array([0.5]),
    )
    if not sums[0]:
        return model

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = model.features(_matrix(batch["statistics"]))
            total += z.T @ np.hstack((z, batch[["label"]].to_numpy(np.float64)))
        yield pd.DataFrame({"row": range(features + 1), "sums": total.tolist()})

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": [rows["row"].iloc[0]], "sums": [np.sum(rows["sums"].tolist(), 0).tolist()]})

    schema = "row long, sums array<double>"
    parts = labelled.where("not calibrates").select("statistics", "label").mapInPandas(partial, schema)
    system = np.array([r.sums for r in sorted(parts.groupBy("row").applyInPandas(added, schema).collect())])
    left = system[:, :-1] + ridge * max(1.0, system[-1, -2]) / features * np.eye(features + 1)
    model = QualityModel(**{**vars(model), "weights": np.linalg.solve(left, system[:, -1])})

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.clip(model.raw(_matrix(batch["statistics"])), -1, 2)
            yield pd.DataFrame({"bin": np.round(raw * 200).astype(np.int64), "label": batch["label"].astype(float)})

    scored = labelled.where("calibrates").select("statistics", "label").mapInPandas(binned, "bin long, label double")
    bins = scored.groupBy("bin").agg(F.sum("label"), F.count("*")).orderBy("bin").collect()
    if not bins:
        return QualityModel(**{**vars(model), "steps": np.array([0.0, 1.0]), "shares": np.array([0.0, 1.0])})
    at_bin, positives, totals = np.array([tuple(b) for b in bins], np.float64).T
    return QualityModel(**{**vars(model), "steps": at_bin / 200, "shares": isotonic(positives, totals)})


def is_held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of docs: doc_id, the columns in keep, held_out, score (0 to 1), predicted (0 or 1).

    labels has (doc_id, quality); rows with a null in either are ignored, and of
    contradicting labels the lower counts. Labels of held-out documents are not used.
    A null text scores as an empty one. Other columns of docs are ignored.
    """
    kept = ["doc_id", *keep]
    described = stored(add_statistics(docs, keep), "document-statistics")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    model = fit(described.where(~is_held_out(F.col("doc_id"))).join(known, "doc_id"))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[kept].assign(score=model.score(_matrix(batch["statistics"])))

    scored = map_frames(described, each, described.select(*kept).schema.add("score", "double"))
    return scored.select(
        *kept, is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
