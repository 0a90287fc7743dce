"""Quality scores from random-indexing word vectors and a small two-layer network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

BUCKETS = 8192
DIMS = 48
NONZERO = 2
REACH = 2
AT_ONCE = 1_000_000
REJECT_BELOW = 0.3
SLICES = 32
# Kind of each byte: 0 white space, 1 letters, digits and bytes of longer characters, 2 other.
KINDS = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], dtype=np.uint8)
MULTIPLIER = 0x9E3779B97F4A7C15


def token_buckets(text: bytes) -> np.ndarray:
    """Buckets of the text's tokens in order; a token is a run of letters and digits or of other signs."""
    octets = np.frombuffer(text, dtype=np.uint8)
    kinds = KINDS[octets]
    starts = np.flatnonzero(np.diff(kinds, prepend=3))
    if not len(starts):
        return starts
    lengths = np.diff(starts, append=len(octets))
    place = (np.arange(len(octets)) - np.repeat(starts, lengths)).astype(np.uint64)
    with np.errstate(over="ignore"):
        mixed = (octets + np.uint64(1)) * (np.uint64(MULTIPLIER) * (2 * place + np.uint64(1)))
        hashes = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), starts) * np.uint64(MULTIPLIER)
    return (hashes[kinds[starts] > 0] >> np.uint64(64 - 13)).astype(np.int64)


def index_vectors(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The places and signs of each bucket's few non-zero components."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, DIMS, (NONZERO, BUCKETS)), rng.choice([-1.0, 1.0], (NONZERO, BUCKETS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector per bucket: the sum of its neighbours' index vectors over all texts, scaled to length 1.

    Each task sums its own texts and passes on one table of fixed size; the tables are added in two steps.
    """
    places, signs = index_vectors()

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, waiting, size = np.zeros(BUCKETS * DIMS), [], 0

        def add(chunk: list[np.ndarray]) -> None:
            tokens = np.concatenate(chunk)
            text = np.repeat(np.arange(len(chunk)), [len(c) for c in chunk])
            for step in range(1, REACH + 1):
                same = text[step:] == text[:-step]
                left, right = tokens[:-step][same], tokens[step:][same]
                for place, sign in zip(places, signs):
                    for word, other in ((left, right), (right, left)):
                        np.add(total, np.bincount(word * DIMS + place[other], sign[other], minlength=len(total)), out=total)

        for batch in batches:
            for text in batch["text"]:
                tokens = token_buckets((text or "").encode("utf-8", "replace"))
                for i in range(0, len(tokens), AT_ONCE):
                    waiting.append(tokens[i:i + AT_ONCE])
                    size += len(waiting[-1])
                    if size >= AT_ONCE // 4:
                        add(waiting)
                        waiting, size = [], 0
        if waiting:
            add(waiting)
        yield pd.DataFrame({"slice": range(SLICES), "part": TaskContext.get().partitionId() // 256,
                            "sums": [s.tobytes() for s in np.split(total.astype(np.float32), SLICES)]})

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(s, dtype=np.float32).astype(float) for s in rows["sums"])
        return rows.iloc[:1].assign(sums=[np.asarray(sums, dtype=np.float32).tobytes()])

    schema = "slice int, part int, sums binary"
    sums = (docs.select("text").mapInPandas(gathered, schema).groupBy("slice", "part").applyInPandas(added, schema)
            .groupBy("slice").applyInPandas(added, schema).orderBy("slice").toPandas()["sums"])
    if not len(sums):
        return np.zeros((BUCKETS, DIMS), dtype=np.float32)
    vectors = np.frombuffer(b"".join(sums), dtype=np.float32).reshape(BUCKETS, DIMS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the text's word vectors; zeros without a word."""
    tokens = token_buckets((text or "").encode("utf-8", "replace"))
    if not len(tokens):
        return np.zeros(2 * DIMS)
    buckets, counts = np.unique(tokens, return_counts=True)
    share, own = counts / len(tokens), vectors[buckets]
    mean = share @ own
    return np.concatenate([mean, np.sqrt(np.maximum(share @ (own * own) - mean * mean, 0))])


class QualityNetwork:
    """Two-layer network with one temperature, fitted on held-back rows, that calibrates its probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, batch: int = 64,
                 rate: float = 0.003, penalty: float = 1e-4, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.centre, self.scale = x.mean(0), x.std(0) + 1e-6
        self.layers = [rng.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden),
                       rng.standard_normal(hidden) / np.sqrt(hidden), np.zeros(1)]
        self.temperature = 1.0
        order = rng.permutation(len(x))
        held, used = order[:len(x) // 5], order[len(x) // 5:]
        z, moments, step = (x - self.centre) / self.scale, [(np.zeros_like(w), np.zeros_like(w)) for w in self.layers], 0
        for _ in range(epochs):
            rng.shuffle(used)
            for i in range(0, len(used), batch):
                rows, step = used[i:i + batch], step + 1
                inner, outer = self._forward(z[rows])
                error = (1 / (1 + np.exp(-outer)) - y[rows]) / len(rows)
                back = np.outer(error, self.layers[2]) * (1 - inner ** 2)
                slopes = [z[rows].T @ back + penalty * self.layers[0], back.sum(0),
                          inner.T @ error + penalty * self.layers[2], error.sum(keepdims=True)]
                for k, slope in enumerate(slopes):
                    mean, square = (0.9 * moments[k][0] + 0.1 * slope, 0.999 * moments[k][1] + 0.001 * slope ** 2)
                    moments[k] = (mean, square)
                    self.layers[k] = self.layers[k] - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        if len(held):
            _, outer = self._forward(z[held])
            self.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: (
                np.logaddexp(0, outer / t) - y[held] * outer / t).mean())

    def _forward(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh(z @ self.layers[0] + self.layers[1])
        return inner, inner @ self.layers[2] + self.layers[3][0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._forward((x - self.centre) / self.scale)[1] / self.temperature))


def quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> tuple[np.ndarray, QualityNetwork] | None:
    """Word vectors from all `docs` and a network fitted on at most `most_rows` labelled ones, chosen by a hash of doc_id.

    `labels` has doc_id and quality. None when no labelled document is there.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    vectors = word_vectors(docs)
    pool = F.pandas_udf(lambda texts: pd.Series([pooled(t, vectors).astype(np.float32).tobytes() for t in texts], dtype=object), "binary")
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", pool("text").alias("x")).toPandas())
    if not len(rows):
        return None
    x = np.frombuffer(b"".join(rows["x"]), dtype=np.float32).reshape(len(rows), -1).astype(float)
    return vectors, QualityNetwork(x, rows["quality"].to_numpy(dtype=float))


def with_quality(docs: DataFrame, model: tuple[np.ndarray, QualityNetwork] | None, name: str = "score") -> DataFrame:
    """Add `name`: the probability, 0 to 1, that the whole text is of good quality.

    Null, empty and blank texts pool to zeros and score as the network rates those; without a
    model all score 1.
    """
    if model is None:
        return docs.withColumn(name, F.lit(1.0))
    vectors, network = model

    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(network.probability(np.array([pooled(t, vectors) for t in texts]).reshape(len(texts), -1)), dtype=float)

    return docs.withColumn(name, F.pandas_udf(scores, "double")("text"))
