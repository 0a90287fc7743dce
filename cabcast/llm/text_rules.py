"""Quality rules: counts with fixed limits, then a calibrated n-gram classifier for the texts that pass them."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
KEEP_FROM = 0.5
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
NO_SYMBOL = bytes(byte for byte in range(256) if byte not in SYMBOLS)
WHITE = b" \t\n\v\f\r"
CHARACTERS, WORDS = (1, 2, 3), (1, 2)
BITS = 10
SLICE = 1_000_000
AT_ONCE = 2_000_000


def repeated_words(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of WINDOW words that occurs at least twice in its text.

    `words` are numbers of words, `text` the rising number of the text each belongs to. Windows
    get numbers by joining those of their halves, so equal numbers mean equal words.
    """
    number, length = words.astype(np.int64), 1
    while length < WINDOW and len(number) > length:
        number, different = pd.factorize(number[:-length] * (number.max() + 1) + number[length:])
        length *= 2
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    if length == WINDOW:
        starts = np.flatnonzero(text[:len(number)] == text[WINDOW - 1:])
        window, _ = pd.factorize(text[starts] * (number.max() + 1) + number[starts])
        starts = starts[np.bincount(window)[window] > 1] if len(starts) else starts
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + WINDOW, -1)
    return np.cumsum(covered[:-1]) > 0


def buckets(codes: np.ndarray, length: int) -> np.ndarray:
    """A number below 2^BITS for each run of `length` codes (unsigned 32-bit), the same for equal runs."""
    mixed = np.zeros(max(len(codes) - length + 1, 0), dtype=np.uint32)
    for k in range(length):
        mixed = (mixed ^ codes[k:k + len(mixed)]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return mixed >> np.uint32(32 - BITS)


def ngram_shares(text: str, words: np.ndarray) -> np.ndarray:
    """The share of each bucket among the text's runs of 1 to 3 characters and of 1 and 2 words, one part after the other.

    `words` are the checksums of the text's words.
    """
    characters = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    parts = []
    for codes, lengths in ((characters, CHARACTERS), (words, WORDS)):
        for length in lengths:
            counts = np.zeros(2 ** BITS)
            for start in range(0, len(codes), SLICE):
                counts += np.bincount(buckets(codes[start:start + SLICE + length - 1], length), minlength=2 ** BITS)
            parts.append(counts / max(counts.sum(), 1))
    return np.concatenate(parts).astype(np.float32)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class NgramModel:
    """Logistic regression on n-gram shares; a line fitted to held-back rows turns its sums into probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 0.01, penalty: float = 1e-3, seed: int = 7):
        held = np.random.default_rng(seed).permutation(len(x)) < len(x) // 5
        centre, scale = x.mean(0), x.std(0) + np.float32(1e-4)
        z, known = ((x - centre) / scale)[~held], y[~held]
        weights, mean, square = (np.zeros(x.shape[1] + 1, dtype=np.float32) for _ in range(3))
        for step in range(1, steps + 1):
            error = (_logistic(z @ weights[:-1] + weights[-1]) - known) / len(known)
            slope = np.append(error.astype(np.float32) @ z + penalty * weights[:-1], error.sum())
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
            weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        self.weights = weights[:-1] / scale
        self.bias = float(weights[-1] - centre @ self.weights)
        self.slope, self.shift = _calibrated(x[held] @ self.weights + self.bias, y[held])

    def probability(self, shares: np.ndarray) -> float:
        return float(_logistic(self.slope * (shares @ self.weights + self.bias) + self.shift))


def _calibrated(sums: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the most likely line, with the labels drawn a little to the middle so that it stays finite."""
    if not 0 < y.sum() < len(y):
        return 1.0, 0.0
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    line, x = np.array([1.0, 0.0]), np.column_stack([sums, np.ones(len(sums))]).astype(float)

    def loss(line: np.ndarray) -> float:
        return np.logaddexp(0, x @ line).sum() - target @ x @ line

    for _ in range(50):
        p = _logistic(x @ line)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (p - target))
        while loss(line - step) > loss(line) and np.abs(step).max() > 1e-9:
            step = step / 2
        line = line - step
    return float(line[0]), float(line[1])


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(texts: list[str]) -> tuple[pd.DataFrame, list[np.ndarray]]:
    """COUNTS of each text, and the checksums of its words in order."""
    index: dict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    rows, numbers = [], []
    for text in texts:
        data = text.encode("utf-8", "replace")
        lines = [line for line in data.split(b"\n") if line and not line.isspace()]
        numbers.append(np.fromiter(map(index.__getitem__, data.split()), dtype=np.int64))
        rows.append((len(numbers[-1]), len(text) - len(data) + len(data.translate(None, WHITE)),
                     len(data.translate(None, NO_SYMBOL)), len(lines) - len(set(lines))))
    place = np.repeat(np.arange(len(texts)), [len(own) for own in numbers])
    repeated = repeated_words(np.concatenate(numbers), place)
    counts = pd.DataFrame(rows, columns=COUNTS[:-1]).assign(n_repeat_words=np.bincount(place[repeated], minlength=len(texts)))
    checksums = np.array([zlib.crc32(word) for word in index], dtype=np.uint32)
    return counts, [checksums[own] for own in numbers]


def in_parts(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, in lists of about AT_ONCE characters; empty for null."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size > AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def ngram_model(docs: DataFrame, labels: DataFrame, most_rows: int = 4000) -> NgramModel | None:
    """A model fitted on at most `most_rows` labelled texts of `docs`, chosen by a hash of doc_id; None without any.

    `labels` has doc_id and quality (1: good); of several labels of a document the lowest counts.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    shares = F.pandas_udf(lambda texts: pd.Series([ngram_shares(text, words).tobytes() for part in in_parts(texts)
                                                   for text, words in zip(part, text_counts(part)[1])], dtype=object), "binary")
    # The chosen labels are bounded by `most_rows`.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
            .select("quality", shares("text").alias("shares")).toPandas())
    if not len(rows):
        return None
    return NgramModel(np.frombuffer(b"".join(rows["shares"]), dtype=np.float32).reshape(len(rows), -1), rows["quality"].to_numpy(dtype=np.float32))


def judge_quality(docs: DataFrame, model: NgramModel | None) -> DataFrame:
    """Counts, base rules and verdict for every text.

    `docs` has doc_id and text (null: empty); other columns are ignored. Returns one row per input
    row: doc_id, n_words, word_chars (characters in words), n_symbols (of `#*$%&|<>`), n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words (words in windows of 8 that
    occur twice or more in the text), base_failed (under 20 words, or over 30 % of them
    repeated), kept (neither failed nor less likely good than KEEP_FROM) and score, that
    likelihood. Without a model all texts score 1.
    """
    def judged(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for part in in_parts(texts):
            counts, words = text_counts(part)
            parts.append(counts.assign(score=[model.probability(ngram_shares(text, own)) if model else 1.0 for text, own in zip(part, words)]))
        return pd.concat(parts) if parts else pd.DataFrame(columns=[*COUNTS, "score"], dtype=float)

    schema = ", ".join(f"{name} long" for name in COUNTS) + ", score double"
    rows = docs.select("doc_id", F.pandas_udf(judged, schema)("text").alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("score") >= KEEP_FROM)).alias("kept"), "score")
