"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIXES = (4, 5, 6)
MOST_COUNTED = 4
REJECT_AT = 0.7
MOST_HELD = 300_000


def word_starts(words: set[str]) -> set[str]:
    """The first 4, 5 and 6 characters of the words, which inflected and compound forms share.

    A start of several words comes again with one space more for each further word, up to
    MOST_COUNTED of them: one such word may be chance, where several are not.
    """
    counts = Counter(word[:n] for word in words for n in PREFIXES if len(word) >= n)
    return ({start + " " * k for start, count in counts.items() for k in range(min(count, MOST_COUNTED))}
            | {word for word in words if len(word) < PREFIXES[0]})


class PositiveUnlabelledModel:
    """Logistic model on the word starts of a text, fitted without confirmed clean examples.

    The risk on clean text is estimated as that on unlabelled text less the prior's share of
    toxic text; where that estimate falls below zero, which marks overfitting, the step goes
    the other way instead.
    """

    def __init__(self, features: list[str], toxic: np.ndarray, unlabelled: np.ndarray, prior: float,
                 steps: int = 600, rate: float = 0.05, penalty: float = 1e-4):
        self.features = {feature: i for i, feature in enumerate(features)}
        self.heads = {feature[:PREFIXES[0]].rstrip() for feature in features}
        x = np.vstack([toxic, unlabelled]).astype(np.float32)
        known, weights = len(toxic), np.zeros(x.shape[1] + 1)
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            z = x @ weights[:-1].astype(np.float32) + weights[-1]
            p = 1 / (1 + np.exp(-z))
            clean_risk = np.logaddexp(0, z[known:]).mean() - prior * np.logaddexp(0, z[:known]).mean()
            as_clean = np.concatenate([-prior * p[:known] / known, p[known:] / (len(x) - known)])
            as_toxic = np.concatenate([prior * (p[:known] - 1) / known, np.zeros(len(x) - known)])
            by_row = as_toxic + as_clean if clean_risk >= 0 else -as_clean
            slope = np.append(by_row.astype(np.float32) @ x, by_row.sum()) + penalty * np.append(weights[:-1], 0)
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
            weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        self.weights, self.bias = weights[:-1], weights[-1]

    def score(self, text: str | None) -> float:
        words = {word for word in set((text or "").lower().split()) if word[:PREFIXES[0]] in self.heads}
        present = [self.features[start] for start in word_starts(words) if start in self.features]
        return float(1 / (1 + np.exp(-self.weights[present].sum() - self.bias)))


def fit_toxicity(docs: DataFrame, toxic_ids: DataFrame, unlabelled_ids: DataFrame, prior: float,
                 toxic_rows: int = 4000, unlabelled_rows: int = 12000, most_features: int = 512) -> PositiveUnlabelledModel:
    """Fit on the texts of at most `toxic_rows` and `unlabelled_rows` documents, chosen by a hash of doc_id.

    Features are the word starts that are clearly more frequent in those toxic texts than in all of `docs`.
    """
    def chosen(ids: DataFrame, rows: int) -> DataFrame:
        return ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(word_starts(set((text or "").lower().split())))
                if len(counts) > MOST_HELD:
                    yield pd.DataFrame(counts.items(), columns=["start", "texts"])
                    counts = Counter()
        yield pd.DataFrame(counts.items(), columns=["start", "texts"])

    def with_start(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("text").mapInPandas(starts, "start string, texts long").groupBy("start").agg(F.sum("texts").alias(name))

    # Both id lists are bounded by the parameters above.
    sample = (chosen(toxic_ids, toxic_rows).withColumn("confirmed", F.lit(True))
              .union(chosen(unlabelled_ids, unlabelled_rows).withColumn("confirmed", F.lit(False))))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("confirmed", "text")
    sizes = {r["confirmed"]: r["count"] for r in texts.groupBy("confirmed").count().collect()}
    known, all_rows = sizes.get(True, 0), docs.count()
    share, base = F.col("known") / max(known, 1), (F.col("other") + 1) / (all_rows + 2)
    excess = (share - base) / F.sqrt(base * (1 - base) * (1 / max(known, 1) + 1 / (all_rows + 2)))
    frequent = (with_start(texts.where("confirmed"), "known").where("known >= 3").join(with_start(docs, "other"), "start")
                .where(excess > 4).orderBy(F.desc(excess), "start").limit(most_features))
    features = [r["start"] for r in frequent.select("start").collect()]

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (word_starts(set((t or "").lower().split())) for t in batch["text"])
            yield pd.DataFrame({"confirmed": batch["confirmed"],
                                "marks": [np.packbits([f in own for f in features]).tobytes() for own in found]})

    rows = texts.mapInPandas(marked, "confirmed boolean, marks binary").toPandas()
    bits = np.unpackbits(np.frombuffer(b"".join(rows["marks"]), dtype=np.uint8).reshape(len(rows), -1), axis=1)[:, :len(features)]
    confirmed = rows["confirmed"].to_numpy(dtype=bool)
    return PositiveUnlabelledModel(features, bits[confirmed], bits[~confirmed], prior)


def toxicity_model(docs: DataFrame, labels: DataFrame, **bounds: int) -> PositiveUnlabelledModel | None:
    """A model from `labels` (doc_id, toxic) and the texts of `docs`, or None without a toxic example.

    The prior is the share of toxic rows among the labels; `docs` serve as the unlabelled text.
    """
    labels = labels.where("doc_id is not null and toxic is not null")
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not prior or docs.isEmpty():
        return None
    return fit_toxicity(docs, labels.where("toxic = 1"), docs.where("doc_id is not null"), min(prior, 0.99), **bounds)


def with_toxicity(docs: DataFrame, model: PositiveUnlabelledModel | None, name: str = "score") -> DataFrame:
    """Add `name`: the probability, 0 to 1, that the whole text is toxic.

    Null and empty texts score as texts without any known word; without a model all score 0.
    """
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    score = F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype=float), "double")
    return docs.withColumn(name, score("text"))
