"""Quality rules: counts against plain ones, the classifier on labels it did not see, odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabcast.llm import queries, text_rules

SCHEMA = "doc_id long, text string, n_words int, score int"


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("at_once", [50, 2_000_000])
def test_counts_equal_plain_ones(spark, monkeypatch, at_once):
    monkeypatch.setattr(text_rules, "AT_ONCE", at_once)
    draw = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h", "a " * 15, "é# \x1c|\x85 x y", "line\nline \nline\n\n\nline"]
    texts += [" ".join(draw.choices("abc", k=draw.randrange(40))) + draw.choice(["", "\n", " # <b>"]) for _ in range(150)]
    texts += ["\n".join(draw.choices(["the same line", "another one here", " "], k=draw.randrange(20))) for _ in range(100)] + ["word " * 50_000]
    docs = spark.createDataFrame([(i, text, 0, 0) for i, text in enumerate(texts)] + [(None, "no id", 0, 0)], SCHEMA)
    rows = text_rules.judge_quality(docs, None).collect()
    assert len(rows) == len(texts) + 1
    for row in (row for row in rows if row["doc_id"] is not None):
        counts = plain_counts(texts[row["doc_id"]])
        assert tuple(row[name] for name in text_rules.COUNTS) == counts
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert (row["base_failed"], row["kept"]) == (failed, not failed)


def test_model_tells_held_out_texts_apart(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = text_rules.ngram_model(docs, labels.where(~held_out))
    rows = text_rules.judge_quality(docs, model).where("not base_failed").join(labels.where(held_out), "doc_id").toPandas()
    kept = rows.groupby("quality")["kept"].mean()
    assert kept[1] >= 0.98 and kept[0] <= 0.1
    assert abs(rows["score"].mean() - rows["quality"].mean()) < 0.03  # the probabilities are calibrated


def test_empty_tables_and_missing_labels(spark, data_root):
    docs = spark.createDataFrame([(1, "word " * 30, 0, 0), (2, None, 0, 0)], SCHEMA)
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 1)], "doc_id long, quality int")
    assert text_rules.ngram_model(docs, labels) is None
    one_sided = text_rules.ngram_model(docs, spark.createDataFrame([(1, 1), (1, 1), (2, 1)], "doc_id long, quality int"))
    assert text_rules.judge_quality(docs, one_sided).where("score between 0 and 1").count() == 2
    assert text_rules.judge_quality(docs.limit(0), one_sided).count() == 0
    assert queries.quality_rule_verdicts(spark, os.path.join(data_root, "odd")).count() > 0
