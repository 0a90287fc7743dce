"""Toxicity and quality: accuracy on rows whose labels were held out, and odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabcast.llm import quality, queries, toxicity


@pytest.mark.parametrize("job, label, least", [(queries.toxicity_scores, "toxic", 0.8), (queries.quality_scores, "quality", 0.75)])
def test_held_out_rows_are_told_apart(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = job(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert rows["score"].between(0, 1).all()
    rates = rows.groupby(label)["predicted"].mean()
    assert rates[1] >= least and rates[0] <= 1 - least


def test_odd_rows_have_scores(spark):
    words = ["calm river stone", "vile brute scoundrel", None, "", "  ", "x " * 100_000]  # made-up texts
    docs = spark.createDataFrame([(i, words[i % 6], 0.5) for i in range(120)] + [(None, "no id", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 6 == 0), int(i % 6 == 1)) for i in range(60)] + [(61, None, None)], "doc_id long, quality int, toxic int")
    toxic = toxicity.with_toxicity(docs, toxicity.toxicity_model(docs, labels), "toxic")
    good = quality.with_quality(docs, quality.quality_model(docs, labels), "good")
    for rows in (toxic, good):
        assert rows.count() == 121 and rows.where(~F.col(rows.columns[-1]).between(0, 1)).count() == 0
    scores = {r["doc_id"]: r["toxic"] for r in toxic.where("doc_id in (72, 73)").collect()}
    assert scores[73] > 0.7 > scores[72]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r["score"] for r in toxicity.with_toxicity(docs, toxicity.toxicity_model(docs, labels)).collect()] == [0.0]
    assert [r["score"] for r in quality.with_quality(docs, quality.quality_model(docs, labels)).collect()] == [1.0]
    none, some = docs.limit(0), spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    assert toxicity.with_toxicity(none, toxicity.toxicity_model(none, some)).count() == 0
    assert quality.with_quality(none, quality.quality_model(none, some)).count() == 0
