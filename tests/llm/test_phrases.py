"""Collocations against plain SQL and against phrases counted one by one."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from cabcast.llm import phrases
from tests.oracle import assert_same

SCHEMA = "doc_id long, text string, lang string, n int, word int"


def plain_collocations(rows: list[tuple[str | None, str | None]], longest: int, at_least: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda sign: sign[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = tuple(re.findall("[^ \t]+", piece))
            own.update(words[i:i + k] for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = set()
    for lang, own in counts.items():
        n = sum(a for phrase, a in own.items() if len(phrase) == 1)
        scored = []
        for phrase, a in own.items():
            if a < at_least or len(phrase) == 1:
                continue
            around = [f for other, f in own.items() if f >= at_least and len(other) > len(phrase)
                      and any(other[i:i + len(phrase)] == phrase for i in range(len(other)))]
            if any(100 * f >= 50 * a for f in around):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found |= {(lang, rank, phrase.decode(), -a, left, right, n, -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(scored), 1)}
    return found


@pytest.mark.parametrize("longest", [2, 3, 5])
def test_collocations_equal_plain_counts(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 300)
    monkeypatch.setattr(phrases, "PART_WORDS", 700)
    draw = random.Random(longest)
    words = ["The", "the", "a", "É", "new york city", "new york", "\tblank ", "it's", "long" * 500, "x\x85y"]
    rows = [("".join(draw.choice(words) + draw.choice([" ", " ", " ", ". ", "\n", ";"]) for _ in range(draw.randrange(40))), draw.choice(["en", "de", None]))
            for _ in range(200)] + [(None, None), ("", "en"), ("only one", "fr"), ("a b " * 3000, "en")]
    docs = spark.createDataFrame([(i, text, lang, 0, 0) for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(5)
    found = {tuple(row) for row in phrases.collocations(docs, longest=longest, at_least=4).collect()}
    assert found == plain_collocations(rows, longest, 4)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collocations_equal_sql(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    assert_same(phrases.collocations(spark.read.parquet(os.path.join(folder, "documents.parquet"))), folder, phrases.PHRASES_SQL)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
