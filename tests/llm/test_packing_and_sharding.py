"""Packing and sharding: nothing lost, no gap, little padding, even shards."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cabcast.llm import packing, queries, sharding
from cabcast.llm.tables import in_order

SCHEMA = "doc_id long, text string, length int, shard int"
TEXTS = [None, "", "  ", "Plain words, then more!", "Don't stop; 's 12.5 ½ <|endoftext|>. <|ENDOFTEXT|> End.", "É. é! “quoted.” …?!",
         "a\u00a0b\u0085c\td\x0be", "x" * 5000, "word " * 9000, "日本語。 текст, ΣΑΣ. İ"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    texts = TEXTS + [" ".join(f"w{draw.randrange(99)}," for _ in range(draw.randrange(1200))) for _ in range(200)]
    return spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)] + [(0, None, 0, 0), (None, "no id", 0, 0)], SCHEMA)


def test_pieces_give_back_the_tokenizers_ids(docs):
    model = Tokenizer.from_str(packing.tokenizer_file().decode())
    pieces = packing.packed(packing.tokenised_pieces(docs, packing.tokenizer_file()))
    rows = pieces.toPandas()
    for doc_id, text in enumerate(TEXTS[1:], 1):
        own = rows[rows["doc_id"] == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == model.encode(text, add_special_tokens=False).ids + [2]
        assert (own["doc_tokens"] == len(ids)).all() and own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    placed = rows.sort_values(["sequence_id", "offset"])
    ends = (placed["offset"] + placed["length"]).groupby(placed["sequence_id"])
    assert (placed["offset"] == ends.shift(fill_value=0)).all() and ends.max().max() <= 4096
    assert rows["length"].sum() > 0.9 * 4096 * (rows["sequence_id"].max() + 1)


def test_words_have_the_tokenizers_ids(spark, data_root):
    draw = random.Random(8)
    words = {w for r in spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("text").collect() for w in r["text"].split()}
    words |= {"".join(draw.choices("aabbnnoeéßçÉñµ'.,!?$%1Σi\u0307İ", k=draw.randrange(1, 14))) for _ in range(20_000)}
    words |= {"".join(draw.choices("aabbnnoo", k=draw.randrange(1, 24))) for _ in range(20_000)}
    words = sorted(words)
    ids = packing.word_encoder(packing.tokenizer_file()).ids_of(words)
    encodings = Tokenizer.from_str(packing.tokenizer_file().decode()).encode_batch_fast(words, add_special_tokens=False)
    assert [w for w, own, expected in zip(words, ids, encodings) if np.frombuffer(own, dtype="<u4").tolist() != expected.ids] == []


def test_registered_packing_gives_checksums_of_the_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    model = Tokenizer.from_str(packing.tokenizer_file().decode())
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    for row in queries.packed_sequences(spark, folder).collect():
        ids = [*model.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        own = np.array(ids[row["start"]:row["start"] + row["length"]], dtype="<u4").tobytes()
        assert (row["ids_crc32"], row["doc_tokens"]) == (zlib.crc32(own), len(ids))


@pytest.mark.parametrize("stretch", [10, 1000])
def test_sequences_follow_the_order_of_the_stored_documents(spark, stretch, monkeypatch):
    draw = random.Random(6)
    docs = spark.createDataFrame([(i, "word " * draw.randrange(1, 1500), 0, 0) for i in range(1500)], SCHEMA)
    monkeypatch.setattr(packing.packed_in_order, "__defaults__", (4096, stretch))
    rows = corpus_pipeline.pack_sequences(spark, in_order(docs, ["doc_id"], "docs").select(docs.columns), "").toPandas()
    assert len(rows) == 1500 and rows["length"].sum() > 0.9 * 4096 * (rows["sequence_id"].max() + 1)
    ends = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")[["offset", "length"]].apply(
        lambda own: (own["offset"] + own["length"]).tolist()[:-1] == own["offset"].tolist()[1:])
    assert ends.all() and rows["sequence_id"].nunique() == rows["sequence_id"].max() + 1
    middle = rows.groupby("sequence_id")["doc_id"].mean()
    assert np.corrcoef(middle.index, middle)[0, 1] > 0.9
    if stretch == 10:
        assert rows.groupby("sequence_id")["doc_id"].agg(np.ptp).max() < 200


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_length_once(seed):
    draw = random.Random(seed)
    counts = {draw.randrange(1, 101): draw.randrange(1, 400) for _ in range(draw.randrange(1, 40))}
    filled: dict[int, list[tuple[int, int]]] = {}
    for length in counts:
        ranks = []
        for _, start, end, first, packs, offset in (row for row in packing.packing_plan(counts, 100) if row[0] == length):
            for rank in range(start, end):
                ranks.append(rank)
                filled.setdefault(first + (rank - start) % packs, []).append((offset + length * ((rank - start) // packs), length))
        assert sorted(ranks) == list(range(counts[length]))
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 100


def test_shards_are_even_and_keep_equal_texts_together(docs):
    rows = sharding.shard_documents(docs, shards=5).toPandas()
    assert len(rows) == docs.count()
    sums = rows.groupby("shard")["size"].sum()
    assert sums.max() - sums.min() <= 0.02 * sums.sum()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in rows.groupby("shard"))
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert rows.set_index("doc_id").loc[3, "text_crc32"] == zlib.crc32(TEXTS[3].encode())


def test_differencing_beats_dealing_by_size():
    assert sorted(np.bincount(sharding.differenced([8, 7, 6, 5, 4], 2), weights=[8, 7, 6, 5, 4])) == [14, 16]
    assert sharding.differenced([], 3) == []


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.packed(packing.tokenised_pieces(none, packing.tokenizer_file())).count() == 0
    assert sharding.shard_documents(none).count() == 0
