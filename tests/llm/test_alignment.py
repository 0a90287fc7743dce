"""Tokens of two tokenizers in the same texts, against a plain alignment of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabcast.llm import alignment
from cabcast.llm.packing import tokenizer_file

SCHEMA = "doc_id long, text string, count int, block int, a int"
TEXTS = [None, "", " ", "  two  spaces ", "\n\tlines \n and\r\n tabs\t", "plain words, then more!", "Straße, naïve café über ñandú", "日本語 текст ΣΑΣ 👍🏽 é",
         "<|endoftext|> <0x41> </s> <s>", "sign ▁ of a space", "x" * 3000, "the " * 3000, "a b   c\x1cd \x85", "it's we'll 'tis 12.5 ½ x²", "ﬁne Å"]


def plain_alignment(texts: list[str | None]) -> list[dict]:
    """Every text encoded whole, and every pair of tokens compared by its byte range."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    signs = alignment.byte_level_signs()
    documents, held = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(signs[sign] for sign in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != (" " + (text or "")).encode():
            a, b = [], []
        a_ends, b_ends = np.cumsum([len(t) for t in a_bytes])[:len(a)].tolist(), np.cumsum([len(t) for t in b_bytes])[:len(b)].tolist()
        links, j = [], 0
        for i, end in enumerate(a_ends):
            start = a_ends[i - 1] if i else 0
            while b_ends[j] <= start:
                j += 1
            k = j
            while k < len(b) and (b_ends[k - 1] if k else 0) < end:
                links.append((a[i], b[k]))
                k += 1
        groups, start_a, start_b = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            end_a, end_b = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[start_a:end_a])) + "|" + ",".join(map(str, b[start_b:end_b])))
            start_a, start_b = end_a, end_b
        held.update(set(links))
        documents.append({"n_a": len(a), "n_b": len(b), "n_groups": len(groups), "links": links,
                          "groups_sha256": hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""})
    best = defaultdict(int)
    for (a, _), count in held.items():
        best[a] = max(best[a], count)
    for own in documents:
        links = own.pop("links")
        own |= {"n_links": len(links), "n_best": sum(held[link] == best[link[0]] for link in links), "count_sum": sum(held[link] for link in links)}
    return documents


@pytest.fixture
def files():
    return tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model")


def test_alignment_equals_the_plain_one(spark, data_root, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_SIGNS", 20_000)
    draw = random.Random(5)
    signs = "abcdefgh  '.,!\n\t12éßçİ  Σ語👍́|\x00\x1f"
    texts = TEXTS + ["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(300)] + TEXTS[4:8]
    texts += [r["text"] for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("text").limit(60).collect()]
    docs = spark.createDataFrame([(2 ** 60 + i, text, 0, 0, 0) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    found = {r["doc_id"] - 2 ** 60: r.asDict() for r in alignment.align_tokenizers(docs, *files).collect()}
    for i, expected in enumerate(plain_alignment(texts)):
        assert {name: found[i][name] for name in expected} == expected, repr(texts[i])[:200]


def test_rows_without_an_id_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(None, "no id", 0, 0, 0), (2 ** 60 + 1, "same text", 0, 0, 0), (2 ** 60 + 1, "same text", 0, 0, 0)], SCHEMA)
    rows = alignment.align_tokenizers(docs.coalesce(1), *files).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"]) for r in rows) == [(0, 2), (2 ** 60 + 1, 2), (2 ** 60 + 1, 2)]
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_gallop_finds_the_first_end_not_smaller(seed):
    rng = np.random.default_rng(seed)
    ends = np.cumsum(rng.integers(1, 9 if seed % 2 else 400, rng.integers(1, 9000)))
    wanted = np.unique(np.append(rng.integers(0, ends[-1] + 1, rng.integers(0, 9000)), ends[-1]))
    assert (alignment.gallop(wanted, ends) == np.searchsorted(ends, wanted)).all()
