"""Where the tokens of two tokenizers meet in a text, and which tokens of one overlap which of the other."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabcast.llm.blocks import block_number, items, with_items
from cabcast.llm.remembered import Remembered
from cabcast.llm.tables import stored

# How byte-level BPE splits a text before it merges bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No token of either tokenizer reaches over a space after another sign.
WORD_BREAK = re.compile(r" (?<=\S )")
PLAIN = "ɐ"
SPACE_SIGN = "▁"
LEARNED_AT_ONCE = 2_000
BLOCK_SIGNS = 4_000_000
# What a text gives that B does not give back byte by byte.
CHANGED = (b"", b"", 0)


def byte_level_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary: itself if printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TokenizerPair:
    """Aligns the tokens of a byte-level BPE (A) and a sentencepiece model (B), word by word.

    Tokens have one range of numbers: those of B follow those of A. `sizes` holds each token's
    bytes and `digits` its own id in decimal, padded with zero bytes.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.byte_level = Tokenizer.from_str(byte_level.decode())
        self.byte_level.encode_special_tokens = True
        signs = byte_level_signs()
        special = {token.content for token in self.byte_level.get_added_tokens_decoder().values()}
        entries = {bytes(map(signs.__getitem__, token)): i for token, i in self.byte_level.get_vocab().items() if token not in special}
        self.plain = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=entries, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        self.first_b = self.byte_level.get_vocab_size()
        self.tokens = [b""] * self.first_b
        for token, i in entries.items():
            self.tokens[i] = token
        for i in range(self.pieces.vocab_size()):
            piece = self.pieces.id_to_piece(i)
            self.tokens.append(bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace(SPACE_SIGN, " ").encode())
        self.sizes = np.array([len(token) for token in self.tokens])
        own = [*range(self.first_b), *range(self.pieces.vocab_size())]
        self.digits = np.array([str(i).encode() for i in own], dtype="S").view(np.uint8).reshape(len(own), -1)
        self.words = Remembered(self._learned)

    def split(self, texts: list[str | None]) -> list[tuple[bytes, bytes, int]]:
        """Each text's groups as `a1,a2|b1;a3|b2,b3`, its links (64-bit numbers, see `linked_ids`) and its number of tokens of A."""
        words = [WORD_BREAK.split(text) if text else [] for text in texts]
        values, start, found = self.words.values(list(chain.from_iterable(words))), 0, []
        for own in words:
            here = values[start:start + len(own)]
            start += len(own)
            if here and CHANGED not in here:
                groups, links, n_a = zip(*here)
                found.append((b";".join(groups), b"".join(links), sum(n_a)))
            else:
                found.append(CHANGED)
        return found

    def linked_ids(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of A and B that each link joins."""
        return (links // len(self.tokens)).astype(np.int32), (links % len(self.tokens) - self.first_b).astype(np.int32)

    def _learned(self, words: list[str]) -> list[tuple[bytes, bytes, int]]:
        """What `split` returns, for each word with the space before it."""
        plain = [word for word in words if word and max(word) < PLAIN and not word[-1].isspace()]
        a, b, kept = self._as_one_text(plain) if plain else ([], [], [])
        for word in set(words).difference(plain):
            own_b = [self.first_b + i for i in (self.pieces.encode(word) if word else [self.pieces.piece_to_id(SPACE_SIGN)])]
            if b"".join(self.tokens[i] for i in own_b) == (" " + word).encode("utf-8", "replace"):
                a += self.byte_level.encode(" " + word, add_special_tokens=False).ids
                b += own_b
                kept.append(word)
        found = dict(zip(kept, self._aligned(np.array(a), np.array(b), np.cumsum([len(word.encode()) + 1 for word in kept])))) if kept else {}
        return [found.get(word, CHANGED) for word in words]

    def _as_one_text(self, words: list[str]) -> tuple[list[int], list[int], list[str]]:
        a, b = [], []
        for first in range(0, len(words), LEARNED_AT_ONCE):
            text = " ".join(words[first:first + LEARNED_AT_ONCE])
            a += self.plain.encode_ordinary(" " + text)
            b += [self.first_b + i for i in self.pieces.encode(text)]
        return a, b, list(words)

    def _aligned(self, a: np.ndarray, b: np.ndarray, word_ends: np.ndarray) -> Iterator[tuple[bytes, bytes, int]]:
        """Groups and links of the tokens `a` and `b` of one text, cut where its words end.

        The tokenizer with fewer tokens searches its ends among the other's. Ends of both cut the
        tokens into groups; the tokens from one found end to the next overlap the token between them.
        """
        fewer, more = sorted((a, b), key=len)
        ends, other_ends = np.cumsum(self.sizes[fewer]), np.cumsum(self.sizes[more])
        last = gallop(ends, other_ends)
        common = other_ends[last] == ends
        first = np.concatenate([[0], last[:-1] + common[:-1]])
        overlaps = last - first + 1
        partner = more[np.arange(overlaps.sum()) - np.repeat(_starts(overlaps)[:-1] - first, overlaps)]
        own = np.repeat(fewer, overlaps)
        links = (np.minimum(own, partner) * len(self.tokens) + np.maximum(own, partner)).astype(np.int64).tobytes()

        # Tokens by group, those of A first, each with the sign that follows it.
        other_common = np.zeros(len(more), dtype=bool)
        other_common[last[common]] = True
        tokens, closing = np.concatenate([fewer, more]), np.concatenate([common, other_common])
        group = np.concatenate([np.cumsum(common) - common, np.cumsum(other_common) - other_common])
        order = np.argsort(2 * group + (tokens >= self.first_b), kind="stable")
        tokens, closing = tokens[order], closing[order]
        signs = np.where(closing, np.where(tokens < self.first_b, ord("|"), ord(";")), ord(",")).astype(np.uint8)
        written = np.column_stack([self.digits[tokens], signs])

        cuts = np.searchsorted(ends, word_ends) + 1
        link_cuts = [0, *(8 * np.cumsum(overlaps)[cuts - 1]).tolist()]
        text_cuts = [0, *np.cumsum(np.count_nonzero(written, axis=1))[cuts + np.searchsorted(other_ends, word_ends)].tolist()]
        n_a = np.diff(np.searchsorted(np.cumsum(self.sizes[a]), word_ends), prepend=-1).tolist()
        text = written[written > 0].tobytes()
        return ((text[text_cuts[i]:text_cuts[i + 1] - 1], links[link_cuts[i]:link_cuts[i + 1]], n_a[i]) for i in range(len(cuts)))


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    """One pair per Python process, so that later tasks find the words of earlier ones."""
    return TokenizerPair(byte_level, pieces)


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the rising numbers `wanted`, the index of the first of the rising `ends` that is not smaller.

    Every search starts where an earlier number was found: it doubles its step until it has
    gone far enough and halves the last step from there. Numbers far apart go first, so that
    those between them start near their places, and all searches of a turn run together. The
    last of `ends` is at least the last number.
    """
    found = np.zeros(len(wanted), dtype=np.int64)
    for stride in (4096, 512, 64, 8, 1):
        places = np.arange(0, len(wanted), stride)
        aims, low = wanted[places], found[places // (8 * stride) * (8 * stride)]
        high, step = low.copy(), 1
        behind = np.flatnonzero(ends[high] < aims)
        while len(behind):
            low[behind] = high[behind] + 1
            high[behind] = np.minimum(high[behind] + step, len(ends) - 1)
            behind, step = behind[ends[high[behind]] < aims[behind]], 2 * step
        between = np.flatnonzero(low < high)
        while len(between):
            middle = (low[between] + high[between]) // 2
            below = ends[middle] < aims[between]
            low[between] = np.where(below, middle + 1, low[between])
            high[between] = np.where(below, high[between], middle)
            between = between[low[between] < high[between]]
        found[places] = low
    return found


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def block_of(texts: list[tuple[bytes, bytes, int]], pair: TokenizerPair) -> dict[str, object]:
    """Counts and group checksums of split texts, and their links: each pair of ids once in the block and once in each text."""
    n_links = np.array([len(links) // 8 for _, links, _ in texts])
    n_groups, n_a = np.array([groups.count(b"|") for groups, _, _ in texts]), np.array([n for _, _, n in texts])
    item, different = pd.factorize(np.frombuffer(b"".join([links for _, links, _ in texts]), dtype=np.int64))
    code, cells = pd.factorize(np.repeat(np.arange(len(texts)), n_links) * len(different) + item)
    order = np.argsort(cells)
    cells, count = cells[order], np.bincount(code, minlength=len(cells))[order]
    a, b = pair.linked_ids(different)
    cell_item = cells % max(len(different), 1)
    # Every end of either tokenizer closes one link, so links and common ends add up to the tokens.
    return {"n_a": n_a, "n_b": n_links + n_groups - n_a, "n_groups": n_groups, "n_links": n_links,
            "groups_sha256": [hashlib.sha256(groups).hexdigest() if groups else "" for groups, _, _ in texts],
            "a": a, "b": b, "texts": np.bincount(cell_item, minlength=len(different)).astype(np.int32),
            "first_cell": np.searchsorted(cells, np.arange(len(texts) + 1) * len(different)).astype(np.int64).tobytes(),
            "cell_item": cell_item.astype(np.int32).tobytes(), "cell_links": count.astype(np.int32).tobytes()}


PER_DOC = ("n_a", "n_b", "n_groups", "n_links")
BLOCK = ("block long, doc_id array<long>, has_id array<boolean>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
         "a array<int>, b array<int>, texts array<int>, first_cell binary, cell_item binary, cell_links binary")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align_tokenizers(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Align the tokens of two tokenizers in every text and rate the links between them.

    `docs` has doc_id and text; other columns are ignored. `byte_level` is the content of a
    tokenizers JSON file with a byte-level BPE (A), `pieces` that of a sentencepiece model (B)
    that puts a space before each text. A text and this space are cut into groups where tokens
    of both end; tokens of A and B that share bytes are linked. A pair of ids counts as many
    documents as link it.

    Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose pair has the highest count of all pairs with its id of A), count_sum (over the
    links) and groups_sha256 (of the groups written as `a1,a2|b1;a3|b2,b3`). Null and empty texts,
    and those that B does not give back byte by byte, have no tokens: zeros and an empty string.
    """
    def by_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, waiting, size, blocks = tokenizer_pair(byte_level, pieces), [], 0, 0

        def block() -> pd.DataFrame:
            ids, has_id, texts = zip(*waiting)
            return pd.DataFrame([block_of(pair.split(texts), pair) | {"block": block_number(blocks), "doc_id": ids, "has_id": has_id}])

        for batch in batches:
            for row in zip(batch["doc_id"], batch["has_id"], batch["text"]):
                waiting.append(row)
                size += len(row[-1] or "") + 100
                if size > BLOCK_SIGNS:
                    yield block()
                    waiting, size, blocks = [], 0, blocks + 1
        if waiting:
            yield block()

    def rated(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        count, best = np.zeros(len(found), dtype=np.int64), np.zeros(len(found), dtype=np.int64)
        count[found["item"]], best[found["item"]] = found["count"], found["best"]
        first, item, links = (np.frombuffer(row[name], dtype=kind) for name, kind in
                              (("first_cell", np.int64), ("cell_item", np.int32), ("cell_links", np.int32)))
        return pd.DataFrame({"doc_id": pd.arrays.IntegerArray(row["doc_id"], ~row["has_id"]),
                             **{name: row[name] for name in PER_DOC}, "groups_sha256": row["groups_sha256"],
                             "n_best": np.diff(_starts(links * best[item])[first]), "count_sum": np.diff(_starts(links * count[item])[first])})

    rows = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNotNull().alias("has_id"), "text")
    blocks = stored(rows.mapInPandas(by_block, BLOCK), "alignment")
    linked = items(blocks, "a", "b", "texts")
    counts = linked.groupBy("a", "b").agg(F.sum("texts").alias("count"))
    # One id of A has at most as many partners as B has ids.
    best = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    found = linked.select("block", "item", "a", "b").join(best, ["a", "b"]).select("block", "item", "count", "best")
    return with_items(blocks, found, rated, RESULT)
