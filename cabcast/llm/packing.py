"""Pack tokenised documents into sequences of a fixed length by shortest-pack-first."""

from __future__ import annotations

import heapq
import json
import os
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabcast.llm.alignment import byte_level_signs
from cabcast.llm.remembered import Remembered
from cabcast.llm.tables import FILE, ROW, in_order, placed, stored, with_total_before

AT_ONCE = 500
STRETCH = 1000
MOST_STRETCHES = 64
SIGNS = string.punctuation.replace("'", "")
FIRST_ODD_LETTER = "\u0130"  # the first whose small form has two characters


class WordEncoder:
    """Token ids of whole texts from the remembered ids of their words.

    For byte-pair tokenizers that ignore case and mark the ends of words, whose tokens never reach across white
    space and that split words into runs of letters and runs of other signs.
    """

    def __init__(self, tokenizer: bytes):
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        signs, model = byte_level_signs(), json.loads(tokenizer)["model"]
        end = model["end_of_word_suffix"]
        # A space stands for the end of a word. It joins the last byte first, then merges go by their order.
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        names = [*signs, *(sign + end for sign in signs), *(name.replace(end, "") + end * name.endswith(end) for name in merged)]
        entries = [bytes(map(signs.__getitem__, name.removesuffix(end))) + b" " * name.endswith(end) for name in names]
        self.ids = np.array([model["vocab"][name] for name in names], dtype="<u4")
        self.sizes = np.array([len(entry) for entry in entries])
        self.parts = tiktoken.Encoding("words", pat_str="[^ ]+ ", special_tokens={},
                                       mergeable_ranks={entry: rank for rank, entry in enumerate(entries)})
        self.words = Remembered(self._learned)

    def ids_of(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; none for a null or blank text."""
        words = [(text or "").encode("utf-8", "replace").split() for text in texts]
        values = iter(self.words.values(list(chain.from_iterable(words))))
        return (b"".join(islice(values, len(own))) for own in words)

    def _learned(self, words: list[bytes]) -> list[bytes]:
        plain, parts, rest = [], [], []
        for word in words:
            text = word.decode()
            letters = text.rstrip(SIGNS)
            if letters.isalpha() and max(letters) < FIRST_ODD_LETTER:  # these and the signs after them need no normalising
                plain.append(word)
                parts.append(letters.lower() + " " + (text[len(letters):] + " " if len(letters) < len(text) else ""))
            else:
                rest.append(word)
        ranks = np.array(self.parts.encode_ordinary("".join(parts)), dtype=np.int64)
        ends = np.searchsorted(np.cumsum(self.sizes[ranks]), np.cumsum([len(part.encode()) for part in parts])) + 1
        ids, cuts = self.ids[ranks].tobytes(), [0, *(4 * ends).astype(int).tolist()]
        found = {word: ids[start:end] for word, start, end in zip(plain, cuts, cuts[1:])}
        encodings = self.tokenizer.encode_batch_fast([word.decode() for word in rest], add_special_tokens=False)
        found.update((word, np.array(encoding.ids, dtype="<u4").tobytes()) for word, encoding in zip(rest, encodings))
        return [found[word] for word in words]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: bytes) -> WordEncoder:
    """One encoder per Python process, so that later tasks find the words of earlier ones."""
    return WordEncoder(tokenizer)


def tokenised_pieces(docs: DataFrame, tokenizer: bytes, end_id: int = 2, capacity: int = 4096, order: Sequence[str] = ()) -> DataFrame:
    """Tokenise each text, append `end_id` and cut the ids into pieces of at most `capacity`.

    `docs` has doc_id and text (null: empty). `tokenizer` is the content of a tokenizers JSON
    file that suits `WordEncoder`. Returns doc_id, start (ids of the document before the piece),
    length, ids (little-endian unsigned 32-bit), doc_tokens and the document's `order`, non-null longs.
    """
    names = ["doc_id", "start", "length", "ids", "doc_tokens", *order]

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), AT_ONCE):
                pieces, docs = [], batch.iloc[first:first + AT_ONCE]
                for doc_id, ids, *place in zip(docs["doc_id"], encoder.ids_of(docs["text"]), *(docs[name] for name in order)):
                    ids += end
                    for start in range(0, len(ids) // 4, capacity):
                        part = ids[4 * start:4 * (start + capacity)]
                        pieces.append((doc_id, start, len(part) // 4, part, len(ids) // 4, *place))
                yield pd.DataFrame(pieces, columns=names).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text", *order).mapInPandas(
        encoded, ", ".join(f"`{name}` {'binary' if name == 'ids' else 'long'}" for name in names))


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, from the number of pieces per length.

    Works on runs of equal packs, so its effort follows the number of lengths, not of pieces.
    Longest first, pieces go to the emptiest packs they fit, which here are those with the
    shortest content; new packs are opened only when none has room, as many as the length
    needs. Returns rows (length, first rank, end rank, first sequence, packs, offset): piece
    r of that length goes to sequence first + (r - first rank) mod packs, at offset plus
    length times (r - first rank) div packs.
    """
    plan, heap, opened = [], [], 0  # heap: (-room, first sequence, packs)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if not heap or -heap[0][0] < length:
                packs = -(-left // (capacity // length))
                heapq.heappush(heap, (-capacity, opened, packs))
                opened += packs
            room, first, packs = heapq.heappop(heap)
            room = -room
            if left < packs:
                heapq.heappush(heap, (-room, first + left, packs - left))
                packs = left
            level = max(-heap[0][0] if heap else 0, 0)
            each = max(1, min(room // length, (room - level) // length, left // packs))
            plan.append((length, rank, rank + each * packs, first, packs, capacity - room))
            heapq.heappush(heap, (each * length - room, first, packs))
            rank, left = rank + each * packs, left - each * packs
    return plan


def packed(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to `pieces`, which have a `length` from 1 to `capacity`.

    The lengths' histogram, at most `capacity` rows, decides the packs; each piece then finds
    its place by its rank among the pieces of its length.
    """
    return _in_packs(placed(pieces, "pieces"), capacity).select(*pieces.columns, "sequence_id", "offset")


def _in_packs(rows: DataFrame, capacity: int, stretch: Sequence[str] = ()) -> DataFrame:
    """Add sequence_id and offset to a placed table; the pieces of each `stretch` (no or one column) fill their own sequences."""
    counts: dict[int, dict[int, int]] = {}
    for *part, length, count in rows.groupBy(*stretch, "length").count().collect():
        counts.setdefault(part[0] if part else 0, {})[length] = count
    plan, opened = [], 0
    for part in sorted(counts):
        own = packing_plan(counts[part], capacity)
        plan += [((part,) if stretch else ()) + (length, start, end, opened + first, packs, offset) for length, start, end, first, packs, offset in own]
        opened += max(first + packs for _, _, _, first, packs, _ in own)
    plan = rows.sparkSession.createDataFrame(plan, "".join(f"{name} long, " for name in stretch) +
                                             "length long, __from long, __to long, __first long, __packs long, __offset long")
    keys = [*stretch, "length"]
    return (with_total_before(rows, F.lit(1), "__rank", keys).join(F.broadcast(plan), keys).where("__rank >= __from and __rank < __to")
            .withColumn("sequence_id", F.expr("__first + (__rank - __from) % __packs"))
            .withColumn("offset", F.expr("__offset + length * ((__rank - __from) div __packs)")))


def packed_in_order(pieces: DataFrame, order: Sequence[str], capacity: int = 4096, stretch: int = STRETCH) -> DataFrame:
    """Like `packed`, with sequences numbered in the pieces' `order`, whose columns are dropped.

    Pieces share a sequence only with others of their stretch of the order, about `stretch`
    sequences long (or one of MOST_STRETCHES equal ones, if that is longer), so that what
    changes along the order changes along the sequences too. Within a stretch, sequences follow the
    mean position of their tokens. Only the pieces' places are sorted, not their ids.
    """
    rows = placed(pieces, "pieces").withColumnsRenamed({FILE: "__piece_file", ROW: "__piece_row"})
    line = in_order(rows.select("__piece_file", "__piece_row", "length", *order), [*order, "__piece_file", "__piece_row"], "order")
    tokens = line.agg(F.sum("length")).first()[0] or 0
    each = max(stretch * capacity, -(-tokens // MOST_STRETCHES))
    line = (with_total_before(line, F.col("length"), "__before").withColumn("__stretch", F.expr(f"__before div {each}")))
    line = stored(_in_packs(line, capacity, ["__stretch"]).select(
        "__piece_file", "__piece_row", "length", "__stretch", "__before", "sequence_id", "offset"), "packs")
    middle = F.sum(F.col("length") * (F.col("__before") + F.col("length") / 2)) / F.sum("length")
    sequences = line.groupBy("__stretch", "sequence_id").agg(middle.alias("__middle"))
    numbers = with_total_before(in_order(sequences, ["__stretch", "__middle", "sequence_id"], "sequences"), F.lit(1), "__number")
    line = line.join(numbers.select("sequence_id", "__number"), "sequence_id").select(
        "__piece_file", "__piece_row", F.col("__number").alias("sequence_id"), "offset")
    return rows.join(line, ["__piece_file", "__piece_row"]).select(
        *(c for c in pieces.columns if c not in order), "sequence_id", "offset")


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> bytes:
    """Content of a tokenizer file, by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
