"""Frequent phrases whose words occur together more often than chance, by joining sorted occurrences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.blocks import block_number, items, with_items
from cabcast.llm.tables import stored

BREAKS = b".,;:!?\n\x0b\x0c\r"
ONE_BREAK = bytes.maketrans(BREAKS, b"\n" * len(BREAKS))
BLOCK_WORDS = 1_000_000
PART_WORDS = 2_000_000
# What occurs at each position of a block, as an index into `ids`; -1 for nothing frequent and between pieces.
OCCURRENCES = "block long, places binary, ids array<long>"

PHRASES_SQL = r"""
with pieces as (
    select coalesce(lang, 'und') as lang, row_number() over () as piece, words from (
        select lang, list_filter(string_split_regex(piece, '[ \t]+'), lambda w: w <> '') as words from (
            select lang, unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                   '[.,;:!?\x0A-\x0D]')) as piece from documents)) where len(words) > 0),
places as (select lang, words, unnest(range(1, len(words) + 1)) as i from pieces),
totals as (select lang, count(*) as n from places group by lang),
spans as (select lang, words[i:i + k - 1] as phrase from (select *, unnest([1, 2, 3]) as k from places) where i + k - 1 <= len(words)),
counts as (select lang, phrase, count(*)::hugeint as a from spans group by lang, phrase having count(*) >= 10),
parts as (select lang, phrase, a, k, phrase[:k] as head, phrase[k + 1:] as tail
          from (select *, unnest(range(1, len(phrase))) as k from counts where len(phrase) > 1)),
cuts as (select c.lang, c.phrase, c.a, k, l.a as l, r.a as r, 1000000 * c.a * c.a // (l.a * r.a) as score
         from parts c join counts l on l.lang = c.lang and l.phrase = head join counts r on r.lang = c.lang and r.phrase = tail),
scored as (select * from cuts qualify row_number() over (partition by lang, phrase order by score, k) = 1),
inner_phrases as (select lang, unnest([phrase[:len(phrase) - 1], phrase[2:]]) as phrase, a from counts where len(phrase) > 2),
kept as (select s.* from scored s left join (select lang, phrase, max(a) as longer from inner_phrases group by all) i
         on i.lang = s.lang and i.phrase = s.phrase where coalesce(100 * longer < 50 * s.a, true)),
ranked as (select *, array_to_string(phrase, ' ') as joined from kept)
select lang, row_number() over (partition by lang order by score desc, a desc, joined collate "binary")::bigint as rank, joined as phrase,
       a::bigint as a, l::bigint as l, r::bigint as r, n::bigint as n, score::bigint as score
from ranked join totals using (lang) qualify rank <= 2000
"""


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Blocks of texts as words in their order: lang, places (the word's index at each position, -1 between pieces), word and n (arrays)."""
    def by_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[str, list[bytes]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)
        blocks = 0

        def block(lang: str) -> pd.DataFrame:
            index: dict[bytes, int] = defaultdict()
            index.default_factory = index.__len__
            index[b"."] = 0  # a break is never part of a word, so it can stand for the end of a piece
            parts = [np.fromiter(map(index.__getitem__, words.split()), dtype=np.int32) for words in waiting.pop(lang)]
            places = np.concatenate(parts) - 1
            del sizes[lang], index[b"."]
            n = np.bincount(places[places >= 0], minlength=len(index)).astype(np.int32)
            return pd.DataFrame([{"block": block_number(blocks), "lang": lang, "places": places.tobytes(),
                                  "word": [word.decode("utf-8", "replace") for word in index], "n": n}])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = text.encode("utf-8", "replace").lower().translate(ONE_BREAK).replace(b"\n", b" . ") + b" . "
                waiting[lang].append(words)
                sizes[lang] += len(words) // 6
                if sizes[lang] > BLOCK_WORDS or sum(sizes.values()) > 2 * BLOCK_WORDS:
                    yield block(max(sizes, key=sizes.get))
                    blocks += 1
        for lang in list(waiting):
            yield block(lang)
            blocks += 1

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(by_block, "block long, lang string, places binary, word array<string>, n array<int>")


def _relation(block: int, ids: np.ndarray) -> pd.DataFrame:
    """A row of OCCURRENCES from the id at each position, -1 for none."""
    index, different = pd.factorize(ids)
    return pd.DataFrame([{"block": block, "places": np.where(ids < 0, -1, index).astype(np.int32).tobytes(), "ids": different}])


def frequent_words(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The block's occurrences of words that are frequent in the corpus: those `found` gives an id."""
    row = block.iloc[0]
    ids = np.full(row["size"] + 1, -1, dtype=np.int64)  # the last entry stands for the places without a word
    ids[found["item"]] = found["id"]
    return _relation(row["block"], ids[np.frombuffer(row["places"], dtype=np.int32)])


def with_next(row: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join a block's occurrences with those one position on in the same piece.

    Both sides lie in the order of their positions, so the join is one step along them. Returns
    the positions where both are there and the two ids.
    """
    places = np.frombuffer(row["places"], dtype=np.int32)
    at = np.flatnonzero((places[:-1] >= 0) & (places[1:] >= 0))
    return at, row["ids"][places[at]], row["ids"][places[at + 1]]


def _numbered(*pairs: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """For lists of pairs (first and second ids), a number of each pair that is the same for equal ones in all lists."""
    first, _ = pd.factorize(np.concatenate([first for first, _ in pairs]))
    second, seconds = pd.factorize(np.concatenate([second for _, second in pairs]))
    number, _ = pd.factorize(first * max(len(seconds), 1) + second)
    return np.split(number, np.cumsum([len(first) for first, _ in pairs])[:-1])


def frequent_groups(occurrences: DataFrame, at_least: int) -> DataFrame:
    """Groups of an occurrence and the next one that occur `at_least` times in the corpus.

    Returns rows of arrays first, second, id and a (occurrences): those with a `block` list the
    groups which that block holds, those without list each group once. Blocks send each of their
    different groups once, in columns, to the part of the groups that its hash names; parts are as
    many as keep them small.
    """
    parts = int(occurrences.agg(F.sum(F.length("places"))).first()[0] or 0) // (4 * PART_WORDS) + 1

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                _, first, second = with_next(row)
                number, = _numbered((first, second))
                _, one = np.unique(number, return_index=True)
                n, first, second = np.bincount(number), first[one], second[one]
                part = ((first * 0x9E3779B1 + second) * 0x85EBCA6B >> 20) % parts
                order = np.lexsort((second, first, part))
                cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
                yield pd.DataFrame([{"part": part[own[0]], "block": row["block"], "first": first[own].tobytes(), "second": second[own].tobytes(),
                                     "n": n[own].astype(np.int32).tobytes()} for own in np.split(order, cuts[1:]) if len(own)],
                                   columns=["part", "block", "first", "second", "n"])

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        first, second, n = (np.frombuffer(b"".join(rows[name]), dtype=kind) for name, kind in (("first", np.int64), ("second", np.int64), ("n", np.int32)))
        number, = _numbered((first, second))
        total = np.zeros(number.max() + 1, dtype=np.int64)
        np.add.at(total, number, n)
        _, one = np.unique(number, return_index=True)
        blocks = np.split(np.arange(len(first)), np.cumsum(rows["n"].map(len) // 4)[:-1])
        found = []
        for block, own in [(None, one), *zip(rows["block"], blocks)]:
            own = own[total[number[own]] >= at_least]
            if len(own):
                found.append({"block": block, "first": first[own], "second": second[own], "a": total[number[own]],
                              "id": (int(rows["part"].iloc[0]) << 32) + number[own]})
        return pd.DataFrame(found, columns=["block", "first", "second", "id", "a"]).astype({"block": "Int64"})

    return (occurrences.mapInPandas(dealt, "part long, block long, first binary, second binary, n binary").groupBy("part")
            .applyInPandas(counted, "block long, first array<long>, second array<long>, id array<long>, a array<long>"))


def longer_occurrences(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The block's occurrences joined with the next ones, where the two form a group that `found` lists."""
    row = block.iloc[0]
    at, first, second = with_next(row)
    ids = np.full(max(len(row["places"]) // 4 - 1, 0), -1, dtype=np.int64)
    if len(found):
        groups = [np.concatenate(found[name].to_list()) for name in ("first", "second", "id")]
        known, here = _numbered((groups[0], groups[1]), (first, second))
        id_of = np.full(max(known.max(), here.max(initial=0)) + 1, -1, dtype=np.int64)
        id_of[known] = groups[2]
        ids[at] = id_of[here]
    return _relation(row["block"], ids)


def collocations(docs: DataFrame, longest: int = 3, at_least: int = 10, absorbed_at: int = 50, most: int = 2000) -> DataFrame:
    """The phrases of each language whose parts attract each other most.

    `docs` has text (null: empty) and lang (null: `und`); other columns are ignored, repeated
    rows count again. ASCII capitals are lower-cased; `.,;:!?` and line ends cut texts into
    pieces and blanks cut these into words. Phrases of 2 to `longest` words that occur `at_least` times
    are candidates. Of the cuts of a phrase in two, the one with the lowest score
    floor(10^6 a^2 / (l r)) counts, the first of equal ones; a, l and r are the occurrences of the
    phrase and its parts. A phrase goes if a longer candidate that contains it has at least
    `absorbed_at` percent of its occurrences.

    Returns the first `most` of each language by score, a and phrase: lang, rank, phrase, a, l, r,
    n (all words of the language) and score.

    Occurrences of k words are stored in the order of their positions and joined with themselves
    one position on, which gives those of k + 1 words; only groups that are frequent in the
    corpus are joined further.
    """
    blocks = stored(word_occurrences(docs), "occurrences")
    words = items(blocks, "word", "n", keep=("lang",))
    totals = words.groupBy("lang").agg(F.sum(F.col("n").cast("long")).alias("n"))
    count, frequent = F.sum(F.col("n").cast("long")).alias("a"), F.col("a") >= at_least
    none = F.array().cast("array<long>")
    # starts and ends: occurrences of the phrase's first 1, 2, ... words and of all its words but the first 1, 2, ...
    phrases = stored(words.groupBy("lang", "word").agg(count).where(frequent).select(
        "lang", F.monotonically_increasing_id().alias("id"), F.array("word").alias("words"), "a", none.alias("starts"), none.alias("ends")), "phrases")
    found = words.join(phrases.select("lang", F.col("words")[0].alias("word"), "id"), ["lang", "word"]).select("block", "item", "id")
    occurrences = blocks.select("block", "places", F.size("word").alias("size"))
    occurrences, lengths = stored(with_items(occurrences, found, frequent_words, OCCURRENCES), "occurrences"), []
    for length in range(2, longest + 1):
        groups = stored(frequent_groups(occurrences, at_least), "groups")
        each = groups.where("block is null").select(F.explode(F.arrays_zip("first", "second", "id", "a")).alias("one")).select("one.*")
        left = phrases.select(F.col("id").alias("first"), "lang", "words", F.concat("starts", F.array("a")).alias("starts"))
        right = phrases.select(F.col("id").alias("second"), F.element_at("words", -1).alias("last"), F.concat(F.array("a"), "ends").alias("ends"))
        shorter, phrases = phrases, stored(each.join(left, "first").join(right, "second").select(
            "lang", "id", F.concat("words", F.array("last")).alias("words"), "a", "starts", "ends", "first", "second"), "phrases")
        if length > 2:
            lengths.append(_not_absorbed(shorter, phrases, absorbed_at))
        if length < longest:
            found = groups.where("block is not null").select("block", "first", "second", "id")
            occurrences = stored(with_items(occurrences, found, longer_occurrences, OCCURRENCES), "occurrences")
    lengths.append(phrases)
    kept = lengths[0]
    for more in lengths[1:]:
        kept = kept.unionByName(more)
    return _ranked(kept, totals, most)


def _not_absorbed(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """`phrases` less those with a phrase of one word more around them that has `percent` of their occurrences.

    A still longer one can't have more occurrences than the part of it that is one word longer.
    """
    around = longer.select(F.explode(F.array("first", "second")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("__longer"))
    return phrases.join(around, "id", "left").where(F.coalesce(100 * F.col("__longer") < percent * F.col("a"), F.lit(True))).drop("__longer")


def _ranked(phrases: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    exact = "decimal(38, 0)"
    cut = F.expr(f"""array_min(transform(arrays_zip(starts, ends), (part, k) -> struct(
        cast(cast(1000000 * cast(a as decimal(15, 0)) * a as {exact}) div cast(cast(part.starts as decimal(19, 0)) * part.ends as {exact}) as long) as score,
        k, part.starts as l, part.ends as r)))""")
    best = phrases.select("lang", F.array_join("words", " ").alias("phrase"), "a", cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    first = best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)
    return first.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
