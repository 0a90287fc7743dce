"""Near-duplicate documents by SimHash and covering locality-sensitive hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.components import connected
from cabcast.llm.tables import stored

BITS = 64
SEED = 42
BUCKET = 256
AT_ONCE = 1_000_000
FILTER_BITS = 2 ** 25
# Bits of each byte value, most significant first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: str | None, shingle: int) -> int:
    """The text's 64-bit fingerprint: a bit is set if it is set in over half its shingles' hashes.

    Words are runs without ASCII white space, A to Z lower-cased; a shingle is `shingle` of
    them joined by spaces, or all words of a shorter text. A text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    starts, ends = starts[:len(words) - last].tolist(), ends[last:].tolist()
    counts = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + AT_ONCE], ends[i:i + AT_ONCE])], dtype=">u8")
        octets = hashes.view(np.uint8).reshape(-1, 8)
        counts += np.concatenate([np.bincount(octets[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * counts > len(starts)).view(">i8")[0])


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the positions `bits` such that any `radius` of them are missing from at least one.

    Positions are dealt to the 2^(radius+1) binary vectors of length radius+1, and each
    non-zero vector v masks those whose own has an odd product with v. For any `radius`
    vectors some v is orthogonal to all. Each mask keeps about half the positions.
    """
    classes = 2 ** (radius + 1)
    return [sum(1 << bit for i, bit in enumerate(bits) if ((i % classes) & v).bit_count() % 2) for v in range(1, classes)]


def _signed(mask: int) -> int:
    return mask - 2 ** BITS if mask >= 2 ** (BITS - 1) else mask


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs a < b of the distinct longs `print` that differ in at most `radius` bits, each found at least once.

    Values equal under a mask share a bucket. In a bucket of over BUCKET values the bits the
    mask leaves free are covered by masks in turn, which halves them until few values remain;
    so no bucket is compared whole unless it is small, and no pair is lost.
    """
    spark = prints.sparkSession
    masks, found = {0: 0}, []
    rows = prints.select("print", F.lit(0).alias("parent"))
    while True:
        finer = [(parent, _signed(mask | more)) for parent, mask in masks.items()
                 for more in covering_masks([b for b in range(BITS) if not mask >> b & 1], radius)]
        table = spark.createDataFrame([(p, i, m) for i, (p, m) in enumerate(finer)], "parent int, mask int, keep long")
        keyed = rows.join(F.broadcast(table), "parent").select("print", "mask", F.col("print").bitwiseAND(F.col("keep")).alias("key"))
        sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        shared = stored(keyed.join(sizes, ["mask", "key"]), "buckets")
        masks = {i: m % 2 ** BITS for i, (_, m) in enumerate(finer)}
        smallest = max(2 ** (BITS - m.bit_count()) for m in masks.values()) <= BUCKET
        few = shared if smallest else shared.where(F.col("n") <= BUCKET)
        other = few.select("mask", "key", F.col("print").alias("b"))
        near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
        found.append(few.select("mask", "key", F.col("print").alias("a")).join(other, ["mask", "key"])
                     .where((F.col("a") < F.col("b")) & near).select("a", "b"))
        rows = shared.where(F.col("n") > BUCKET).select("print", F.col("mask").alias("parent"))
        if smallest or rows.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.distinct()


def group_by_fingerprint(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most `radius` differing bits.

    `docs` has doc_id and text; other columns are ignored. Returns one row per input row:
    doc_id, fingerprint (16 hex digits), component_id (smallest doc_id reachable). Null,
    empty and blank texts have fingerprint zero and are linked like any other. Rows without
    an id keep it null; their component's id is the smallest that exists, or null.
    """
    return _grouped(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _fingerprint(shingle: int) -> Column:
    return F.pandas_udf(lambda texts: pd.Series([simhash(t, shingle) for t in texts], dtype="int64"), "long")("text")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """doc_id, print, component_id and root, which differs between groups even where they share their smallest doc_id."""
    rows = stored(docs.select("doc_id", _fingerprint(shingle).alias("print")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = connected(links(prints, radius)).withColumnRenamed("node", "print")
    first = prints.join(groups, "print").groupBy("root").agg(F.min("first_id").alias("group_id"))
    prints = (prints.join(groups.join(first, "root"), "print", "left")
              .select("print", F.coalesce("group_id", "first_id").alias("component_id"), F.coalesce("root", "print").alias("root")))
    return rows.join(prints, "print").select("doc_id", "print", "component_id", "root")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each group, the row with the smallest doc_id stays.

    Of repeated rows with that id one stays; rows without an id stay, since they can't be told apart.
    Rows that share an id but not their fingerprint are judged one by one.
    """
    groups = stored(_grouped(docs, shingle, radius), "groups")
    several = stored(groups.where("doc_id is not null").groupBy("doc_id").agg(F.min("print").alias("low"), F.max("print").alias("high"))
                     .where("low <> high").select("doc_id"), "several")
    if several.isEmpty():
        return _first_of_each(docs, groups)
    first = (groups.where("doc_id = component_id").join(several, "doc_id", "left_semi")
             .groupBy("doc_id", "root").agg(F.min("print").alias("__print")))
    own = (docs.join(several, "doc_id", "left_semi").withColumn("__print", _fingerprint(shingle))
           .join(first, ["doc_id", "__print"], "left_semi").dropDuplicates(["doc_id", "__print"]))
    return (_first_of_each(docs.join(several, "doc_id", "left_anti").select(docs.columns), groups.join(several, "doc_id", "left_anti"))
            .union(own.select(docs.columns)))


def _first_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """`keep_one_of_each` where rows with the same id have the same fingerprint."""
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    marked = stored(groups.where("doc_id <> component_id").select("doc_id").distinct().withColumn("first", F.lit(False))
                    .union(repeated.withColumn("first", F.lit(True))), "marked")
    rest, suspects = _split_by_id(docs, marked.select("doc_id"))
    kept = suspects.join(marked.where("not first"), "doc_id", "left_anti").select(docs.columns)
    if marked.where("first").isEmpty():
        return rest.union(kept)
    once = kept.join(marked.where("first"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rest.union(kept.join(marked.where("first"), "doc_id", "left_anti").select(docs.columns)).union(once.select(docs.columns))


def _split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`docs` in two parts, of which only the second can hold any of `ids`; without moving a row.

    The ids' hashes mark places in bitmaps of FILTER_BITS bits together, 4 MB at most, which are
    broadcast. The more ids there are, the more other rows join the second part.
    """
    def place(name: str):
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_BITS))

    bitmaps = F.broadcast(ids.select(place("doc_id").alias("place")).groupBy(F.bitmap_bucket_number("place").alias("__bucket"))
                          .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bitmap")))
    looked_up = docs.withColumn("__place", place("doc_id")).join(bitmaps, F.bitmap_bucket_number("__place") == F.col("__bucket"), "left")
    bit = F.bitmap_bit_position("__place")
    octet = F.conv(F.hex(F.substring("__bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.col("doc_id").isNotNull() & F.coalesce(F.getbit(octet, (bit % 8).cast("int")) == 1, F.lit(False))
    return looked_up.where(~marked).select(docs.columns), looked_up.where(marked).select(docs.columns)
