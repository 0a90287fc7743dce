"""Shards of nearly equal size whose groups stay whole, by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.tables import placed, with_total_before

BUNDLES = 32768


def differenced(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by repeatedly combining the two partial partitions of largest spread.

    A partial partition has one sum per shard. The largest sum of one joins the smallest of the
    other, so their differences cancel.
    """
    # (-spread, number, sums ascending and less the smallest, the slots' contents in that order)
    heap = [(-size, i, [0] * (shards - 1) + [size], [None] * (shards - 1) + [i]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    number = len(sizes)
    while len(heap) > 1:
        _, _, sums, slots = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        joined = sorted(((a + b, k) for k, (a, b) in enumerate(zip(sums, reversed(others)))))
        least = joined[0][0]
        pairs = [(slots[k], more[-1 - k]) for _, k in joined]
        slots = [a if b is None else b if a is None else (a, b) for a, b in pairs]
        heapq.heappush(heap, (least - joined[-1][0], number, [s - least for s, _ in joined], slots))
        number += 1
    shard_of = [0] * len(sizes)
    for shard, slot in enumerate(heap[0][3] if heap else []):
        open_slots = [slot]
        while open_slots:
            slot = open_slots.pop()
            if isinstance(slot, tuple):
                open_slots.extend(slot)
            elif slot is not None:
                shard_of[slot] = shard
    return shard_of


def into_shards(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """Add shard (0 to `shards` - 1) and slot (its place there, gapless from 0) to `rows`.

    Rows with an equal non-null hash `group` stay together; the sums of `size` come out nearly
    equal unless one group exceeds a shard's share. Groups are bundled by their hash, so the
    differencing works on at most BUNDLES sums, however many rows there are.
    """
    bundle = F.pmod(F.col(group), F.lit(BUNDLES)).cast("int")
    sums = rows.groupBy(bundle.alias("__bundle")).agg(F.sum(size).alias("size")).orderBy("__bundle").toPandas()
    sums["shard"] = differenced([int(s) for s in sums["size"]], shards)
    plan = rows.sparkSession.createDataFrame(sums[["__bundle", "shard"]].astype("int32"), "__bundle int, shard int")
    dealt = rows.withColumn("__bundle", bundle).join(F.broadcast(plan), "__bundle").drop("__bundle")
    numbered = with_total_before(placed(dealt, "shards"), F.lit(1), "slot", ["shard"])
    return numbered.select(*rows.columns, "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = 24, overhead: int = 8) -> DataFrame:
    """Deal documents to `shards` files of nearly equal bytes; equal texts stay in one shard.

    `docs` has doc_id and text. A document's size is its UTF-8 bytes plus `overhead`; a null
    text counts as empty. Repeated rows are dealt like other rows. Returns doc_id, text_crc32
    (of the UTF-8 text), size, shard and slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.crc32(text).alias("text_crc32"), (F.octet_length(text) + overhead).cast("long").alias("size"),
                       F.xxhash64(text).alias("__group"))
    return into_shards(rows, "__group", "size", shards).drop("__group")
