"""Near-duplicate vectors by sorted projection passes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from cabcast.llm.components import connected
from cabcast.llm.tables import FILE, ROW, in_order, placed, stored, with_total_before

HASH_BITS = 64
TILE = 128
MOST_LINKS = 1_000_000
PARTS = 16


def component_type(vectors: DataFrame, column: str = "embedding") -> type:
    """NumPy type that holds the column's components exactly."""
    return np.float32 if isinstance(vectors.schema[column].dataType.elementType, FloatType) else np.float64


def to_bytes(vectors: pd.Series, dims: int, kind: type) -> pd.Series:
    """Vectors as bytes, padded with zeros to `dims`; None for those that are null, zero or
    hold null or non-finite components."""
    out = []
    for vector in vectors:
        padded = None
        if vector is not None and len(vector):
            padded = np.zeros(dims, dtype=kind)
            padded[:len(vector)] = [np.nan if x is None else x for x in vector] if vector.dtype == object else vector
            if not (np.isfinite(padded).all() and padded.any()):
                padded = None
        out.append(None if padded is None else padded.tobytes())
    return pd.Series(out, dtype=object)


def to_units(vectors: pd.Series, kind: type) -> np.ndarray:
    """One row of doubles per vector that `to_bytes` wrote, scaled to length 1."""
    rows = np.frombuffer(b"".join(vectors), dtype=kind).reshape(len(vectors), -1 if len(vectors) else 0).astype(float)
    if len(rows):
        rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows


def passes_needed(rows: int, threshold: float, window: int, miss: float) -> int:
    """Passes after which a pair at the threshold was never within the window with probability `miss`.

    A random hyperplane parts the pair with probability angle / pi. They lie within the window
    when they share about log2(rows / window) leading bits; two more allow for uneven density.
    Where that is not enough, `crowded` tells.
    """
    shared = (1 - math.acos(threshold) / math.pi) ** (2 + max(0.0, math.log2(max(rows, 1) / window)))
    return math.ceil(math.log(miss) / math.log1p(-shared))


def smallest_linked(links_a: np.ndarray, links_b: np.ndarray, n: int) -> np.ndarray:
    """For each of n items, the smallest item it can reach by the links."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, links_a, low[links_b])
        np.minimum.at(new, links_b, low[links_a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def joined(found: Iterator[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """`smallest_linked` for links that come in parts, of which only some are held at once."""
    held, size = [(np.zeros(0, dtype=int),) * 2], 0
    for links in found:
        held.append(links)
        size += len(links[0])
        if size >= MOST_LINKS:
            held, size = [(np.arange(n), smallest_linked(*map(np.concatenate, zip(*held)), n))], 0
    return smallest_linked(*map(np.concatenate, zip(*held)), n)


def bits_to_window(number: np.ndarray, key: np.ndarray, window: int) -> np.ndarray:
    """For each of the sorted rows, how many leading bits a row must share with it to lie surely within the window.

    Rows beyond the first and last one are unknown and count as equal to these.
    """
    at, bits = np.arange(len(key)), np.zeros(len(key), dtype=np.int32)
    for other in (np.maximum(at - window, 0), np.minimum(at + window, len(key) - 1)):
        shared = HASH_BITS - np.frexp((key ^ key[other]).view(np.uint64).astype(float))[1]
        bits = np.maximum(bits, np.where(number == number[other], shared + 1, 0))
    return bits


def neighbour_links(nodes: DataFrame, dims: int, kind: type, threshold: float, passes: int, window: int, seed: int) -> DataFrame:
    """Sort `nodes` (node, vector) once per pass by random-hyperplane bits and compare each with the next `window`.

    Returns links a, b that join what the comparisons join, and for each node and pass a row with
    a, no b, and bits as in `bits_to_window`.
    """
    planes = np.random.default_rng(seed).standard_normal((passes, dims, HASH_BITS))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = to_units(batch["vector"], kind).reshape(len(batch), dims)
            for number, normals in enumerate(planes):
                bits = np.packbits(units @ normals > 0, axis=1)
                yield batch.assign(number=number, key=bits.view(">i8")[:, 0].astype(np.int64))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The last rows of a batch wait for their next neighbours."""
        last, places = None, []
        for batch in batches:
            places.append(batch[["node", "number", "key"]].to_numpy())
            old, batch = 0 if last is None else len(last), pd.concat([last, batch[["node", "vector"]]])
            units, node = to_units(batch["vector"], kind), batch["node"].to_numpy()

            def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for i in range(old, len(units), TILE):
                    first = max(i - window, 0)
                    a, b = np.nonzero(units[i:i + TILE] @ units[first:i + TILE].T >= threshold)
                    yield a[b + first < a + i] + i, b[b + first < a + i] + first

            low = joined(found(), len(batch))
            yield pd.DataFrame({"a": node, "b": pd.array(node[low], dtype="Int64"), "bits": 0})[node != node[low]]
            last = batch.iloc[-window:]
        if places:
            node, number, key = np.concatenate(places).T
            yield pd.DataFrame({"a": node, "b": pd.array([None] * len(node), dtype="Int64"), "bits": bits_to_window(number, key, window)})

    order = ["number", "key", "node"]
    return (nodes.select("node", "vector").mapInPandas(hashed, "node long, vector binary, number int, key long")
            .repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compared, "a long, b long, bits int"))


def crowded(nodes: DataFrame, found: DataFrame, threshold: float, passes: int, miss: float) -> DataFrame:
    """The `nodes` in regions so dense that a link at the threshold may be missed with more than probability `miss`.

    Judged by the bits that `neighbour_links` measured. A link is safe when either end is, so
    only links among the returned nodes are in doubt. One bit is added since the passes' mean is
    slightly too hopeful.
    """
    shared = F.pow(F.lit(1 - math.acos(threshold) / math.pi), F.avg("bits") + 1)
    doubtful = found.where("b is null").groupBy(F.col("a").alias("node")).agg((passes * F.log1p(-shared)).alias("missed"))
    return nodes.join(doubtful.where(F.col("missed") > math.log(miss)).select("node"), "node", "left_semi")


def all_links(nodes: DataFrame, kind: type, threshold: float) -> DataFrame:
    """Links a, b that join what a comparison of all pairs of `nodes` joins; each pair of PARTS parts is one task's work."""
    def compared(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("part")
        units, node = to_units(pair["vector"], kind), pair["node"].to_numpy()
        second = 0 if pair["left"].iloc[0] == pair["right"].iloc[0] else int((pair["part"] == pair["left"]).sum())

        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for i in range(0, second or len(units), TILE):
                a, b = np.nonzero(units[i:min(i + TILE, second or len(units))] @ units[second:].T >= threshold)
                yield a + i, b + second

        low = joined(found(), len(pair))
        return pd.DataFrame({"a": node, "b": node[low]})[node != node[low]]

    part, other = F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    return (nodes.select("node", "vector", part.alias("part")).select("*", other.alias("other"))
            .select("node", "vector", "part", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"))
            .groupBy("left", "right").applyInPandas(compared, "a long, b long"))


def link_similar_vectors(vectors: DataFrame, threshold: float = 0.95, window: int = 128,
                         miss: float = 1e-4, seed: int = 7) -> DataFrame:
    """Link vectors whose cosine is at least `threshold` and group what the links join.

    `vectors` has vec_id and embedding; other columns are ignored. In each pass all distinct
    vectors are sorted by 64 concatenated random-hyperplane bits, and each is compared with at
    least the next `window`; the passes' verified pairs are united. Vectors in regions too dense
    for that, as measured in the passes, get further passes with windows twice as wide, until a
    link at the threshold is missed with probability `miss` at most or all pairs of those left
    are less work. The members of each group are then compared block by block, so that n_links
    is complete.

    Returns one row per input row: vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable), kept (vec_id = component_id). Repeated rows link with one
    another. Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing; shorter vectors count as padded with zeros. A null id stays null and is
    never a component's id unless the component has no other.
    """
    kind, dims = component_type(vectors), max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 1, 1)
    packed = F.pandas_udf(lambda v: to_bytes(v, dims, kind), "binary")
    rows = vectors.select("vec_id", packed("embedding").alias("vector"))
    nodes = placed(rows.where("vector is not null").groupBy("vector")
                   .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "vectors")
    nodes = nodes.select((F.shiftleft(FILE, 32) + F.col(ROW)).alias("node"), "vector", "copies", "first_id")

    pairs, rest, count = None, nodes, nodes.count()
    while True:
        passes = passes_needed(count, threshold, window, miss)
        found = stored(neighbour_links(rest, dims, kind, threshold, passes, window, seed), "links")
        links = found.where("b is not null").select("a", "b")
        pairs = links if pairs is None else pairs.union(links)
        rest = stored(crowded(rest.select("node", "vector"), found, threshold, passes, miss), "crowded")
        if not (count := rest.count()):
            break
        window, seed = 2 * window, seed + 1
        if count <= 2 * passes * window:  # then all pairs are less work than further passes
            pairs = pairs.union(all_links(rest, kind, threshold))
            break
    groups = connected(pairs)

    nodes = (nodes.join(groups, "node", "left").join(_links_within(nodes, groups, threshold, kind), "node", "left"))
    first = nodes.where("root is not null").groupBy("root").agg(F.min("first_id").alias("group_id"))
    nodes = nodes.join(first, "root", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("group_id", "first_id").alias("component"))
    return (rows.join(nodes, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _links_within(nodes: DataFrame, groups: DataFrame, threshold: float, kind: type, size: int = 1024) -> DataFrame:
    """For each node of a group, `links`: how many vectors of other nodes there reach the threshold.

    Groups are cut into blocks of `size`, and each pair of blocks is one matrix product in its own task.
    """
    def counted(pair: pd.DataFrame) -> pd.DataFrame:
        units = to_units(pair["vector"], kind)
        left, right = pair["left"].iloc[0], pair["right"].iloc[0]
        copies, block = pair["copies"].to_numpy(), pair["block"].to_numpy()
        links = np.zeros(len(pair), dtype=np.int64)
        linked = units[block == left] @ units[block == right].T >= threshold
        if left == right:
            np.fill_diagonal(linked, False)
        else:
            links[block == right] = copies[block == left] @ linked
        links[block == left] = linked @ copies[block == right]
        return pd.DataFrame({"node": pair["node"], "links": links})

    members = in_order(nodes.select("node", "vector", "copies").join(groups, "node"), ["root", "node"], "members")
    members = with_total_before(members, F.lit(1), "rank", ["root"]).withColumn("block", F.floor(F.col("rank") / size))
    blocks = members.groupBy("root").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), "last"))
    return (members.join(blocks, "root").select("*", other.alias("other"))
            .select("root", "node", "vector", "copies", "block", F.least("block", "other").alias("left"),
                    F.greatest("block", "other").alias("right"))
            .groupBy("root", "left", "right").applyInPandas(counted, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))
