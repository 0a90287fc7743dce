"""Approximate nearest neighbours from balanced posting lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.similar_vectors import component_type, to_bytes, to_units
from cabcast.llm.tables import stored

DEGREE = 16
CHUNK = 4096
TIES = 1e-9


class ListIndex:
    """Centroids of posting lists with a neighbour graph over them, small enough for memory."""

    def __init__(self, sample: np.ndarray, lists: int, rounds: int = 10, balance: float = 0.1, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.centroids = sample[rng.choice(len(sample), lists, replace=False)] if len(sample) else np.zeros((0, 1))
        crowded = np.zeros(lists)
        for _ in range(rounds if lists > 1 else 0):
            nearest = np.concatenate([(part @ self.centroids.T - balance * crowded).argmax(1)
                                      for part in np.array_split(sample, len(sample) // CHUNK + 1)])
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, nearest, sample)
            sizes = np.sqrt((sums * sums).sum(1))
            self.centroids = np.where(sizes[:, None] > 1e-12, sums / np.maximum(sizes, 1e-12)[:, None], self.centroids)
            crowded = np.clip(np.bincount(nearest, minlength=lists) * lists / len(sample) - 1, -1, 1)
        near = np.argsort(-(self.centroids @ self.centroids.T), axis=1)[:, 1:DEGREE + 1]
        ring = (np.arange(lists)[:, None] + 1) % max(lists, 1)  # keeps every list reachable
        self.graph = np.hstack([near, ring])

    def search(self, units: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` nearest lists of each vector and their distances, nearest first, by best-first search."""
        n, lists = len(units), len(self.centroids)
        row, width = np.arange(n)[:, None], min(width, lists)
        seen, closed = np.zeros((n, lists), dtype=bool), np.zeros((n, lists), dtype=bool)
        start = np.unique(np.linspace(0, lists - 1, max(width, DEGREE)).astype(int))
        found = np.broadcast_to(start, (n, len(start)))
        far = self._distances(units, found)
        seen[:, start] = True
        while True:
            best = np.argsort(far, axis=1, kind="stable")[:, :width]
            found, far = np.take_along_axis(found, best, 1), np.take_along_axis(far, best, 1)
            open_far = np.where(closed[row, found], np.inf, far)
            pick = open_far.argmin(1)[:, None]
            if not np.isfinite(np.take_along_axis(open_far, pick, 1)).any():
                return found, far
            node = np.take_along_axis(found, pick, 1)
            closed[row, node] = True
            near = self.graph[node[:, 0]]
            distance = np.where(seen[row, near], np.inf, self._distances(units, near))
            seen[row, near] = True
            found, far = np.hstack([found, near]), np.hstack([far, distance])

    def _distances(self, units: np.ndarray, lists: np.ndarray) -> np.ndarray:
        cosine = np.einsum("nd,nkd->nk", units, self.centroids[lists], optimize=False)
        return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))

    def within(self, units: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """As search, wide enough to hold every list within (1 + ratio) times the nearest distance."""
        width = DEGREE
        while True:
            found, far = self.search(units, width)
            if width >= len(self.centroids) or (far[:, -1] > (1 + ratio) * far[:, 0]).all():
                return found, far
            width *= 4


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, list_rows: int = 512, replicas: int = 2,
                       replica_ratio: float = 0.05, probe_ratio: float = 0.3, sample_rows: int = 32768) -> DataFrame:
    """The `k` vectors of largest cosine found for each row where the condition `queries` on vec_id holds.

    `vectors` has vec_id and embedding; other columns are ignored. Centroids are fitted on at
    most `sample_rows` vectors; every vector is put on the list of its nearest centroid and, near
    a boundary, on up to `replicas` lists within (1 + `replica_ratio`) times that distance. A
    query reads the lists within (1 + `probe_ratio`) times its nearest one's distance, and
    further ones until they hold more than `k` vectors. Long lists are searched in chunks.

    Returns query_id, rank (from 1), vec_id, score, nearest first and ties to the smaller
    vec_id. An id counts once: of repeated rows with different vectors one is taken, always the
    same. Null, empty, zero and non-finite vectors and rows without an id take no part; shorter
    vectors count as padded with zeros.
    """
    kind, dims = component_type(vectors), max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 1, 1)
    packed = F.pandas_udf(lambda v: to_bytes(v, dims, kind), "binary")
    rows = stored(vectors.where("vec_id is not null").select("vec_id", packed("embedding").alias("vector"))
                  .where("vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()["vector"]
    lists = min(max(1, rows.count() // list_rows), max(1, len(sample) // DEGREE))
    index = ListIndex(to_units(sample, kind), min(lists, len(sample)))

    def on_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                found, far = index.search(to_units(part["vector"], kind), max(replicas, 4))
                take = far[:, :replicas] <= (1 + replica_ratio) * far[:, :1]
                row, place = np.nonzero(take)
                yield part.iloc[row].assign(list=found[row, place], own=place == 0)

    postings = stored(rows.mapInPandas(on_lists, "vec_id long, vector binary, list int, own boolean"), "postings")
    sizes = postings.groupBy("list").agg(F.count("*").alias("rows"), F.count_if("own").alias("own")).toPandas().set_index("list")
    own = sizes["own"].reindex(range(len(index.centroids)), fill_value=0).to_numpy()

    def to_probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                found, far = index.within(to_units(part["vector"], kind), probe_ratio)
                held = np.cumsum(own[found], axis=1) - own[found]
                row, place = np.nonzero((far <= (1 + probe_ratio) * far[:, :1]) | (held <= k))
                yield part.iloc[row].assign(list=found[row, place])

    probes = stored(rows.where(queries).mapInPandas(to_probe, "vec_id long, vector binary, list int"), "probes")
    asked = probes.groupBy("list").agg(F.count("*").alias("asked"))
    # One row per list, of which the sample bounds the number.
    blocks = F.broadcast(postings.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).alias("chunks")).join(asked, "list")
                         .select("list", "chunks", F.ceil(F.col("asked") / CHUNK).alias("parts")))

    def spread(own_blocks: str, other_blocks: str) -> list[Column]:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1))
        return [F.pmod(F.xxhash64("vec_id"), F.col(own_blocks)).alias(own_blocks[:-1]), every.alias(other_blocks[:-1])]

    both = (postings.join(blocks, "list").select("list", "vec_id", "vector", F.lit(False).alias("asks"), *spread("chunks", "parts"))
            .unionByName(probes.join(blocks, "list").select("list", "vec_id", "vector", F.lit(True).alias("asks"), *spread("parts", "chunks"))))

    def best(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        ids, units = block["vec_id"].to_numpy(), to_units(block["vector"], kind)
        return nearest_of(ids[asks], units[asks], ids[~asks], units[~asks], k)

    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (both.groupBy("list", "chunk", "part").applyInPandas(best, "query_id long, vec_id long, score double")
            .dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, units: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's `k` best rows of one block; scores are summed in a fixed order, so equal vectors tie exactly."""
    found = [pd.DataFrame({"query_id": query_ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})]
    for at in range(0, len(query_ids) if len(ids) else 0, 256):
        scores = queries[at:at + 256] @ units.T
        scores[query_ids[at:at + 256, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(scores), -2.0)
        query, row = np.nonzero(scores >= np.maximum(least, -2.0)[:, None] - TIES)
        exact = np.concatenate([(queries[at + query[i:i + CHUNK]] * units[row[i:i + CHUNK]]).sum(axis=1)
                                for i in range(0, len(query) or 1, CHUNK)])
        near = pd.DataFrame({"query_id": query_ids[at + query], "vec_id": ids[row], "score": exact})
        found.append(near.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k))
    return pd.concat(found)
