"""Similar vectors and nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.llm import nearest_vectors, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, node string, label int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    centres = np.repeat(draw.standard_normal((60, 16)), [300] + [5] * 59, axis=0)
    return (centres + 0.2 * draw.standard_normal(centres.shape)).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10_000 + i, v) for i, v in enumerate(odd)]
    return spark.createDataFrame([(i, v, "", 0) for i, v in rows], SCHEMA)


def cosines(vectors: np.ndarray) -> np.ndarray:
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return units @ units.T


def test_links_match_all_pairs(table, vectors):
    found = similar_vectors.link_similar_vectors(table, threshold=0.95).toPandas().set_index("vec_id").sort_index()
    linked = cosines(vectors) >= 0.95
    group = np.arange(len(vectors))
    while (group != (low := np.where(linked, group, len(group)).min(axis=1))).any():
        group = low
    own = found.loc[:9_999]
    assert (own["n_links"] == linked.sum(axis=1) - 1).all()
    assert (own["component_id"] == group).all() and (own["kept"] == (own.index == group)).all()
    odd = found.loc[10_000:]
    assert len(odd) == 6 and (odd["n_links"] == 0).all() and odd["kept"].all()


def test_repeated_rows_link_with_one_another(spark):
    rows = [(2, [1.0, 0.0]), (2, [1.0, 0.0]), (1, [2.0, 0.0]), (3, [0.0, 1.0]), (None, [1.0, 0.0])]
    found = similar_vectors.link_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"]) for r in found) == [(0, 3, 1), (1, 3, 1), (2, 3, 1), (2, 3, 1), (3, 0, 3)]


def test_links_in_a_dense_region_without_other_links_are_found(spark):
    """Made-up vectors that all lie close together; only the planted pairs reach the threshold."""
    draw, pairs, dims = np.random.default_rng(5), 300, 64
    centre = np.eye(dims)[0]
    sides = draw.standard_normal((6000, dims)) * (1 - centre)
    sides /= np.linalg.norm(sides, axis=1, keepdims=True)
    sides[:pairs] = 0.75 * sides[pairs:2 * pairs] + np.sqrt(1 - 0.75 ** 2) * sides[:pairs]
    dense = np.sqrt(0.85) * centre + np.sqrt(0.15) * sides
    linked = cosines(dense) >= 0.95
    table = spark.createDataFrame([(i, v) for i, v in enumerate(dense.tolist())], "vec_id long, embedding array<double>")
    found = similar_vectors.link_similar_vectors(table, threshold=0.95, window=8).toPandas().set_index("vec_id").sort_index()
    assert linked.sum() > len(dense) + pairs
    assert (found["n_links"] == linked.sum(axis=1) - 1).all()


def test_nearest_are_found(table, vectors):
    found = nearest_vectors.nearest_neighbours(table, F.expr("vec_id % 20 = 0"), k=5, list_rows=32).toPandas()
    all_pairs = cosines(vectors)
    np.fill_diagonal(all_pairs, -2)
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], all_pairs[query, own["vec_id"]], atol=1e-12)
        hits += len(set(own["vec_id"]) & set(np.argsort(-all_pairs[query])[:5]))
    assert found["query_id"].nunique() == len(range(0, len(vectors), 20))
    assert hits / len(found) >= 0.9


def test_ties_go_to_the_smaller_id_and_few_rows_give_few_neighbours(spark):
    table = spark.createDataFrame([(i, [1.0, 1.0]) for i in (9, 4, 0, 7)], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_neighbours(table, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 4), (2, 7), (3, 9)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert similar_vectors.link_similar_vectors(none).count() == 0
    assert nearest_vectors.nearest_neighbours(none, F.lit(True)).count() == 0
