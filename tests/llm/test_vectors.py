"""Vector operators against brute force, and the corpus pipeline end to end."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from paddock.llm import neighbour_graph, neighbours

KINDS = "vec_id long, embedding array<float>, label int, score double, id string, n_links string, component_id string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, groups of near and exact copies, and vectors that take no part."""
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(700, 16)).astype(np.float32)
    rows[100:160] = rows[100] + rng.normal(size=(60, 16)) * 0.02
    rows[200:240] = rows[200]
    table = [(i, r.tolist(), i // 400, 0.0, "x", "y", "z") for i, r in enumerate(rows)]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    return spark.createDataFrame(table + [(1000 + 50 * i, v, 0, None, None, None, None) for i, v in enumerate(bad)], KINDS), rows


def test_nearest_neighbours(vectors):
    table, rows = vectors
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    got = neighbours.nearest_neighbours(table).toPandas()
    assert set(got.query_id) == set(range(0, 700, 50)) and (got.groupby("query_id").size() == 5).all()
    hits = 0
    for query, found in got.groupby("query_id"):
        score = (unit @ unit[query]).round(12)
        score[query] = -9
        hits += len(set(found.vec_id) & set(np.lexsort([np.arange(700), -score])[:5].tolist()))
        assert found.sort_values("rank").score.is_monotonic_decreasing
    assert hits / len(got) >= 0.9


def test_near_duplicate_vectors(vectors):
    table, rows = vectors
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    label = np.arange(700) // 400
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    got = neighbour_graph.near_duplicate_vectors(table).toPandas().set_index("vec_id").sort_index()
    assert len(got) == 705 and got.n_links.loc[:699].tolist() == near.sum(axis=1).tolist()
    assert (got.component_id.loc[100:159] == 100).all() and (got.component_id.loc[200:239] == 200).all()
    assert (got.loc[1000:].n_links == 0).all() and got.loc[1000:].kept.all()


def _near(row, cosine, rng):
    """Unit vectors at the given cosines to the unit vector ``row``."""
    side = rng.normal(size=(len(cosine), len(row)))
    side -= (side @ row)[:, None] * row
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    return cosine[:, None] * row + np.sqrt(1 - cosine**2)[:, None] * side


def test_tight_groups_that_link_to_each_other_are_one(spark):
    rng = np.random.default_rng(1)
    one = np.eye(64)[0]
    other = _near(one, np.array([0.987]), rng)[0]
    rows = np.concatenate([_near(c, np.full(20, 0.9998), rng) for c in (one, other)])
    table = spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    got = neighbour_graph.near_duplicate_vectors(table).toPandas()
    assert (rows @ rows.T).min() > 0.981
    assert (got.n_links == 39).all() and (got.component_id == 0).all()


def test_rare_links_among_many_vectors_are_found(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(6000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[5970:] = [_near(r, np.array([0.9805]), rng)[0] for r in rows[:30]]
    table = spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    got = neighbour_graph.near_duplicate_vectors(table).where("n_links > 0").toPandas()
    assert sorted(zip(got.component_id, got.vec_id)) == sorted([(i, i) for i in range(30)] + [(i, 5970 + i) for i in range(30)])


def test_no_vectors(vectors):
    table = vectors[0].limit(0)
    assert neighbours.nearest_neighbours(table).count() == neighbour_graph.near_duplicate_vectors(table).count() == 0


def test_pipeline(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    encoded = corpus_pipeline.run(spark, odd)
    assert 0 < encoded.select("doc_id").distinct().count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, docs.limit(0), odd).columns == docs.columns
