"""Vector operators against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from courtline.llm import neighbour_graph, pivot_search

ODD = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] + [1.0] * 15, 1),
       (9003, [None] + [1.0] * 15, 1), (9004, [1.0] * 3, 1), (None, [1.0] * 16, 1), (9005, [1.0] * 16, None)]


def table(spark, vectors, labels, odd=ODD):
    rows = [(i, v.astype(np.float32).tolist(), int(lab)) for i, (v, lab) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def test_pivot_search_finds_nearest(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 16)).astype(np.float32)
    vectors[700] = vectors[40]
    got = pivot_search.nearest_neighbours(table(spark, vectors, np.zeros(1500)), F.col("vec_id") % 20 == 0).collect()
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 20):
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - exact[q] @ exact[r["vec_id"]]) < 1e-9 for r in mine if r["vec_id"] < 1500)
        cosine = exact @ exact[q]
        cosine[q] = -2
        hits += len({r["vec_id"] for r in mine} & set(np.argsort(-cosine)[:5].tolist()))
    assert hits >= 0.9 * 5 * 75
    assert {r["vec_id"] for r in got if r["query_id"] == 40 and r["rank"] == 1} == {700}
    assert not {r["vec_id"] for r in got} & {9000, 9001, 9002, 9003, 9004, None}


def test_footrule_gain_adds_up_shared_pivots(monkeypatch):
    """Over several steps of the files, the last one not full."""
    monkeypatch.setattr(pivot_search, "FILE_STEP", 16)
    rng = np.random.default_rng(5)
    pivots = rng.standard_normal((90, 8))
    queries, indexed = (pivot_search.pivot_places(rng.standard_normal((n, 8)), pivots) for n in (7, 50))
    later = np.maximum(queries[:, None, :], indexed[None, :, :])
    assert (pivot_search.footrule_gain(queries, indexed) == 2 * (pivot_search.PREFIX - later).sum(2)).all()
    assert pivot_search.footrule_gain(queries, indexed[:0]).shape == (7, 0)


def test_blocks_of_queries_do_not_change_what_is_found(spark, monkeypatch):
    """One large block of queries, searched in steps, finds what many small ones do."""
    rng = np.random.default_rng(6)
    vectors = table(spark, rng.standard_normal((900, 16)), np.zeros(900))
    monkeypatch.setattr(pivot_search, "INDEX_BLOCK", 300)
    found = []
    for block, step in ((20, 512), (4096, 32)):
        monkeypatch.setattr(pivot_search, "QUERY_BLOCK", block)
        monkeypatch.setattr(pivot_search, "ASKING_STEP", step)
        got = pivot_search.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0)
        found.append(sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got.collect()))
    assert found[0] == found[1] and len(found[0]) == 5 * 90


def test_few_vectors_give_all_candidates(spark):
    few = table(spark, np.eye(16)[:3], [0, 0, 0], odd=[])
    got = pivot_search.nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 1), (2, 2)]
    assert pivot_search.nearest_neighbours(few.limit(0), F.lit(True)).count() == 0


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "BLOCK", 16)
    monkeypatch.setattr(neighbour_graph, "LEAF", 64)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    vectors = np.concatenate([rng.standard_normal((200, 16)), np.repeat(centres, 10, 0)
                              + 0.15 * rng.standard_normal((300, 16)), np.repeat(centres[:1], 20, 0)])
    labels = rng.integers(0, 2, len(vectors))
    labels[-20:] = 1
    got = {r["vec_id"]: r for r in neighbour_graph.near_duplicate_vectors(table(spark, vectors, labels)).collect()}
    x = vectors.astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.98) & (labels[:, None] == labels[None, :])
    reach = np.arange(len(x))
    for _ in range(len(x)):
        reach = np.where(links, reach[None, :], len(x)).min(1)
    assert [got[i]["n_links"] for i in range(len(x))] == (links.sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == reach.tolist()
    assert len(got) == len(x) + len(ODD) and got[9000]["n_links"] == 0 and got[9000]["kept"]
    assert neighbour_graph.near_duplicate_vectors(table(spark, vectors[:0], [], odd=[])).count() == 0


def test_links_between_tight_clusters_are_counted(spark):
    """Each vector has more near neighbours in its own cluster than a list holds."""
    rng = np.random.default_rng(3)
    first, other = np.linalg.qr(rng.standard_normal((16, 2)))[0].T
    centres = np.stack([first, 0.986 * first + np.sqrt(1 - 0.986**2) * other])
    vectors = np.repeat(centres, 12, 0) + 0.002 * rng.standard_normal((24, 16))
    got = neighbour_graph.near_duplicate_vectors(table(spark, vectors, np.zeros(24), odd=[])).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(23, 0)}


def test_audit_finds_links_between_groups(spark):
    """Nodes 1 and 2 are alike but stand in different groups; 3 has another label."""
    rows = [(1, 0, [1.0, 0.0], 1, 2, 1), (2, 0, [1.0, 0.01], 1, 2, 2), (3, 1, [1.0, 0.0], 1, 2, 3)]
    nodes = spark.createDataFrame(rows, "node long, label int, vector array<float>, rows long, size int, group long")
    audit = neighbour_graph._audit(nodes, 0).collect()
    assert {(r["a"], r["b"]) for r in audit if r["a"] != r["b"]} == {(1, 2), (2, 1)}
    assert (sum(r["links"] for r in audit), sum(r["missed"] for r in audit)) == (2, 2)


def test_near_copies_are_spread_over_leaves(spark, monkeypatch):
    """Half of the vectors are nearly equal, and some differ in length only."""
    monkeypatch.setattr(neighbour_graph, "LEAF", 32)
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.standard_normal((1000, 16)), 1 + 1e-4 * rng.standard_normal((800, 16)),
                              np.arange(1, 201)[:, None] * np.ones(16)])
    nodes = table(spark, vectors, np.zeros(2000), odd=[]).selectExpr(
        "vec_id as node", "label", "embedding as vector", "size(embedding) as size")
    seats = neighbour_graph._seats(nodes, {16: 6}, 0)
    assert seats.groupBy("leaf").count().agg(F.max("count")).first()[0] <= 64
    assert {r["count"] for r in seats.groupBy("node").count().collect()} == {neighbour_graph.TREES}
