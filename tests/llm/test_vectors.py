"""Embedding links and top-k search against brute force, and odd vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from supplyledger.llm import near_vectors as near
from supplyledger.llm import top_products as top
from supplyledger.llm.components import connected_components
from supplyledger.llm.top_products import top_products, whole_weights

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def rows(seed: int, n: int = 400):
    pick = np.random.default_rng(seed)
    base = pick.normal(size=(40, 24))
    out = [(i, (base[i % 40] + pick.normal(size=24) * 0.12 * (i % 3)).tolist(), int(i % 40 % 3), "x") for i in range(n)]
    odd = [None, [], [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23]
    out += [(n + i, v, 1, "x") for i, v in enumerate(odd)]
    return [*out, (n + 10, out[0][1], None, "x"), (n + 11, [2.0, 1.0], 1, "x"), (n + 12, [4.0, 2.0], 1, "x")]


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_ROWS", 50)
    data = rows(1)
    out = {r["vec_id"]: r for r in near.near_vectors(spark.createDataFrame(data, SCHEMA), 0.98).collect()}
    assert len(out) == len(data)
    sound = {
        i: (np.array(np.float32(v), float), y)
        for i, v, y, _ in data
        if v and y is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
    }
    links = {i: set() for i, *_ in data}
    for a, (x, y) in sound.items():
        for b, (u, v) in sound.items():
            if a != b and y == v and len(x) == len(u) and x @ u / np.linalg.norm(x) / np.linalg.norm(u) >= 0.98:
                links[a].add(b)
    assert sum(map(len, links.values())) > 500
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - reached)
            reached |= new
        assert (out[i]["n_links"], out[i]["component_id"], out[i]["kept"]) == (len(links[i]), min(reached), i == min(reached))
    assert near.near_vectors(spark.createDataFrame([], SCHEMA), 0.98).count() == 0


def test_estimates_are_unbiased():
    pick = np.random.default_rng(2)
    a, b = pick.normal(size=(2, 300, 64))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) @ near.rotation(64) for x in (a, b))
    codes, factors = near.encode(a)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    off = signs @ b.T / (8 * factors[:, None]) - a @ b.T
    assert abs(off.mean()) < 0.002


def test_no_similar_pair_falls_below_its_bound():
    pick = np.random.default_rng(6)
    turn = near.rotation(16)
    a = near.unit(pick.normal(size=(200, 16)))
    codes, factors = near.encode(a @ turn)
    signs = (np.unpackbits(codes, axis=1) * 2.0 - 1) / 4
    # The partner that lies exactly at the threshold and as far from the signs as it can.
    away = near.unit(a * factors[:, None] - signs @ turn.T)
    worst = 0.98 * a + math.sqrt(1 - 0.98**2) * away
    estimates = (signs * (worst @ turn)).sum(1) / factors
    assert np.allclose(estimates, 0.98 - near.shortfall(factors, 0.98))
    i, j = near.near_pairs(a, codes, factors, worst * (1 + 1e-12) + 1e-9 * a, 0.98)
    assert set(range(200)) == {x for x, y in zip(i, j, strict=True) if x == y}


def test_components_of_a_long_path(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    edges = edges.union(spark.createDataFrame([(100, 101), (101, 101), (100, 101)], "a long, b long"))
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_top_products_equal_brute_force(spark):
    data = rows(3)
    df = spark.createDataFrame(data, SCHEMA).select("vec_id", whole_weights(F.col("embedding"), 256).alias("weights"))
    found = [tuple(r) for r in top_products(df, F.col("vec_id") % 10 == 0, 5).collect()]
    sound = {i: [math.floor(np.float32(x) * 256.0) for x in v] for i, v, *_ in data if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in sound if i % 10 == 0):
        scored = sorted((-sum(map(lambda x, y: x * y, sound[q], v)), i) for i, v in sound.items() if i != q)
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:5])]
    assert sorted(found) == sorted(want)


def test_top_products_over_many_blocks_and_tasks(spark, monkeypatch):
    monkeypatch.setattr(top, "CANDIDATE_ROWS", 30)
    monkeypatch.setattr(top, "QUERY_ROWS", 7)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        df = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.lit(1).cast("long"), "id").alias("weights"))
        found = sorted(tuple(r) for r in top_products(df, F.col("vec_id") % 10 == 0, 2).collect())
    finally:
        spark.conf.set(coalesce, before)
    assert found == [(q, r + 1, i, 1 + q * i) for q in range(0, 300, 10) for r, i in enumerate([299, 298] if q else [1, 2])]


def test_few_candidates_and_none(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2]), (2, None)], "vec_id long, weights array<long>")
    assert [tuple(r) for r in top_products(df, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 2)]
    assert top_products(df.limit(0), F.lit(True), 5).count() == 0
