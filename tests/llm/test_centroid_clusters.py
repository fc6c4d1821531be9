"""Clusters against plain k-means over Python integers."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from shoplake.llm.centroid_clusters import cluster_vectors
from shoplake.llm.jobs import clustered_embeddings

SCHEMA = "vec_id long, embedding array<float>, id string, near string, cluster string"


def table(spark, vectors):
    return spark.createDataFrame([(n, v, "a", "b", "c") for n, v in vectors], SCHEMA)


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def plain_clusters(vectors, clusters, rounds):
    """{key: (cluster, distance)} and the centroids, with every distance measured."""
    whole = {n: [math.floor(256 * float(np.float32(x))) for x in v] for n, v in vectors.items()}
    start = sorted(whole, key=lambda n: hashlib.sha256(f"2:{n}".encode()).hexdigest())[:clusters]
    centroids = [whole[n] for n in start]
    for last in [False] * rounds + [True]:
        found = {n: min((squared(v, c), i) for i, c in enumerate(centroids)) for n, v in whole.items()}
        if last:
            return {n: (i, d) for n, (d, i) in found.items()}, centroids
        members = defaultdict(list)
        for n, (_, i) in found.items():
            members[i].append(whole[n])
        for i, own in members.items():
            centroids[i] = [sum(x) // len(own) for x in zip(*own, strict=True)]


@pytest.mark.parametrize("spread, clusters", [(0.02, 12), (1.0, 12), (0.3, 40), (0.3, 1), (0.3, 2)])
def test_like_plain_k_means(spark, spread, clusters):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((9, 6))
    vectors = {n: (centres[n % 9] + spread * rng.standard_normal(6)).tolist() for n in range(600)}
    vectors |= {n: vectors[n % 7] for n in range(600, 650)}
    expected, centroids = plain_clusters(vectors, clusters, 5)
    found = cluster_vectors(table(spark, vectors.items()), clusters=clusters, width=6).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected
    assert len(found) == len(vectors)
    for r in found:
        assert r["centroid"] == centroids[r["cluster"]]
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in expected.values())


def test_ties_go_to_the_smaller_number(spark):
    # Few different points on a grid, so that many centroids are equal or equally far.
    vectors = {n: [float(n % 3), float(n % 2)] for n in range(60)}
    expected, _ = plain_clusters(vectors, 20, 3)
    found = cluster_vectors(table(spark, vectors.items()), clusters=20, rounds=3, width=2).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected


def test_unusable_and_repeated_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1e30, 0.0]), (8, [0.0, 0.0])]
    found = cluster_vectors(table(spark, rows), clusters=2, width=2).collect()
    assert sorted(r["vec_id"] or 0 for r in found) == [0, 1, 1, 8]
    assert len({r["cluster"] for r in found if r["vec_id"] != 8}) == 1
    assert cluster_vectors(table(spark, [(2, None)]), width=2).collect() == []


def test_query_columns(spark, feed):
    found = {r["vec_id"]: r for r in clustered_embeddings(spark, feed).collect()}
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{feed}/embeddings.parquet").collect() if r["embedding"]}
    expected, centroids = plain_clusters(vectors, 40, 5)
    assert {n: (r["cluster"], r["distance"]) for n, r in found.items()} == expected
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert all(r["centroid_sha256"] == digests[r["cluster"]] for r in found.values())
