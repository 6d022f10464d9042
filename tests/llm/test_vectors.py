"""Clusters and codes of vectors, compared with plain loops over whole numbers."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.llm import clustering, vector_codes
from frostline.llm.vector_search import integer_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, error string"


def vectors(spark, rows):
    """Embeddings with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, e, label, "extra", "extra") for i, e, label in rows], SCHEMA)


def made_up(n, width, seed):
    """Random vectors with ties, repeated rows, nulls and broken components."""
    rng = random.Random(seed)
    rows = [(i, [rng.choice((-3, -1, 0, 2)) / 4 + rng.random() / 8 for _ in range(width)], rng.choice((None, 0, 1)))
            for i in range(n)]
    rows += [(n, rows[0][1], 0), (n + 1, rows[0][1], None), rows[5], rows[5]]
    return rows + [(n + 2, None, 0), (n + 3, [], 0), (n + 4, [float("nan")] * width, 0),
                   (n + 5, [None] + [0.5] * (width - 1), 1), (n + 6, [float("inf")] * width, 1), (n + 7, [0.5], 1)]


def whole(rows, scale, width):
    """The usable vectors as Python integers."""
    usable = [(i, np.float32(e).astype(float), label) for i, e, label in rows
              if e and None not in e and len(e) == width and np.isfinite(np.float32(e)).all()]
    return [(i, [int(c) for c in np.floor(e * scale)], label) for i, e, label in usable]


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def lloyd(points, centres, rounds):
    for _ in range(rounds):
        groups = {}
        for p in points:
            groups.setdefault(min(range(len(centres)), key=lambda k: (distance(p, centres[k]), k)), []).append(p)
        centres = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else centre
                   for k, centre in enumerate(centres)]
    return centres


@pytest.mark.parametrize("seed", (1, 2))
def test_clusters_equal_a_plain_search(spark, seed):
    rows = made_up(300, 6, seed)
    found, centroids = clustering.cluster(integer_vectors(vectors(spark, rows)), 6, clusters=12, rounds=5)
    kept = whole(rows, 256, 6)
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:12]
    centres = lloyd([v for _, v, _ in kept], [v for _, v, _ in first], 5)
    assert centroids.tolist() == centres
    expected = sorted((i, *min((distance(v, c), k) for k, c in enumerate(centres))) for i, v, _ in kept)
    assert sorted((r.vec_id, r.distance, r.cluster) for r in found.collect()) == expected


def test_no_vector_comes_nearer_than_the_geometric_bound():
    rng = np.random.default_rng(3)
    for _ in range(200):
        before = rng.normal(size=(4, 3)) * 20
        after = before + rng.normal(size=(4, 3)) * rng.choice((0.0, 0.5, 10.0), size=(4, 1))
        radius = rng.random(4) * 15
        bound = clustering.approach(before, after, radius)
        drift = np.sqrt(((after - before) ** 2).sum(1))
        for c in range(4):
            others = [j for j in range(4) if j != c]
            assert bound[c] <= drift[others].max() + 1e-9
            x = rng.normal(size=(500, 3))
            x = before[c] + radius[c] * x / np.sqrt((x * x).sum(1, keepdims=True))
            came = [np.linalg.norm(x - before[j], axis=1) - np.linalg.norm(x - after[j], axis=1) for j in others]
            assert np.max(came) <= bound[c] + 1e-9


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(4)
    centroids = rng.integers(-1000, 1000, size=(20, 8))
    x = centroids[rng.integers(0, 20, 2000)] + rng.integers(-50, 50, size=(2000, 8))
    cluster, upper, lower = np.zeros(2000, np.int64), np.full(2000, np.inf), np.zeros(2000)
    assert clustering.reassign(x, cluster, upper, lower, centroids) == 2000
    after = centroids + rng.integers(-20, 20, size=centroids.shape)
    radius = np.array([upper[cluster == k].max(initial=0) for k in range(20)])
    upper += np.sqrt(((after - centroids) ** 2).sum(1))[cluster]
    lower -= clustering.approach(centroids, after, radius)[cluster]
    assert clustering.reassign(x, cluster, upper, lower, after) < 20
    assert (cluster == vector_codes.squared_distances(x, after).argmin(1)).all()


def test_products_are_exact_for_large_numbers():
    rng = np.random.default_rng(5)
    for size in (10, 1 << 20, 1 << 28):
        x, y = rng.integers(-size, size, (7, 16)), rng.integers(-size, size, (5, 16))
        exact = [[sum(int(a) * int(b) for a, b in zip(r, s)) for s in y] for r in x]
        assert vector_codes.exact_products(x, y).tolist() == exact


def test_codes_equal_a_plain_search(spark):
    rows = made_up(200, 8, 6)
    numbers = integer_vectors(vectors(spark, rows), 1024, "label", "error").withColumnRenamed("error", "note")
    found, books = vector_codes.compress(numbers, 8, parts=4, entries=16, rounds=3)
    kept = whole(rows, 1024, 8)
    first = [v for _, v, _ in sorted(kept, key=lambda r: (r[0], r[1]))[:16]]
    cut = lambda v, p: v[2 * p:2 * p + 2]
    expected_books = [lloyd([cut(v, p) for _, v, _ in kept], [cut(v, p) for v in first], 3) for p in range(4)]
    assert books.tolist() == expected_books
    best = lambda v: [min((distance(cut(v, p), e), k) for k, e in enumerate(expected_books[p])) for p in range(4)]
    expected = sorted((i, [k for _, k in best(v)], sum(d for d, _ in best(v))) for i, v, _ in kept)
    assert sorted((r.vec_id, r.codes, r.error) for r in found.collect()) == expected
    assert {r.note for r in found.collect()} == {"extra"}


def test_embedding_jobs_add_up(spark, tmp_path):
    rows = made_up(400, 64, 7)
    vectors(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    clusters = clustering.embedding_clusters(spark, str(tmp_path))
    codes = vector_codes.embedding_codes(spark, str(tmp_path))
    n = len(whole(rows, 1, 64))
    assert clusters.count() == codes.count() == n
    assert clusters.where("cluster_inertia > inertia").isEmpty()
    assert clusters.agg(F.sum("distance") - F.max("inertia")).first()[0] == 0
    sums = codes.groupBy("label").agg(F.sum("error").alias("e"), F.max("label_error").alias("all")).collect()
    assert len(sums) == 3 and all(r.e == r["all"] for r in sums)
    assert codes.where(~F.col("code").rlike("^[0-9a-f]{8}$")).isEmpty()


def test_empty_tables_give_empty_results(spark, tmp_path):
    vectors(spark, [(1, None, 0)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert clustering.embedding_clusters(spark, str(tmp_path)).isEmpty()
    assert vector_codes.embedding_codes(spark, str(tmp_path)).isEmpty()
