import hashlib

import numpy as np
import pytest

from cardwatch.llm import centroid_clusters
from cardwatch.llm.centroid_clusters import Simplex, cluster, possible, squared


def by_hand(ids, vectors, k, rounds, seed):
    """Every vector against every centroid, in Python's own integers."""
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), vectors[i]))
    centroids = [vectors[i] for i in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for v in vectors]

    for _ in range(rounds):
        owners = [n for _, n in assign()]
        for n in range(len(centroids)):
            own = [v for v, o in zip(vectors, owners) if o == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    total = sum(d for d, _ in found)
    return {(i, n, d, sum(e for e, m in found if m == n), total,
             hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, (d, n) in zip(ids, found)}


@pytest.mark.parametrize("parts", [1, 5])
def test_clusters_match_plain_comparison(spark, parts):
    pick = np.random.default_rng(4)
    vectors = (pick.integers(-40, 40, (6, 7))[pick.integers(0, 6, 300)] + pick.integers(-9, 9, (300, 7))).tolist()
    vectors[50:90] = [vectors[50]] * 40  # copies
    vectors[0] = [2 ** 26] * 7
    ids = list(range(1000, 1300))
    odd = [(1, None), (2, []), (3, [1, None, 0, 0, 0, 0, 0]), (4, [1 << 30] * 7)]
    frame = spark.createDataFrame([*zip(ids, vectors), *odd], "vec_id long, vector array<long>").repartition(parts)
    found = {tuple(r) for r in cluster(frame.selectExpr("*", "1 AS cluster", "2 AS apex"), 5, 4, 9).collect()}
    assert found == by_hand(ids, vectors, 5, 4, 9)


def test_few_equal_or_no_vectors(spark):
    schema = "vec_id long, vector array<long>"
    assert cluster(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, [3, -1]), (2, [3, -1]), (3, [5, 5])]
    found = {tuple(r) for r in cluster(spark.createDataFrame(rows, schema), rounds=2).collect()}
    assert found == by_hand([1, 2, 3], [v for _, v in rows], 8, 2, 3)


def test_bounds_never_rule_out_the_nearest():
    pick = np.random.default_rng(8)
    points = pick.integers(-500, 500, (400, 12))
    simplex = Simplex(points[:6])
    apexes = simplex.apexes(points).astype(np.float32).astype(float)
    candidates = possible(apexes, simplex.apexes(points[:9]))
    nearest = np.stack([squared(points, c) for c in points[:9]], axis=1).argmin(axis=1)
    assert candidates[np.arange(400), nearest].all() and candidates.mean() < 1
    # A pivot as centroid has no height, so its distances are known and one candidate is left.
    assert possible(apexes, simplex.apexes(points[:6])).sum() <= 410


def test_job_leaves_out_unusable_embeddings(spark, tmp_path):
    rows = [(1, [0.5] * 64), (2, [0.25] * 64), (3, [0.5] * 63), (4, [float("nan")] * 64), (5, [float("inf")] * 64),
            (6, None), (7, [None] * 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = centroid_clusters.embedding_clusters(spark, str(tmp_path)).collect()
    assert {r.vec_id: r.distance for r in found} == {1: 0, 2: 0} and {r.inertia for r in found} == {0}
