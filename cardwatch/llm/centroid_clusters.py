"""K-means on whole numbers, with centroids ruled out by distances to pivots.

Each vector's distances to a few pivots are measured once. They place it as the
apex of a simplex that stands on the pivots: its place above the base, and its
height. Between any two apexes, the Euclidean distance with both heights on the
same side is a lower bound of the distance of the vectors, and that with heights
on opposite sides an upper bound. In every round, a centroid whose lower bound
exceeds another one's upper bound can't be the nearest. The rest are compared
exactly, in whole numbers, so pivots affect the speed and never the result.

Pivots are the points that centroids pass through in a short run on a bounded
sample, since later centroids lie close to the space between those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import corpus, stored
from cardwatch.llm.vector_search import quantised

SAMPLE = 4_096  # vectors whose short run gives the pivots
PIVOT_ROUNDS = (0, 1, 2, 3, 5, 10)  # rounds of that run whose centroids become pivots
LARGEST = 1 << 27  # component; squared distances of larger ones could exceed 64 bits
BLOCK = 4_096  # vectors compared at a time
SCALE = 1_024


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of matching rows."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


class Simplex:
    """Pivots, and the triangular coordinates of all but the first one."""

    def __init__(self, points: np.ndarray):
        self.pivots, self.base = points[:1], np.zeros((0, 0))
        reach = np.sqrt(squared(points, points[0]).max())
        for point in points[1:]:
            apex = self.apexes(point[None])[0]
            # A pivot close to the space of those before it would add rounding errors only.
            if apex[-1] > reach / 100:
                self.pivots = np.concatenate([self.pivots, point[None]])
                self.base = np.block([[self.base, np.zeros((len(self.base), 1))], [apex]])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates from the distances to the pivots; the height comes last."""
        distances = np.stack([squared(vectors, p) for p in self.pivots], axis=1).astype(float)
        if len(self.base):
            inner = (distances[:, :1] - distances[:, 1:] + (self.base ** 2).sum(axis=1)) / 2
            places = np.linalg.solve(self.base, inner.T).T
        else:
            places = distances[:, 1:]
        height = np.sqrt(np.maximum(distances[:, 0] - (places ** 2).sum(axis=1), 0))
        return np.concatenate([places, height[:, None]], axis=1)


def possible(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroid (column) could be a vector's (row's) nearest, by their apexes."""
    size = (apexes ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1)
    low = size - 2 * apexes @ centroids.T
    high = low + 4 * apexes[:, -1:] * centroids[:, -1]
    # Apexes are kept as 32-bit floats; the last term exceeds what that rounds off.
    return low <= high.min(axis=1)[:, None] + 1e-5 * size


def nearest(vectors: np.ndarray, centroids: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest candidate and its squared distance; ties go to the smaller number."""
    row, column = np.nonzero(candidates)
    distances = np.full(candidates.shape, np.iinfo(np.int64).max)
    distances[row, column] = squared(vectors[row], centroids[column])
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def moved(centroids: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Centroids after a round: floor of the mean. Empty clusters keep theirs."""
    return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)


def _sums(clusters: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    sums = np.zeros((k, vectors.shape[1]), np.int64)
    np.add.at(sums, clusters, vectors)
    return np.bincount(clusters, minlength=k), sums


def _pivots(sample: np.ndarray, k: int) -> np.ndarray:
    centroids, passed = sample[:k], []
    for turn in range(max(PIVOT_ROUNDS) + 1):
        if turn in PIVOT_ROUNDS:
            passed.append(centroids)
        clusters = np.stack([squared(sample, c) for c in centroids], axis=1).argmin(axis=1)
        centroids = moved(centroids, *_sums(clusters, sample, k))
    return np.concatenate(passed)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _with_apexes(simplex: Simplex):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                apexes = simplex.apexes(_rows(part.column("vector")).astype(np.int64)).astype(np.float32)
                ends = pa.array(np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, pa.array(apexes.ravel()))],
                    [*part.schema.names, "apex"])
    return run


class _Assign:
    """Gives vectors to centroids inside tasks."""

    def __init__(self, simplex: Simplex, centroids: np.ndarray):
        self.centroids, self.apexes = centroids, simplex.apexes(centroids)

    def parts(self, batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                vectors = _rows(part.column("vector")).astype(np.int64)
                candidates = possible(_rows(part.column("apex")).astype(float), self.apexes)
                yield part, vectors, *nearest(vectors, self.centroids, candidates)

    def totals(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per cluster and task."""
        k = len(self.centroids)
        counts, sums = np.zeros(k, np.int64), np.zeros(self.centroids.shape, np.int64)
        for _, vectors, clusters, _ in self.parts(batches):
            more = _sums(clusters, vectors, k)
            counts, sums = counts + more[0], sums + more[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(k, dtype=np.int32)), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"])

    def clusters(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, clusters, distances in self.parts(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(clusters.astype(np.int32)), pa.array(distances)],
                ["vec_id", "cluster", "distance"])


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster ``vectors(vec_id, vector)``, arrays of whole numbers of one length.

    The k vectors whose ids have the smallest SHA-256 with the seed are the first
    centroids; fewer vectors give fewer clusters. Each round gives every vector to
    its nearest centroid (ties: the smaller number) and moves each centroid to the
    floor of its vectors' mean; a centroid without vectors stays. A last pass
    returns vec_id, cluster, distance (squared), cluster_inertia and inertia (the
    distances summed over the cluster and over all) and centroid_sha256.

    Null and empty vectors and those with a component beyond 2^27 take no part.
    Repeated rows count each; rows without an id are clustered but never start a
    cluster while others can. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    known = vectors.filter(F.size("vector") > 0).filter(
        F.forall("vector", lambda x: x.between(-LARGEST, LARGEST))).select("vec_id", F.col("vector").cast("array<int>"))
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = known.orderBy(by_hash.asc_nulls_last(), "vector").limit(SAMPLE).toArrow().column("vector").combine_chunks()
    if not len(first):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    sample = _rows(first).astype(np.int64)
    centroids = sample[:k]
    simplex = Simplex(_pivots(sample, len(centroids)))
    placed = stored(known.mapInArrow(_with_apexes(simplex), "vec_id long, vector array<int>, apex array<float>"), "apexes")

    sums = [F.sum(F.get("sums", F.lit(i))) for i in range(sample.shape[1])]
    for _ in range(rounds):
        totals = placed.mapInArrow(_Assign(simplex, centroids).totals, "cluster int, n long, sums array<long>")
        found = totals.groupBy("cluster").agg(F.sum("n"), F.array(*sums)).orderBy("cluster").collect()
        centroids = moved(centroids, np.array([r[1] for r in found]), np.array([r[2] for r in found]))

    last = stored(placed.mapInArrow(_Assign(simplex, centroids).clusters, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r[0]: r[1] for r in last.groupBy("cluster").agg(F.sum("distance")).collect()}
    facts = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c, total in inertia.items()]
    # One row per cluster.
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return last.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings that have 64 finite components."""
    vectors = corpus(spark, folder, "embeddings").filter(F.size("embedding") == 64)
    return cluster(vectors.select("vec_id", quantised(F.col("embedding"), SCALE).alias("vector")))
