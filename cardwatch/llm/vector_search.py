"""Exact top-k search by inner product, pruned block by block.

Vectors are laid out so that similar ones are neighbours, and cut into ranges.
A range holds blocks: a small forward index of whole vectors, with the largest
and smallest value of every component. The sum of a query's products with those
bounds is the most that any vector of the block can score. For each query, the
blocks of a range are visited by falling bounds until these drop below the
k-th best score so far.

Each query is first run against the range that it lies in itself. Its k-th
score there prunes the search of all other ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import corpus, stored

RANGE = 32_768  # vectors in a range, about
BLOCK = 256  # vectors in a block
CHUNK = 1_024  # queries that travel together
SCALE = 256
NONE = -(1 << 62)  # below any score


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; null if the vector is, or any component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, whole)


def _neighbourhood(values: Column) -> list[Column]:
    """Orders vectors by where they are largest and smallest."""
    return [F.array_position(values, F.array_max(values)), F.array_position(values, F.array_min(values))]


class _Found:
    """The best k ``(score, id)`` of each query; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
        self.queries, self.own, self.k = queries, own, k
        self.floor = floor  # a score that k vectors are known to reach
        self.scores = np.full((len(queries), k), NONE)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def search(self, blocks: list[tuple[np.ndarray, np.ndarray]]) -> None:
        lows = np.stack([v.min(axis=0) for _, v in blocks])
        highs = np.stack([v.max(axis=0) for _, v in blocks])
        bounds = product(np.maximum(self.queries, 0), highs) + product(np.minimum(self.queries, 0), lows)
        order = np.argsort(-bounds, axis=1, kind="stable")
        active = np.arange(len(self.queries))
        for turn in range(len(blocks)):
            # A bound that equals the k-th score may hide a tie with a smaller id.
            mine = order[active, turn]
            alive = bounds[active, mine] >= np.maximum(self.floor[active], self.scores[active, -1])
            active, mine = active[alive], mine[alive]
            if not len(active):
                return
            for block in np.unique(mine):
                self._add(active[mine == block], *blocks[block])

    def _add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = product(self.queries[rows], vectors)
        scores[ids == self.own[rows, None]] = NONE
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        owners = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        best = np.lexsort((owners, -scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.ids[rows] = np.take_along_axis(owners, best, axis=1)

    def rows(self) -> pa.RecordBatch:
        real = (self.scores > NONE) & (self.scores >= self.floor[:, None])
        query = np.broadcast_to(self.own[:, None], real.shape)[real]
        return pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(self.ids[real]), pa.array(self.scores[real])], ["query_id", "vec_id", "score"])


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; fast where doubles can hold them."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sorted vectors as blocks of a range."""
    place = TaskContext.get().partitionId()
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            part = batch.slice(first, BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array([place], pa.int32()), pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([_matrix(part).tobytes()], pa.binary())], ["range", "ids", "vectors"])


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.array(row["ids"], np.int64)
    return ids, np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)


def _search_own(k: int, every: int):
    """Run the queries of each range against that range, and pack them for the others."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, rows in _by_range(batches):
            blocks = list(map(_unpack, rows))
            ids, vectors = (np.concatenate(x) for x in zip(*blocks, strict=True))
            asked = np.flatnonzero(ids % every == 0)
            for first in range(0, len(asked), CHUNK):
                some = asked[first:first + CHUNK]
                found = _Found(vectors[some], ids[some], np.full(len(some), NONE), k)
                found.search(blocks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place], pa.int32()), pa.array([ids[some].tolist()], pa.list_(pa.int64())),
                     pa.array([vectors[some].tobytes()], pa.binary()),
                     pa.array([found.scores[:, -1].tolist()], pa.list_(pa.int64())),
                     pa.array([[dict(vec_id=i, score=s) for i, s in zip(a, b, strict=True)]
                               for a, b in [(found.ids.ravel().tolist(), found.scores.ravel().tolist())]],
                              pa.list_(pa.struct({"vec_id": pa.int64(), "score": pa.int64()})))],
                    ["home", "ids", "vectors", "floor", "best"])
    return run


def _by_range(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Consecutive rows of the same range."""
    place, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["range"] != place and rows:
                yield place, rows
                rows = []
            place = row["range"]
            rows.append(row)
    if rows:
        yield place, rows


def _search_others(k: int):
    """Of rows sorted by range, the blocks of a range come first, then the queries sent to it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, blocks = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["range"] != place:
                    place, blocks = row["range"], []
                if row["floor"] is None:
                    blocks.append(_unpack(row))
                elif blocks:
                    ids, vectors = _unpack(row)
                    found = _Found(vectors, ids, np.array(row["floor"], np.int64), k)
                    found.search(blocks)
                    yield found.rows()
    return run


def top_k(vectors: DataFrame, every: int, k: int = 5, range_size: int = RANGE) -> DataFrame:
    """For each vector whose id is divisible by ``every``, its k best partners.

    ``vectors`` has vec_id (a unique long) and vector, an array of longs of one
    length. Every vector but the query's own competes. Returns query_id, rank
    (from 1), vec_id and score, the inner product; ties go to the smaller id. Null
    vectors take no part. With k or fewer other vectors, all are returned.
    """
    known = vectors.filter("vector IS NOT NULL AND size(vector) > 0").select("vec_id", "vector")
    ranges = max(1, -(-known.count() // range_size))
    order = [*_neighbourhood(F.col("vector")), F.col("vec_id")]
    blocks = stored(known.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                    .mapInArrow(_pack, "range int, ids array<long>, vectors binary"), "blocks")
    queries = stored(blocks.repartition(ranges, "range").sortWithinPartitions("range").mapInArrow(
        _search_own(k, every), "home int, ids array<long>, vectors binary, floor array<long>, "
                               "best array<struct<vec_id: long, score: long>>"), "queries")

    last = blocks.agg(F.max("range")).first()[0] or 0
    sent = (queries.select(F.explode(F.sequence(F.lit(0), F.lit(last))).alias("range"), "home", "ids", "vectors", "floor")
            .filter("range != home").drop("home"))
    met = blocks.withColumn("floor", F.lit(None).cast("array<long>")).unionByName(sent)
    elsewhere = (met.repartition(last + 1, "range").sortWithinPartitions("range", F.col("floor").isNotNull())
                 .mapInArrow(_search_others(k), "query_id long, vec_id long, score long"))
    # Each query has k places in "best", its own after those of the queries before it.
    at_home = (queries.select("ids", F.posexplode("best").alias("place", "b"))
               .select(F.get("ids", F.floor(F.col("place") / k).cast("int")).alias("query_id"), "b.vec_id", "b.score")
               .filter(F.col("vec_id") != np.iinfo(np.int64).max))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (elsewhere.union(at_home).withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all embeddings."""
    vectors = corpus(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, every=50)
