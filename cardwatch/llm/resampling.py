"""Importance resampling: draw the documents whose words are most like a target's.

Runs of words are hashed into buckets. A bucket gains weight where the target
uses it more than the corpus does, and a document's weight sums the gains of its
features. Noise drawn from the document's id (Gumbel's distribution) makes the
highest scores a random draw by weight, without replacement.

Scores are stored. How high a score must be to be drawn is found by bisection:
each job counts the documents above a few thresholds exactly. Among documents that
tie at the cutoff, the same search on their ids settles who is drawn. Only drawn
rows are sorted, split by ranges of scores.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.blocks import text_blocks
from cardwatch.llm.tables import corpus, stored

BUCKETS = 10_000
LONGEST = 1  # words in a feature, at most
LEAST_WORDS = 20  # in a document that may be drawn
PERCENT = 10  # of those documents that are drawn
SEED = 2024
HALVINGS = 4  # of the range of thresholds by one counting job
RANKED_ROWS = 1_000_000  # drawn rows sorted by one task, about

# Bytes of words once A-Z are lower-cased: 0-9, a-z and all bytes of characters beyond ASCII.
_SOLID = np.zeros(256, bool)
_SOLID[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_CRC = np.arange(256, dtype=np.uint32)  # the register after each single byte
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)
_LONG = 64  # bytes; longer words are hashed one by one


def _step(register: np.ndarray, data: np.ndarray) -> np.ndarray:
    return _CRC[(register ^ data) & 0xFF] ^ (register >> np.uint32(8))


def _feed(register: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 registers after the bytes of each one's word."""
    order = np.argsort(-lengths, kind="stable")
    fed, starts, lengths = register[order], starts[order], lengths[order]
    long = int(np.searchsorted(-lengths, -_LONG))
    for i in range(long):
        word = data[starts[i]:starts[i] + lengths[i]].tobytes()
        fed[i] = zlib.crc32(word, int(fed[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    for place in range(int(lengths[long]) if long < len(lengths) else 0):
        last = int(np.searchsorted(-lengths, -place))  # words longer than place come before it
        fed[long:last] = _step(fed[long:last], data[starts[long:last] + place])
    result = np.empty_like(fed)
    result[order] = fed
    return result


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of all words, and each text's bounds in them."""
    solid = _SOLID[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # no word runs over a text's end
    first[edges], last[edges - 1] = solid[edges], solid[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(starts, offsets)


def feature_buckets(data: np.ndarray, offsets: np.ndarray, longest: int,
                    buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For runs of 1, 2, ... words, the bucket of the run at each word; and each text's bounds in the words.

    Runs that leave a text are there too; leave them out by position.
    """
    data = _LOWER[data]
    starts, lengths, bounds = _words(data, offsets)
    register = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    found = []
    for n in range(longest):
        if n:
            register = _step(register[:-1], np.uint32(0x20))
        register = _feed(register, data, starts[n:], lengths[n:])
        found.append((~register % np.uint32(buckets)).astype(np.int64))
        if not len(register):
            break
    return found, bounds


def feature_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all whole ``texts(text)`` fall in each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for _, data, offsets in text_blocks(batches):
            found, bounds = feature_buckets(data, offsets, longest, buckets)
            for n, some in enumerate(found):
                inside = np.zeros(len(some) + 1, np.int64)
                np.add.at(inside, bounds[:-1].clip(max=len(some)), 1)
                np.add.at(inside, np.maximum(bounds[1:] - n, bounds[:-1]).clip(max=len(some)), -1)
                counts += np.bincount(some[np.cumsum(inside[:-1]) > 0], minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]
    return totals


def bucket_gains(corpus_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier the target's features fall in each bucket."""
    size = len(corpus_counts)
    source_total, target_total = float(corpus_counts.sum() + size), float(target_counts.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * source_total / ((s + 1) * target_total)))
                     for s, t in zip(corpus_counts.tolist(), target_counts.tolist(), strict=True)])


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """doc_id, n_words, n_features and weight of every whole text of ``docs``. A null text has no words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            found, bounds = feature_buckets(data, offsets, longest, len(gains))
            features, weight = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
            for n, some in enumerate(found):
                first = bounds[:-1].clip(max=len(some))
                last = np.maximum(bounds[1:] - n, first).clip(max=len(some))
                sums = np.concatenate([[0], np.cumsum(gains[some])])
                features += last - first
                weight += sums[last] - sums[first]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(features), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variate, fixed by the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln(share)))


def cutoff(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The largest v that ``value`` reaches in at least ``wanted`` rows, and in how many it exceeds v.

    ``wanted`` is from 1 to the number of rows, and ``value`` a long without nulls.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0
    while low < high:
        parts = 1 << HALVINGS
        steps = sorted({low + -(-(high - low) * i // parts) for i in range(1, parts + 1)})
        counts = rows.agg(*(F.count_if(value >= F.lit(s).cast("long")) for s in steps)).first()
        reached = sum(c >= wanted for c in counts)
        if reached < len(steps):
            high, above = steps[reached] - 1, counts[reached]
        if reached:
            low = steps[reached - 1]
    return low, above


def draw(scored: DataFrame, wanted: int) -> Column:
    """Which rows of ``scored(doc_id, score)`` are the ``wanted`` highest; ties go to smaller ids.

    Rows that share score and id are drawn together.
    """
    if wanted < 1:
        return F.lit(False)
    score, above = cutoff(scored, F.col("score"), wanted)
    tied = scored.filter(F.col("score") == score)
    # Bitwise negation turns the order of ids round and can't overflow.
    last, _ = cutoff(tied, F.bitwise_not("doc_id"), wanted - above)
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= ~last))


def ranked(drawn: DataFrame, rows: int) -> DataFrame:
    """Add ``rank``, from 1 by falling score, then by id. Ranges of scores are sorted apart."""
    order = [F.desc("score"), F.asc("doc_id")]
    parts = -(-rows // RANKED_ROWS) or 1
    # The number of a row has its task's above the lower 33 bits, and its place in the task below.
    placed = stored(drawn.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "drawn")
    task = F.shiftright("place", 33)
    before, offsets = 0, []
    for r in placed.groupBy(task.alias("task")).count().orderBy("task").collect():
        offsets.append((r["task"], before - (r["task"] << 33) + 1))
        before += r["count"]
    # One row per task.
    shifts = drawn.sparkSession.createDataFrame(offsets, "task long, shift long")
    return (placed.withColumn("task", task).join(F.broadcast(shifts), "task")
            .withColumn("rank", F.col("place") + F.col("shift")).drop("task", "place", "shift"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, favouring those like ``target(text)``.

    Returns doc_id, n_features, weight, score and rank of every document; rank is
    null where it isn't drawn. The number drawn is rounded down. Null and empty
    texts weigh 0 and have a score. A row without an id has no score and is never
    drawn. An empty target favours rare features; empty documents give an empty
    result. Columns other than doc_id and text are not read.
    """
    gains = bucket_gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))
    scored = stored(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")
    able = scored.filter((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    wanted = able.count() * percent // 100
    chosen = (F.col("n_words") >= least_words) & F.coalesce(draw(able, wanted), F.lit(False))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    others = scored.filter(~chosen).withColumn("rank", F.lit(None).cast("long"))
    return ranked(scored.filter(chosen), wanted).select(columns).union(others.select(columns))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to be like the benchmark's texts."""
    return resample(corpus(spark, folder), corpus(spark, folder, "benchmark"))
