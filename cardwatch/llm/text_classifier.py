"""Linear text classifier on character n-grams, scaled by naive Bayes ratios.

For every n-gram and class, the log of how much more often the class's
documents contain it (the log-count ratio) scales the n-gram's feature. A
softmax regression then weighs the scaled features. N-grams whose ratio could
be chance have no feature, so neutral text adds nothing, however long it is.

Features are counted in Spark tasks. The driver sees sums over hash buckets
and, of at most ``max_rows`` labelled documents, which features they contain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.blocks import text_blocks

SIZES = (3, 4, 5)  # characters in an n-gram
BUCKETS = 1 << 20  # of hashed n-grams
FEATURES = 1024  # the most that a model keeps
LEAST_Z = 5.0  # standard errors by which a ratio must differ from chance
MAX_ROWS = 20_000  # labelled documents that a model is fitted on


@cache
def _lower() -> np.ndarray:
    """Code point to its lower-case form, where that is a single one."""
    return np.array([ord(x) if len(x := chr(p).lower()) == 1 else p for p in range(0x110000)], np.uint32)


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Offsets of the texts in characters, and per n-gram size each position's bucket.

    N-grams that run over a text's end are there too; leave them out by position.
    """
    offsets = np.cumsum([0, *map(len, texts)])
    points = _lower()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    found, sums = [], points * np.uint32(0x9E3779B1)
    for n in range(2, SIZES[-1] + 1):
        sums = (sums[:max(len(points) - n + 1, 0)] ^ points[n - 1:]) * np.uint32(0x85EBCA6B)
        sums = sums ^ (sums >> np.uint32(15))
        if n in SIZES:
            found.append((sums * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return offsets, found


def _texts(part: pa.RecordBatch) -> list[str]:
    return [t or "" for t in part.column("text").to_pylist()]


def _count_documents(classes: int):
    """In how many of a task's documents of each class does a bucket occur?"""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((classes, BUCKETS), np.int64)
        for part, _, _ in text_blocks(batches):
            offsets, found = ngram_buckets(_texts(part))
            for label, a, b in zip(part.column("label").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                own = np.concatenate([x[a:max(b - n + 1, a)] for x, n in zip(found, SIZES, strict=True)])
                own.sort()
                counts[label, own[np.append(True, own[1:] != own[:-1])] if len(own) else own] += 1
        buckets = np.flatnonzero(counts.any(axis=0))
        for first in range(0, len(buckets), 1 << 16):
            some = buckets[first:first + (1 << 16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some), *(pa.array(c[some]) for c in counts)], ["bucket", *(f"n{k}" for k in range(classes))])
    return run


class TextClassifier:
    """Class probabilities of whole texts. Made by :func:`fit`."""

    def __init__(self, classes: list[str], buckets: np.ndarray, weights: np.ndarray, bias: np.ndarray):
        self.classes, self.weights, self.bias = classes, weights, bias
        self.place = np.zeros(BUCKETS, np.uint16)  # of a bucket's feature, from 1
        self.place[buckets] = np.arange(1, len(buckets) + 1)

    def contained(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which text contains which feature, as sorted distinct pairs."""
        offsets, found = ngram_buckets(texts)
        pairs = []
        for buckets, n in zip(found, SIZES, strict=True):
            places = self.place[buckets]
            at = np.flatnonzero(places)
            text = np.searchsorted(offsets, at, "right") - 1
            inside = at + n <= offsets[text + 1]
            pairs.append(text[inside] * (FEATURES + 1) + places[at[inside]] - 1)
        return np.divmod(np.unique(np.concatenate(pairs)), FEATURES + 1)

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """A row per text, a column per class. Any text has some, the empty one too."""
        text, feature = self.contained(texts)
        return softmax(self.bias + np.stack(
            [np.bincount(text, w[feature], len(texts)) for w in self.weights], axis=1))


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def bounded_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` of ``labels(doc_id, label)``, drawn by a hash of the id."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> TextClassifier:
    """Learn the classes of ``labels(doc_id, label)`` from the texts of ``docs``.

    Rows without an id or label teach nothing. If there are more than
    ``max_rows`` labelled documents, a random sample of that size is used. With
    no labelled text at all the model knows one class, named ``""``; with one
    class it is certain of that.
    """
    labels = labels.select("doc_id", F.col("label").cast("string").alias("label")).dropna()
    sample = bounded_sample(labels, max_rows)
    classes = sorted(r.label for r in sample.select("label").distinct().collect()) or [""]
    index = F.array_position(F.array(*map(F.lit, classes)), F.col("label")) - 1
    # The sample's ids are few enough to be sent to every task.
    rows = docs.select("doc_id", "text").join(
        F.broadcast(sample.select("doc_id", index.cast("int").alias("label"))), "doc_id").select("label", "text")

    names = [f"n{k}" for k in range(len(classes))]
    sums = (rows.mapInArrow(_count_documents(len(classes)), "bucket long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names))
            .filter(" + ".join(names) + " >= 5").toArrow())
    totals = np.zeros(len(classes))
    for r in rows.groupBy("label").count().collect():
        totals[r["label"]] = r["count"]
    if np.count_nonzero(totals) < 2:
        only = classes[int(totals.argmax())]
        return TextClassifier([only], np.empty(0, np.int64), np.zeros((1, 0)), np.zeros(1))
    counts = np.stack([sums.column(n).to_numpy() for n in names])
    ratios, z = log_count_ratios(counts, totals)
    # Each class in turn gives its strongest n-gram, so none is left with weak ones.
    places = np.argsort(np.argsort(-np.abs(z), axis=1, kind="stable"), axis=1)
    best = np.argsort(places.min(axis=0), kind="stable")[:FEATURES]
    best = best[np.abs(z[:, best]).max(axis=0) >= LEAST_Z]
    buckets, ratios = sums.column("bucket").to_numpy()[best], ratios[:, best]

    model = TextClassifier(classes, buckets, np.zeros_like(ratios), np.zeros(len(classes)))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in text_blocks(batches):
            text, feature = model.contained(_texts(part))
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int16)))
            yield pa.RecordBatch.from_arrays([part.column("label"), lists], ["label", "features"])

    seen = rows.mapInArrow(features, "label int, features array<short>").toArrow()
    lists = seen.column("features").combine_chunks()
    contained = np.zeros((len(lists), len(buckets)), np.float32)  # MAX_ROWS by FEATURES at most
    contained[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
    model.weights, model.bias = _regress(contained, seen.column("label").to_numpy(), ratios)
    return model


def log_count_ratios(counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per class and n-gram: log odds of containing it against all other classes, and its z score."""
    inside, outside = counts, counts.sum(axis=0) - counts
    own, other = totals[:, None] + 1, totals.sum() - totals[:, None] + 1
    ratios = np.log((inside + 0.5) / own) - np.log((outside + 0.5) / other)
    share = (inside + outside) / (own + other)
    return ratios, (inside / own - outside / other) / np.sqrt(share * (1 - share) * (1 / own + 1 / other))


def _regress(seen: np.ndarray, label: np.ndarray, ratios: np.ndarray, steps: int = 200,
             rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Softmax regression on scaled features by full gradients with adaptive steps (Adam).

    ``seen`` says which document (row) contains which feature (column).
    """
    classes = len(ratios)
    truth = np.eye(classes, dtype=np.float32)[label]
    # The last column is the bias. Starting from a share of the plain ratios saves steps.
    w = np.concatenate([np.full_like(ratios, 0.1), np.log(truth.mean(axis=0) + 1e-9)[:, None]], axis=1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = softmax(seen @ (w[:, :-1] * ratios).T.astype(np.float32) + w[:, -1]) - truth
        slope = np.concatenate([(error.T.astype(np.float32) @ seen) * ratios, error.sum(axis=0)[:, None]], axis=1)
        slope /= len(label)
        slope[:, :-1] += decay * w[:, :-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w[:, :-1] * ratios, w[:, -1]
