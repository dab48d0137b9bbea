"""Text quality by compression: which of two dictionaries makes a text smaller?

One Zstandard dictionary is built from good labelled text and one from bad. A text
is compressed with each, piece by piece, so that a long text can't serve as its own
dictionary. The difference of the two sizes over the text's own is turned into a
probability by a logistic curve, fitted on labelled documents that the dictionaries
have not seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.blocks import text_blocks
from cardwatch.llm.tables import corpus, fold, with_fields
from cardwatch.llm.text_classifier import bounded_sample

MAX_ROWS = 20_000  # labelled documents that the dictionaries and the curve are made from
MAX_PIECES = 10_000  # pieces of those documents' texts in a class's dictionary, before it is condensed
PIECE = 1_024  # bytes of text compressed at a time
DICTIONARY = 112_640  # bytes of a dictionary
LEVEL = 3
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """Dictionaries of bad and good text, and a logistic curve over the sizes they give.

    Without dictionaries, every text has the curve's value at 0.
    """

    dictionaries: list[bytes]
    slope: float = 0.0
    offset: float = 0.0
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_compressors": []}

    def difference(self, text: bytes) -> float:
        """Bytes saved by the good dictionary against the bad one, for each byte of text."""
        if not text or not self.dictionaries:
            return 0.0
        if not self._compressors:
            self._compressors = [_compressor(d) for d in self.dictionaries]
        bad, good = (sum(len(c.compress(text[i:i + PIECE])) for i in range(0, len(text), PIECE))
                     for c in self._compressors)
        return (bad - good) / len(text)

    def scores(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.offset, -500, 500)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary),
                                    write_content_size=False, write_dict_id=False)


def build_dictionary(pieces: list[bytes]) -> bytes:
    """The strings that recur most in the pieces. Too little text for a choice is taken as it is."""
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY:]


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole texts, cut into pieces."""
    for part, data, offsets in text_blocks(batches):
        good, cut = [], []
        for label, first, last in zip(part.column("good").to_pylist(), offsets[:-1], offsets[1:], strict=True):
            own = [data[i:min(i + PIECE, last)].tobytes() for i in range(first, last, PIECE)]
            cut += own
            good += [label] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(good, pa.int32()), pa.array(cut, pa.binary())], ["good", "piece"])


def _differences(model: QualityModel, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for part, data, offsets in text_blocks(batches):
        yield part, np.array([model.difference(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels(doc_id, label)`` calls good (1) or bad (0).

    Rows without an id or with any other label teach nothing. If more than
    ``max_rows`` remain, a random sample of that size is used. Half of it gives the
    dictionaries and half the curve. Where either class lacks text for them, every
    score is the share of good labels, with one more of each class counted.
    """
    sample = bounded_sample(labels.filter("label IN (0, 1) AND doc_id IS NOT NULL")
                            .select("doc_id", F.col("label").cast("int").alias("label")), max_rows)
    # The sample's ids are few enough to be sent to every task.
    rows = docs.select("doc_id", "text").join(
        F.broadcast(sample.withColumnRenamed("label", "good")), "doc_id").filter("text != ''")
    half = F.xxhash64("doc_id", F.lit("half")) % 2 == 0
    pieces = rows.filter(half).select("good", "text").mapInArrow(_pieces, "good int, piece binary")
    drawn = [[r.piece for r in pieces.filter(F.col("good") == g).select("piece")
              .orderBy(F.xxhash64("piece"), "piece").limit(MAX_PIECES).collect()] for g in (0, 1)]
    model = QualityModel([build_dictionary([bytes(p) for p in d]) for d in drawn] if all(drawn) else [])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _differences(model, batches):
            yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(found)], ["good", "difference"])

    seen = rows.filter(~half).select("good", "text").mapInArrow(run, "good int, difference double").toArrow()
    good = seen.column("good").to_numpy()
    if not drawn[0] or not drawn[1] or len(np.unique(good)) < 2:
        counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
        return QualityModel([], 0.0, float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))))
    model.slope, model.offset = fit_curve(seen.column("difference").to_numpy(), good)
    return model


def fit_curve(differences: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method.

    Targets stop short of 0 and 1, so that perfectly separated classes have a finite slope.
    """
    scale = float(np.abs(differences).max()) or 1.0
    x = np.stack([differences / scale, np.ones(len(good))], axis=1)
    n = good.sum()
    truth = np.where(good == 1, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    weights = np.array([0.0, np.log((n + 1) / (len(good) - n + 1))])

    def loss(w: np.ndarray) -> float:
        return float((np.logaddexp(0, x @ w) - truth * (x @ w)).sum())

    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ weights)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - truth))
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def score(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score``, the probability that a text is good, and ``predicted``, 1 from ``threshold`` on, else 0.

    Whole texts are read, and nothing but the text. Null and empty texts score what a
    text does that both dictionaries suit alike. Columns of those two names are
    replaced; all others stay.
    """
    kept = docs.drop("score", "predicted")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _differences(model, batches):
            scores = model.scores(found)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*part.schema.names, "score", "predicted"])

    return kept.mapInArrow(run, with_fields(kept, "score double, predicted int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones.

    A document is held out when its fold of five is 0.
    """
    docs = corpus(spark, folder)
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = corpus(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), learn(docs, labels)).drop("text")
