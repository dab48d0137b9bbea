"""Toxicity scores from a character n-gram classifier trained on labelled text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.blocks import text_blocks
from cardwatch.llm.tables import corpus, fold, with_fields
from cardwatch.llm.text_classifier import TextClassifier, fit

THRESHOLD = 0.3


def score(docs: DataFrame, model: TextClassifier, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score``, the probability of class ``1``, and ``predicted``, 0 or 1.

    Whole texts are read, and nothing but the text; a null text counts as
    empty. Without a class ``1`` in the training data every score is 0. Columns
    of those two names are replaced; all others stay.
    """
    kept = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part, _, _ in text_blocks(batches):
            found = known.probabilities([t or "" for t in part.column("text").to_pylist()])
            toxic = found[:, known.classes.index("1")] if "1" in known.classes else found[:, 0] * 0.0
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(toxic), pa.array((toxic >= threshold).astype("int32"))],
                [*part.schema.names, "score", "predicted"])

    return kept.mapInArrow(run, with_fields(kept, "score double, predicted int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones.

    A document is held out when its fold of four is 2.
    """
    docs = corpus(spark, folder)
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = corpus(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), fit(docs, labels)).drop("text")
