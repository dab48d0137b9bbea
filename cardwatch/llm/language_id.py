"""Language identification by rank-order profiles of character n-grams.

Each language is described by its most frequent letter n-grams in rank order.
A document's own ranking is held against every profile: each n-gram adds how
far out of place it is, or the largest distance if the profile lacks it. The
nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.blocks import text_blocks
from cardwatch.llm.tables import corpus, fold, with_fields

PROFILE_SIZE = 300
UNKNOWN = "und"
BLOCK = 1 << 19  # bytes of text at a time; their n-grams take a hundred times as much
_BITS = np.uint64(21)  # of one code point


@cache
def _letters() -> np.ndarray:
    """Code point to its lower-case letter, or 0 for anything but a letter."""
    table = np.zeros(0x110000, np.uint64)
    for point in range(0x110000):
        if chr(point).isalpha():
            table[point] = ord(chr(point).lower()[0])
    return table


def letter_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of one to three signs of the texts, and the text of each.

    Words are runs of letters with a blank (0) on either side; an n-gram holds
    at least one letter and no blank in its middle.
    """
    points = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "replace"), np.uint32)
    signs = _letters()[points]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    owner = np.append(owner, max(len(texts) - 1, 0))
    two, three = (signs[:-1] << _BITS) | signs[1:], None
    three = (two[:-1] << _BITS) | signs[2:]
    single = np.flatnonzero(signs)
    double = np.flatnonzero(two)
    triple = np.flatnonzero(signs[1:-1])  # by its middle letter
    grams = np.concatenate([signs[single], two[double] | np.uint64(1 << 62), three[triple] | np.uint64(1 << 63)])
    # A pair that starts at the blank after a text belongs to the next text.
    owners = np.concatenate([owner[single], owner[np.minimum(double + (signs[double] == 0), len(owner) - 1)],
                             owner[triple + 1]])
    return grams, owners


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language over one task's documents."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for part, _, _ in text_blocks(batches, block_bytes=BLOCK):
        langs = np.array(part.column("lang").to_pylist(), object)
        texts = np.array([t or "" for t in part.column("text").to_pylist()], object)
        for lang in set(langs):
            grams, counts = np.unique(letter_ngrams(list(texts[langs == lang]))[0], return_counts=True)
            if lang in totals:
                grams, where = np.unique(np.concatenate([totals[lang][0], grams]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([totals[lang][1], counts]), len(grams)).astype(np.int64)
            totals[lang] = grams, counts
    for lang, (grams, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
            ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each value of ``lang``, in rank order.

    Counts cover every row with a non-null ``lang``. The result has ``size``
    numbers per language, so it grows with the languages, not the documents.
    """
    rows = labelled.filter(F.col("lang").isNotNull()).select("text", F.col("lang").cast("string").alias("lang"))
    counts = (rows.mapInArrow(_count_ngrams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = counts.withColumn("place", place).filter(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Profiles:
    """Learned rankings, ready to be held against documents."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.langs = sorted(profiles)
        self.size = size
        known = [np.array(profiles[lang], np.int64).view(np.uint64) for lang in self.langs]
        self.grams = np.unique(np.concatenate(known)) if known else np.empty(0, np.uint64)
        # A row per language; n-grams that it lacks stay at the rank -1.
        self.ranks = np.full((len(known), len(self.grams) + 1), -1)
        for row, grams in zip(self.ranks, known, strict=True):
            row[np.searchsorted(self.grams, grams)] = np.arange(len(grams))

    def nearest(self, grams: np.ndarray) -> tuple[str, float]:
        """The language of a text with these n-grams, and a score from 0 to 1."""
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        distinct, counts = np.unique(grams, return_counts=True)
        top = distinct[np.argsort(-counts, kind="stable")[:self.size]]
        where = np.searchsorted(self.grams, top)
        where[self.grams[np.minimum(where, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[:, where]
        distances = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(np.argmin(distances))
        return self.langs[best], 1.0 - float(distances[best]) / (self.size * len(top))


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (one minus the relative distance).

    Whole texts are read, and nothing but the text. A text that is null or has
    no letter gets ``und`` and 0, and so does every text when no profile was
    learned. Equal distances go to the language first in the alphabet. Columns
    of those two names are replaced; all others stay.
    """
    known = Profiles(profiles, size)
    kept = docs.drop("lang_pred", "score")
    schema = with_fields(kept, "lang_pred string, score double")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in text_blocks(batches, block_bytes=BLOCK):
            grams, owners = letter_ngrams([t or "" for t in part.column("text").to_pylist()])
            order = np.argsort(owners, kind="stable")
            ends = np.searchsorted(owners[order], np.arange(part.num_rows + 1))
            grams = grams[order]
            found = [known.nearest(grams[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*part.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predict, schema)


def keep_recognised(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The documents in which a language can be recognised, columns unchanged.

    Without any profile, these are all documents that have a letter.
    """
    if not profiles:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Predictions travel under the ids' side of the row, so a clashing column survives.
    judged = docs.select(F.struct("*").alias("row"), "text")
    return identify(judged, profiles).filter(F.col("lang_pred") != UNKNOWN).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    A document is held out when its fold of five is 0.
    """
    docs = corpus(spark, folder)
    held_out = fold(F.col("doc_id"), 5) == 0
    profiles = learn_profiles(docs.filter(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")
