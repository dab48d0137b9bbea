"""Mix documents to target shares of tokens per domain, by soft membership.

A classifier trained on a labelled table gives each document a probability for
every domain. A document's rate says how often it should appear in the mix.
Rates start at 1 and are fitted by projected gradient least squares: the
expected tokens of each domain (rate times tokens times probability, summed)
should match the targets, and no rate is negative. Unless a size is asked for,
no document of the domain with the largest target is left out.

Only one number per domain goes back and forth between the driver and the
tasks in each step. Tasks recompute the rates from the steps so far, so no
state is kept and a lost executor costs nothing but its running tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.blocks import text_blocks, word_starts
from cardwatch.llm.tables import corpus, stored
from cardwatch.llm.text_classifier import TextClassifier, fit

# Shares of tokens in the mix, by domain.
TARGETS = {"clean": 0.9, "poor": 0.08, "toxic": 0.02}
TOLERANCE = 1e-3  # relative error of a domain's tokens at which the fit ends


def memberships(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``posteriors``, one for each class of the model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            found = shared.value.probabilities([t or "" for t in part.column("text").to_pylist()])
            tokens = np.diff(np.searchsorted(word_starts(data, offsets), offsets))
            ends = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(tokens), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))],
                ["doc_id", "n_tokens", "posteriors"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, posteriors array<double>")


def _rates(posteriors: np.ndarray, steps: list[np.ndarray], kept: int | None) -> np.ndarray:
    """Every document's rate after these steps, each a slope per domain.

    No rate is negative, and none below 1 where ``kept`` is the likeliest domain.
    """
    rates = np.ones(len(posteriors))
    least = (posteriors.argmax(axis=1) == kept).astype(float) if kept is not None else 0.0
    for step in steps:
        rates = np.maximum(rates - posteriors @ step, least)
    return rates


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("posteriors").flatten().to_numpy().reshape(batch.num_rows, -1)


def _domain_tokens(members: DataFrame, steps: list[np.ndarray], classes: int, kept: int | None) -> np.ndarray:
    """Expected tokens of every domain at the present rates."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(classes)
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch)
                sums += (_rates(found, steps, kept) * batch.column("n_tokens").to_numpy()) @ found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(classes)), pa.array(sums)], ["domain", "tokens"])

    sums = members.mapInArrow(run, "domain long, tokens double").groupBy("domain").agg(F.sum("tokens").alias("tokens"))
    out = np.zeros(classes)
    for row in sums.collect():
        out[row.domain] = row.tokens
    return out


def fit_rates(members: DataFrame, targets: np.ndarray,
              tokens: float | None = None) -> tuple[list[np.ndarray], int | None]:
    """Gradient steps that bring the domains' tokens to ``targets``, shares that sum to 1.

    The mix holds ``tokens`` tokens. If None, the domain with the largest target
    sets the size: none of its documents gets a rate below 1, and scarcer domains
    are repeated. That domain is returned beside the steps. A domain's squared
    error is divided by its tokens at rate 1, and a document's slope by its own
    tokens. The steps then have norm 1 at most whatever the corpus, so a step
    length of 1 always converges. The fit ends when every domain is within
    ``TOLERANCE`` of its target, or when a step no longer lowers the error by a
    thousandth: the targets can't all be met then, as for a domain without
    documents. If no domain with tokens has a target, all rates stay at 1.
    """
    steps: list[np.ndarray] = []
    before = now = _domain_tokens(members, steps, len(targets), None)
    present = before > 0
    if not (targets[present] > 0).any():
        return steps, None
    kept = None
    if tokens is None:
        # Of equal targets, the domain with more tokens counts.
        kept = int(np.lexsort((before, np.where(present, targets, -1.0)))[-1])
        tokens = float(before[kept] / targets[kept])
    goal, weights = targets * tokens, np.where(present, before, np.inf)
    error = np.inf
    while True:
        gap = np.where(present, now - goal, 0.0)
        last, error = error, float((gap ** 2 / weights).sum())
        if np.all(np.abs(gap) <= TOLERANCE * np.maximum(goal, TOLERANCE * tokens)) or error > 0.999 * last:
            return steps, kept
        steps.append(gap / weights)
        now = _domain_tokens(members, steps, len(targets), kept)


def document_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float],
                   tokens: float | None = None, labelled_docs: DataFrame | None = None) -> DataFrame:
    """Every document's rate in a mix with these shares of tokens per domain.

    ``labels(doc_id, label)`` names the domain of some documents of
    ``labelled_docs`` (by default ``docs``). Domains without a target get none, but
    if no known domain has one, as without any usable label, all rates are 1.
    Returns doc_id, n_tokens, domain (the likeliest), posterior (its
    probability), rate, and copies: the rate rounded up or down at random by a
    hash of the id, so that it holds on average. Texts that are null or empty
    have no tokens, and are judged like any other. An empty table gives an
    empty result.
    """
    model = fit(docs if labelled_docs is None else labelled_docs, labels)
    members = stored(memberships(docs, model), "memberships")
    shares = np.array([max(targets.get(c, 0.0), 0.0) for c in model.classes])
    steps, kept = fit_rates(members, shares / max(shares.sum(), 1e-300), tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("n_tokens"),
                     pa.array([model.classes[k] for k in found.argmax(axis=1)]), pa.array(found.max(axis=1)),
                     pa.array(_rates(found, steps, kept))], ["doc_id", "n_tokens", "domain", "posterior", "rate"])

    rates = members.mapInArrow(run, "doc_id long, n_tokens long, domain string, posterior double, rate double")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return rates.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def domains(labels: DataFrame) -> DataFrame:
    """Quality and toxicity labels as one domain: toxic, poor or clean."""
    return labels.select("doc_id", F.expr(
        "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'poor' WHEN quality = 1 THEN 'clean' END").alias("label"))


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float], tokens: float | None = None,
          labelled_docs: DataFrame | None = None) -> DataFrame:
    """The documents in the mix, columns unchanged, each as often as its rate says."""
    rates = document_rates(docs, labels, targets, tokens, labelled_docs)
    taken = rates.filter("copies > 0").select(F.col("doc_id").alias("__id"), F.col("copies").alias("__copies")).distinct()
    rows = docs.join(taken, F.col("doc_id") == F.col("__id"))
    again = F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")
    return rows.select(*(rows[c] for c in docs.columns), again).drop("__copy")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rates of all documents for a mix of mostly clean text."""
    return document_rates(corpus(spark, folder), domains(corpus(spark, folder, "labels")), TARGETS)
