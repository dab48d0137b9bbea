"""Language-model scores by online logistic mixing of hashed-context predictors.

A text is a row of signs: each frequent lower-case word is one sign, any other word is
spelled in bytes with a blank after it, and an end sign closes the text. Signs are
written as bits of a prefix code. Several predictors each give the chance that the
next bit is 1, from counts of the training texts under a hash of the bit's place in the
code and of a context: the last signs, or the word spelled so far. A mixer adds their
log odds under weights. A gate picks the weights by how far the word has got. After
every ``SEGMENT`` signs of a text its weights are refined by what they got wrong. The
bits' summed costs are the text's log probability.

As a yardstick each text also gets the score of a smoothed unigram model over
words. Frequent words, at most ``FREQUENT`` of them, are looked up in the task.
The counts of all others come from a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.blocks import as_long, lower, text_blocks, word_hashes, word_spans
from cardwatch.llm.tables import corpus, fold, stored

ORDERS = (1, 3)  # signs of context of a predictor; one more sees the word so far
PREDICTORS = len(ORDERS) + 1
VOCABULARY = 1 << 16  # the most words with a sign of their own
LEAST = 32  # occurrences of such a word; the rarer ones teach how words are spelled
SLOT_BITS = 10, 22  # the least and the most of a predictor's table of hashed contexts; a task holds three
SLOTS_A_SIGN = 2  # of training text, while the table may grow
STEP = 1 / 12  # of stored log odds, which take a byte each
PIECE = 2048  # counts that are summed together
LEVELS = 128  # of mixed log odds, for each unit
SEGMENT = 128  # signs between two refinements of a text's weights
GATES = 4
RATE = 0.0015  # of the refinement
ROUNDS = 4  # in which the first weights are refined, each by another part of the training texts
BLOCK = 1 << 19  # bytes of text that are scored side by side
COUNTED = 1 << 18  # bytes of text that are counted at once
MOST_COUNTED = 1 << 32  # bits that a task counts before it hands its counts on
FREQUENT = 1 << 20
SMOOTHING = 0.1
_PAD = max(ORDERS)
# By level of log odds against a bit, from -12 to 12: its cost, and the chance of the other bit.
_AGAINST = np.exp(np.arange(-12 * LEVELS, 12 * LEVELS + 1) / LEVELS)
_COSTS, _ERRORS = np.log2(1 + _AGAINST), (_AGAINST / (1 + _AGAINST)).astype(np.float32)
_BOUNDS = np.isin(np.arange(257), [*b"\0 \n", 256])


class PrefixCode:
    """A Huffman code over signs. Every bit has a place: the tree's node where it is decided."""

    def __init__(self, counts: np.ndarray):
        ticket = count()
        queue = [(int(n) + 1, next(ticket), [b]) for b, n in enumerate(counts)]
        heapq.heapify(queue)
        paths: list[list[tuple[int, int]]] = [[] for _ in counts]
        for node in range(len(counts) - 1):
            (n0, _, zeros), (n1, _, ones) = heapq.heappop(queue), heapq.heappop(queue)
            for bit, side in enumerate((zeros, ones)):
                for b in side:
                    paths[b].append((node, bit))
            heapq.heappush(queue, (n0 + n1, next(ticket), zeros + ones))
        self.lengths = np.array([len(p) for p in paths], np.int32)
        self.starts = np.cumsum(self.lengths, dtype=np.int32) - self.lengths
        flat = np.array([x for p in paths for x in reversed(p)])
        # A bit is kept as the lowest of its scrambled place.
        self.flat = (flat[:, 0].astype(np.uint32) * np.uint32(0x9E3779B1) & ~np.uint32(1)) | flat[:, 1].astype(np.uint32)

    def expand(self, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which sign each bit belongs to; all bits' places; the bits."""
        lengths = self.lengths[signs]
        ends = np.cumsum(lengths)
        which = np.repeat(np.arange(len(signs)), lengths)
        at = (self.starts[signs] - ends + lengths)[which]
        at += np.arange(len(at))
        found = self.flat[at]
        bits = found & np.uint32(1)
        return which, found ^ bits, bits


Signs = tuple[np.ndarray, np.ndarray, np.ndarray]


def sign_stream(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray,
                hashed: tuple[np.ndarray, np.ndarray] | None = None) -> Signs:
    """The texts' signs with padding before each, where the real ones are, and whose they are.

    Words of the sorted ``vocabulary`` of hashes have the signs from 256 on. ``hashed`` is
    what :func:`word_hashes` gives for the texts, if it is known.
    """
    words, bounds = hashed or word_hashes(data, offsets)
    starts, lengths = word_spans(data, offsets)
    rank, known = find(vocabulary, words)
    sizes = np.where(known, 1, lengths + 1)
    before = np.concatenate([[0], np.cumsum(sizes)])
    texts = np.arange(len(offsets) - 1)
    ends = before[bounds[1:]] + texts + _PAD * (texts + 1)
    owner = np.repeat(texts, np.diff(before[bounds]) + 1)
    begin = before[:-1] + np.repeat(texts * (_PAD + 1) + _PAD, np.diff(bounds))

    stream = np.zeros(len(owner) + _PAD * len(texts), np.uint32)
    stream[ends] = ord("\n")
    stream[begin[known]] = rank[known] + 256
    begin, starts, lengths = begin[~known], starts[~known], lengths[~known]
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    stream[np.repeat(begin, lengths) + inside] = lower(data[np.repeat(starts, lengths) + inside])
    stream[begin + lengths] = ord(" ")
    return stream, np.arange(len(owner)) + _PAD * (owner + 1), owner


def find(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word is in a sorted array, and whether it is there."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


def contexts(stream: np.ndarray, at: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Per predictor, the hash of what it sees before each position; and how far the word has got."""
    found, sums = [], np.zeros(len(stream) - _PAD, np.uint32)
    for back in range(1, _PAD + 1):
        sums += stream[_PAD - back:len(stream) - back]
        sums += np.uint32(1)
        sums *= np.uint32(0x85EBCA6B)
        sums ^= sums >> np.uint32(15)
        if back in ORDERS:
            found.append(sums[at - _PAD])
    # Padding, blanks, end signs and whole words come before a word.
    places = np.arange(len(at), dtype=np.int32)
    first = np.maximum.accumulate(np.where(_BOUNDS[np.minimum(stream[at - 1], 256)], places, 0))
    reach = places - first
    # A word so far is the sum of its signs times numbers drawn by position.
    odd = (reach.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    values = (stream[at] + np.uint32(1)) * ((odd ^ (odd >> np.uint32(15))) * np.uint32(0x85EBCA6B) | np.uint32(1))
    before = np.cumsum(values, dtype=np.uint32) - values
    word = (before - before[first] + reach.astype(np.uint32)) * np.uint32(0x85EBCA6B)
    return [*found, word ^ (word >> np.uint32(15))], reach


def slot_bits(training_signs: int) -> int:
    """The size of a predictor's table, as a power of two."""
    return min(max((training_signs * SLOTS_A_SIGN).bit_length(), SLOT_BITS[0]), SLOT_BITS[1])


def slots(context: np.ndarray, which: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Where a predictor with ``2 ** size`` slots keeps what it knows of each bit."""
    found = context[which]
    found ^= places
    found *= np.uint32(0xC2B2AE35)
    found >>= np.uint32(32 - size)
    return found


def _count_bits(code: PrefixCode, vocabulary: np.ndarray, size: int):
    """A task's counts of zeros and ones in every slot of every predictor, in pieces."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counted = np.zeros((PREDICTORS, 2 << size), np.uint32), 0
        for _, data, offsets in text_blocks(batches, block_bytes=COUNTED):
            stream, at, _ = sign_stream(data, offsets, vocabulary)
            which, places, bits = code.expand(stream[at])
            if counted + len(bits) >= MOST_COUNTED:
                yield from _pieces(totals)
                totals[:], counted = 0, 0
            counted += len(bits)
            for total, context in zip(totals, contexts(stream, at)[0], strict=True):
                np.add.at(total, slots(context, which, places, size) * np.uint32(2) + bits, np.uint32(1))
        yield from _pieces(totals)
    return run


def _pieces(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The counts in pieces, but for those that are all zero."""
    for piece, counts in enumerate(totals.reshape(-1, PIECE)):
        if counts.any():
            yield _piece(piece, counts.astype(np.int64))


def _piece(piece: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([counts.tobytes()], pa.binary())],
                                      ["piece", "counts"])


def _sum_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up consecutive rows of the same piece."""
    now, total = None, None
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts"), strict=True):
            counts = np.frombuffer(counts.as_buffer(), np.int64)
            if piece != now:
                if now is not None:
                    yield _piece(now, total)
                now, total = piece, np.zeros(PIECE, np.int64)
            total += counts
    if now is not None:
        yield _piece(now, total)


def _log_odds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece's log odds in steps, one byte for every slot."""
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts"), strict=True):
            zeros, ones = np.frombuffer(counts.as_buffer(), np.int64).reshape(-1, 2).T
            seen = zeros + ones
            # Little-known contexts speak softly.
            odds = np.log((ones + 0.4) / (zeros + 0.4)) * (seen / (seen + 0.4))
            yield _piece(piece, np.clip(np.rint(odds / STEP), -127, 127).astype(np.int8))


class SignModel:
    """Vocabulary, prefix code, the predictors' log odds by slot, and the weights that every text starts with."""

    def __init__(self, vocabulary: np.ndarray, code: PrefixCode, odds: np.ndarray):
        self.vocabulary, self.code, self.odds = vocabulary, code, odds
        self.size = odds.shape[1].bit_length() - 1
        self.weights = np.full((GATES, PREDICTORS), 0.4, np.float32)

    def costs(self, data: np.ndarray, offsets: np.ndarray,
              hashed: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each text's cost in bits, and its weights at the end."""
        stream, at, owner = sign_stream(data, offsets, self.vocabulary, hashed)
        texts = len(offsets) - 1
        weights = np.tile(self.weights.ravel(), (texts, 1)).reshape(-1, PREDICTORS)
        first = np.searchsorted(owner, np.arange(texts))
        place = np.arange(len(at)) - first[owner]
        seen, reach = contexts(stream, at)
        gate = owner * GATES + np.minimum(reach, GATES - 1)
        # The same segment of all texts is one stretch of signs, and their weights are refined together.
        segment = place // SEGMENT
        order = np.argsort(segment, kind="stable")
        ends = np.cumsum(np.bincount(segment))
        signs, gate = stream[at][order], gate[order]
        known = [c[order] for c in seen]
        costs = np.zeros(len(weights))
        for a, b in zip([0, *ends[:-1]], ends, strict=True):
            which, places, bits = self.code.expand(signs[a:b])
            inputs = [odds.take(slots(c[a:b], which, places, self.size).astype(np.int64), mode="clip").astype(np.float32)
                      for odds, c in zip(self.odds, known, strict=True)]
            # Only the texts from the stretch's first to its last take part.
            low, high = gate[a] // GATES * GATES, (gate[b - 1] // GATES + 1) * GATES
            part, own = weights[low:high], gate[a:b] - low
            mixed = sum(w[own][which] * x for w, x in zip((part * np.float32(STEP * LEVELS)).T.copy(), inputs, strict=True))
            # The odds against each bit as it is, as a level.
            sign = 1 - 2 * bits.astype(np.float32)
            mixed *= sign
            level = np.rint(mixed, out=mixed).astype(np.int64) + len(_COSTS) // 2
            error = _ERRORS.take(level, mode="clip") * sign
            starts = np.searchsorted(which, np.arange(b - a))
            costs[low:high] += np.bincount(own, np.add.reduceat(_COSTS.take(level, mode="clip"), starts), len(part))
            for k, x in enumerate(inputs):
                part[:, k] -= RATE * STEP * np.bincount(own, np.add.reduceat(error * x, starts), len(part))
        return costs.reshape(-1, GATES).sum(axis=1), weights.reshape(texts, GATES, -1)


def learn(docs: DataFrame, vocabulary: np.ndarray) -> SignModel:
    """Count all texts of ``docs``, written with a sorted ``vocabulary`` of word hashes, then learn the first weights from all of them.

    The model grows with the texts until its tables reach their largest size.
    Every counting task ships a table of that size, so there are no more tasks than
    the cluster runs at once.
    """
    def count_signs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256 + len(vocabulary), np.int64)
        for _, data, offsets in text_blocks(batches):
            stream, at, _ = sign_stream(data, offsets, vocabulary)
            total += np.bincount(stream[at], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["sign", "n"])

    frequencies = np.zeros(256 + len(vocabulary), np.int64)
    signs = docs.select("text").mapInArrow(count_signs, "sign long, n long").groupBy("sign").agg(F.sum("n").alias("n")).toArrow()
    frequencies[signs.column("sign").to_numpy()] = signs.column("n").to_numpy()
    code, size = PrefixCode(frequencies), slot_bits(int(frequencies.sum()))

    schema = "piece int, counts binary"
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    counted = docs.select("text").coalesce(tasks).mapInArrow(_count_bits(code, vocabulary, size), schema)
    odds = np.zeros((PREDICTORS * (2 << size) // PIECE, PIECE // 2), np.int8)
    for row in (counted.repartition("piece").sortWithinPartitions("piece").mapInArrow(_sum_pieces, schema)
                .mapInArrow(_log_odds, schema).toLocalIterator()):
        odds[row.piece] = np.frombuffer(row.counts, np.int8)
    model = SignModel(vocabulary, code, odds.reshape(PREDICTORS, -1))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    for part in range(ROUNDS):
        texts = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == part).select("text")
        model.weights = _mean_final_weights(texts, shared, model.weights)
    shared.destroy()
    return model


def _mean_final_weights(docs: DataFrame, shared: Broadcast[SignModel], first: np.ndarray) -> np.ndarray:
    """Where these first weights lead to over the documents, on average."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        model.weights = first
        for part, data, offsets in text_blocks(batches, block_bytes=BLOCK):
            ends = model.costs(data, offsets)[1].sum(axis=0, dtype=float).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(ends))), pa.array(ends), pa.array([part.num_rows] * len(ends))], ["at", "w", "n"])

    out = first.copy()
    for row in (docs.mapInArrow(run, "at long, w double, n long")
                .groupBy("at").agg((F.sum("w") / F.sum("n")).alias("w")).collect()):
        out.ravel()[row["at"]] = row.w
    return out


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in text_blocks(batches, block_bytes=8 << 20):
        words, counts = np.unique(word_hashes(data, offsets)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([as_long(words), pa.array(counts)], ["word", "n"])


def _frequent(counts: DataFrame, most: int, least: int = 1) -> tuple[np.ndarray, np.ndarray, int]:
    """At most ``most`` frequent words in order of hash, their counts, and the count from which they are all there.

    That count is a power of two, and ``least`` or more.
    """
    sizes = {r.size: r.words for r in counts.groupBy(F.length(F.bin("n")).alias("size")).agg(
        F.count("*").alias("words")).collect()}
    size, words = 64, 0
    while 1 << size > least and words + sizes.get(size, 0) <= most:
        words += sizes.get(size, 0)
        size -= 1
    from_count = 1 << size
    found = counts.filter(F.col("n") >= from_count).toArrow()
    hashes = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found.column("n").to_numpy()[order], from_count


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score all of ``docs`` by a model of ``training``; both have doc_id (a unique long) and text.

    Returns doc_id, n_tokens (words and one end), n_known (of them, seen in
    training), train_tokens, base_score (unigram log10 probability), score (the
    mixing model's) and bits_per_byte. A null text is an empty one: it has an end
    only. Other columns are ignored. An empty training table is no error; every
    token is unknown then.
    """
    counts = stored(training.select("text").mapInArrow(_count_words, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "words")
    model = learn(training, _frequent(counts, VOCABULARY, LEAST)[0])
    frequent, numbers, least = _frequent(counts, FREQUENT)
    ends = training.count()
    seen = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    tokens, distinct = (seen.n or 0) + ends, seen.v + (ends > 0)
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent, np.log10(numbers + SMOOTHING)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent, logs = shared.value
        for part, data, offsets in text_blocks(batches, block_bytes=BLOCK):
            words, bounds = word_hashes(data, offsets)
            owner = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            at, found = find(frequent, words)
            rare = np.cumsum([0, *np.bincount(owner[~found], minlength=part.num_rows)]).astype(np.int32)
            costs = model.costs(data, offsets, (words, bounds))[0]
            size = np.diff(offsets)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.diff(bounds) + 1), pa.array(np.bincount(owner[found], minlength=part.num_rows)),
                pa.array(np.bincount(owner[found], logs[at[found]], part.num_rows).astype(float)),
                pa.array(-costs * np.log10(2)), pa.array(costs / np.maximum(size, 1)),
                pa.ListArray.from_arrays(pa.array(rare), as_long(words[~found]))],
                ["doc_id", "n_tokens", "n_frequent", "frequent_logs", "score", "bits_per_byte", "rare"])

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_frequent long, frequent_logs double, score double, bits_per_byte double, "
             "rare array<long>"), "scores")
    rare = (scored.select("doc_id", F.explode("rare").alias("word"))
            .join(counts.filter(F.col("n") < least), "word", "left")
            .groupBy("doc_id").agg(F.count("n").alias("n_rare"),
                                   F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs")))
    end_known, end_log = int(ends > 0), float(np.log10(ends + SMOOTHING))
    total = float(np.log10(tokens + SMOOTHING * (distinct + 1)))
    return (scored.drop("rare").join(rare, "doc_id", "left").fillna(0, ["n_rare", "rare_logs"]).select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.col("n_rare") + end_known).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_logs") + F.col("rare_logs") + end_log - F.col("n_tokens") * total).alias("base_score"),
        "score", "bits_per_byte"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them.

    A document is held out when its fold of ten is 0.
    """
    docs = corpus(spark, folder)
    held_out = fold(F.col("doc_id"), 10) == 0
    found = score(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
