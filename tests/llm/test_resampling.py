import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import resampling

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text, longest, buckets):
    words = WORDS.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    runs = [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r) % buckets for r in runs]


def by_hand(rows, target, percent, least, longest, buckets, seed):
    found = {i: buckets_of(t, longest, buckets) for i, t in rows}
    s = Counter(b for _, own in found.values() for b in own)
    t = Counter(b for text in target for b in buckets_of(text, longest, buckets)[1])
    size, wanted_size = s.total() + buckets, t.total() + buckets

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * wanted_size)))

    scores = {}
    for i, (_, own) in found.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        scores[i] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    able = sorted((i for i in found if found[i][0] >= least), key=lambda i: (-scores[i][2], i))
    ranks = {i: r for r, i in enumerate(able[:len(able) * percent // 100], 1)}
    return {(i, *scores[i], ranks.get(i)) for i in found}


def made_up_texts():
    pick = np.random.default_rng(3)
    words = ["Alpha", "beta", "été", "x1", "Z" * 70, "猫" * 90, "end"]
    rows = [(i, "".join(w + s for w, s in zip(pick.choice(words, n), pick.choice([" ", ", ", "\n\n", "_"], n))))
            for i, n in enumerate(pick.integers(0, 40, 200))]
    return [*rows, (900, None), (901, ""), (902, "?!"), (903, "w" * 100_000), (904, "again and " * 5_000)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_plain_count(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "RANKED_ROWS", 9)
    rows, target = made_up_texts(), ["beta beta x1", None, "end of the alpha"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).selectExpr("*", "7 AS rank", "8 AS score")
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"),
                                30, 12, longest, 50, 7).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == by_hand(rows, target, 30, 12, longest, 50, 7)


def test_ties_go_to_smaller_ids(spark):
    scored = spark.createDataFrame([(i, s) for i, s in zip(range(-20, 40), [5, 5, 9, -3, 5, 2 ** 62] * 10)],
                                   "doc_id long, score long")
    order = sorted(scored.collect(), key=lambda r: (-r.score, r.doc_id))
    for wanted in (0, 1, 10, 13, 45, 60):
        drawn = scored.filter(resampling.draw(scored, wanted))
        assert sorted(r.doc_id for r in drawn.collect()) == sorted(r.doc_id for r in order[:wanted])


def test_cutoff_over_all_longs(spark):
    values = [-2 ** 63, -2 ** 63, -1, 0, 2 ** 63 - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    falling = sorted(values, reverse=True)
    for wanted in range(1, 6):
        value = falling[wanted - 1]
        assert resampling.cutoff(rows, F.col("v"), wanted) == (value, sum(v > value for v in values))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "word " * 30), (None, "word " * 30)], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []
    assert {(r.doc_id, r.rank) for r in resampling.resample(one, none, percent=100).collect()} == {(1, 1), (None, None)}
