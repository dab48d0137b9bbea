import pickle

import numpy as np
import pytest

from cardwatch.llm import compression_quality as quality


def made_up_documents(spark, rows=600):
    """Every fourth text shouts."""
    pick = np.random.default_rng(6)
    parts = ["ra", "mel", "to", "ning", "sha", "ver", "lo"]

    def text(i):
        words = ["".join(pick.choice(parts, pick.integers(1, 4))) for _ in range(pick.integers(5, 200))]
        return " ".join(w.upper() + "!!" for w in words) if i % 4 == 0 else " ".join(words)

    return spark.createDataFrame([(i, text(i)) for i in range(rows)], "doc_id long, text string")


def test_unseen_texts_are_told_apart(spark):
    docs = made_up_documents(spark)
    labels = docs.filter("doc_id < 400").selectExpr("doc_id", "CAST(doc_id % 4 != 0 AS INT) AS label")
    odd = spark.createDataFrame([(None, 1), (5, None), (6, 9), (9999, 0)], "doc_id long, label int")
    model = quality.learn(docs, labels.union(odd))
    found = quality.score(docs.selectExpr("*", "'old' AS score", "doc_id AS good"), model).collect()
    held_out = [r for r in found if r.doc_id >= 400]
    assert len(found) == 600 and all(0 <= r.score <= 1 and r.good == r.doc_id for r in found)
    assert np.mean([r.predicted == (r.doc_id % 4 != 0) for r in held_out]) > 0.97
    assert all(r.predicted == (r.score >= 0.3) for r in found)


def test_odd_texts_have_scores(spark):
    docs = made_up_documents(spark, 200)
    model = quality.learn(docs, docs.selectExpr("doc_id", "CAST(doc_id % 4 != 0 AS INT) AS label"))
    rows = [(1, None), (2, ""), (3, "猫"), (4, "lo ning " * 200_000), (4, "lo ning " * 200_000)]
    found = quality.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 5 and scores[1] == scores[2] == model.scores(np.zeros(1))[0]
    assert quality.score(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("label, expected", [("1", 201 / 202), ("0", 1 / 202), ("CAST(NULL AS INT)", 0.5)])
def test_without_both_classes_the_share_of_good_labels_counts(spark, label, expected):
    docs = made_up_documents(spark, 200)
    model = quality.learn(docs, docs.selectExpr("doc_id", f"{label} AS label"))
    assert {round(r.score, 9) for r in quality.score(docs, model).collect()} == {round(expected, 9)}


def test_difference_is_that_of_whole_texts(spark):
    good, bad = b"quiet words in a row " * 40, b"LOUD!! WORDS!! " * 60
    model = quality.QualityModel([bad, good], 1.0, 0.0)
    text = (good[:700] + bad[:900]) * 3
    pieces = [text[i:i + quality.PIECE] for i in range(0, len(text), quality.PIECE)]
    sizes = [sum(len(quality._compressor(d).compress(p)) for p in pieces) for d in (bad, good)]
    assert model.difference(text) == (sizes[0] - sizes[1]) / len(text)
    assert pickle.loads(pickle.dumps(model)).difference(text) == model.difference(text)
    assert model.difference(good) > 0 > model.difference(bad)
