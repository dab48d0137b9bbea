"""Small made-up inputs with odd rows for the operators that SQL cannot restate."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import language_id, licences, lm_scoring, mixing, text_classifier, toxicity, vector_search, word_bpe
from cardwatch.llm.revisits import resolve_revisits

TEXTS = [(1, "the cat sat on the mat"), (2, "der Hund und die Katze"), (3, None), (4, ""), (5, "12 !!"), (6, "the end " * 3000)]


def documents(spark, rows=TEXTS):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_search_matches_brute_force(spark):
    pick = np.random.default_rng(5)
    vectors = pick.integers(-9, 9, (400, 6))
    vectors[100:200] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), 50, 5, 90).collect()
    expected = set()
    for q in range(0, 400, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    odd = spark.createDataFrame([([1.0, None],), ([float("nan")],), (None,), ([-0.5, 0.999],)], "v array<float>")
    assert [r[0] for r in odd.select(vector_search.quantised(F.col("v"))).collect()] == [None, None, None, [-128, 255]]


def test_licence_lines(spark):
    rows = [(1, "Some words.\nReleased under the MIT License.\nMore words here."), (2, None), (3, "license"), (4, "")]
    assert [(r.doc_id, r.line, r.licence, r.dice) for r in licences.licence_passages(documents(spark, rows)).collect()] \
        == [(1, 2, "MIT", 1.0)]


def test_headers_and_long_texts_are_told_apart(spark):
    """Each template inside other text, broken into short lines as in a source file."""
    notices = [(name, text) for name, text in licences.TEMPLATES if name.endswith("-or-later") or len(text) > 300]
    rows = []
    for i, (_, text) in enumerate(notices):
        words = ["Made", "up", "notes"] * 9 + text.split() + ["and", "more", "of", "them"] * 9
        rows.append((i, "\n".join(" * " + " ".join(words[k:k + 9]) for k in range(0, len(words), 9))))
    found = licences.licence_passages(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, name) for i, (name, _) in enumerate(notices)]


def test_licences_in_running_text(spark):
    mit = next(t for name, t in licences.TEMPLATES if name == "MIT" and len(t) > 99).split()
    wrapped = "\n".join(" * " + " ".join(mit[i:i + 9]) for i in range(0, len(mit), 9))
    other = "\n".join(f"line {i} of {i * i}" for i in range(40))
    rows = [(1, "This project is maintained by the community and released under the MIT License since 2012"),
            (2, f"{other}\n{wrapped}\n{other}"),
            (3, f"Notes\nLicensed under CC BY-SA 4.0\n{other}"), (4, "A license is needed to fish here, under the law")]
    found = licences.licence_passages(documents(spark, rows)).collect()
    assert {(r.doc_id, r.line, r.licence) for r in found} == {(1, 1, "MIT"), (2, 41, "MIT"), (3, 2, "CC-BY-SA-4.0")}
    assert len(found) == 3 and all(r.dice == 1 for r in found)


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hour):
        return dt.datetime(2026, 1, 1, hour)

    rows = [(1, "http://www.A.org/x/", at(1), 200, {"ETag": "a", "Content-Length": "9"}, None),
            (2, "https://a.org/x#top", at(2), 304, {"etag": 'W/a', "Content-Length": "0", "Date": "new"}, None),
            (3, "a.org/x", at(3), 200, {"ETag": "b"}, None), (4, "a.org/x", at(4), 304, {"ETag": "a"}, None),
            (5, "a.org/x", at(1), 304, {"ETag": "a"}, None), (6, None, at(9), 304, None, None)]
    frame = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, "
                                        "headers map<string,string>, digest string")
    for parts in (1, 4):
        found = {r.record_id: r for r in resolve_revisits(frame, parts).collect()}
        assert {k: r.outcome for k, r in found.items()} == {2: "resolved", 4: "changed", 5: "missing", 6: "missing"}
        assert found[2].response_id == 1
        assert found[2].headers == {"etag": "W/a", "content-length": "9", "date": "new"}


def test_languages_and_odd_texts(spark):
    docs = documents(spark)
    labelled = docs.withColumn("lang", F.expr("CASE doc_id WHEN 1 THEN 'en' WHEN 2 THEN 'de' END"))
    found = {r.doc_id: r.lang_pred for r in
             language_id.identify(docs, language_id.learn_profiles(labelled)).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en"}


def test_unlabelled_documents_with_letters_are_kept(spark):
    docs = documents(spark, [*TEXTS, (7, "\u732b")]).withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.keep_recognised(docs, language_id.learn_profiles(docs))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 6, 7}


def test_tokens_match_the_public_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.no_truncation()
    rows = word_bpe.decode(word_bpe.encode(documents(spark), path), path).collect()
    for row in rows:
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_classifier_and_mix_find_marked_texts(spark):
    pick = np.random.default_rng(1)
    words = ["alpha", "beta", "gamma", "delta", "omega"]
    rows = [(i, " ".join([*pick.choice(words, 20), "vile" if i % 4 == 0 else "kind"])) for i in range(400)]
    docs = documents(spark, [*rows, (900, None)])
    labels = spark.createDataFrame([(i, str(int(i % 4 == 0))) for i in range(300)], "doc_id long, label string")
    found = toxicity.score(docs, text_classifier.fit(docs, labels)).collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in found if r.doc_id < 900)
    rates = mixing.document_rates(docs, labels, {"0": 0.9, "1": 0.1}).toPandas()
    tokens = (rates.rate * rates.n_tokens).groupby(rates.doc_id % 4 == 0).sum()
    assert abs(tokens[True] / tokens.sum() - 0.1) < 0.02 and (rates.rate >= 0).all()


def test_scarce_domain_does_not_shrink_the_mix(spark):
    pick = np.random.default_rng(2)
    words = ["alpha", "beta", "gamma", "delta", "omega"]
    # Made-up texts, of which one in a hundred is marked.
    docs = documents(spark, [(i, " ".join([*pick.choice(words, 20), "vile" if i % 100 == 0 else "kind"]))
                             for i in range(3000)])
    labels = docs.selectExpr("doc_id", "IF(doc_id % 100 = 0, 'toxic', 'clean') AS label")
    rates = mixing.document_rates(docs, labels, {"clean": 0.9, "toxic": 0.1}).toPandas()
    marked = rates.doc_id % 100 == 0
    assert (rates.rate[~marked] >= 1).all() and (rates.copies[~marked] >= 1).all()
    tokens = rates.rate * rates.n_tokens
    assert abs(tokens[marked].sum() / tokens.sum() - 0.1) < 0.02


def test_mix_without_usable_labels_keeps_all(spark):
    docs = documents(spark)
    for rows in ([], [(1, None), (99, "clean")]):
        labels = spark.createDataFrame(rows, "doc_id long, label string")
        assert sorted(r.doc_id for r in mixing.mixed(docs, labels, mixing.TARGETS).collect()) == [1, 2, 3, 4, 5, 6]


def test_language_model_counts_beyond_32_bits():
    counts = np.full(lm_scoring.PIECE, 2 ** 31 - 1)
    summed, = lm_scoring._sum_pieces([lm_scoring._piece(5, counts), lm_scoring._piece(5, counts)])
    assert (np.frombuffer(summed.column("counts")[0].as_py(), np.int64) == 2 ** 32 - 2).all()


def test_language_model_counts(spark):
    docs = documents(spark)
    found = {r.doc_id: r for r in lm_scoring.score(docs, docs.filter("doc_id != 2")).collect()}
    assert (found[1].n_tokens, found[1].n_known, found[2].n_known, found[3].n_tokens) == (7, 7, 1, 1)
    assert found[6].score > found[6].base_score and all(r.score < 0 for r in found.values())


def test_language_model_base_scores_match_plain_counts(spark):
    from collections import Counter
    from math import isclose, log10
    rows = [(1, "The cat the end"), (2, "a CAT\tsat"), (3, None), (4, "Été été"), (5, "new words here the")]
    training = [r for r in rows if r[0] != 5]

    def tokens(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return [*lower.split(), None]

    counts = Counter(t for _, text in training for t in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    found = {r.doc_id: r for r in lm_scoring.score(documents(spark, rows), documents(spark, training)).collect()}
    for doc_id, text in rows:
        row, own = found[doc_id], tokens(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), counts.total())
        assert isclose(row.base_score, sum(log10((counts[t] + 0.1) / total) for t in own), abs_tol=1e-9)


def test_language_model_tables_follow_the_text():
    sizes = [lm_scoring.slot_bits(n) for n in (0, 5_000, 1_000_000, 10 ** 12)]
    assert sizes == sorted(sizes) and sizes[0] == lm_scoring.SLOT_BITS[0] < sizes[2] < sizes[3] == lm_scoring.SLOT_BITS[1]


def test_all_training_texts_set_the_first_weights(spark, monkeypatch):
    learned = []

    def weights(docs, shared, first):
        learned.append(docs.count())
        return first

    monkeypatch.setattr(lm_scoring, "_mean_final_weights", weights)
    lm_scoring.learn(documents(spark, [(i, f"text {i}") for i in range(700)]), np.empty(0, np.uint64))
    assert sum(learned) == 700 and min(learned) > 0
