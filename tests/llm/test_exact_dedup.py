"""Exact copies among small made-up texts."""

import hashlib

from cardwatch.llm.exact_dedup import drop_copies, exact_copies

ROWS = [(5, "a  b", "x"), (2, "a\tb", "y"), (9, "a b", "z"), (3, None, "n"), (4, "", "e"), (7, " a b", "s"), (7, " a b", "s")]
SCHEMA = "doc_id long, text string, keep_id string"


def test_copies_by_unified_white_space(spark):
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert found == {(5, 2, 3, False), (2, 2, 3, True), (9, 2, 3, False), (3, 3, 2, True), (4, 3, 2, False), (7, 7, 2, True)}
    digests = {r.doc_id: r.text_sha256 for r in exact_copies(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert digests[5] == hashlib.sha256(b"a b").hexdigest() and digests[3] == hashlib.sha256(b"").hexdigest()


def test_first_copy_stays_with_all_columns(spark):
    frame = spark.createDataFrame([*ROWS, (None, "a b", "no id"), (None, "alone", "no id")], SCHEMA)
    kept = sorted(map(tuple, drop_copies(frame).collect()), key=str)
    assert kept == sorted([(2, "a\tb", "y"), (3, None, "n"), (7, " a b", "s"), (None, "alone", "no id")], key=str)
    assert drop_copies(frame.limit(0)).collect() == []
