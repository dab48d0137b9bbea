"""Near-duplicate groups against a comparison of every pair."""

import random

import pytest

from cardwatch.llm import ngram_join
from cardwatch.llm.ngram_join import keep_one_of_each_group, near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def groups_by_brute_force(docs, n, percent):
    sets = {i: shingles(t, n) for i, t in docs}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and group[a] != group[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    links = {a: sum(a != b and bool(sets[a] & sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                    for b in sets) for a in sets}
    return {(i, len(sets[i]), group[i], links[i]) for i in sets}


def made_up_documents(seed):
    """Invented texts: edited copies of a few originals, a shared passage, and odd rows."""
    pick = random.Random(seed)
    passage = pick.choices(WORDS, k=30)
    docs = [None, "", "  \n", "one", "ONE", "one two", "a b c", "A b\tc"]
    for length in (6, 12, 25, 60, 150):
        original = pick.choices(WORDS, k=length)
        docs.append(" ".join(original + passage))
        for _ in range(12):
            copy = list(original)
            for _ in range(pick.randrange(0, 1 + length // 12)):
                copy[pick.randrange(length)] = pick.choice(WORDS)
            docs.append(" ".join(copy))
    pick.shuffle(docs)
    return list(enumerate(docs, 10))


@pytest.mark.parametrize(("seed", "n", "percent"), [(1, 3, 90), (2, 5, 80), (3, 1, 50)])
@pytest.mark.parametrize("block", [ngram_join.BLOCK_GRAMS, 100])
def test_groups_and_links_match_brute_force(spark, monkeypatch, seed, n, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", block)
    docs = made_up_documents(seed)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {tuple(r) for r in near_duplicates(frame, n, percent).collect()}
    assert found == groups_by_brute_force(docs, n, percent)


def test_empty_table_and_clashing_columns(spark):
    frame = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "a b c d e f", None)],
                                  "doc_id long, text string, component_id string")
    assert [tuple(r) for r in keep_one_of_each_group(frame).collect()] == [(1, "a b c d e f", "x")]
    assert keep_one_of_each_group(frame.limit(0)).collect() == []
