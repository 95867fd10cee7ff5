"""Shingle groups against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from cohortlens.llm import jaccard
from .test_simhash import roots_of


def plain_sets(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    return sets


def brute_force(rows):
    sets = plain_sets(text for _, text in rows)
    links = [
        (a, b)
        for a in range(len(rows))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    roots = roots_of(links, range(len(rows)))
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[roots[i]] = min(doc_id, smallest.get(roots[i], doc_id))
    return Counter((doc_id, len(sets[i]), smallest.get(roots[i])) for i, (doc_id, _) in enumerate(rows))


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        at = pick.randrange(len(words))
        words[at : at + pick.randrange(2)] = [f"new{pick.randrange(10**6)}"] * pick.randrange(2)
    return " ".join(words)


def made_up_texts():
    """A large group of near copies, chains of small ones, a passage that many texts share, and odd texts."""
    pick = random.Random(3)
    new = lambda n: [f"w{pick.randrange(3000)}" for _ in range(n)]
    hot, passage = new(90), new(30)
    texts = [edited(pick, hot, pick.randrange(0, 9)) for _ in range(220)]
    texts += [edited(pick, hot[: pick.choice((60, 70))], pick.randrange(0, 2)) for _ in range(40)]
    for _ in range(15):
        text = new(pick.choice((5, 30, 120)))
        for _ in range(5):
            text = edited(pick, text, pick.randrange(4)).split() or ["x"]
            texts.append(" ".join(text))
    texts += [" ".join(new(pick.randrange(4, 60)) + passage) for _ in range(150)]
    texts += [None, "", " \t\n", "one", "One", "two words", "two  WORDS", "a b c", "c b a", "a b c d", "a a a a a a a a", "a a a a", "w " * 300_000, "w w w w"]
    return texts


@pytest.mark.parametrize("crowded", [64, 5])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(jaccard, "CROWDED", crowded)
    texts = made_up_texts()
    rows = list(enumerate(texts, 1000)) + [(5, texts[7]), (5, texts[7]), (None, texts[0]), (None, "alone with no id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string").repartition(4)
    found = jaccard.similar_documents(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert Counter(map(tuple, found.collect())) == brute_force(rows)


def test_an_empty_table_has_no_groups(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
