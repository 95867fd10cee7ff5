"""Importance resampling against a plain count of every word and word pair."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from cohortlens.llm import resample

# Made-up texts: near the target, far from it, odd ones, and very long ones.
TARGET = ["The heart rate rose and the blood pressure fell", "blood pressure rose", None, ""]
TEXTS = (
    ["blood pressure rose and the heart rate fell " * n for n in range(1, 30)]
    + ["cheap tickets, buy NOW! caf\u00e9 " * n for n in range(1, 30)]
    + [None, "", " \n ", "word", "a\x00b \uffff\n\nc", "the heart " * 200_000, "blood pressure rose and the heart rate fell " * 9]
)


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [" ".join(pair) for pair in zip(words, words[1:])]]


def expected(rows):
    corpus, target = Counter(), Counter()
    for _, text in rows:
        corpus.update(features(text)[1])
    for text in TARGET:
        target.update(features(text)[1])
    S, T = sum(corpus.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (S + 10_000) / ((corpus[b] + 1) * (T + 10_000))))
    found = {}
    for doc_id, text in rows:
        n_words, buckets = features(text)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[doc_id] = [n_words, len(buckets), weight, score, None]
    able = sorted((-v[3], doc_id) for doc_id, v in found.items() if v[0] >= 20)
    for rank, (_, doc_id) in enumerate(able[: 25 * len(able) // 100], 1):
        found[doc_id][4] = rank
    return found


def test_weights_scores_and_ranks_equal_a_plain_count(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "kept", "x") for i, t in rows], "doc_id long, text string, weight string, bucket string").repartition(3)
    gains = resample.bucket_gains(docs, spark.createDataFrame([(t,) for t in TARGET], "text string"))
    found = resample.rank_draw(resample.weigh(docs, gains, keep=["doc_id"])).collect()
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected(rows)
    drawn = resample.resample(docs, spark.createDataFrame([(t,) for t in TARGET], "text string"))
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in found if r["rank"]}


def test_empty_tables_and_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(i, "a b c d e " * 5) for i in [None, None, *range(8), 1, 1]], "doc_id long, text string")
    none = docs.limit(0)
    assert resample.resample(none, docs).count() == 0
    assert resample.resample(docs, none).count() == 2  # a quarter of the ten rows with an id
    ranked = resample.rank_draw(resample.weigh(docs, resample.bucket_gains(docs, none))).collect()
    assert len(ranked) == 12 and sorted(r["rank"] for r in ranked if r["rank"]) == [1, 2]
    assert all(r.score is None for r in ranked if r.doc_id is None)
