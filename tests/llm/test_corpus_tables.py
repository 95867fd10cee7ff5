"""Mixing, shards and top-k search against plain Python over small made-up tables."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from cohortlens.llm.mixing import draw_mix, mix_sources, schedule, source_targets
from cohortlens.llm.sharding import shard_documents
from cohortlens.llm.topk import search, top_k


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def made_up_rows(count, hot_share=0.4):
    """Texts of very different lengths; one source holds a large share."""
    pick = random.Random(4)
    rows = [(i, "w " * int(pick.paretovariate(1.2) * 5), "hot" if pick.random() < hot_share else f"s{pick.randrange(6)}", "x") for i in range(count)]
    return [*rows, (count, None, "s1", "x"), (count + 1, "", None, None), (count + 2, "a b c", None, None), (None, "a b", "s2", "x"), rows[0], rows[0]]


def test_targets_share_all_sizes_and_stop_at_three_times_the_source(spark):
    sizes = {"a": 1000, "b": 10, "c": 500, "d": 7, None: 100, "e": 0}
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [1, 2, 3, 1, 2, 3]))
    capped = set()
    while True:
        rate = (sum(sizes.values()) - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s in sizes if s not in capped and rate * weights[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for source in sizes:
        assert abs(found[source] - (3 * sizes[source] if source in capped else rate * weights[source])) < 1e-6


def test_mix_is_near_its_targets_and_repeats(spark):
    rows = made_up_rows(600)
    docs = documents(spark, rows)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    taken, target = Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 2 for s in target)
    assert Counter(found) == Counter(mix_sources(docs.repartition(5)).collect())
    drawn = draw_mix(docs)
    assert drawn.columns == docs.columns and drawn.count() > 0


def test_any_stretch_of_the_mix_is_near_its_targets(spark):
    """Sources of very different sizes, one of them tiny, in documents of ten words."""
    sizes = {"big": 1500, "middle": 400, "small": 60, "tiny": 1}
    docs = documents(spark, [(100_000 * k + i, "w " * 10, source, "x") for k, (source, n) in enumerate(sizes.items()) for i in range(n)])
    rows = mix_sources(docs).collect()
    assert all((r.slot is None) == (r.taken == 0) for r in rows)
    # In the order of their first slots, documents of each source come at an even pace.
    for source in ("big", "middle"):
        slots = sorted(r.slot for r in rows if r.source == source and r.slot is not None)
        last = slots[-1] + 1
        share = len(slots) / last
        assert all(abs(sum(s < last * k // 8 for s in slots) - share * (last * k // 8)) <= 3 for k in range(9))


def test_rows_with_null_and_repeated_ids_are_drawn_as_planned(spark):
    docs = documents(spark, [(None if i % 2 else 7, f"{i // 2} " * (5 + i % 3), "s", "x") for i in range(40)])
    assert Counter(r.text for r in draw_mix(docs).collect()) == Counter(r.text for r in docs.collect())


def test_small_and_many_sources_reach_their_targets(spark):
    # Invented sizes: one source holds nearly all words, and three have a few each.
    texts = [("big", "w " * 40_000)] * 50 + [("tiny", "a b c"), ("tiny", "d e"), ("small", "w " * 11), ("last", "x")]
    found = mix_sources(documents(spark, [(i, text, source, "x") for i, (source, text) in enumerate(texts)])).collect()
    taken, target = Counter(), {r.source: r.target for r in found}
    for r in found:
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target) and min(taken.values()) > 0
    many = spark.range(70_000).selectExpr("cast(id as string) source", "10 + id % 7 source_size")
    drawn = schedule(source_targets(many)).groupBy("source_no").agg({"stop": "max"}).where("`max(stop)` > 0")
    assert drawn.count() == 70_000


def test_every_stretch_of_the_schedule_follows_the_targets(spark):
    sizes = spark.createDataFrame([("a", 3000), ("b", 2000), ("c", 5000)], "source string, source_size long")
    targets = source_targets(sizes)
    share = {r.source_no: r.target / 10000 for r in targets.collect()}
    slots = {r.slot: r.source_no for r in schedule(targets).collect()}
    for start in (0, 1024, 40960):
        stretch = Counter(slots.get(i) for i in range(start, start + 1024))
        assert all(abs(stretch[s] / 1024 - share[s]) < 0.02 for s in share)


def test_empty_mix(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert [r.taken for r in mix_sources(documents(spark, [(1, None, None, None), (2, " ", "a", None)])).collect()] == [0, 0]


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    pick = random.Random(9)
    copy = "the same text"
    rows = [(i, copy if i % 3 == 0 else f"{i} " * pick.randrange(40), "s", None) for i in range(3000)] + [(None, None, None, None), (5, "x", None, None), (5, "x", None, None)]
    found = shard_documents(documents(spark, rows), shards=8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    slots, bytes_, copies = defaultdict(list), Counter(), set()
    for r in found:
        slots[r.shard].append(r.slot)
        bytes_[r.shard] += r.size
        if r.text_crc32 == zlib.crc32(copy.encode()):
            copies.add(r.shard)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(bytes_.values()) - min(bytes_.values()) < 500
    assert len(copies) <= max(copies) - min(copies) + 1
    assert shard_documents(documents(spark, [])).count() == 0


def test_search_with_a_deep_tree_equals_brute_force():
    rng = np.random.default_rng(3)
    points = rng.integers(-40, 40, (3000, 6))
    points[:400] = points[0]  # ties
    ids = rng.permutation(10_000)[:3000]
    queries = ids[:50]
    query, found, score = search(ids, points, queries, points[:50], np.full(50, -np.inf), 7)
    got = sorted(zip(query.tolist(), (-score).tolist(), found.tolist()))
    want = []
    for q in range(50):
        scores = points @ points[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != queries[q]][:7]
        want += [(q, -int(scores[i]), int(ids[i])) for i in best]
    assert got == sorted(want)


def test_top_k_over_several_shards_with_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr("cohortlens.llm.topk.SHARD_ROWS", 40)
    monkeypatch.setattr("cohortlens.llm.topk.BLOCK_QUERIES", 10)
    pick = random.Random(8)
    vectors = {i: [pick.uniform(-2, 2) for _ in range(5)] for i in range(150)}
    vectors |= {3: None, 5: [1.0, None, 0.0], 20: [float("nan")] * 5, 40: [float("inf")] * 5, 60: [], 80: [1.0, 2.0]}
    rows = [(i, v, "clash") for i, v in vectors.items()] + [(None, [1.0] * 5, None), (7, vectors[7], None)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"), "vec_id % 20 = 0", k=4).collect()
    clean = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items() if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in clean if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(clean[q], v)), i) for i, v in clean.items() if i != q)[:4]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
