"""SimHash groups against brute force."""

import random

import numpy as np
import xxhash

from cohortlens.llm.graph import connected_components
from cohortlens.llm.simhash import anchors, fingerprint, keep_one_of_each, near_duplicates, near_links


def roots_of(links, nodes):
    """Smallest node reachable, by plain union of sets."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    pick = random.Random(5)
    links = [(i, i + 1) for i in range(0, 90)] + [(200, n) for n in range(201, 400)] + [(500, 501), (501, 502), (502, 500), (7, 7)]
    links += [(pick.randrange(1000, 1400), pick.randrange(1000, 1400)) for _ in range(150)]
    pick.shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == roots_of([(a, b) for a, b in links if a != b], linked)


def test_fingerprint_bits():
    text = "The  quick\tBrown fox\x0bthe quick brown"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) == want
    assert fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(b" \n ") == 0


def test_near_fingerprints_always_share_an_anchor():
    rng = np.random.default_rng(1)
    first = rng.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    second = first ^ (np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64))
    for a, b in zip(anchors(first), anchors(second)):
        assert (set(a) & set(b)) - {-1}


def test_links_connect_what_brute_force_connects(spark):
    pick = random.Random(2)
    centre = pick.getrandbits(63)
    crowd = {centre ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(63)) ^ (pick.random() < 0.5) for _ in range(500)}
    values = sorted(crowd | {pick.getrandbits(63) ^ (1 << pick.randrange(63)) for _ in range(100)} | {0, 1, 3, 7, 15})
    links = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if (a ^ b).bit_count() <= 2]
    rows = near_links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 2 for r in rows)
    assert roots_of([(r.a, r.b) for r in rows], values) == roots_of(links, values)


def test_documents_with_copies_empty_texts_and_nulls(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, "x"), (3, long.upper(), "x"), (9, long, None), (8, None, "x"), (2, "", "x"), (7, "other words here now", "x"), (None, long, "x"), (7, "other words here now", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    found = near_duplicates(docs)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(5, 3), (3, 3), (9, 3), (8, 2), (2, 2), (7, 7), (None, 3)}
    assert found.count() == len(rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [2, 3, 7]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_of_each_group_stays_with_null_and_repeated_ids(spark):
    rows = [(None, "same words here"), (None, "same words here"), (None, "quite another text"), (4, "same old story told"), (4, "same old story told"), (4, "a text of its own")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted({text for _, text in rows})
