"""The tree of conversation openings against a plain dictionary of all openings."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from cohortlens.llm import trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    """Expected rows from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    found = Counter()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found[min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest] += 1
    return found


def made_up_conversations():
    """Openings that many share, repeated and turnless conversations, and a long one with a near copy."""
    pick = random.Random(2)
    found = {}
    for conv_id in range(-20, 600):
        start = list(found[pick.choice(list(found))]) if found and pick.random() < 0.8 else []
        start = start[: pick.randrange(len(start) + 1)]
        found[conv_id] = start + [(pick.choice(["user", ""]), pick.choice(["a", "bb", "", "é€"])) for _ in range(pick.randrange(6))]
    long = [("user", f"turn {i}") for i in range(140)]
    return found | {1000: long, 1001: long[:90] + [("user", "else")], 1002: long[:64], 1003: long, 1004: [], 1005: []}


@pytest.mark.parametrize("batch_turns", [200_000, 50])
def test_tree_equals_a_plain_one(spark, monkeypatch, batch_turns):
    monkeypatch.setattr(trie, "BATCH_TURNS", batch_turns)
    conversations = made_up_conversations()
    rows = [(c, i or None, r or None, t or None, 5) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", 5)], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.conversation_tree(turns, ids)
    assert found.columns == COLUMNS
    assert Counter(map(tuple, found.collect())) == plain_tree(conversations)


def test_no_conversations(spark):
    assert trie.conversation_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_kept_nodes_are_found_from_any_order():
    conversations = {c: [b"%d" % len(t) + str(t).encode() for t in [turns[:d] for d in range(len(turns) + 1)]] for c, turns in made_up_conversations().items()}
    for seed in range(5):
        ids = list(conversations)
        random.Random(seed).shuffle(ids)
        tree = trie.ZFastTrie()
        tree.root.path = [conversations[1004][0]]
        for c in ids:
            tree.insert(c, conversations[c], [0] * len(conversations[c]))
        counted = {row[0]: row[4] for row in tree.rows() if row[6] is None}
        assert counted == Counter(digest for path in conversations.values() for digest in path)
