import hashlib
import random
from collections import defaultdict

import pytest

from recordsmith.llm.conversation_trie import prefix_trie
from recordsmith.llm.queries import shared_prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def brute_force(rows, keys):
    """The same tree from all beginnings of all conversations."""
    turns = {k: [] for k in keys}
    for key, turn, role, text, _ in rows:
        turns[key].append((turn is not None, turn or 0, role or "", text or ""))
    said = {k: [t[2:] for t in sorted(v)] for k, v in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for key, own in said.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
    for node, own in members.items():
        ends = ",".join(map(str, sorted(k for k in own if len(said[k]) == len(node))))
        above = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), above, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def chats():
    """Made-up turns: shared beginnings, one long conversation, missing values, repeated rows, turns of one number."""
    pick = random.Random(8)
    rows = [(key, turn, pick.choice("ua"), pick.choice(["hello", "é", "yes " * 40]), "x") for key in range(60) for turn in range(pick.randint(1, 9))]
    rows += [(key, turn, "u", f"step {turn}", "x") for key in (70, 71) for turn in range(21 + key % 2)]
    rows += [(80, None, "u", "hello", "x"), (80, 1, None, None, "x"), (80, 1, None, None, "x"), (80, 1, "a", "b", "x"), (80, 1, "a", "a", "x")]
    return rows


def test_the_tree_is_that_of_all_beginnings(spark, chats):
    keys = sorted({r[0] for r in chats} | {90, 91})
    table = spark.createDataFrame(chats, SCHEMA)
    nodes = prefix_trie(table, spark.createDataFrame([(k,) for k in keys], "conv_id long"), band=4).nodes
    assert sorted((tuple(r) for r in nodes.select(COLUMNS).collect()), key=str) == [n[:-1] for n in sorted(brute_force(chats, keys), key=lambda n: str(n[:-1]))]


def test_digests_name_the_conversations_that_end_at_a_node(spark, chats):
    keys = spark.createDataFrame([(r[0],) for r in chats] + [(5000,), (-7,)], "conv_id long")
    got = shared_prefixes(spark.createDataFrame(chats, SCHEMA), keys).select(*COLUMNS, "ends_sha256")
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(chats, {r[0] for r in chats} | {5000, -7})


def test_trees_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).nodes.count() == 0
    silent = prefix_trie(nothing, spark.createDataFrame([(3,), (4,)], "conv_id long")).nodes.select(COLUMNS).collect()
    assert list(map(tuple, silent)) == [(3, 0, None, 2, 0, 1, 0)]
