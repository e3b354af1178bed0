"""The conversation trie against a brute-force count of every prefix.  All chat turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from custlife.llm.conversation_trie import gather_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, conv_ids string"


def every_prefix(chats):
    members, children, leaves, saved = defaultdict(list), Counter(), {}, {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children.update(path[:-1] for path in members if path)
    rows = []
    for path in sorted(members, key=len, reverse=True):
        below = [p for p in members if p and p[:-1] == path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[p] for p in below)
        ends = ",".join(str(c) for c in sorted(members[path]) if chats[c] == path)
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(members[path]), len(path), parent, len(members[path]), children[path], leaves[path], saved[path], digest))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def chats():
    """Shared beginnings, equal and nested conversations, empty turns, one without turns and a long one."""
    pick = random.Random(3)
    chats = {i: tuple((pick.choice(("user", "")), pick.choice(("hé", "", "no", "maybe"))) for _ in range(pick.randrange(5))) for i in range(60)}
    chats |= {70_000 + i: (("user", "hé"), ("assistant", "you")) for i in range(9)}
    chats |= {90: (), -7: (("us", "er"),), 91: (("use", "r"),), 92: tuple(("user", str(i)) for i in range(500))}
    return chats


@pytest.mark.parametrize("container", [1, 3, 10_000])
def test_nodes_equal_brute_force(spark, chats, container):
    rows = spark.createDataFrame([(c, list(t), "x") for c, t in chats.items()], SCHEMA).repartition(3)
    assert sorted((tuple(r) for r in prefix_trie(rows, container).collect()), key=str) == every_prefix(chats)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, None), (1, 1, "user", "b"), (1, 1, "user", "b"), (1, 1, "user", "a"), (2, 1, "user", "")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [t.text for t in r.turns] for r in found} == {1: ["", "a", "b", "b", "c"], 2: [""]}
