"""The conversation trie against a dictionary of all openings. All turns are made up."""

import hashlib
import random

import pytest

from deckwatch.llm.conversations import conversation_trie, with_end_digests

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes, below = {}, {}
    for path in sorted(members, key=len, reverse=True):
        children, leaves, saved = below.get(path, (0, 0, 0))
        if path:
            saved += (len(members[path]) - 1) * len(path[-1][1].encode().split())
            up = below.get(path[:-1], (0, 0, 0))
            below[path[:-1]] = (up[0] + 1, up[1] + (leaves or 1), up[2] + saved)
        ends = [str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path)]
        nodes[min(members[path]), len(path)] = (
            min(members[path[:-1]]) if path else None, len(members[path]), children, leaves or 1, saved,
            hashlib.sha256(",".join(ends).encode()).hexdigest())
    return nodes


def found(trie, ends) -> dict:
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                                   r.ends_sha256) for r in with_end_digests(trie, ends).collect()}


@pytest.mark.parametrize("shard_turns", [3, 200_000])
def test_nodes_match_all_openings(spark, shard_turns):
    rng = random.Random(5)
    texts = ["", "hello there", "a\tb\nc", "hello  there", "ü x", "one"]
    conversations = {i: [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.randint(1, 5))]
                     for i in range(-5, 60)}
    hot = [("user", "hello there"), ("bot", "")] * 8
    conversations |= {i: hot[:rng.choice([2, 15, 16])] for i in range(100, 160)}
    rows = [(conv, turn if turn else None, role, text or None, "x", 1)
            for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x", 1))
    rng.shuffle(rows)
    conversations[900] = []
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(900,), (3,)], "conv_id long")
    assert found(*conversation_trie(turns, ids, shard_turns)) == brute_force(conversations)


def test_no_conversations_have_no_nodes(spark):
    trie, ends = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert with_end_digests(trie, ends).count() == 0
