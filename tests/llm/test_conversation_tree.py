"""The tree of shared openings against one built in plain Python. All chat turns here are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from loadwright.llm.conversation_tree import shared_openings

SCHEMA = "conv_id long, turn int, role string, text string, path string, depth int"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_tree(conversations):
    members, children, found = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [found[child] for child in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        found[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                       len(below), sum(b[5] for b in below) or 1, (len(members[node]) - 1) * words + sum(b[6] for b in below),
                       hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(found.values(), key=lambda row: row[:2])


def rows_of(found):
    return sorted((tuple(r[c] for c in COLUMNS) for r in found.collect()), key=lambda row: row[:2])


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_equals_a_plain_tree(spark, block_turns):
    draw, conversations = random.Random(block_turns), {}
    for conv_id in range(0, 300, 2):  # few different turns, so that openings of every length are shared
        conversations[conv_id] = [(draw.choice(["user", ""]), draw.choice(["", "hi there", "a b\tc"]))
                                  for _ in range(draw.choice([0, 1, 2, 3, 4, 5, 8, 9, 13]))]
    conversations |= {1000 + k: [("user", "the same words")] * 12 for k in range(80)}
    rows = [(conv_id, turn or None, role or None, text or None, "x", 7)
            for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    members = spark.createDataFrame([(conv_id,) for conv_id in [*conversations, *conversations]], "conv_id long")
    found = shared_openings(spark.createDataFrame(rows, SCHEMA), members, block_turns)
    assert rows_of(found) == plain_tree(conversations)


def test_a_very_long_conversation_and_its_twin(spark):
    turns = [("user", f"word {k}") for k in range(3000)]
    rows = [(conv_id, k, *turn, None, None) for conv_id in (5, 6) for k, turn in enumerate(turns)]
    found = shared_openings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 3001 and {(r["conv_id"], r["n_convs"], r["n_leaves"]) for r in found} == {(5, 2, 1)}
    assert {r["depth"]: r["saved_tokens"] for r in found} == {k: 2 * (3000 - max(k, 1) + 1) for k in range(3001)}


def test_role_and_text_stay_apart(spark):
    rows = [(1, 0, "ab", "c", "", 0), (2, 0, "a", "bc", "", 0), (3, 0, None, "abc", "", 0), (None, 0, "a", "b", "", 0)]
    found = rows_of(shared_openings(spark.createDataFrame(rows, SCHEMA)))
    assert [row[:6] for row in found] == [(1, 0, None, 3, 3, 3), (1, 1, 1, 1, 0, 1), (2, 1, 1, 1, 0, 1), (3, 1, 1, 1, 0, 1)]


def test_without_conversations(spark):
    assert shared_openings(spark.createDataFrame([], SCHEMA)).collect() == []
    only = shared_openings(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (9,)], "conv_id long"))
    assert rows_of(only) == plain_tree({4: [], 9: []})
