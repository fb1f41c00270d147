"""The trie of conversation openings against a plain one. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from adscore.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = lambda node: ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
    return sorted((m[0], len(node), members[node[:-1]][0] if node else -1, len(m), children[node], leaves[node], saved[node],
                   hashlib.sha256(ends(node).encode()).hexdigest()) for node, m in members.items())


def rows_of(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


@pytest.mark.parametrize("width", [2, 3, 8])
def test_equals_a_plain_trie(spark, width):
    make = random.Random(width)
    conversations = {}
    for conv in range(80):
        base = conversations[make.randrange(conv)] if conv and make.random() < 0.7 else []
        new = [(make.choice(["user", "assistant", ""]), make.choice(["a", "bb", "ü", ""])) for _ in range(make.randrange(6))]
        conversations[conv] = base[:make.randrange(12)] + new
    conversations[200_000] = conversations[3] = [("user", "x")] * 20
    turns = [(c, i, *said) for c, told in conversations.items() for i, said in enumerate(told)]
    make.shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert rows_of(conversation_trie(spark.createDataFrame(turns, SCHEMA), ids, width)) == plain_trie(conversations)


def test_nulls_ties_and_other_columns(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, -5, "", "first"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS conv", "2 AS position", "'x' AS path")
    expected = plain_trie({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]})
    assert rows_of(conversation_trie(turns)) == expected


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    only_ids = conversation_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(5,), (4,)], "conv_id long"))
    assert rows_of(only_ids) == plain_trie({4: [], 5: []})


def test_role_and_text_are_kept_apart(spark):
    turns = spark.createDataFrame([(1, 0, "ab", "c"), (2, 0, "a", "bc")], SCHEMA)
    assert conversation_trie(turns).count() == 3
