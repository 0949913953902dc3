"""The conversation trie against one built turn by turn."""

import random
from collections import defaultdict

import pytest

from feedmatch.llm.prefix_trie import conversation_paths, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def by_hand(conversations):
    """(least id, depth) -> figures of every node."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def under(node):
        leaves, repeated = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for child in children[node]:
            more = under(child)
            leaves, repeated = leaves + more[0], repeated + more[1]
        return leaves, repeated

    return {(min(ids), len(node)): (min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *under(node),
                                    sum(len(conversations[x]) == len(node) for x in ids)) for node, ids in members.items()}


def found(spark, conversations, together, shuffle=True):
    rows = [(c, k, role, text, "clash") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    if shuffle:
        random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = prefix_trie(conversation_paths(spark.createDataFrame(rows, TURNS), ids), together).collect()
    assert len({x.node for x in nodes}) == len(nodes)
    return {(x.conv_id, x.depth): (x.parent_conv_id, x.n_convs, x.n_children, x.n_leaves, x.repeated_chars, x.n_ends) for x in nodes}


@pytest.mark.parametrize("together", [1, 7, 200_000])
def test_equals_a_trie_built_by_hand(spark, together):
    dice = random.Random(together)
    conversations = {c: [(dice.choice("ua"), dice.choice(["", "é", "abc"])) for _ in range(dice.choice([0, 1, 2, 3, 5]))] for c in range(150)}
    conversations |= {c: [("u", "x")] * (c - 190) for c in range(200, 240)}  # each goes on where another ends
    assert found(spark, conversations, together) == by_hand(conversations)


def test_a_single_long_conversation_and_copies_of_it(spark):
    long = [("u", str(k)) for k in range(900)]
    conversations = {1: long, 2: long, 3: [*long[:700], ("u", "else")], 4: []}
    assert found(spark, conversations, 500) == by_hand(conversations)


def test_nulls_count_as_empty_and_come_first(spark):
    rows = [(1, None, None, None, ""), (1, 0, "u", "a", ""), (2, 0, "", "", ""), (2, 1, "u", "a", "")]
    nodes = prefix_trie(conversation_paths(spark.createDataFrame(rows, TURNS))).collect()
    assert sorted((x.depth, x.conv_id, x.n_convs) for x in nodes) == [(0, 1, 2), (1, 1, 2), (2, 1, 2)]


def test_no_conversations_make_no_nodes(spark):
    assert prefix_trie(conversation_paths(spark.createDataFrame([], TURNS))).collect() == []
