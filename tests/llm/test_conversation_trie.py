"""Shared beginnings of conversations against a plain-Python count over all of them.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.conversation_trie import shared_beginnings
from quoteloom.llm.double_array import DoubleArray

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def nodes_of(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(str(conv_id))
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return Counter((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), children[node], leaves[node],
                    saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node in members)


def found(turns, *rest):
    return Counter(tuple(row[c] for c in COLUMNS) for row in shared_beginnings(turns, *rest).collect())


@settings(max_examples=300, deadline=None)
@given(st.sets(st.lists(st.sampled_from("abcdefgh"), max_size=6).map(tuple), max_size=40))
def test_a_double_array_holds_its_paths_and_no_others(paths):
    trie = DoubleArray([list(path) for path in paths])
    assert len(trie.nodes) == len({path[:depth] for path in paths for depth in range(len(path) + 1)} | {()})
    ends = {path: [0, *trie.walk(list(path))] for path in paths}
    assert all(len(ends[path]) == len(path) + 1 for path in paths)
    assert len({nodes[-1] for nodes in ends.values()}) == len(paths)
    assert len(list(trie.walk([*"abcdefgh"]))) < 8


@pytest.mark.parametrize("shared_by", [2, 10, 10_000])
def test_every_beginning_is_counted_once(spark, shared_by):
    rng = random.Random(shared_by)
    turns = [("user", "hi"), ("user", ""), ("assistant", "hi"), ("user", "né 🙂"), ("userh", "i"), ("", "long " * 50)]
    chats = {i: [rng.choice(turns[:rng.choice([1, 2, 6])]) for _ in range(rng.choice([1, 2, 3, 4, 7]))] for i in range(-40, 300)}
    chats |= {i: [turns[0], turns[3], turns[5]] for i in range(1000, 1400)}  # many copies
    chats |= {i: [turns[0], ("user", str(i))] for i in range(2000, 2100)}  # many answers to one turn
    chats[5000] = [turns[0]] * 500
    rows = [(i, place if place else None, role or None, text or None, "clash") for i, chat in chats.items() for place, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(6)
    chats |= {-1000: [], 7000: []}
    assert found(table, spark.createDataFrame([(-1000,), (7000,), (1,), (1,)], "conv_id long"), 100, shared_by) == nodes_of(chats)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert not found(empty)
    assert found(empty, spark.createDataFrame([(3,), (2,)], "conv_id long")) == nodes_of({2: [], 3: []})
