"""The prefix trie of conversations against a plain one; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tandem.llm import conversation_trie as T
from tandem.session import run_folder


def plain(conversations: dict[int, tuple]) -> list[tuple]:
    """conversations: for each conv_id its turns, as (anything, number of characters)."""
    members, children, leaves, saved, out = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int), []
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        ids, above = members[node], node[:-1]
        leaves[node] = leaves[node] or 1
        saved[node] += (len(ids) - 1) * (node[-1][1] if node else 0)
        ends = ",".join(map(str, sorted(i for i in ids if conversations[i] == node)))
        parent = min(members[above]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], digest))
        if node:
            children[above], leaves[above], saved[above] = children[above] + 1, leaves[above] + leaves[node], saved[above] + saved[node]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", range(8))
def test_trie_of_any_cut_into_parts(spark, monkeypatch, seed):
    """Few different turns, so that many conversations are equal and go on from part to part."""
    rnd = random.Random(seed)
    monkeypatch.setattr(T, "PART_PATHS", [3, 7, 40, 1000][seed % 4])
    monkeypatch.setattr(T, "_CHUNK_IDS", 2)
    # First bytes differ in up to 200 ways, for every layout of a node.
    pool = [(bytes([i, i % 3]) + bytes(T.HASH_BYTES - 2), i) for i in range([1, 2, 20, 200][seed // 2])]
    conversations = {i: tuple(rnd.choice(pool) for _ in range(rnd.choice([0, 1, 1, 2, 3, 9]))) for i in rnd.sample(range(999), 60 * (1 + seed // 2))}
    rows = [(i, b"".join(h + n.to_bytes(T.SIZE_BYTES, "big") for h, n in turns)) for i, turns in conversations.items()]
    found = T.build_trie(spark.createDataFrame(rows, "conv_id long, path binary"), run_folder(spark, "trie"))
    assert sorted(map(tuple, found.collect()), key=str) == plain(conversations)


def test_turns_are_ordered_and_nulls_count_as_empty(spark):
    rows = [(1, 2, "user", "late"), (1, None, "user", "first"), (1, 1, None, None), (2, 5, "user", "first"), (2, 6, "", ""), (None, 1, "user", "x")]
    rows += [(3, 1, "user", "first"), (3, 2, "use", "r"), (4, 1, "user", "first"), (4, 2, "us", "er"), (5, 0, "user", "\U0001f600" * 50_000)]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, path string")
    first, empty = (("user", "first"), 5), (("", ""), 0)
    want = {1: (first, empty, (("user", "late"), 4)), 2: (first, empty), 3: (first, (("use", "r"), 1)), 4: (first, (("us", "er"), 2)), 5: ((("user", "x"), 50_000),)}
    found = T.conversation_trie(turns, run_folder(spark, "trie"))
    assert sorted(map(tuple, found.collect()), key=str) == plain(want)


def test_empty_table_has_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = T.conversation_trie(turns, run_folder(spark, "trie"))
    assert found.columns == T.TRIE and found.count() == 0
