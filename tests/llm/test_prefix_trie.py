"""The prefix trie against one built in plain Python, on small conversations made up here."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest

from sessionflow.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, ends string"


def brute_force(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns)))
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(map(str, sorted(i for i, length in own if length == len(node))))
        out.add((min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own),
                 sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below), saved,
                 sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard,turns", [(1000, 64), (10, 64), (3, 64), (3, 2)])
def test_trie_matches_brute_force(spark, monkeypatch, shard, turns):
    random = np.random.default_rng(8)
    said = [("user", "a b"), ("user", "a\tb c"), ("assistant", "a b"), (None, "x\x1cy z"), ("user", None), ("u", "ser")]
    talks = {int(i): [said[k] for k in random.integers(0, len(said), n)] for i, n in
             zip(random.permutation(500)[:120] - 50, random.integers(0, 5, 120))}
    talks |= {1000 + i: said[:4] for i in range(60)} | {2000: None, 2001: [], 2002: said * 40}  # many alike, one long
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    monkeypatch.setattr(prefix_trie, "SPLITTER_TURNS", turns)
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in talks.items()] + [(None, said, 1, "x")], SCHEMA)
    got = [tuple(r) for r in prefix_trie.trie_report(table).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(talks)


def test_turns_are_nested_in_order(spark):
    rows = [(1, 2, "b", "2"), (1, None, None, "0"), (1, 1, "a", None), (1, 1, "a", None), (None, 1, "a", "x"), (3, 0, "c", "3")]
    table = spark.createDataFrame([(*r, "y") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.nested_turns(table).collect()}
    assert got == {1: [("", "0"), ("a", ""), ("a", ""), ("b", "2")], 3: [("c", "3")]}


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie.trie_report(spark.createDataFrame([], SCHEMA)).count() == 0
