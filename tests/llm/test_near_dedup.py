"""Near duplicates against a comparison of all pairs, on small texts made up here."""

from __future__ import annotations

import re

import numpy as np
import pytest

from sessionflow.llm import near_dedup
from sessionflow.llm.words import shingles

SCHEMA = "doc_id long, text string, kept string, key int"


def word_set(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    sets = {i: word_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                new, old = sorted((group[a], group[b]))
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def edited(words: list[str], count: int, mark: str, random: np.random.Generator) -> str:
    words = list(words)
    for at in random.choice(len(words), count, replace=False):
        words[at] = f"{mark}{at}"
    return " ".join(words)


@pytest.mark.parametrize("block", [512, 16])
def test_components_match_brute_force(spark, monkeypatch, block):
    random = np.random.default_rng(4)
    base = [f"word{i}" for i in random.integers(0, 400, 160)]
    texts = [edited(base, k % 11, f"e{k}x", random) for k in range(110)]  # chains of close and less close texts
    texts += [edited(base[:n], n // 40, f"s{n}x", random) for n in range(3, 90, 2)]
    texts += [None, "", " \t\n", None, "One", "one", "ONE two", "one\x1ctwo", "É é É", "é é é", "漢字 😀 x", texts[5].upper(), texts[7]]
    table = {int(i): t for i, t in zip(random.permutation(1000), texts)}
    want = brute_force(table)
    assert 20 < len({g for _, g, _ in want.values()}) < len(want) - 20
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in table.items()], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(frame).collect()}
    assert got == want


def test_odd_rows(spark):
    text = "these words are said more than once"
    rows = [(3, text), (3, text), (None, text), (None, "only here and nowhere else"), (3, "another text of this id"), (1, None)]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = near_dedup.near_duplicates(frame).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == 5
    assert [r.component_id for r in got if r.n_shingles == 5] == [3, 3, 3]
    assert near_dedup.near_duplicates(frame.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets_are_similar():
    random = np.random.default_rng(2)
    for size in (7, 40, 3000):
        close = []
        for k in range(60):
            words = [f"{k}w{i}" for i in random.integers(0, 10**6, size)]
            one, other = (shingles(t, 3) for t in (" ".join(words), " ".join(words[size // 5:])))
            jaccard = len(np.intersect1d(one, other)) / len(np.union1d(one, other))
            close.append((near_dedup.signature(one) == near_dedup.signature(other)).mean() - jaccard)
        assert abs(np.mean(close)) < 0.05
