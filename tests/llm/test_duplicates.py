"""Repeated lines and near-copies of documents, against brute force over made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from lakesync.llm.components import star_components, union_find
from lakesync.llm.near_duplicates import near_duplicates
from lakesync.llm.text import char_shingles


def components(ids, linked):
    """Smallest reachable id of every id, comparing all pairs."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(ids)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if find(a) != find(b) and linked(a, b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in ids}


def similar(x, y):
    return 100 * len(x & y) >= 80 * len(x | y) and bool(x & y)


def made_up_text(rng, words):
    return " ".join("".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 7))) for _ in range(words))


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = made_up_text(rng, 1)
    return " ".join(words)


def test_components_agree_with_brute_force(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    links += [(500, i) for i in range(501, 540)] + [(7, 7)]
    both = {frozenset(x) for x in links}
    want = components({i for a, b in links if a != b for i in (a, b)}, lambda a, b: frozenset((a, b)) in both)
    table = spark.createDataFrame(links, "a long, b long")
    for method in (star_components, union_find):
        assert {r.id: r.component for r in method(table).collect()} == want
        assert method(table.where("a < 0")).count() == 0


def test_character_shingles_are_told_apart():
    rng = random.Random(8)
    lines = ["".join(rng.choices("abc", k=rng.choice([1, 4, 5, 9, 10, 11, 40]))) for _ in range(500)]
    want = [[x] if len(x) < 10 else [x[i : i + 5] for i in range(len(x) - 4)] for x in lines]
    found = [h[i:j].tolist() for h, at in char_shingles(lines, 5, 10) for i, j in zip(at, at[1:])]
    assert [len(x) for x in found] == [len(x) for x in want]
    both = {(x, h) for xs, hs in zip(want, found) for x, h in zip(xs, hs)}
    assert len(both) == len({x for x, _ in both}) == len({h for _, h in both})


def test_near_copies_agree_with_brute_force(spark):
    rng = random.Random(2)
    base = [made_up_text(rng, rng.randint(1, 80)) for _ in range(25)]
    texts = [edited(rng, rng.choice(base), rng.randint(0, 5)) for _ in range(160)]
    texts += [None, "", " \t\n", "Ähre x", "ähre x", "one", "ONE", made_up_text(rng, 20000)]
    texts += [texts[-1] + " more", *[base[0]] * 40]
    sets = {}
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    want = components(list(sets), lambda a, b: similar(sets[a], sets[b]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates(table, shingle_words=2).collect()}
    assert {i: r.component_id for i, r in found.items()} == want
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    odd = near_duplicates(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.kept) for r in odd.collect()) == [(0, True), (0, True), (1, True), (1, True)]
    assert near_duplicates(table.limit(0)).count() == 0
