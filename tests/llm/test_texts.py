"""Scores, fingerprints, notices and tokens of small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lakesync.llm import piece_tokens, toxicity
from lakesync.llm.batches import slices
from lakesync.llm.fingerprints import add_fingerprints, add_likeness
from lakesync.llm.language_model import learn_model, score_texts
from lakesync.llm.license_notices import NOTICES, find_notices
from lakesync.llm.piece_tokens import MODEL_FILE, decode_ids, encode_texts, read_model
from lakesync.llm.quality import learn_quality, score_quality
from lakesync.llm.toxicity import Lexicon, learn_lexicon, text_weight, with_toxicity

WORDS = "amber birch cedar delta ember fjord grove haven islet jetty knoll larch mesa north ocean plain quarry ridge".split()


def made_up_texts(n, seed=3, words=WORDS):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(n)]


def test_language_model_is_normalised(spark):
    texts = [*made_up_texts(60), None, "", "Amber amber\tAMBER"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    model = learn_model(docs)
    words = {r.w: r.p for r in model.words.collect()}
    assert sum(words.values()) + model.unknown == pytest.approx(1)
    seen: dict[int, dict[int, float]] = {}
    for r in model.pairs.collect():
        seen.setdefault(r.h, {})[r.w] = 10**r.logp
    for r in model.histories.collect():
        rest = sum(p for w, p in words.items() if w not in seen[r.h]) + model.unknown
        assert sum(seen[r.h].values()) + 10**r.backoff * rest == pytest.approx(1)

    tokens = [[w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    counts: dict[str | None, int] = {}
    for t in tokens:
        for w in t:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    assert (model.tokens, model.types) == (n, v)
    asked = docs.union(spark.createDataFrame([(1000, "amber unheard", 0.0), (1000, "amber unheard", 0.0)], docs.schema))
    found = score_texts(asked, model).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        t = tokens[r.doc_id] if r.doc_id < 1000 else ["amber", "unheard", None]
        want = sum(math.log10((counts.get(w, 0) + 0.5) / (n + 0.5 * (v + 1))) for w in t)
        assert (r.n_tokens, r.n_known) == (len(t), sum(w in counts for w in t))
        assert r.base_score == pytest.approx(want) and r.score < 0
    assert score_texts(docs, learn_model(docs.limit(0))).count() == len(texts)


def test_notices_are_found_in_other_layouts(spark):
    plain = made_up_texts(20)
    hidden = {i: name for i, name in enumerate(NOTICES)}
    docs = [(i, f"{plain[i]}\n* {re.sub(r'[][]', '', NOTICES[name]).upper().replace(' ', chr(10), 2)}\n{plain[i]}") for i, name in hidden.items()]
    docs += [(100 + i, t) for i, t in enumerate([*plain, None, "", "all", "rights"])]
    found = find_notices(spark.createDataFrame(docs, "doc_id long, text string"), NOTICES).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted(hidden.items())
    assert all(r.doc_id < 100 and r.containment >= 0.8 for r in found)


def test_similar_licenses_are_told_apart(spark):
    lesser = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    texts = {
        "Licensed under the CC BY 4.0": {"CC-BY-4.0"},
        "Licensed under CC BY-ND 4.0": set(),
        "Licensed under CC BY-NC 4.0" + " word" * 90 + " Licensed under CC BY 4.0": {"CC-BY-NC-4.0", "CC-BY-4.0"},
        "Licensed under the GNU General Public License, version 1": set(),
        lesser + " word" * 90 + " compare the GNU General Public License": set(),
    }
    known = {name: text for name, text in NOTICES.items() if not name.startswith("LGPL")}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in find_notices(docs, known).collect()}
    assert found == {(i, name) for i, names in enumerate(texts.values()) for name in names}


def test_widespread_licenses_are_known(spark):
    free = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
    texts = {
        "LGPL": f"{free} Lesser General Public License as published by the Free Software Foundation",
        "AGPL": f"{free} Affero General Public License as published by the Free Software Foundation",
        "GPL-2.0": "This file is licensed under the GNU General Public License, version 2.",
        "EPL-2.0": "The accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "BSL-1.0": "Distributed under the Boost Software License, Version 1.0. (See accompanying file)",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_notices(docs, NOTICES).collect()) == list(enumerate(texts))


def test_tokens_equal_the_library_and_decode(spark):
    texts = [None, "", " ", "  two  spaces ", "Ähre\n\n日本語 🙂", "a" * 5000, "▁x", "x1y2 <s> </s>", *made_up_texts(30)]
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    model = read_model()
    encoded = encode_texts(docs, model)
    ids = {r.doc_id: list(r.ids) for r in encoded.collect()}
    assert ids == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.decoded for r in decode_ids(encoded, model).collect()} == {i: library.decode(x) for i, x in ids.items()}


def test_quality_is_learned_from_labels(spark):
    # Made-up junk: shouted words, and one word over and over.
    good, bad = made_up_texts(150), [t.upper() + "!!" if i % 2 else (t.split()[0] + " ") * 20 for i, t in enumerate(made_up_texts(150, 4))]
    rows = [(i, t, i % 2 if i < 200 else None, 7.0) for i, t in enumerate(x for pair in zip(bad, good) for x in pair)]
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows] + [(900, None, 0.0), (901, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y, _ in rows] + [(None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert scores.pop(900) == scores.pop(901) == 0.5
    assert sum((s >= 0.5) == i % 2 for i, s in scores.items() if i >= 200) >= 97
    unlearned = score_quality(docs, learn_quality(docs, labels.limit(0))).collect()
    assert {r.score for r in unlearned} == {0.5}


def test_toxic_words_are_found_in_disguise(spark):
    # Made-up insult "grumblor"; half of the labelled texts hold it.
    texts = made_up_texts(240)
    rows = [(i, t + (" you grumblor" if i % 2 else ""), i % 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(docs, docs.select("doc_id", "toxic"))
    asked = [(1, "such a GRUMBL0R"), (2, "such a grumblоr"), (3, "amber birch cedar"), (4, None), (5, "")]
    found = {r.doc_id: r.score for r in with_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), lexicon).collect()}
    assert min(found[1], found[2]) >= 0.5 > max(found[3], found[4], found[5])
    none = learn_lexicon(docs, docs.select("doc_id", "toxic").limit(0))
    assert max(r.score for r in with_toxicity(docs, none).collect()) < 1e-100


def test_fingerprints_estimate_similarity(spark):
    letters = [f"w{i}" for i in range(4000)]
    texts = made_up_texts(1, 5, letters) + [" ".join(random.Random(6).choices(letters, k=900))]
    half = " ".join(texts[1].split()[:600])
    rows = [(texts[1], texts[1].upper()), (texts[1], half), (texts[1], texts[0]), (None, ""), ("", texts[0]), ("one", "one")]
    table = spark.createDataFrame([(i, *r, "old") for i, r in enumerate(rows)], "i int, a string, b string, x string")
    found = add_fingerprints(table, {"a": "x", "b": "y"}, {"s": ("x", "y")})
    s = {r.i: r.s for r in found.collect()}
    assert s == {r.i: r.s for r in add_likeness(found, {"s": ("x", "y")}).collect()}
    assert add_fingerprints(table.limit(0), {"a": "x"}, {"s": ("x", "x")}).count() == 0
    assert (s[0], s[3], s[4], s[5]) == (1, 1, 0, 1)
    assert abs(s[1] - 596 / 896) < 0.15 and s[2] < 0.1


def test_large_batches_are_read_in_pieces():
    batches = [pa.RecordBatch.from_pydict({"i": list(range(n))}) for n in (0, 5, 700)]
    found = list(slices(iter(batches), 256))
    assert [b.num_rows for b in found] == [5, 256, 256, 188]
    assert [i for b in found for i in b["i"].to_pylist()] == [*range(5), *range(700)]


def test_containment_agrees_with_brute_force(spark):
    # Made-up notices hidden in made-up texts, some words of them changed.
    rng = random.Random(12)
    notices = {f"n{i}": " ".join(f"{w}{i}" if k % 3 else w for k, w in enumerate(rng.choices(WORDS, k=4 + 5 * i))) for i in range(6)}
    docs = []
    for i in range(120):
        words = notices[f"n{i % 6}"].split()
        for _ in range(rng.randint(0, len(words) // 6)):
            words[rng.randrange(len(words))] = "changed"
        before, after = made_up_texts(2, 100 + i)
        docs.append((i, f"{before}, {' '.join(words).title()}.\n{after}"))
    docs.append((500, "amber " * 30_000 + notices["n5"]))
    pairs = lambda text: {p for w in [re.findall(r"\w+", text.lower())] for p in zip(w, w[1:])}
    want = {}
    for i, text in docs:
        for name, notice in notices.items():
            share = len(pairs(text) & pairs(notice)) / len(pairs(notice))
            if share >= 0.8:
                want[i, name] = pytest.approx(share)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r.doc_id, r.license): r.containment for r in find_notices(table, notices).collect()} == want
    assert len(want) > 60
    assert find_notices(table.limit(0), notices).count() == 0


def test_exception_phrases_spare_only_their_words():
    lexicon = Lexicon((("trash", 2.0),))
    assert text_weight("the trash can", lexicon) == 0 < text_weight("the trash can is trash", lexicon)
    # A very long text with as many insults as exceptions.
    assert text_weight("trash can trash " * 200_000, lexicon) == pytest.approx(math.log1p(1000 * 2 * 200_000 / 600_100), rel=1e-3)


def test_large_batches_are_encoded_and_scored_in_pieces(spark, monkeypatch):
    for module in (piece_tokens, toxicity):
        monkeypatch.setattr(module, "map_batches", lambda df, function, schema: function)
    docs = spark.createDataFrame([], "text string")
    texts = pa.RecordBatch.from_pydict({"text": ["amber birch"] * 600})
    ids = pa.RecordBatch.from_pydict({"ids": pa.array([[5, 6]] * 600, pa.list_(pa.int32()))})
    model = read_model()
    found = [
        encode_texts(docs, model)(iter([texts])),
        decode_ids(spark.createDataFrame([], "ids array<int>"), model)(iter([ids])),
        with_toxicity(docs, Lexicon((("amber", 1.0),)))(iter([texts])),
    ]
    assert [[b.num_rows for b in batches] for batches in found] == [[256, 256, 88]] * 3
