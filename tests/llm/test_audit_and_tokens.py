"""Filter overlaps and token links against brute force, and languages on texts kept from learning."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, permutations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakesync.llm.filter_audit import filter_interactions
from lakesync.llm.languages import document_languages, learn_languages, tell_languages
from lakesync.llm.token_alignment import BYTE_FILE, aligned_documents
from lakesync.session import new_work_dir

DOCUMENTS = "doc_id long, text string, source string, lang string, part string"


def written(spark, rows, labels=(), files=1):
    """A folder with made-up tables; later files hold smaller doc_ids."""
    tables = new_work_dir(spark, "made-up-tables")
    rows = sorted(rows, key=lambda r: -(r[0] or 0))
    if not rows:
        spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tables}/documents.parquet")
    for i in range(files if rows else 0):
        part = rows[i * len(rows) // files : (i + 1) * len(rows) // files]
        spark.createDataFrame(part, DOCUMENTS).coalesce(1).write.mode("append").parquet(f"{tables}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    return tables


def audit_by_hand(rows, labels):
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    fails = []
    for i, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        failed += "E" * any(j is not None and i is not None and j < i and (t or "") == text for j, t, *_ in rows)
        fails.append((source or "", failed, i in good, i in toxic))
    expected = {}
    shapley = Counter()
    for part in {f[0] for f in fails}:
        mine = [f for f in fails if f[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for step, own in enumerate(order, 1):
                before = set(order[: step - 1])
                here = [f for f in mine if own in f[1] and not before & set(f[1])]
                shapley[part, own] += len(here)
                expected[part, order, step] = [
                    sum(not (before | {own}) & set(f[1]) for f in mine), len(here),
                    sum(own in f[1] and bool(before & set(f[1])) for f in mine), sum(f[1] == own for f in mine),
                    sum(f[2] for f in here), sum(f[3] for f in here)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


@pytest.mark.parametrize("files", [1, 5])
def test_filter_audit_agrees_with_brute_force(spark, files):
    rng = random.Random(files)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(n)] + extra, k=rng.choice([3, 150, 260])))
             for n in (40, 2000) for extra in ([], ["#1"], ["LOUD"] * 20) for _ in range(3)]
    texts += [None, "", "\x0b\x1c", "word " * 50_000]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None]), "en", "x") for i in range(60)]
    rows += [rows[7], rows[7], (rows[7][0], rows[7][1], "b", "en", "x"), (None, rows[3][1], "a", None, None), (None, None, None, None, None)]
    labels = [(i, rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 60, 2)]
    tables = written(spark, rows, labels, files)
    found = filter_interactions(spark, tables, files_per_batch=1).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == audit_by_hand(rows, labels)


def test_filter_audit_continues_and_takes_no_documents(spark):
    tables = written(spark, [(5, "one", "a", "en", "x")], [])
    root = new_work_dir(spark, "audit")
    assert {r.kept for r in filter_interactions(spark, tables, root).collect()} == {0, 1}
    spark.createDataFrame([(2, "one", "b", "en", "x")], DOCUMENTS).write.mode("append").parquet(f"{tables}/documents.parquet")
    rows = [(5, "one", "a"), (2, "one", "b")]
    found = filter_interactions(spark, tables, root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == audit_by_hand(rows, [])
    assert filter_interactions(spark, written(spark, [])).count() == 0


def ends(surfaces):
    return list(accumulate(map(len, surfaces)))


def test_linked_tokens_agree_with_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rng = random.Random(4)
    odd = " \t\n\r\x85\xa0 　\x1cabcZ09é!'sß漢😀²<|endoftext|>"
    texts = ["".join(rng.choice(odd) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts += ["The  cat's hat\n\n sat. <|endoftext|>", "a▁b", "▁", " ", "", None, "<0x41></s>", "Repeated words, repeated words. " * 3000]
    rows = [(i, t, "s", "en", "x") for i, t in enumerate(texts)] + [(0, texts[0], None, None, None)]

    cut, counts = [], Counter()
    for _, text, *_ in rows:
        ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        pieces = b.encode(text) if text else []
        surfaces = [b.id_to_piece(p).replace("▁", " ").encode() if not b.is_byte(p) else bytes([int(b.id_to_piece(p)[3:5], 16)]) for p in pieces]
        if not text or b"".join(surfaces) != (" " + text).encode():
            cut.append((0, 0, []))
            continue
        # The bytes of a token: what decoding adds once it follows the ones before.
        lengths = [len(bytes(_byte(c) for c in a.id_to_token(i))) for i in ids]
        a_at = dict(zip(accumulate(lengths), ids))
        b_at = dict(zip(ends(surfaces), pieces))
        assert max(a_at) == max(b_at)
        links = [(a_at[e], b_at[e]) for e in a_at if e in b_at]
        counts.update(links)
        cut.append((len(ids), len(pieces), links))
    highest = defaultdict(int)
    for (_, piece), n in counts.items():
        highest[piece] = max(highest[piece], n)
    expected = sorted((i, na, nb, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
                      for (i, *_), (na, nb, links) in zip(rows, cut))
    found = aligned_documents(spark, written(spark, rows)).collect()
    assert sorted(tuple(r)[:7] for r in found) == expected
    assert all((r.groups_sha256 == "") == (r.n_a == 0) for r in found)
    assert aligned_documents(spark, written(spark, [])).count() == 0


def _byte(character):
    """The byte that a character of a byte-level vocabulary stands for."""
    hidden = [*range(0, 33), *range(127, 161), 173]
    return ord(character) if ord(character) < 256 else hidden[ord(character) - 256]


def test_languages_of_texts_kept_from_learning(spark):
    rng = random.Random(6)
    words = {"en": "the and of with that this which have from would", "de": "der und nicht eine mit auch über sich werden noch",
             "fr": "les une dans pour avec être été cette nous où"}
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=rng.randint(6, 40))), "s", lang, "x")
            for i, lang in enumerate(rng.choices(list(words), [8, 1, 1], k=400))]
    rows += [(1000, None, "s", "en", "x"), (1001, "", None, "de", None), (1002, "12 34 ²!", "s", "fr", "x"), rows[0], (None, rows[1][1], "s", None, "x"),
             (1003, "the and " * 100_000, "s", None, "x")]
    found = document_languages(spark, written(spark, rows)).collect()
    assert len(found) == len(rows)
    told = {r.doc_id: r for r in found}
    assert sum(told[r[0]].lang_pred == r[3] for r in rows[:400] if told[r[0]].held_out) >= 0.98 * sum(told[r[0]].held_out for r in rows[:400])
    assert all(told[i].lang_pred == "und" and told[i].score == 0 for i in (1000, 1001, 1002)) and told[1003].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found)


def test_no_languages_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None, "kept")], "doc_id long, text string, lang string, score string")
    assert [tuple(r) for r in tell_languages(docs, learn_languages(docs)).collect()] == [(1, "some text", None, "und", 0.0)]
    one = docs.withColumn("lang", F.lit("en"))
    assert tell_languages(docs, learn_languages(one)).first().lang_pred == "en"
    assert tell_languages(docs.limit(0), learn_languages(one.limit(0))).count() == 0
