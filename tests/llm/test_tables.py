"""Vector links and source mixes against brute force, and the staged pipeline, over made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from lakesync.llm.source_mix import in_training_order, mix_sources
from lakesync.llm.vector_duplicates import near_duplicate_vectors


def test_vector_links_agree_with_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(20, 32))
    vectors = [base[i % 20] + rng.normal(size=32) * rng.choice([0.05, 0.2, 0.3]) for i in range(150)]
    vectors += [vectors[0]] * 5
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    component = np.arange(len(unit))
    for _ in unit:
        component = np.array([min([component[i], *component[links[i]]]) for i in range(len(unit))])
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows)
    for i in range(len(unit)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links[i].sum(), component[i], component[i] == i)
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_sources_meet_their_targets(spark):
    sources = ["a"] * 300 + ["b"] * 60 + ["c"] * 5 + [None] * 100
    docs = spark.createDataFrame([(i, "word " * (i % 9), s, 1) for i, s in enumerate(sources)], "doc_id long, text string, source string, size int")
    mixed = mix_sources(docs).collect()
    total = sum(r.size for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        taken = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in taken) - target) <= 9 and target <= 3 * taken[0].source_size
        assert all(r.taken <= 3 * r.size for r in taken)
    assert in_training_order(mix_sources(docs)).count() == sum(r.copies for r in mixed)
    assert mix_sources(docs.limit(0)).count() == 0


def test_sources_are_drawn_as_their_weights_drift(spark):
    docs = spark.range(900).selectExpr("id AS doc_id", "repeat('w ', 1 + id % 9) AS text", "substr('aabbbc', 1 + id % 6, 1) AS source")
    mixed = mix_sources(docs).collect()
    for source, drift in zip("abc", (-0.5, 0.0, 0.5)):
        rows = [r for r in mixed if r.source == source]
        for moment in (0.25, 0.5, 0.75, 1.0):
            drawn = sum(r.size for r in rows for p in r.positions if p < moment)
            assert abs(drawn - rows[0].target * (drift * moment**2 + (1 - drift) * moment)) <= 9
        assert all(r.taken == len(r.positions) * r.size for r in rows)
