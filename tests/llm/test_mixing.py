"""Targets against plain arithmetic, balance of the draw, and reruns."""

import random

import numpy as np

from farebox.llm import mixing


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 3.0 * sizes[s] for s in over}


def test_targets_of_many_sources(spark):
    rng = random.Random(8)
    for n in (1, 2, 20, 40):
        sizes = {f"s{i}": rng.choice([0, 3, 50, 900, 20_000]) + i for i in range(n)} | {None: 70}
        sized = spark.createDataFrame([(s, v) for s, v in sizes.items()], "source string, size long")
        found = {r.source: r.target for r in mixing.source_targets(sized).collect()}
        wanted = plain_targets(sizes)
        assert all(abs(found[s] - wanted[s]) < 1e-6 * (1 + wanted[s]) for s in wanted) and len(found) == len(wanted)


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 500, 3000).astype(float)
    chances = np.full(3000, 0.37)
    out = mixing.fly(sizes, chances, rng)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert abs(out.sum() - chances.sum()) < 1e-4
    assert abs((out * sizes).sum() - (chances * sizes).sum()) < 1e-2


def test_mix_meets_targets_and_reruns_agree(spark):
    # Made-up rows: a source with most rows, a tiny one that hits its cap, no source, null and empty texts.
    rng = random.Random(5)
    names = ["a"] * 6000 + ["b"] * 300 + ["É"] * 40 + [None] * 200
    rows = [(i, "w " * rng.randint(1, 60), s, "x") for i, s in enumerate(names)]
    rows += [(9001, None, "a", "x"), (9002, "", "b", "x"), (3, rows[3][1], "a", "x"), (None, "w", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    sizes, taken = {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
    wanted = plain_targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - wanted[r.source]) < 1e-6 * r.target
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= 60
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in found)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
