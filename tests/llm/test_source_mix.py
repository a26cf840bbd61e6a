"""Mixes against targets dealt out source by source."""

import collections
import random
import re

import pytest

from orbitlake.llm import source_mix

DOCS = "doc_id long, text string, source string, size int, place string, _source string"


def dealt(sizes, weights, share):
    """Targets by dealing the budget again until no source is over its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, budget, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        rate = (budget - sum(targets.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] >= 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in full} if full else {s: rate * weight[s] for s in open_}
        open_ = open_ - full if full else set()
    return targets


def mix(spark, rows, share=1.5, weights=(3, 1, 2)):
    frame = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], DOCS)
    return source_mix.mixed(frame, list(weights), share).collect()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sources_reach_their_targets(spark, seed):
    rng = random.Random(seed)
    names = ["a", "B", "é", "\U0001f600", "￿", "", None]
    rows = [(i, "w \x1c\n" * rng.choice([0, 1, 5, 2000]), rng.choice(names + ["hot"] * 7)) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", "only empty"), (1002, " \t\n", "only empty")]
    sizes, taken = collections.Counter(), collections.Counter()
    source = {r[0]: r[2] for r in rows}
    for _, text, name in rows:
        sizes[name] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    got = mix(spark, rows)
    targets = dealt(sizes, [3, 1, 2], 1.5)
    assert len(got) == len(rows)
    partly = collections.Counter()
    for r in got:
        name = source[r.doc_id]
        assert r.source_size == sizes[name] and r.target == pytest.approx(targets[name])
        assert 0 <= r.taken <= 2 * r.size
        taken[name] += r.taken
        partly[name] += r.size > 0 and r.taken % r.size > 0
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert max(partly.values()) <= 1


def test_a_larger_mix_keeps_what_a_smaller_one_took(spark):
    rows = [(i, "w " * (i % 50), "s") for i in range(500)]
    small, large = ({r.doc_id: r.taken for r in mix(spark, rows, share)} for share in (0.3, 0.9))
    assert all(large[i] >= n for i, n in small.items())
    assert small == {r.doc_id: r.taken for r in mix(spark, rows[::-1], 0.3)}


def test_equal_rows_share_what_is_left(spark):
    got = mix(spark, [(1, "a b c d", "s")] * 10, 0.5)
    assert [r.taken for r in got] == [2] * 10


def test_nothing_to_mix(spark):
    assert mix(spark, []) == []
    assert [(r.size, r.target, r.taken) for r in mix(spark, [(None, None, None), (1, "", "a")])] == [(0, 0, 0)] * 2
