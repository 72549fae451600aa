"""The mix against a step-by-step sharing of the targets, and against its own schedule."""

import math
import re

from pyspark.sql import functions as F

from tagflow.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string"


def share(sizes, weights, passes):
    """Deal the total by weight again and again until no source is above its limit."""
    target = {s: None for s in sizes}
    while True:
        left = sum(sizes.values()) - sum(t for t in target.values() if t is not None)
        free = {s: w for s, w in weights.items() if target[s] is None}
        deal = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in deal if deal[s] > passes * sizes[s]]
        if not over:
            return {s: t if t is not None else deal[s] for s, t in target.items()}
        target |= {s: passes * sizes[s] for s in over}


def documents(spark, docs):
    return spark.createDataFrame([(i, s, t, "clash") for i, (s, t) in enumerate(docs)], SCHEMA)


def test_targets_and_takings(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_ROWS", 7)  # several chunks to a source
    docs = [("big", "w " * (k % 9)) for k in range(90)] + [("tiny", "one two\tthree"), ("Ätna", "x y"), (None, "a b c")]
    docs += [("mid", "v v u " * (k % 5)) for k in range(40)] + [("empty", None), ("empty", " ")]
    plan = mixing.plan_mix(documents(spark, docs)).collect()
    assert len(plan) == len(docs)
    words = [len([w for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w]) for _, t in docs]
    sizes = {}
    for (s, _), n in zip(docs, words):
        sizes[s] = sizes.get(s, 0) + n
    order = sorted((s for s in sizes if s), key=lambda s: s.encode()) + [None]
    target = share(sizes, {s: k % 3 + 1 for k, s in enumerate(order)}, 3)
    taken = {}
    for r in plan:
        assert (r["size"], r.source_size) == (words[r.doc_id], sizes[r.source])
        assert math.isclose(r.target, target[r.source], abs_tol=1e-6)
        assert 0 <= r.taken <= 3 * r["size"] and r.taken == sum(c.words for c in r.copies)
        assert all(-1e-9 <= c.position <= 1 + 1e-9 for c in r.copies)
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in taken)


def test_demand_follows_the_schedule(spark):
    """At any time, a source has given the integral of its weight up to then."""
    for first, final in [(1.5, 0.5), (2.0, 2.0), (0.0, 3.0), (3.0, 0.0)]:
        given = spark.range(0, 101).select(F.col("id"), mixing.due(
            F.col("id").cast("double"), F.lit(100.0), F.lit(first), F.lit(final)).alias("t"))
        for r in given.collect():
            integral = first * r.t + (final - first) * r.t ** 2 / 2
            assert math.isclose(integral, r.id / 100 * (first + final) / 2, abs_tol=1e-9)


def test_mix_is_sorted_repeats_and_reruns(spark):
    docs = documents(spark, [("a", f"w{k} " * 10) for k in range(30)] + [("b", "one two")] * 2 + [(None, None)])
    runs = [[(r.doc_id, r.position, r.words) for r in mixing.mix(docs).collect()] for _ in range(2)]
    assert runs[0] == runs[1]
    assert [p for _, p, _ in runs[0]] == sorted(p for _, p, _ in runs[0])
    assert mixing.mix(docs).columns == ["doc_id", "source", "text", "size", "position", "words"]
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_column_expressions(spark):
    plan = mixing.mix(documents(spark, [("a", "b")]))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
