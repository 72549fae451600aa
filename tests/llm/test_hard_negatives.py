"""Mined negatives against all scores worked out in Python's own integers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string, key int"


def brute(rows, every, positives=5, negatives=10, low=30, high=90):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i)
        near = [(s, j) for s, j, other in scored if other == label][:positives]
        for p, positive in near:
            fits = [(s, j) for s, j, other in scored if other != label and -low * p <= -100 * s <= -high * p]
            found += [(i, positive, k, j, -p, -s) for k, (s, j) in enumerate(fits[:negatives], 1)]
    return sorted(found)


def mined(spark, rows, every, **options):
    vectors = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA).repartition(3)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % every == 0, **options)


@pytest.mark.parametrize("size", [1.0, 3e5])
def test_equals_brute_force(spark, monkeypatch, size):
    """Small and large components, ties, repeated rows and rows that take no part."""
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 40)
    rng = random.Random(5)
    rows = [(k, rng.randrange(3), [rng.gauss(0.4, 1) * size for _ in range(6)]) for k in range(240)]
    rows += [(k, k % 2, [size] * 6) for k in range(240, 300)]
    rows += [rows[3], rows[250], rows[250], (301, 1, [size, size])]
    rows += [(310, None, [1.0] * 6), (320, 1, None), (330, 1, [1.0, None]), (340, 1, [math.nan] * 6),
             (350, 0, [math.inf, 1.0]), (None, 1, [1.0] * 6), (360, 1, [])]
    found = mined(spark, rows, 10)
    assert sorted(map(tuple, found.collect())) == brute(rows, 10)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_few_rows_and_none(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.1])]
    assert list(map(tuple, mined(spark, rows, 100).collect())) == [(0, 1, 1, 2, 65536, 32768)]
    assert mined(spark, rows[:1], 100).count() == mined(spark, [], 100).count() == 0
    with pytest.raises(ValueError, match="too large"):
        mined(spark, [(0, 1, [1e300])], 100)


@pytest.mark.parametrize(("width", "size"), [(1, 5), (64, 256), (64, 2 ** 26), (5000, 2 ** 20), (10_000, 3)])
def test_residues_give_exact_scores(width, size):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-size, size, (5, width), endpoint=True) for _ in range(2))
    a[0], b[0], b[1] = size, size, -size
    primes = hard_negatives.residue_primes(width, width * size ** 2)
    found = hard_negatives.exact_scores(*(hard_negatives.residues(m.astype(float), primes) for m in (a, b)), primes)
    assert found.tolist() == (a.astype(object) @ b.astype(object).T).tolist()


def test_score_bound_holds_and_saves_a_prime():
    """Rounding down makes vectors longer; the bound allows for that."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 64))
    vectors *= 256 / np.linalg.norm(vectors, axis=1)[:, None]
    vectors[0] = -1e-6
    whole = np.floor(vectors)
    for chosen in (slice(None), slice(0, 1)):
        bound = hard_negatives.score_bound(64, np.linalg.norm(vectors[chosen], axis=1).max())
        assert np.abs(whole[chosen] @ whole[chosen].T).max() <= bound
    by_component = 64 * int(np.abs(vectors).max() + 1) ** 2
    assert len(hard_negatives.residue_primes(64, hard_negatives.score_bound(64, 256))) < len(
        hard_negatives.residue_primes(64, by_component))


def test_only_rows_that_can_still_be_among_the_best_are_kept(spark, monkeypatch):
    """Rows arrive best first, many with equal scores, so what follows the first batch is left out."""
    gathered, strongest = spark.sparkContext.accumulator(0), hard_negatives.strongest

    def counted(*args):
        found = strongest(*args)
        gathered.add(len(found[0]))
        return found

    monkeypatch.setattr(hard_negatives, "strongest", counted)
    rows = spark.range(4000, numPartitions=1).select(
        F.col("id").alias("vec_id"), F.lit(1).alias("label").cast("long"),
        F.array(F.floor((4000 - F.col("id")) / 3).cast("double")).alias("vector"))
    anchors = {"ids": np.array([-1]), "labels": np.array([1]), "values": np.ones((1, 1))}
    hard_negatives.small_batches(spark)
    found = hard_negatives.search(rows, anchors, 1, 1.0, hard_negatives.residue_primes(1, 4000), 5, 1,
                                  lambda _, same, tile: [same]).orderBy("rank")
    assert [(r.vec_id, r.score) for r in found.collect()] == [(0, 1333), (1, 1333), (2, 1332), (3, 1332), (4, 1332)]
    assert gathered.value == 5
