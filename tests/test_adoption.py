"""Hashtags taken over along mentions."""

import random

from pyspark.sql import functions as F

from tagflow.operators.adoption import adoptions
from tagflow.plans import people


def test_adoptions_equal_a_plain_count(spark):
    """Made-up accounts, of which two use most hashtags and talk to most others."""
    draw = random.Random(5)
    first = {(u, f"t{h}"): draw.randrange(50) for u in range(30) for h in range(60)
             if draw.random() < (.9 if u < 2 else .1)}
    talks = {(a, b) for a in range(32) for b in range(32) if a != b and draw.random() < (.9 if a < 2 else .2)}
    want = {(b, a, h) for a, b in talks for (u, h), at in first.items() if u == a and first.get((b, h), at) < at}
    uses = spark.createDataFrame([(u, h, at) for (u, h), at in first.items()], "user_id long, hashtag string, s long")
    rows = adoptions(spark.createDataFrame(sorted(talks), "user_id long, source_id long"),
                     uses.select("user_id", "hashtag", F.timestamp_seconds("s").alias("at"))).collect()
    pairs = {}
    for r in rows:
        if r.user_id is not None:
            pairs[r.source_id, r.user_id] = pairs.get((r.source_id, r.user_id), 0) + r.n
    assert sum(pairs.values()) == len(want) and set(pairs) == {(b, a) for b, a, _ in want}
    assert {(r.source_id, r.hashtag) for r in rows if r.hashtag is not None} == {(b, h) for b, _, h in want}


def test_mentions_and_hashtags_are_never_multiplied(spark, sf_dir):
    plan = people.hashtag_spreaders(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
