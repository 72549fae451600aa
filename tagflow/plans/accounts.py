"""Which authors are automated accounts, judged by how they post and without any labels.

Two habits give programs away: posting the same texts again, and posting at even
intervals. For each habit, authors are taken to be a mix of two groups, people who rarely
show it and programs that mostly do. The size and rate of both groups are fitted to all
authors by expectation-maximisation. An author's own counts then tell which group is more
likely, so that a few coincidences in a short history prove nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.tags import epoch_ms, floor_to
from tagflow.plans.archive import HOUR_MS
from tagflow.session import checkpoint_root
from tagflow.sources.tables import read_table

HABITS = ["repeated", "steady"]
# Intervals count as even if they differ by less than this factor.
EVEN = 1.5
ROUNDS = 50


def posting_habits(tweets: DataFrame) -> DataFrame:
    """How often each author posts known texts and keeps an interval.

    ``tweets`` has (user_id, screen_name, id, text, ts_ms); a status sent twice counts once.
    For each habit there are ``{habit}_hits`` out of ``{habit}_trials``. Mentions, links and
    numbers do not make a text new. Intervals are taken within an hour.
    """
    statuses = tweets.groupBy("user_id", "id").agg(
        F.min("ts_ms").alias("ts_ms"), F.min_by("text", "ts_ms").alias("text"),
        F.min_by("screen_name", "ts_ms").alias("screen_name"))
    core = F.xxhash64(F.regexp_replace(F.lower("text"), r"@\w+|https?://\S+|\d+|\s+", ""))
    texts = statuses.groupBy("user_id", core.alias("core")).agg(
        F.count("*").alias("n"), F.max(F.struct("ts_ms", "screen_name")).alias("last"))
    repeated = texts.groupBy("user_id").agg(
        F.max("last").alias("last"), F.sum("n").alias("statuses"), (F.sum("n") - F.count("*")).alias("repeated_hits"),
        (F.sum("n") - 1).alias("repeated_trials"))

    per_hour = Window.partitionBy("user_id", floor_to(F.col("ts_ms"), HOUR_MS)).orderBy("ts_ms", "id")
    gap = F.col("ts_ms") - F.lag("ts_ms").over(per_hour)
    size = F.log(F.col("gap") + 1) / math.log(EVEN)
    # Two sets of intervals, half a step apart, so that no common gap lies on a border of both.
    classes = F.explode(F.array(F.floor(size) * 2, F.floor(size + 0.5) * 2 + 1)).alias("class")
    steady = (statuses.select("user_id", gap.alias("gap")).where("gap is not null").select("user_id", classes)
              .groupBy("user_id", "class").agg(F.count("*").alias("n"))
              .groupBy("user_id").agg((F.max("n") - 1).alias("steady_hits"),
                                      F.floor(F.sum("n") / 2 - 1).alias("steady_trials")))
    return (repeated.join(steady, "user_id", "left").na.fill(0, ["steady_hits", "steady_trials"])
            .withColumn("screen_name", F.col("last.screen_name")).drop("last"))


def _odds(habit: str, share: float, people: float, programs: float) -> Column:
    """Log odds that an author with these counts is a program."""
    hits, misses = F.col(f"{habit}_hits"), F.col(f"{habit}_trials") - F.col(f"{habit}_hits")
    return (F.lit(math.log(share / (1 - share))) + hits * math.log(programs / people)
            + misses * math.log((1 - programs) / (1 - people)))


def _likely(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def fit_groups(authors: DataFrame) -> dict[str, tuple[float, float, float]]:
    """For each habit, the share of programs and the rates at which people and programs show it.

    People show a habit in less than half of all cases and programs in more, which keeps
    the groups apart where there are no programs at all.
    """
    found = dict.fromkeys(HABITS, (0.01, 0.1, 0.9))
    for _ in range(ROUNDS):
        sums = []
        for habit in HABITS:
            likely = _likely(_odds(habit, *found[habit]))
            hits, trials = F.col(f"{habit}_hits"), F.col(f"{habit}_trials")
            sums.append(F.array(*(F.coalesce(F.sum(c), F.lit(0)).cast("double") for c in (
                likely, F.lit(1), likely * hits, likely * trials, hits, trials))))
        last = found
        found = {}
        for habit, (programs, n, hits, trials, all_hits, all_trials) in zip(HABITS, authors.agg(*sums).first()):
            rate = min(max((hits + 0.9) / (trials + 1), 0.5), 0.999)
            people = min(max((all_hits - hits + 0.1) / (all_trials - trials + 1), 0.001), 0.5 - 1e-6)
            found[habit] = (min(max((programs + 0.01) / (n + 1), 1e-9), 0.5), people, rate)
        if all(abs(a - b) < 1e-4 for h in HABITS for a, b in zip(found[h], last[h])):
            break
    return found


def automated_authors(tweets: DataFrame) -> DataFrame:
    """Every author with the probability of being a program; see ``posting_habits`` for the input.

    Returns (user_id, screen_name, statuses, repeated, steady, score, automated). The two
    shares are null for authors without enough statuses to tell.
    """
    checkpoint_root(tweets.sparkSession)
    authors = posting_habits(tweets).checkpoint()
    groups = fit_groups(authors)
    neither = 1 - _likely(_odds(HABITS[0], *groups[HABITS[0]]))
    for habit in HABITS[1:]:
        neither = neither * (1 - _likely(_odds(habit, *groups[habit])))
    shares = [F.try_divide(f"{h}_hits", f"{h}_trials").alias(h) for h in HABITS]
    return authors.select("user_id", "screen_name", "statuses", *shares, (1 - neither).alias("score")).withColumn(
        "automated", F.col("score") > 0.5)


def automated_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every author of the archive, and whether they are an automated account."""
    return automated_authors(read_table(spark, sf_dir, "tweet_archive").select(
        F.col("user.id").alias("user_id"), F.col("user.screenName").alias("screen_name"), "id", "text",
        epoch_ms(F.col("timestamp")).alias("ts_ms")))
