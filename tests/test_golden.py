"""The twelve-record golden stream: repeats, case, window edges, late records."""

import pytest
from pyspark.sql import functions as F

from tagflow.plans import archive

BASE_MS = 1704067200000
# (seq, partition, lang, seconds after base, hashtags); made up for the test.
GOLDEN = [
    (0, 0, "en", 1, ["Spark", "SPARK"]), (1, 0, "en", 10, []),
    (2, 1, "es", 29.999, ["Kafka", "ESPAÑA"]), (3, 1, "es", 20, ["spark"]),
    (4, 0, "en", 30, ["spark"]), (5, 1, "es", 65, ["kafka", "españa"]),
    (6, 0, "en", 200, []), (7, 0, "en", 205, ["Data"]), (8, 0, "en", 5, ["Spark"]),
    (9, 0, "en", 86400, ["data"]), (10, 0, "en", 6, ["spark"]), (11, 0, "en", 31, ["spark"]),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden")
    rows = [(p, seq, BASE_MS + int(round(t * 1000)), lang, seq, tags)
            for seq, p, lang, t, tags in GOLDEN]
    df = spark.createDataFrame(rows, "partition int, offset long, ms long, lang string, id long,"
                                     " hashtags array<string>")
    df = df.select("partition", "offset", F.timestamp_millis("ms").alias("timestamp"),
                   F.col("lang").alias("key_lang"), "id", "lang", "hashtags",
                   F.struct(F.col("id").alias("id")).alias("user"))
    # Every record twice: copies of one topic position count once.
    df.unionByName(df).write.parquet(str(path / "tweet_archive.parquet"))
    return str(path)


def _dict(df, *key):
    return {tuple(r[k] for k in key): r["count"] for r in df.collect()}


def test_counts(spark, golden_dir):
    assert _dict(archive.hashtag_counts(spark, golden_dir), "hashtag") == {
        ("data",): 2, ("españa",): 2, ("kafka",): 2, ("spark",): 7}
    assert _dict(archive.partition_counts(spark, golden_dir), "partition", "hashtag") == {
        (0, "data"): 2, (0, "spark"): 6, (1, "españa"): 2, (1, "kafka"): 2, (1, "spark"): 1}
    assert archive.hashtags_by_lang(spark, golden_dir).count() == 13


def test_windows(spark, golden_dir):
    w = _dict(archive.windowed_counts(spark, golden_dir), "window_start_ms", "hashtag")
    assert w[(BASE_MS, "spark")] == 5 and w[(BASE_MS + 30000, "spark")] == 2
    assert w[(BASE_MS + 86400000, "data")] == 1
    cum = _dict(archive.cumulative_counts(spark, golden_dir), "window_start_ms", "hashtag")
    assert cum[(BASE_MS + 30000, "spark")] == 7 and cum[(BASE_MS + 86400000, "data")] == 2
    acc = _dict(archive.accumulated_updates(spark, golden_dir), "hashtag")
    assert acc == {("data",): 2, ("españa",): 2, ("kafka",): 2, ("spark",): 18}


def test_grace_drops_only_too_late(spark, golden_dir):
    g = _dict(archive.windowed_counts_grace(spark, golden_dir), "window_start_ms", "hashtag")
    # In partition 0, seq 10 (6 s) arrives after stream time reached one day:
    # its window [0, 30 s) ends exactly at the grace limit and is dropped.
    assert g[(BASE_MS, "spark")] == 4
    assert g[(BASE_MS + 30000, "spark")] == 2
    late = archive.late_records(spark, golden_dir).collect()
    assert [(r.partition, r.offset, r.lateness_ms) for r in late] == [(0, 10, 86394000)]


def test_changelog_ends_at_totals(spark, golden_dir):
    log = archive.count_changelog(spark, golden_dir)
    last = log.groupBy("hashtag").agg(F.max("count").alias("count"))
    assert _dict(last, "hashtag") == _dict(archive.hashtag_counts(spark, golden_dir), "hashtag")


def test_snapshots_include_idle_tags(spark, golden_dir):
    snaps = _dict(archive.count_snapshots(spark, golden_dir), "as_of_ms", "hashtag")
    assert snaps[(BASE_MS + 60000, "spark")] == 7
    assert snaps[(BASE_MS + 240000, "kafka")] == 2 and snaps[(BASE_MS + 240000, "data")] == 1
