"""Streaming jobs: several micro-batches and a restart give the one-batch result."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagflow.operators.hashtags import occurrences
from tagflow.plans.topics import current_counts
from tagflow.sources.avro_decode import load_registry
from tagflow.sources.tables import read_registry, read_table, table_path
from tagflow.sources.topics import ENVELOPE_SCHEMA, read_topic, valid_tweets
from tagflow.streaming import jobs
from tagflow.streaming.topic_log import BatchLog, Topic


@pytest.fixture(scope="module", autouse=True)
def few_state_partitions(spark):
    """Small inputs need few state stores; a job keeps the number it started with."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture(scope="module")
def split_topic(sf_dir, tmp_path_factory):
    """The start of the tweet topic cut into two files by offset, as two landings."""
    import os
    import time

    folder = tmp_path_factory.mktemp("topic")
    table = pq.read_table(table_path(sf_dir, "tweet_log"))
    table = table.sort_by([("offset", "ascending"), ("partition", "ascending")])
    n = 400
    for i, (lo, hi) in enumerate([(0, n // 2), (n // 2, n)]):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(lo, hi - lo), str(path))
        t = time.time() - 100 + i
        os.utime(path, (t, t))
    return str(folder)


NOW = {"availableNow": True}


def _final(topic, keys):
    return {tuple(r[k] for k in keys): r["count"] for r in jobs.latest_published(topic, keys).collect()}


def _land(source, folder, number):
    """Copy one file of a landed topic into the folder that the jobs watch."""
    import os
    import shutil

    os.makedirs(folder, exist_ok=True)
    shutil.copy2(f"{source}/part-{number}.parquet", folder)


def test_jobs_stopped_halfway_give_the_result_of_one_run(spark, sf_dir, split_topic, tmp_path):
    registry = load_registry(read_registry(spark, sf_dir))

    def run_all(topic_path, out):
        accepted, ticked = BatchLog(spark, f"{out}/accepted"), BatchLog(spark, f"{out}/ticked")
        topics = {n: Topic(spark, f"{out}/{n}") for n in ("running", "windows", "totals", "snapshots")}
        jobs.run(jobs.start_running_counts(spark, topic_path, registry, topics["running"], f"{out}/c0", "avro", NOW))
        jobs.run(jobs.start_accepting(spark, topic_path, registry, accepted, f"{out}/c1", trigger=NOW))
        jobs.run(jobs.start_windowed_counts(spark, accepted, registry, topics["windows"], f"{out}/c2", NOW))
        jobs.run(jobs.start_accumulated_counts(spark, accepted, registry, topics["totals"], f"{out}/c3", trigger=NOW))
        jobs.run(jobs.start_ticking(spark, topic_path, registry, ticked, f"{out}/c4", trigger=NOW))
        jobs.run(jobs.start_partition_snapshots(spark, ticked, registry, topics["snapshots"], f"{out}/c5", NOW))
        return topics

    whole = run_all(split_topic, str(tmp_path / "whole"))
    landed, parts = str(tmp_path / "landed"), str(tmp_path / "parts")
    for number in range(2):  # every run ends before the next file lands
        _land(split_topic, landed, number)
        halves = run_all(landed, parts)
    for name, keys in [("running", ["hashtag"]), ("windows", ["window_start_ms", "hashtag"]), ("totals", ["hashtag"]),
                       ("snapshots", ["source_partition", "tick_ms", "hashtag"])]:
        assert _final(halves[name], keys) == _final(whole[name], keys), name
    snapshots = [t["snapshots"].read().count() for t in (whole, halves)]
    assert snapshots[0] == snapshots[1]  # none is published twice

    # Offsets count up without gaps, over all batches; another reader finds the same counts.
    for topic in halves.values():
        ends = topic.read().groupBy("partition").agg(F.count("*").alias("n"), F.countDistinct("offset").alias("d"),
                                                     F.max("offset").alias("last")).collect()
        assert all(r.n == r.d == r.last + 1 for r in ends)
    envelopes = halves["running"].read().select(*ENVELOPE_SCHEMA.names)
    read_back = {(r.hashtag,): r["count"] for r in current_counts(envelopes).collect()}
    assert read_back == _final(halves["running"], ["hashtag"])


def test_running_counts_equal_a_batch_count(spark, sf_dir, tmp_path):
    registry = load_registry(read_registry(spark, sf_dir))
    results = Topic(spark, str(tmp_path / "counts"))
    jobs.run(jobs.start_running_counts(spark, table_path(sf_dir, "tweet_log"), registry, results,
                                       str(tmp_path / "c"), "plain", NOW, label="Counts"))
    tweets = valid_tweets(read_topic(spark, table_path(sf_dir, "tweet_log")), registry,
                          ["hashtags"]).select(F.col("tweet.hashtags").alias("hashtags"))
    want = {(r.hashtag,): r["count"] for r in occurrences(tweets, keep=[]).groupBy("hashtag").count().collect()}
    assert _final(results, ["hashtag"]) == want
    lines = jobs.labelled_lines(spark.createDataFrame([("a", 2)], "hashtag string, count bigint"), "Counts")
    assert lines.first().line == "[Counts]: a, 2"


def test_a_replayed_batch_is_published_once(spark, tmp_path):
    topic = Topic(spark, str(tmp_path / "topic"), partitions=2)
    rows = spark.range(100).select(F.encode((F.col("id") % 7).cast("string"), "UTF-8").alias("key"),
                                   F.lit(None).cast("binary").alias("value"), "id")
    for batch_id in (0, 1, 1, 0):
        topic.publish(rows, batch_id, ["id"])
    got = topic.read()
    assert got.count() == 200
    assert got.select("partition", "offset").distinct().count() == 200
    assert got.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0


def _made_up_record(spark, registry, tag, partition, offset, ms, key=b"\x00\x00"):
    """One tweet record with a single hashtag and, by default, an unreadable key; all made up."""
    from tagflow.functions import avro

    schema = registry[2]["schema"]
    fields = avro.spark_type(schema)
    user = {f.name: None if f.nullable else {"string": "u", "boolean": False}.get(f.dataType.simpleString(), 1)
            for f in fields["user"].dataType.fields}
    tweet = {f.name: None if f.nullable else {"string": "t", "boolean": False}.get(f.dataType.simpleString(), 1)
             for f in fields.fields}
    tweet |= {"hashtags": [tag], "mentions": [], "user": user}
    row = spark.createDataFrame([(tweet,)], "tweet " + fields.simpleString())
    value = row.select(avro.framed(F.col("tweet"), schema, 2)).first()[0]
    import datetime
    at = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc) + datetime.timedelta(milliseconds=ms)
    return bytearray(key), value, "twitter", partition, offset, at


def _land_records(spark, registry, folder, number, records):
    import os

    rows = [_made_up_record(spark, registry, *r) for r in records]
    path = str(folder / f"{number}.parquet")
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).toPandas().to_parquet(path, coerce_timestamps="us")
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def test_partitions_that_arrive_later_add_to_old_windows(spark, sf_dir, tmp_path):
    """Two partitions land in two files; the second still has records for the first window."""
    registry = load_registry(read_registry(spark, sf_dir))
    day = 86_400_000
    _land_records(spark, registry, tmp_path / "topic", 0, [("Tag", 0, 0, 1_000), ("late", 0, 1, 2 * day)])
    _land_records(spark, registry, tmp_path / "topic", 1, [("tag", 1, 0, 2_000)])
    accepted, counts = BatchLog(spark, str(tmp_path / "accepted")), Topic(spark, str(tmp_path / "counts"))
    top, state = str(tmp_path / "top"), str(tmp_path / "c3")
    jobs.run(jobs.start_accepting(spark, str(tmp_path / "topic"), registry, accepted, str(tmp_path / "c1"),
                                  partitions=2, trigger=NOW, max_files_per_trigger=1))
    jobs.run(jobs.start_windowed_counts(spark, accepted, registry, counts, str(tmp_path / "c2"), NOW))
    assert sorted(_final(counts, ["hashtag"]).items()) == [(("late",), 1), (("tag",), 2)]
    jobs.run(jobs.start_trending(spark, accepted, top, state, trigger=NOW))
    for _ in range(2):
        jobs.rank_open_windows(spark, top, state)
    ranked = spark.read.parquet(top).collect()
    assert sorted((r.hashtag, r["rank"], r["count"]) for r in ranked) == [("late", 1, 1), ("tag", 1, 2)]


def test_final_windows_are_ranked_once_and_forgotten(spark, sf_dir, tmp_path):
    registry = load_registry(read_registry(spark, sf_dir))
    accepted, top, state = BatchLog(spark, str(tmp_path / "accepted")), str(tmp_path / "top"), str(tmp_path / "c2")
    landings = [[("a", 0, 0, 1_000), ("b", 0, 1, 2_000), ("a", 0, 2, 3_000)], [("c", 0, 3, 200_000)],
                [("late", 0, 4, 4_000), ("d", 0, 5, 201_000)]]
    for number, records in enumerate(landings):
        _land_records(spark, registry, tmp_path / "topic", number, records)
        jobs.run(jobs.start_accepting(spark, str(tmp_path / "topic"), registry, accepted, str(tmp_path / "c1"),
                                      60_000, 60_000, partitions=1, trigger=NOW))
        jobs.run(jobs.start_trending(spark, accepted, top, state, trigger=NOW))
    final = sorted((r.hashtag, r["rank"], r["count"]) for r in spark.read.parquet(top).collect())
    assert final == [("a", 1, 2), ("b", 2, 1)]
    still_open = spark.read.format("statestore").option("stateVarName", "counts").load(state)
    assert {r.list_element.hashtag for r in still_open.collect()} == {"c", "d"}


def test_many_files_at_once_publish_the_same_updates_as_one_by_one(spark, split_topic, sf_dir, tmp_path):
    registry = load_registry(read_registry(spark, sf_dir))
    found = []
    for name, how in (("single", {"max_files_per_trigger": 1}), ("whole", {"every_file": True}),
                      ("resumed", {"every_file": True, "max_files_per_trigger": 1})):
        results = Topic(spark, str(tmp_path / name))
        jobs.run(jobs.start_running_counts(spark, split_topic, registry, results, str(tmp_path / f"{name}-c"),
                                           trigger=NOW, label=None, **how))
        found.append({tuple(r) for r in results.read().select("partition", "offset", "hashtag", "count").collect()})
        assert results.has(1) == (name != "whole")
    assert found[0] == found[1] == found[2]
