"""Streaming jobs run to completion over the landed topics, and their results.

Each function starts the job on a fresh run folder under the session's
checkpoint root, reads the topic as a stream until everything available has
been processed (an available-now trigger), and returns what the job
published, as a reader of its result topic would see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.session import new_run_dir
from tagflow.sources.avro_decode import load_registry
from tagflow.sources.folder_table import MergedTable
from tagflow.sources.tables import read_registry, read_table, table_path
from tagflow.sources.topics import read_topic
from tagflow.streaming import jobs
from tagflow.streaming.outcomes import OutcomeLog
from tagflow.streaming.topic_log import BatchLog, Topic

AVAILABLE_NOW = {"availableNow": True}
MINUTE_MS = 60_000
DAY_MS = 86_400_000


def _setup(spark: SparkSession, sf_dir: str, name: str) -> tuple[dict, str, str]:
    registry = load_registry(read_registry(spark, sf_dir))
    return registry, table_path(sf_dir, "tweet_log"), new_run_dir(spark, name)


def _partitions(spark: SparkSession, topic: str) -> int:
    return read_topic(spark, topic).agg(F.count_distinct("partition")).first()[0]


def _running_counts(spark: SparkSession, sf_dir: str, topic_name: str, encoding: str) -> DataFrame:
    registry, topic, run = _setup(spark, sf_dir, f"running_counts_{encoding}")
    results = Topic(spark, f"{run}/{topic_name}")
    jobs.run(jobs.start_running_counts(spark, topic, registry, results, f"{run}/checkpoint", encoding,
                                       AVAILABLE_NOW))
    jobs.run(jobs.start_quarantine(spark, topic, registry, f"{run}/quarantine",
                                   f"{run}/checkpoint-quarantine"))
    return jobs.latest_published(results, ["hashtag"]).select("hashtag", "count", "key", "value")


def running_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All-time hashtag counts published as plain UTF-8 keys and 8-byte counts."""
    return _running_counts(spark, sf_dir, "trending-topic-2", "plain")


def typed_running_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All-time hashtag counts published as framed Avro hashtag and count records."""
    return _running_counts(spark, sf_dir, "trending-topic-4", "avro")


def emitted_count_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every update record the running count job published, with its place in the result topic.

    Each landed file of the topic brings one update for every hashtag that it uses.
    """
    registry, topic, run = _setup(spark, sf_dir, "emitted_updates")
    results = Topic(spark, f"{run}/trending-topic-2")
    jobs.run(jobs.start_running_counts(spark, topic, registry, results, f"{run}/checkpoint",
                                       "plain", AVAILABLE_NOW, every_file=True))
    return results.read().select("partition", "offset", "hashtag", "count", "key", "value")


def publish_hashtag_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every hashtag occurrence of the tweet topic, published to a topic keyed by hashtag."""
    registry, topic, run = _setup(spark, sf_dir, "hashtag_topic")
    hashtags = Topic(spark, f"{run}/hashtags")
    jobs.run(jobs.start_hashtag_topic(spark, topic, registry, hashtags, f"{run}/checkpoint", AVAILABLE_NOW))
    return hashtags.read().select("source_partition", "source_offset", "position", "key", "value",
                                  "timestamp", "partition", "offset")


def _ingest(spark: SparkSession, sf_dir: str, registry: dict[int, dict], tweets: Topic, run: str) -> None:
    schema = read_table(spark, sf_dir, "feed_lines").schema
    lines = jobs.stream_files(spark, table_path(sf_dir, "feed_lines"), schema).select("line_id", "line")
    jobs.run(jobs.start_feed_ingest(lines, registry, tweets, BatchLog(spark, f"{run}/quarantine"),
                                    f"{run}/checkpoint", AVAILABLE_NOW))


def ingest_status_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-keyed framed Avro tweet records for every status line of the feed."""
    registry, _, run = _setup(spark, sf_dir, "feed_ingest")
    tweets = Topic(spark, f"{run}/tweets")
    _ingest(spark, sf_dir, registry, tweets, run)
    return tweets.read().select("line_id", "status_id", "lang", "key", "value")


def write_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What became of each write of the feed's tweets to their topic, by batch and partition."""
    registry, _, run = _setup(spark, sf_dir, "write_outcomes")
    outcomes = OutcomeLog(spark, f"{run}/outcomes")
    _ingest(spark, sf_dir, registry, Topic(spark, f"{run}/tweets", outcomes=outcomes), run)
    return outcomes.read()


def consume_topic_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record of the tweet and result topics, read as a stream and rendered as JSON."""
    registry, topic, run = _setup(spark, sf_dir, "consumed")
    consumed = BatchLog(spark, f"{run}/consumed")
    jobs.run(jobs.start_consumer(spark, [topic, table_path(sf_dir, "count_log")], registry, consumed,
                                 f"{run}/checkpoint", AVAILABLE_NOW, quiet=True))
    return consumed.read()


def windowed_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """30-second window counts with the default grace, as last published per window."""
    registry, topic, run = _setup(spark, sf_dir, "windowed_counts")
    accepted, results = BatchLog(spark, f"{run}/accepted"), Topic(spark, f"{run}/trending-topic-2")
    jobs.run(jobs.start_accepting(spark, topic, registry, accepted, f"{run}/checkpoint-accepted",
                                  partitions=_partitions(spark, topic), trigger=AVAILABLE_NOW))
    jobs.run(jobs.start_windowed_counts(spark, accepted, registry, results, f"{run}/checkpoint", AVAILABLE_NOW))
    return jobs.latest_published(results, ["window_start_ms", "hashtag"]) \
        .select("window_start_ms", "hashtag", "count", "key", "value")


def accumulated_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-hashtag totals of every emitted window count, as last published."""
    registry, topic, run = _setup(spark, sf_dir, "accumulated_counts")
    accepted, results = BatchLog(spark, f"{run}/accepted"), Topic(spark, f"{run}/trending-topic-4")
    jobs.run(jobs.start_accepting(spark, topic, registry, accepted, f"{run}/checkpoint-accepted",
                                  partitions=_partitions(spark, topic), trigger=AVAILABLE_NOW))
    jobs.run(jobs.start_accumulated_counts(spark, accepted, registry, results, f"{run}/checkpoint",
                                           trigger=AVAILABLE_NOW))
    return jobs.latest_published(results, ["hashtag"]).select("hashtag", "count", "key", "value")


def count_job_taps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many records and hashtags passed each step of the accumulated count, by topic partition."""
    registry, topic, run = _setup(spark, sf_dir, "count_taps")
    accepted, taps = BatchLog(spark, f"{run}/accepted"), BatchLog(spark, f"{run}/taps")
    jobs.run(jobs.start_accepting(spark, topic, registry, accepted, f"{run}/checkpoint",
                                  partitions=_partitions(spark, topic), trigger=AVAILABLE_NOW, taps=taps))
    return jobs.tapped_so_far(taps)


def snapshot_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every published per-partition snapshot of all stored counts."""
    registry, topic, run = _setup(spark, sf_dir, "snapshot_counts")
    ticked, results = BatchLog(spark, f"{run}/ticked"), Topic(spark, f"{run}/trending-topic-5")
    jobs.run(jobs.start_ticking(spark, topic, registry, ticked, f"{run}/checkpoint-ticked", trigger=AVAILABLE_NOW))
    jobs.run(jobs.start_partition_snapshots(spark, ticked, registry, results, f"{run}/checkpoint", AVAILABLE_NOW))
    return results.read().select(F.col("source_partition").alias("partition"), "tick_ms", "hashtag", "count",
                                 "key", "value")


def streaming_trending_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top ten hashtags of each one-minute window of the tweet topic."""
    registry, topic, run = _setup(spark, sf_dir, "trending_topics")
    accepted, rankings = BatchLog(spark, f"{run}/accepted"), f"{run}/rankings"
    jobs.run(jobs.start_accepting(spark, topic, registry, accepted, f"{run}/checkpoint-accepted", MINUTE_MS,
                                  DAY_MS - MINUTE_MS, _partitions(spark, topic), trigger=AVAILABLE_NOW))
    jobs.run(jobs.start_trending(spark, accepted, rankings, f"{run}/checkpoint", trigger=AVAILABLE_NOW))
    jobs.rank_open_windows(spark, rankings, f"{run}/checkpoint")
    return spark.read.parquet(rankings).select("window_start_ms", "rank", "hashtag", "count")


def mirror_topic_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every tweet topic record copied untouched into a folder table."""
    run = new_run_dir(spark, "mirror")
    jobs.run(jobs.start_mirror(spark, table_path(sf_dir, "tweet_log"), f"{run}/table",
                               f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table").select(
        "key", "value", "topic", "partition", "offset", "timestamp")


def window_counts_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Window hashtag counts kept current from the archive read as a stream."""
    run = new_run_dir(spark, "window_upsert")
    schema = read_table(spark, sf_dir, "tweet_archive").schema
    counts = MergedTable(spark, f"{run}/counts", jobs.WINDOW_COUNTS_SCHEMA)
    jobs.run(jobs.start_window_upsert(spark, table_path(sf_dir, "tweet_archive"), counts, f"{run}/checkpoint", schema))
    return counts.read().drop("part")


def current_feed_statuses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every status of the feed that no deletion notice names, before or after it."""
    run = new_run_dir(spark, "current_statuses")
    schema = read_table(spark, sf_dir, "feed_lines").schema
    lines = jobs.stream_files(spark, table_path(sf_dir, "feed_lines"), schema).select("line_id", "line")
    statuses = MergedTable(spark, f"{run}/statuses", jobs.STATUSES_SCHEMA)
    jobs.run(jobs.start_current_statuses(lines, statuses, f"{run}/checkpoint", AVAILABLE_NOW))
    return jobs.current_statuses(statuses)
