"""What running jobs tell: outcomes of writes, counts at taps and printed records."""

import json
import time

import pytest
from pyspark.sql import functions as F

from tagflow.plans import jobs as queries
from tagflow.sources.avro_decode import load_registry
from tagflow.sources.tables import read_registry, read_table, table_path
from tagflow.sources.topics import read_topic, validate_tweets
from tagflow.streaming import jobs
from tagflow.streaming.outcomes import OutcomeLog, QueryReports
from tagflow.streaming.topic_log import BatchLog, Topic

NOW = {"availableNow": True}


@pytest.fixture(scope="module")
def registry(spark, sf_dir):
    return load_registry(read_registry(spark, sf_dir))


def test_every_write_is_reported_and_failed_ones_too(spark, tmp_path, monkeypatch):
    outcomes = OutcomeLog(spark, str(tmp_path / "outcomes"))
    topic = Topic(spark, str(tmp_path / "topic"), partitions=2, outcomes=outcomes)
    rows = spark.range(50).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
                                  F.lit(None).cast("binary").alias("value"), "id")
    reports = []
    listener = QueryReports(reports.append)
    spark.streams.addListener(listener)
    rows.write.parquet(str(tmp_path / "rows"))
    stream = spark.readStream.schema(rows.schema).parquet(str(tmp_path / "rows")).observe(
        "sent", F.count(F.lit(1)).alias("n"))

    def start():
        return jobs._start(stream, "writer", str(tmp_path / "c"),
                           lambda batch, batch_id: topic.publish(batch, batch_id, ["id"]), NOW)

    def full(rows, batch_id):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="no space left"):
        patch.setattr(topic, "append", full)
        jobs.run(start())
    jobs.run(start())
    for _ in range(100):
        if any("rows" in r for r in reports):
            break
        time.sleep(0.1)
    spark.streams.removeListener(listener)
    found = outcomes.read().orderBy("at", "partition").collect()
    assert "no space left" in found[0].error and found[0].records == 0
    assert sum(r.records for r in found) == 50 and all(r.error is None for r in found[1:])
    assert all((r.first_offset, r.last_offset) == (0, r.records - 1) for r in found[1:])
    assert "no space left" in next(r["error"] for r in reports if "error" in r)
    assert {"query": "writer", "batch_id": 0, "rows": 50, "observed": {"sent": {"n": 50}}} in reports


def test_taps_count_what_passes_over_batches_and_a_restart(spark, sf_dir, registry, tmp_path):
    log = read_table(spark, sf_dir, "tweet_log").toPandas().sort_values("offset")
    half = len(log) // 2
    taps, accepted = BatchLog(spark, str(tmp_path / "taps")), BatchLog(spark, str(tmp_path / "accepted"))
    (tmp_path / "topic").mkdir()
    for number, part in enumerate((log[:half], log[half:])):
        part.to_parquet(tmp_path / "topic" / f"{number}.parquet", coerce_timestamps="us")
        jobs.run(jobs.start_accepting(spark, str(tmp_path / "topic"), registry, accepted, str(tmp_path / "c"),
                                      partitions=4, trigger=NOW, taps=taps))
    expected = {}
    checked = validate_tweets(read_topic(spark, table_path(sf_dir, "tweet_log")), registry, ["hashtags"], check_key=False)
    for r in checked.orderBy("partition", "offset").collect():
        row = expected.setdefault(r.partition, [0] * 6)
        row[0] += 1
        if r.reason is None:
            ms, tags = int(r.timestamp.timestamp() * 1000), len(r.tweet.hashtags)
            row[5] = max(row[5], ms)
            open_window = ms // 30_000 * 30_000 + 30_000 > row[5] - 86_370_000
            row[1:5] = row[1] + 1, row[2] + (tags > 0), row[3] + tags, row[4] + tags * open_window
    found = {r.partition: list(r)[1:] for r in jobs.tapped_so_far(taps).collect()}
    assert found == {p: row[:5] for p, row in expected.items()}
    once = {r.partition: list(r)[1:] for r in queries.count_job_taps(spark, sf_dir).collect()}
    assert once == found


def test_a_restarted_consumer_repeats_no_record(spark, sf_dir, registry, tmp_path):
    consumed = BatchLog(spark, str(tmp_path / "consumed"))
    folders = []
    for name in ("tweet_log", "count_log"):
        folder = tmp_path / name
        folder.mkdir()
        read_table(spark, sf_dir, name).toPandas()[:100].to_parquet(folder / "0.parquet", coerce_timestamps="us")
        folders.append(str(folder))
    for more in (None, "1.parquet"):
        if more:
            read_table(spark, sf_dir, "count_log").toPandas()[100:150].to_parquet(
                tmp_path / "count_log" / more, coerce_timestamps="us")
        jobs.run(jobs.start_consumer(spark, folders, registry, consumed, str(tmp_path / "c"), NOW))
    found = consumed.read()
    assert found.count() == found.select("topic", "partition", "offset").distinct().count() == 250


def test_all_records_are_rendered(spark, sf_dir, registry):
    found = queries.consume_topic_records(spark, sf_dir).collect()
    logs = read_table(spark, sf_dir, "tweet_log").count() + read_table(spark, sf_dir, "count_log").count()
    assert len(found) == logs
    ok = [r for r in found if r.status == "ok"]
    assert len(ok) > 0.9 * logs
    for r in ok:
        value = json.loads(r.value_json) if r.value_json else None
        if r.topic == "twitter" and value:
            assert list(value) in ([f["name"] for f in registry[2]["schema"]["fields"]], ["count"])
        elif value is not None:
            assert isinstance(value, int) or set(value) == {"count"}


def test_the_ingest_query_reports_its_writes(spark, sf_dir):
    rows = queries.write_outcomes(spark, sf_dir).collect()
    assert rows and all(r.topic == "tweets" and r.error is None and r.records for r in rows)
