"""Tables that streams merge into: order, repetition and failures change nothing."""

import itertools
import json

import pytest
from pyspark.sql import functions as F

from tagflow.plans import jobs as queries
from tagflow.sources.folder_table import MergedTable
from tagflow.sources.tables import read_table
from tagflow.streaming import jobs

NOW = {"availableNow": True}


def status(number, text="made up for the test", **more):
    return json.dumps({"id": number << 44, "text": text, "lang": "en", "created_at": "Mon Mar 02 08:00:04 +0000 2026",
                       "user": {"id": 5}} | more)


def notice(number):
    return json.dumps({"delete": {"status": {"id": number << 44, "user_id": 5}}})


LINES = {1: status(1), 2: status(2, entities={"hashtags": [{"text": "Aa"}, {"text": "aa"}]}), 3: notice(1),
         4: notice(3), 5: status(3), 6: status(2, "a later copy"), 7: "{broken", 8: status(4, lang=None),
         9: status(1), 10: notice(9)}


@pytest.mark.parametrize("order", [sorted(LINES), sorted(LINES, reverse=True), [6, 5, 3, 9, 1, 4, 2, 10, 8, 7]])
def test_deleted_statuses_stay_out(spark, tmp_path, order):
    """In any order, over several batches, with the last lines delivered twice."""
    for lines in itertools.batched([*order, *order[-3:]], 5):
        spark.createDataFrame([(k, LINES[k]) for k in lines], "line_id long, line string").coalesce(1) \
            .write.mode("append").parquet(f"{tmp_path}/lines")
    statuses = MergedTable(spark, f"{tmp_path}/statuses", jobs.STATUSES_SCHEMA)
    stream = jobs.stream_files(spark, f"{tmp_path}/lines", "line_id long, line string", 1)
    jobs.run(jobs.start_current_statuses(stream, statuses, f"{tmp_path}/checkpoint", NOW))
    created = 1772438404000
    assert list(map(tuple, jobs.current_statuses(statuses).collect())) == [
        (2 << 44, 2, 5, created, "en", "made up for the test", ["Aa", "aa"])]
    assert statuses.read().where("deleted and content is null").count() == 3


def test_query_equals_a_plain_reading(spark, sf_dir):
    kept, deleted = {}, set()
    for r in read_table(spark, sf_dir, "feed_lines").orderBy("line_id").collect():
        try:
            line = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(line, dict):
            continue
        if "delete" in line:
            deleted.add(line["delete"]["status"]["id"])
        elif line.get("id") and line.get("text") and isinstance(line.get("lang"), str):
            tags = [t["text"] for t in line.get("entities", {}).get("hashtags", [])]
            kept.setdefault(line["id"], (r.line_id, line["user"]["id"], line["lang"], line["text"], tags))
    found = queries.current_feed_statuses(spark, sf_dir).collect()
    assert {r.status_id: (r.line_id, r.user_id, r.lang, r.text, r.hashtags) for r in found} == {
        k: v for k, v in kept.items() if k not in deleted}
    assert len(found) > 100 and deleted & set(kept)


def test_a_merge_that_failed_halfway_counts_once(spark, tmp_path, monkeypatch):
    table = MergedTable(spark, str(tmp_path / "t"), "part int, key string, n long")

    def total(rows):
        return rows.groupBy("part", "key").agg(F.sum("n").alias("n"))

    def rows(*values):
        return spark.createDataFrame(values, table.schema)

    table.merge(rows((1, "a", 1), (2, "b", 1)), total, 0)
    table.merge(rows((1, "a", 5)), total, 1)
    table.merge(rows((1, "a", 5)), total, 1)
    def lost(ready):
        raise OSError("executor lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(table, "_replace_parts", lost)
        table.merge(rows((2, "b", 3), (2, "c", 1)), total, 2)
    table.merge(rows((2, "b", 3), (2, "c", 1)), total, 2)
    table.merge(rows(), total, 3)
    assert sorted(map(tuple, table.read().collect())) == [(1, "a", 6), (2, "b", 4), (2, "c", 1)]


def test_window_counts_equal_counts_of_the_whole_archive(spark, sf_dir, tmp_path):
    from tagflow.plans import archive

    source = read_table(spark, sf_dir, "tweet_archive")
    source.repartition(3).write.parquet(f"{tmp_path}/archive")
    counts = MergedTable(spark, f"{tmp_path}/counts", jobs.WINDOW_COUNTS_SCHEMA)
    jobs.run(jobs.start_window_upsert(spark, f"{tmp_path}/archive", counts, f"{tmp_path}/checkpoint", source.schema,
                                      max_files_per_trigger=1))
    found = {(r.window_start_ms, r.hashtag): r["count"] for r in counts.read().collect()}
    assert found == {(r.window_start_ms, r.hashtag): r["count"]
                     for r in archive.windowed_counts(spark, sf_dir).collect()}
