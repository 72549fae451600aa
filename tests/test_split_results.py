"""Two jobs' records in one result topic are told apart by their encoding."""

from pyspark.sql import functions as F

from tagflow.plans.topics import split_count_records, split_shared_result_topic


def test_records_go_to_the_job_that_wrote_them(spark):
    framed_a, framed_3 = "0000000003" + "02" + "61", "0000000004" + "06"  # made-up records: a, 3
    eight = "0000000000000005"
    rows = [("61", eight), ("61", None), (framed_a, framed_3), (framed_a, None),
            (None, eight), ("ff", eight), ("61", "05"), (framed_a, eight), (framed_a + "00", framed_3), ("", eight),
            ("0000000001" + "02" + "61", framed_3)]
    records = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "offset bigint, k string, v string")
    records = records.select(F.lit(0).alias("partition"), "offset", F.unhex("k").alias("key"), F.unhex("v").alias("value"))
    got = {r.offset: (r.job, r.hashtag, r["count"]) if r.reason is None else r.reason
           for r in split_count_records(records).collect()}
    assert got == {0: ("running", "a", 5), 1: ("running", "a", None), 2: ("windowed", "a", 3), 3: ("windowed", "a", None),
                   4: "null_key", 5: "bad_key", 6: "bad_value", 7: "bad_value", 8: "bad_key", 9: ("running", "", 5),
                   10: "bad_key"}


def test_both_jobs_have_a_history(spark, sf_dir):
    found = split_shared_result_topic(spark, sf_dir)
    assert {r.job for r in found.select("job").distinct().collect()} == {"running", "windowed"}
    assert found.select("partition", "offset").distinct().count() == found.count()
