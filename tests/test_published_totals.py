"""Uses per minute from published totals, on made-up result records."""

from pyspark.sql import functions as F

from tagflow.plans.topics import uses_from_published_totals, uses_of_totals


def test_only_growth_counts_in_its_own_minute(spark):
    a, b, framed = "61", "c3a9", "0000000003" + "02" + "61"
    rows = [(0, 0, 10, a, 3), (0, 1, 70, a, 5), (0, 2, 70, a, 4), (0, 3, 130, a, 5), (0, 4, 5, a, 9), (0, 4, 5, a, 9),
            (1, 0, 10, a, 2), (0, 5, 10, b, 0), (0, 1 << 17, 61, b, 7), (0, 7, 10, framed, 50), (0, 8, 10, "ff", 50),
            (0, 9, 10, None, 50), (0, 10, 10, a, None), (0, 11, 10, "", 1)]
    records = spark.createDataFrame(rows, "partition int, offset long, second long, k string, total long").select(
        "partition", "offset", F.timestamp_seconds("second").alias("timestamp"), F.unhex("k").alias("key"),
        F.unhex(F.lpad(F.hex("total"), 16, "0")).alias("value"))
    records = records.union(records.where("offset = 0").select(  # a value of another length
        "partition", F.lit(99).cast("long"), "timestamp", "key", F.unhex(F.lit("7f"))))
    found = {(r.hashtag, r.minute_ms): r.uses for r in uses_of_totals(records).collect()}
    assert found == {("a", 0): 3 + 4 + 2, ("a", 60_000): 2, ("é", 60_000): 7, ("", 0): 1}


def test_uses_sum_to_the_largest_totals(spark, sf_dir):
    from tagflow.plans.topics import split_count_records
    from tagflow.sources.topics import read_topic

    log = read_topic(spark, f"{sf_dir}/count_log.parquet").where("topic = 'trending-topic-2'")
    largest = split_count_records(log).where("job = 'running' and reason is null").groupBy(
        "partition", "hashtag").agg(F.max("count").alias("n")).groupBy("hashtag").agg(F.sum("n").alias("n"))
    uses = uses_from_published_totals(spark, sf_dir).groupBy("hashtag").agg(F.sum("uses").alias("n"))
    assert dict(map(tuple, uses.collect())) == dict(map(tuple, largest.where("n > 0").collect())) != {}
