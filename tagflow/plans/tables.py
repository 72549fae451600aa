"""Tables maintained by merging: deduplicated tweets, author profiles, hashtag totals.

Every table is built from one summary for each hour of records. Merging an hour again
replaces its summary, so nothing counts twice, and hours may come in any order. Each
query takes the folder of its table, to merge into what earlier runs have left there,
and the hours to merge; without them it builds a new table from all records.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.tags import floor_to
from tagflow.operators.hashtags import occurrences
from tagflow.plans.archive import HOUR_MS
from tagflow.session import new_run_dir
from tagflow.sources.folder_table import VersionedTable
from tagflow.sources.tables import distinct_records, read_table

PROFILE_FIELDS = ["name", "screenName", "location", "protected", "verified", "followersCount",
                  "listedCount", "favouritesCount", "statusesCount", "createdAt",
                  "profileImageUrl"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _hourly_records(spark: SparkSession, sf_dir: str, hours: list[int] | None, *cols: str) -> DataFrame:
    """Distinct records with ``hour_ms``, of the given hours only; the scan skips the others."""
    archive = read_table(spark, sf_dir, "tweet_archive")
    if hours is not None:
        wanted = F.lit(False)
        for hour in hours:
            start = EPOCH + timedelta(milliseconds=hour)
            wanted |= (F.col("timestamp") >= start) & (F.col("timestamp") < start + timedelta(milliseconds=HOUR_MS))
        archive = archive.where(wanted)
    return distinct_records(archive, *cols).withColumn("hour_ms", floor_to(F.col("ts_ms"), HOUR_MS))


def merge_hours(spark: SparkSession, table_dir: str, summaries: DataFrame,
                fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the summaries of the hours in ``summaries`` and return the table folded from all hours.

    The folders of ``{table_dir}/hours`` tell which hours are merged.
    """
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour_ms").parquet(f"{table_dir}/hours"))
    table = VersionedTable(spark, f"{table_dir}/table")
    stored = spark.read.schema(summaries.schema).parquet(f"{table_dir}/hours")
    table.commit(fold(stored), (table.versions() or [-1])[-1] + 1)
    return table.read()


def dedup_tweets(spark: SparkSession, sf_dir: str, table_dir: str | None = None,
                 hours: list[int] | None = None) -> DataFrame:
    """One record per status id (the earliest delivery) with its number of copies."""
    place = F.struct("timestamp", "partition", "offset")
    recs = _hourly_records(spark, sf_dir, hours, "timestamp", "id", "hashtags")
    summaries = recs.groupBy("hour_ms", "id").agg(
        F.min_by(F.struct("timestamp", "partition", "offset", "ts_ms", "hashtags"), place).alias("kept"),
        F.count(F.lit(1)).alias("copies"))

    def fold(stored: DataFrame) -> DataFrame:
        first = F.struct("kept.timestamp", "kept.partition", "kept.offset")
        return stored.groupBy("id").agg(F.min_by("kept", first).alias("kept"), F.sum("copies").alias("copies")).select(
            "id", "kept.partition", "kept.offset", "kept.ts_ms", "copies", "kept.hashtags")

    return merge_hours(spark, table_dir or new_run_dir(spark, "dedup_tweets"), summaries, fold)


def latest_author_profiles(spark: SparkSession, sf_dir: str, table_dir: str | None = None,
                           hours: list[int] | None = None) -> DataFrame:
    """The newest known profile of every author, with their number of tweets and first and last time."""
    newest = F.struct("timestamp", "partition", "offset")
    recs = _hourly_records(spark, sf_dir, hours, "timestamp", "user")
    summaries = recs.groupBy("hour_ms", F.col("user.id").alias("user_id")).agg(
        F.max_by("user", newest).alias("user"), F.max(newest).alias("newest"), F.count(F.lit(1)).alias("tweets"),
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))

    def fold(stored: DataFrame) -> DataFrame:
        return stored.groupBy("user_id").agg(
            F.max_by("user", "newest").alias("user"), F.sum("tweets").alias("tweets"),
            F.min("first_ts_ms").alias("first_ts_ms"), F.max("last_ts_ms").alias("last_ts_ms")).select(
            "user_id", *[f"user.{f}" for f in PROFILE_FIELDS], "tweets", "first_ts_ms", "last_ts_ms")

    return merge_hours(spark, table_dir or new_run_dir(spark, "author_profiles"), summaries, fold)


def hourly_incremental_totals(spark: SparkSession, sf_dir: str, table_dir: str | None = None,
                              hours: list[int] | None = None) -> DataFrame:
    """All-time total and last active hour of every hashtag."""
    recs = _hourly_records(spark, sf_dir, hours, "hashtags")
    summaries = occurrences(recs, keep=["hour_ms"]).groupBy("hour_ms", "hashtag").agg(
        F.count(F.lit(1)).alias("count"))

    def fold(stored: DataFrame) -> DataFrame:
        return stored.groupBy("hashtag").agg(F.sum("count").alias("count"), F.max("hour_ms").alias("last_hour_ms"))

    return merge_hours(spark, table_dir or new_run_dir(spark, "hourly_totals"), summaries, fold)
