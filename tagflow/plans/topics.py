"""Queries over topic records: the tweet topic and the result topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions import avro
from tagflow.functions.tags import epoch_ms, floor_to
from tagflow.operators.ordering import prefix_max
from tagflow.plans.feed import encode_tweet_records
from tagflow.session import new_run_dir
from tagflow.sources.avro_decode import load_registry
from tagflow.sources.tables import archive_records, read_registry, table_path
from tagflow.sources.topics import TWEET_RECORD, read_records, read_topic, registered_type, validate_tweets

RESULT_KEY_SCHEMA_ID = 3
RESULT_VALUE_SCHEMA_ID = 4


def _registry(spark: SparkSession, sf_dir: str) -> dict[int, dict]:
    return load_registry(read_registry(spark, sf_dir))


def validate_records(spark: SparkSession, sf_dir: str, fail_fast: bool = False) -> DataFrame:
    """Every tweet topic record with the first reason it fails validation (null if valid).

    Valid and quarantined records are written to folders of their own. With
    ``fail_fast`` the first bad record stops the run instead.
    """
    checked = validate_tweets(read_topic(spark, table_path(sf_dir, "tweet_log")), _registry(spark, sf_dir),
                              fields=[], fail_fast=fail_fast).drop("tweet")
    folder = f"{new_run_dir(spark, 'validated')}/records"
    output = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    checked.withColumn("output", output).write.partitionBy("output").parquet(folder)
    return spark.read.parquet(folder).select("partition", "offset", "reason")


def tweets_of_all_versions(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid tweets of a topic that holds several schema versions, read as the first version.

    ``version`` is that of the schema a record was written under. Fields that a version
    lacks are null where the type allows it.
    """
    schemas = load_registry(registry)
    wanted = registered_type(schemas, TWEET_RECORD)
    versions = F.create_map(*(F.lit(v) for sid, s in schemas.items() for v in (sid, s["version"])))
    read = read_records(records, schemas, wanted).where(F.col("reason").isNull())
    plain = ["id", "text", "lang", "createdAt", "inReplyToStatusId", "inReplyToScreenName", "retweetCount", "hashtags"]
    return read.select(
        "partition", "offset", versions[avro.schema_id(F.col("value")).cast("int")].alias("version"),
        *(F.col(f"record.{name}") for name in plain), F.col("record.user.id").alias("user_id"),
        F.col("record.user.location").alias("location"), F.col("record.user.followersCount").alias("followers"))


def topic_partition_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per topic and partition: records, offset range and gaps, time range, out-of-order
    records, null values and null keys."""
    logs = (read_topic(spark, table_path(sf_dir, "tweet_log"))
            .unionByName(read_topic(spark, table_path(sf_dir, "count_log"))))
    rows = logs.select("topic", "partition", "offset", epoch_ms(F.col("timestamp")).alias("ts_ms"),
                       F.col("key").isNull().alias("null_key"),
                       F.col("value").isNull().alias("null_value"))
    rows = prefix_max(rows, ["topic", "partition"], "offset", "ts_ms", before="prev_max")
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("ts_ms").alias("min_ts_ms"), F.max("ts_ms").alias("max_ts_ms"),
        F.count(F.when(F.col("ts_ms") < F.col("prev_max"), 1)).alias("out_of_order"),
        F.count(F.when(F.col("null_value"), 1)).alias("null_values"),
        F.count(F.when(F.col("null_key"), 1)).alias("null_keys"),
    ).select("topic", "partition", "records", "first_offset", "last_offset",
             (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
             .alias("missing_offsets"),
             "min_ts_ms", "max_ts_ms", "out_of_order", "null_values", "null_keys")


def current_counts(records: DataFrame, key_id: int = RESULT_KEY_SCHEMA_ID,
                   value_id: int = RESULT_VALUE_SCHEMA_ID) -> DataFrame:
    """Latest count per (topic, partition, hashtag) from result topic records.

    A record is framed Avro when its key is framed with ``key_id``; otherwise
    it is plain (UTF-8 key, 8-byte big-endian count). A null value with a
    readable key deletes the entry; unreadable records are skipped. Hashtags
    are compared as bytes.
    """
    key, value = F.col("key"), F.col("value")
    is_framed = ((F.octet_length(key) >= 5) & (avro.magic_byte(key) == 0)
                 & (avro.schema_id(key) == key_id))
    decoded = avro.framed_string(records.withColumn("is_framed", is_framed), "key", key_id,
                                 "framed_tag")
    decoded = avro.framed_long(decoded, "value", value_id, "framed_count")
    tag = F.when(F.col("is_framed"), F.col("framed_tag")).otherwise(key)
    decoded = decoded.select(
        "topic", "partition", "offset",
        # Keys that are no UTF-8 text name no hashtag.
        F.try_validate_utf8(tag.cast("string")).cast("binary").alias("tag_bytes"),
        F.when(F.col("is_framed"), F.col("framed_count")).otherwise(avro.be_long(value))
        .alias("count"),
        value.isNull().alias("deleted"),
        F.when(F.col("is_framed"), "avro").otherwise("plain").alias("encoding"))
    # Unusable records are left out inside the aggregate (max_by ignores a null
    # ordering value) rather than by a filter, which the optimizer would push
    # below the decoding and so repeat it.
    usable = F.col("tag_bytes").isNotNull() & (F.col("deleted") | F.col("count").isNotNull())
    latest = decoded.groupBy("topic", "partition", "tag_bytes").agg(
        F.max_by(F.struct("count", "deleted", "encoding", "offset"),
                 F.when(usable, F.col("offset"))).alias("r"))
    return latest.where(F.col("r").isNotNull() & ~F.col("r.deleted")).select(
        "topic", "partition", F.decode("tag_bytes", "UTF-8").alias("hashtag"),
        F.col("r.count").alias("count"), F.col("r.encoding").alias("encoding"),
        F.col("r.offset").alias("offset"))


def result_topic_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each result-topic key's current count per topic partition, both encodings decoded."""
    return current_counts(read_topic(spark, table_path(sf_dir, "count_log")))


def split_count_records(records: DataFrame) -> DataFrame:
    """Result records with the ``job`` whose encoding they have, and why if they have neither.

    The running count job writes plain keys and values, the windowed one framed ones.
    A null value is a deletion and has no count.
    """
    key, value = F.col("key"), F.col("value")
    framed = F.coalesce(avro.magic_byte(key) == 0, F.lit(False))
    decoded = avro.framed_string(records.withColumn("framed", framed), "key", RESULT_KEY_SCHEMA_ID, "framed_tag")
    decoded = avro.framed_long(decoded, "value", RESULT_VALUE_SCHEMA_ID, "framed_count")
    tag = F.when(F.col("framed"), F.col("framed_tag")).otherwise(key)
    decoded = decoded.withColumn("hashtag", F.try_validate_utf8(tag.cast("string"))).withColumn(
        "count", F.when(F.col("framed"), F.col("framed_count")).otherwise(avro.be_long(value)))
    reason = (F.when(key.isNull(), "null_key").when(F.col("hashtag").isNull(), "bad_key")
              .when(value.isNotNull() & F.col("count").isNull(), "bad_value"))
    return decoded.select("partition", "offset", F.when(F.col("framed"), "windowed").otherwise("running").alias("job"),
                          "hashtag", "count", reason.alias("reason"), "key", "value")


def split_shared_result_topic(spark: SparkSession, sf_dir: str, topic: str = "trending-topic-2") -> DataFrame:
    """The records that two count jobs wrote to one topic, each job's in a folder of its own.

    Records that fit neither encoding go to a third folder with their reason.
    """
    records = read_topic(spark, table_path(sf_dir, "count_log")).where(F.col("topic") == topic)
    folder = f"{new_run_dir(spark, 'split_results')}/records"
    output = F.when(F.col("reason").isNull(), F.col("job")).otherwise("quarantine")
    split_count_records(records).withColumn("output", output).write.partitionBy("output").parquet(folder)
    return spark.read.parquet(folder).where(F.col("output") != "quarantine").select(
        "partition", "offset", "job", "hashtag", "count")


def uses_of_totals(records: DataFrame) -> DataFrame:
    """Uses per hashtag and minute behind the running totals of plain result records.

    A total counts for as much as it exceeds all earlier ones of its hashtag and topic
    partition; repeated and outdated totals add nothing. Other records are left out.
    """
    totals = records.where(F.coalesce(avro.magic_byte(F.col("key")) != 0, F.lit(True))).select(
        "partition", "offset", floor_to(epoch_ms(F.col("timestamp")), 60_000).alias("minute_ms"),
        F.try_validate_utf8(F.col("key").cast("string")).alias("hashtag"),
        avro.be_long(F.col("value")).alias("total")).where("hashtag is not null and total is not null")
    known = prefix_max(totals, ["partition", "hashtag"], "offset", "total", before="known")
    return known.withColumn("uses", F.col("total") - F.greatest("known", F.lit(0))).where("uses > 0").groupBy(
        "hashtag", "minute_ms").agg(F.sum("uses").alias("uses"))


def uses_from_published_totals(spark: SparkSession, sf_dir: str, topic: str = "trending-topic-2") -> DataFrame:
    """Uses per minute, read back from what the running count job published."""
    return uses_of_totals(read_topic(spark, table_path(sf_dir, "count_log")).where(F.col("topic") == topic))


def replay_archive_to_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archived typed tweets re-encoded as framed Avro key and value records."""
    registry = _registry(spark, sf_dir)
    fields = [f["name"] for f in registry[2]["schema"]["fields"]]
    recs = archive_records(spark, sf_dir, "key_lang", *fields)
    tweets = recs.select("partition", "offset", "key_lang",
                         F.struct(*[F.col(f) for f in fields]).alias("tweet"))
    return encode_tweet_records(tweets, registry).select("partition", "offset", "key", "value")
