"""Streaming jobs over the status feed and the tweet topic.

Running counts are a streaming aggregate. Counts that depend on stream time take two
steps, each a stream of its own: the first reads the topic, follows every partition's
stream time and appends what it accepts to a log, already counted for each hashtag; the
second folds that log into counts held in Spark's state store. Several jobs may read
one log. Results go to topics, which see every batch once, whatever fails.

Stream time is per topic partition: the largest record time at or before a
record in offset order. A windowed count accepts a record while its window
end is later than stream time minus the grace period.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagflow.functions import avro
from tagflow.functions.tags import epoch_ms, floor_to
from tagflow.operators.hashtags import occurrences
from tagflow.operators.ranking import top_n
from tagflow.plans.archive import HOUR_MS, accepted_by_grace, with_stream_clock
from tagflow.plans.feed import encode_tweet_records
from tagflow.session import apply_job_conf
from tagflow.sources.feed import parse_lines, status_time_ms, status_tweets
from tagflow.sources.folder_table import MergedTable, PartitionedLog, VersionedTable
from tagflow.sources.topics import ENVELOPE_SCHEMA, rendered_records, valid_tweets, validate_tweets
from tagflow.streaming.keyed_state import PartitionCounts, WindowCounts, WindowTotals
from tagflow.streaming.topic_log import BatchLog, Topic

RESULT_KEY_ID = 3
RESULT_VALUE_ID = 4
# Step under which rankings of windows that are not final are kept; no batch has it.
STILL_OPEN_STEP = -1
ACCEPTED_SCHEMA = "window_start_ms bigint, bucket int, hashtag string, n bigint, final_ms bigint"
TICKED_SCHEMA = "partition int, bucket int, tick_ms bigint, after boolean, hashtag string, n bigint"


def stream_files(spark: SparkSession, path: str, schema: T.StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` read as a stream in file order.

    A path naming a single file is read through its folder with a file-name
    filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Topic records landed as parquet files, read as a stream in file order."""
    return stream_files(spark, path, ENVELOPE_SCHEMA, max_files_per_trigger)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (available-now) run to finish and surface its error."""
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
    return query


def _start(df: DataFrame, name: str, checkpoint: str, step: Callable, trigger: dict,
           mode: str = "append") -> StreamingQuery:
    apply_job_conf(df.sparkSession)  # custom state needs the RocksDB provider
    return (df.writeStream.queryName(name).outputMode(mode).foreachBatch(step)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def result_key(hashtag: F.Column, registry: dict[int, dict]) -> F.Column:
    return avro.framed(F.struct(hashtag.alias("hashtag")), registry[RESULT_KEY_ID]["schema"],
                       RESULT_KEY_ID)


def result_value(count: F.Column, registry: dict[int, dict]) -> F.Column:
    return avro.framed(F.struct(count.alias("count")), registry[RESULT_VALUE_ID]["schema"],
                       RESULT_VALUE_ID)


def labelled_lines(updates: DataFrame, label: str, key: str = "hashtag") -> DataFrame:
    """Console form of updates: ``[label]: key, count``."""
    return updates.select(F.format_string("[%s]: %s, %d", F.lit(label), F.col(key),
                                          F.col("count")).alias("line"))


def print_updates(updates: DataFrame, label: str) -> None:
    """Print the labelled line of every update, on the executor that holds it."""
    def show(rows) -> None:
        for row in rows:
            print(row.line + "\n", end="")

    labelled_lines(updates, label).foreachPartition(show)


def printed(rows: DataFrame, label: str, *columns: str) -> DataFrame:
    """The same rows, each printed as ``[label]: columns`` by the executor that it passes."""
    def show(batches):
        for batch in batches:
            for values in zip(*(batch.column(c).to_pylist() for c in columns)):
                print(f"[{label}]: {', '.join(map(str, values))}\n", end="")
            yield batch

    return rows.mapInArrow(show, rows.schema)


def _publish(counts: DataFrame, topic: Topic, name: str, checkpoint: str, trigger: dict, order: list[str],
             encode: Callable[[DataFrame], DataFrame], label: str | None) -> StreamingQuery:
    """Publish the changed ``counts`` of every batch, and print them if there is a ``label``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        topic.publish(encode(batch), batch_id, order)
        if label:
            print_updates(batch, label)
        batch.unpersist()

    return _start(counts, name, checkpoint, step, trigger, "update")


def plain_records(counts: DataFrame) -> DataFrame:
    """Counts with UTF-8 keys and 8-byte big-endian values."""
    return counts.withColumn("key", F.encode("hashtag", "UTF-8")).withColumn(
        "value", avro.be_long_bytes(F.col("count")))


def framed_records(registry: dict[int, dict]) -> Callable[[DataFrame], DataFrame]:
    """Counts with framed Avro hashtag and count records."""
    return lambda counts: counts.withColumn("key", result_key(F.col("hashtag"), registry)).withColumn(
        "value", result_value(F.col("count"), registry))


def latest_published(topic: Topic, keys: list[str]) -> DataFrame:
    """The last published record per key, as a reader of the result topic would keep it."""
    log = topic.read()
    rest = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "offset").alias("r")).select(*keys, "r.*")


# ------------------------------------------------------------ feed ingestion


def feed_text(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files read as a stream of text lines."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("source_file"))


def start_feed_ingest(lines: DataFrame, registry: dict[int, dict], topic: Topic, quarantine: BatchLog,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every status of the feed to the tweet topic, as framed Avro records keyed by language.

    ``lines`` is a stream with the column ``line``; others are kept beside the records.
    Notices are ignored. Lines that are neither go to the quarantine with their reason.
    """
    beside = [c for c in lines.columns if c != "line"]

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        bad = parsed.where(F.col("kind").isin("malformed", "incomplete_status"))
        quarantine.append(bad.select(*beside, F.col("kind").alias("reason"), "line"), batch_id)
        tweets = status_tweets(parsed).select(*beside, "tweet")
        records = encode_tweet_records(tweets, registry).select(
            *beside, F.col("tweet.id").alias("status_id"), F.col("tweet.lang").alias("lang"), "key", "value")
        topic.publish(records, batch_id, [*beside, "status_id"])
        parsed.unpersist()

    return _start(lines, "feed_ingest", checkpoint, step, trigger or {"processingTime": "5 seconds"})


# ------------------------------------------------------------ reading topics


def start_consumer(spark: SparkSession, topic_paths: list[str], registry: dict[int, dict], consumed: BatchLog,
                   checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None,
                   quiet: bool = False) -> StreamingQuery:
    """Read several topics from their start, render every record as JSON and print a line for it.

    The checkpoint keeps a position in each topic, so a restart goes on where the last run
    ended. What was printed is logged in ``consumed``, which keeps a repeated batch silent.
    """
    streams = [topic_stream(spark, path, max_files_per_trigger) for path in topic_paths]
    records = rendered_records(reduce(DataFrame.unionByName, streams), registry)

    def step(batch: DataFrame, batch_id: int) -> None:
        if consumed.has(batch_id):
            return
        consumed.append(batch, batch_id)
        if not quiet:
            written = spark.read.schema(batch.schema).parquet(f"{consumed.records}/batch-{batch_id:012d}")
            written.foreachPartition(print_records)

    return _start(records, "consumer", checkpoint, step, trigger or {"processingTime": "1 second"})


def print_records(rows) -> None:
    for r in rows:
        print(f"{r.topic}-{r.partition}@{r.offset}: {r.key_json} = {r.value_json} ({r.status})\n", end="")


# ------------------------------------------------------------ running counts


def start_running_counts(spark: SparkSession, topic_path: str, registry: dict[int, dict],
                         results: Topic, checkpoint: str, encoding: str = "plain",
                         trigger: dict | None = None, label: str | None = "KTable",
                         max_files_per_trigger: int | None = None, every_file: bool = False) -> StreamingQuery:
    """All-time hashtag counts from the tweet topic, published on every change.

    The count is a streaming aggregate in ``update`` mode, so only changed
    totals leave each micro-batch. ``encoding`` 'plain' publishes UTF-8 keys
    and 8-byte big-endian counts; 'avro' publishes framed Avro hashtag and
    count records. With ``every_file``, a micro-batch of many files publishes
    the totals after each of them, as if they had come one by one.
    """
    stream = topic_stream(spark, topic_path, max_files_per_trigger)
    trigger = trigger or {"processingTime": "5 seconds" if encoding == "plain" else "1 second"}
    encode = plain_records if encoding == "plain" else framed_records(registry)
    if every_file:
        return _publish_by_file(stream, registry, results, f"running_counts_{encoding}", checkpoint, trigger,
                                encode, label)
    tweets = valid_tweets(stream, registry, ["hashtags"])
    counts = (occurrences(tweets.select(F.col("tweet.hashtags").alias("hashtags")), keep=[])
              .groupBy("hashtag").agg(F.count(F.lit(1)).alias("count")))
    return _publish(counts, results, f"running_counts_{encoding}", checkpoint, trigger, ["hashtag"], encode, label)


def _publish_by_file(stream: DataFrame, registry: dict[int, dict], results: Topic, name: str, checkpoint: str,
                     trigger: dict, encode: Callable[[DataFrame], DataFrame], label: str | None) -> StreamingQuery:
    """Publish every hashtag's total after each landed file that changes it, in the order of the files.

    The totals at the end of a micro-batch are kept beside the results, for the next one.
    """
    file = ["landed", "file"]
    tweets = valid_tweets(stream.select("*", F.col("_metadata.file_modification_time").alias("landed"),
                                        F.col("_metadata.file_path").alias("file")), registry, ["hashtags"])
    tags = occurrences(tweets.select(*file, F.col("tweet.hashtags").alias("hashtags")))
    totals = VersionedTable(results.spark, f"{results.path}/totals")

    def step(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(*file, "hashtag").agg(F.count(F.lit(1)).alias("n"))
        earlier = totals.read(before=batch_id)
        if earlier is not None:  # without a file, they come first
            added = added.unionByName(earlier.withColumnRenamed("count", "n"), allowMissingColumns=True)
        so_far = Window.partitionBy("hashtag").orderBy(*file).rowsBetween(Window.unboundedPreceding, 0)
        counts = added.select(*file, "hashtag", F.sum("n").over(so_far).alias("count")).persist()
        updates = counts.where("file is not null")
        results.publish(encode(updates), batch_id, [*file, "hashtag"])
        totals.commit(counts.groupBy("hashtag").agg(F.max("count").alias("count")), batch_id)
        if label:
            print_updates(updates, label)
        counts.unpersist()

    return _start(tags, name, checkpoint, step, trigger)


def start_quarantine(spark: SparkSession, topic_path: str, registry: dict[int, dict],
                     out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every invalid tweet topic record with the reason it failed."""
    checked = validate_tweets(topic_stream(spark, topic_path), registry, fields=[], check_key=False)
    bad = checked.where(F.col("reason").isNotNull()).drop("tweet")
    return (bad.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start())


def start_hashtag_topic(spark: SparkSession, topic_path: str, registry: dict[int, dict], hashtags: Topic,
                        checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish every hashtag occurrence under its hashtag, so that other jobs need not decode tweets."""
    tweets = valid_tweets(topic_stream(spark, topic_path, max_files_per_trigger), registry, ["hashtags"]).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp",
        F.col("tweet.hashtags").alias("hashtags"))
    tags = occurrences(tweets, with_position=True)
    text = F.encode("hashtag", "UTF-8")
    records = tags.select("source_partition", "source_offset", "position", text.alias("key"),
                          text.alias("value"), "timestamp")
    order = ["source_partition", "source_offset", "position"]
    return _start(records, "hashtag_topic", checkpoint,
                  lambda batch, batch_id: hashtags.publish(batch, batch_id, order),
                  trigger or {"processingTime": "1 second"})


# ------------------------------------------------------------ stream time


def _clocked(recs: DataFrame, clocks: DataFrame | None) -> DataFrame:
    """Records with ``clock_ms`` carried over from earlier batches, plus one ``carried`` row
    for every partition known from them."""
    recs = recs.withColumn("carried", F.lit(False))
    if clocks is not None:
        recs = recs.unionByName(clocks.select(
            "partition", F.col("last_offset").alias("offset"), F.col("clock_ms").alias("ts_ms"),
            F.lit(True).alias("carried")), allowMissingColumns=True)
    return with_stream_clock(recs)


def _start_clocked(spark: SparkSession, topic_path: str, registry: dict[int, dict], log: BatchLog,
                   name: str, checkpoint: str, rows_of: Callable[[DataFrame, int], DataFrame],
                   trigger: dict | None, max_files_per_trigger: int | None,
                   taps: BatchLog | None = None,
                   passed: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Append ``rows_of(records with stream time, batch number)`` to ``log`` for every batch.

    The clocks are one row for each topic partition. Invalid records go to a log beside
    this one, with their reason.
    """
    clocks = VersionedTable(spark, f"{log.path}/clocks")
    quarantine = BatchLog(spark, f"{log.path}/quarantine")

    def step(batch: DataFrame, batch_id: int) -> None:
        if clocks.has(batch_id):
            return
        checked = validate_tweets(batch, registry, ["hashtags"], check_key=False).persist()
        quarantine.append(checked.where(F.col("reason").isNotNull()).drop("tweet"), batch_id)
        recs = checked.where(F.col("reason").isNull()).select(
            "partition", "offset", epoch_ms(F.col("timestamp")).alias("ts_ms"),
            F.col("tweet.hashtags").alias("hashtags"))
        earlier = clocks.read(before=batch_id)
        clocked = _clocked(recs, earlier).persist()
        log.append(rows_of(clocked, batch_id), batch_id)
        if taps:
            taps.append(_tapped(checked, passed(clocked)), batch_id)
        clocks.commit(clocked.groupBy("partition").agg(
            F.max("clock_ms").alias("clock_ms"), F.max("offset").alias("last_offset")).coalesce(1), batch_id)
        clocked.unpersist()
        checked.unpersist()

    return _start(topic_stream(spark, topic_path, max_files_per_trigger), name, checkpoint, step,
                  trigger or {"processingTime": "1 second"})


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("hashtag"), F.lit(buckets)).cast("int").alias("bucket")


def _every_bucket(buckets: int) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket")


# ------------------------------------------------------------ windowed counts


def _final_before(clocks: DataFrame | None, partitions: int | None, grace_ms: int) -> int | None:
    """Windows ending at or before this time can take no further record; None if there are none yet.

    A partition that has not been seen has no stream time, so whatever it brings first
    is accepted. Nothing is final until all ``partitions`` of the topic have been seen;
    without their number, nothing ever is.
    """
    if partitions is None or clocks is None:
        return None
    latest = clocks.groupBy("partition").agg(F.max("clock_ms").alias("c"))
    seen, slowest = latest.select(F.count("*"), F.min("c")).first()
    return slowest - grace_ms if seen >= partitions else None


def start_accepting(spark: SparkSession, topic_path: str, registry: dict[int, dict], accepted: BatchLog,
                    checkpoint: str, window_ms: int = 30_000, grace_ms: int = 86_400_000 - 30_000,
                    partitions: int | None = None, buckets: int = 4, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None, taps: BatchLog | None = None) -> StreamingQuery:
    """Count each batch's hashtags by window, without records later than the grace period.

    With ``taps``, it also logs how many records and hashtags each batch read and passed on.

    Once the stream time of all ``partitions`` of the topic has passed the grace period
    of a window, a row without a hashtag tells each of its buckets that it is final.
    """
    start, end = F.col("window_start_ms"), F.col("window_start_ms") + F.lit(window_ms)

    open_windows = VersionedTable(spark, f"{accepted.path}/open_windows")

    def passed(clocked: DataFrame) -> DataFrame:
        kept = clocked.where(~F.col("carried") & accepted_by_grace(window_ms, grace_ms))
        return occurrences(kept, keep=["partition", "ts_ms"])

    def rows_of(clocked: DataFrame, batch_id: int) -> DataFrame:
        final = _final_before(clocked, partitions, grace_ms)
        counts = (passed(clocked).groupBy(floor_to(F.col("ts_ms"), window_ms).alias("window_start_ms"), "hashtag")
                  .agg(F.count(F.lit(1)).alias("n")))
        final_ms = F.lit(final).cast("bigint").alias("final_ms")
        rows = counts.select(start, _bucket(buckets), "hashtag", "n", final_ms)
        if partitions is None:
            return rows
        windows, before = rows.select(start), open_windows.read(before=batch_id)
        windows = (windows if before is None else windows.union(before)).distinct()
        still_open = F.lit(True) if final is None else end > final
        open_windows.commit(windows.where(still_open).coalesce(1), batch_id)
        return rows.unionByName(windows.where(~still_open).select(
            start, _every_bucket(buckets), F.lit(None).cast("string").alias("hashtag"),
            F.lit(0).cast("bigint").alias("n"), final_ms))

    return _start_clocked(spark, topic_path, registry, accepted, "accepting", checkpoint, rows_of, trigger,
                          max_files_per_trigger, taps, passed)


def _tapped(checked: DataFrame, passed: DataFrame) -> DataFrame:
    """What one batch brought, and what passed each step, for every topic partition."""
    tags = F.when(F.col("reason").isNull(), F.size("tweet.hashtags")).otherwise(0)
    steps = checked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("read"), F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(tags > 0).alias("tagged"), F.sum(tags).cast("bigint").alias("occurrences"))
    accepted = passed.groupBy("partition").agg(F.count(F.lit(1)).alias("accepted"))
    return steps.join(accepted, "partition", "left").na.fill(0, ["accepted"])


def tapped_so_far(taps: BatchLog) -> DataFrame | None:
    """The counts at all taps up to the last finished batch, also while the job runs."""
    log = taps.read()
    return log and log.groupBy("partition").agg(
        *(F.sum(c).alias(c) for c in ("read", "valid", "tagged", "occurrences", "accepted")))


def _window_counts(spark: SparkSession, accepted: BatchLog, limit: int | None = None) -> DataFrame:
    return (stream_files(spark, accepted.records, _schema(ACCEPTED_SCHEMA)).groupBy("window_start_ms", "bucket")
            .transformWithStateInPandas(WindowCounts(limit), WindowCounts.OUTPUT, "Update", "None"))


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def start_windowed_counts(spark: SparkSession, accepted: BatchLog, registry: dict[int, dict], results: Topic,
                          checkpoint: str, trigger: dict | None = None,
                          label: str | None = "KTable") -> StreamingQuery:
    """Publish the count of every hashtag and window that changes, without the window's bounds."""
    return _publish(_window_counts(spark, accepted), results, "windowed_counts", checkpoint,
                    trigger or {"processingTime": "1 second"}, ["window_start_ms", "hashtag"],
                    framed_records(registry), label)


def start_accumulated_counts(spark: SparkSession, accepted: BatchLog, registry: dict[int, dict],
                             results: Topic, checkpoint: str, window_ms: int = 30_000,
                             trigger: dict | None = None, label: str | None = "KTable",
                             input_label: str | None = None) -> StreamingQuery:
    """Publish for each hashtag the running total of all window counts emitted for it.

    With ``input_label``, every count that enters the accumulator is printed, as totals are
    with ``label``.
    """
    accepted_rows = stream_files(spark, accepted.records, _schema(ACCEPTED_SCHEMA)).where("hashtag is not null")
    if input_label:
        accepted_rows = printed(accepted_rows, input_label, "hashtag", "n")
    totals = accepted_rows.groupBy("hashtag").transformWithStateInPandas(
        WindowTotals(window_ms), WindowTotals.OUTPUT, "Update", "None")
    return _publish(totals, results, "accumulated_counts", checkpoint, trigger or {"processingTime": "1 second"},
                    ["hashtag"], framed_records(registry), label)


def start_trending(spark: SparkSession, accepted: BatchLog, out_dir: str, checkpoint: str, limit: int = 10,
                   trigger: dict | None = None) -> StreamingQuery:
    """Rank the top hashtags of each window once, when it is final."""
    rankings = PartitionedLog(spark, out_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        rankings.write(top_n(batch, ["window_start_ms"], limit), batch_id)

    return _start(_window_counts(spark, accepted, limit), "trending_topics", checkpoint, step,
                  trigger or {"processingTime": "1 second"}, "update")


def rank_open_windows(spark: SparkSession, out_dir: str, checkpoint: str, limit: int = 10) -> None:
    """Rank the windows still open after a bounded input has been read completely.

    Their counts are read from the job's state. The rankings go to a step of their own,
    which every call writes anew: if more input follows, the next call corrects them.
    """
    state = (spark.read.format("statestore").option("stateVarName", "counts").load(checkpoint)
             .select("key.window_start_ms", "list_element.*"))
    PartitionedLog(spark, out_dir).write(top_n(state, ["window_start_ms"], limit), STILL_OPEN_STEP)


# ------------------------------------------------------------ snapshots


def start_ticking(spark: SparkSession, topic_path: str, registry: dict[int, dict], ticked: BatchLog,
                  checkpoint: str, interval_ms: int = 60_000, buckets: int = 4, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count each batch's hashtags by partition and tick.

    A tick fires at the first record (tagged or not) whose stream time reaches a new
    interval; skipped intervals fire nothing. What follows that record counts as
    ``after`` the tick's snapshot. A row without a hashtag asks each bucket for it.
    """
    def rows_of(clocked: DataFrame, batch_id: int) -> DataFrame:
        recs = clocked.withColumn("tick_ms", floor_to(F.col("clock_ms"), interval_ms))
        first = recs.groupBy("partition", "tick_ms").agg(F.min(F.struct("offset", "carried")).alias("first"))
        fires = first.where(~F.col("first.carried")).select("partition", "tick_ms", F.col("first.offset").alias("at"))
        counts = (occurrences(recs.where(~F.col("carried")), keep=["partition", "offset", "tick_ms"])
                  .join(fires, ["partition", "tick_ms"], "left")
                  .withColumn("after", F.coalesce(F.col("offset") > F.col("at"), F.lit(True)))
                  .groupBy("partition", "tick_ms", "after", "hashtag").agg(F.count(F.lit(1)).alias("n")))
        return counts.select("partition", _bucket(buckets), "tick_ms", "after", "hashtag", "n").unionByName(
            fires.select("partition", _every_bucket(buckets), "tick_ms", F.lit(False).alias("after"),
                         F.lit(None).cast("string").alias("hashtag"), F.lit(0).cast("bigint").alias("n")))

    return _start_clocked(spark, topic_path, registry, ticked, "ticking", checkpoint, rows_of, trigger,
                          max_files_per_trigger)


def start_partition_snapshots(spark: SparkSession, ticked: BatchLog, registry: dict[int, dict], results: Topic,
                              checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish all hashtag counts of a topic partition at every tick; counts never reset."""
    snapshots = (stream_files(spark, ticked.records, _schema(TICKED_SCHEMA)).groupBy("partition", "bucket")
                 .transformWithStateInPandas(PartitionCounts(), PartitionCounts.OUTPUT, "Update", "None")
                 .withColumnRenamed("partition", "source_partition"))
    return _publish(snapshots, results, "partition_snapshots", checkpoint, trigger or {"processingTime": "1 second"},
                    ["tick_ms", "source_partition", "hashtag"], framed_records(registry), None)


# ------------------------------------------------------------ copies and upserts


def start_mirror(spark: SparkSession, topic_path: str, table_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Copy topic records unchanged into a folder table.

    The file sink records each committed batch in the table's own log, so a
    restart resumes after the last copied record and never writes one twice.
    """
    return (topic_stream(spark, topic_path).writeStream.format("parquet")
            .option("path", table_dir).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


WINDOW_COUNTS_SCHEMA = "part bigint, window_start_ms bigint, hashtag string, count bigint"


def start_window_upsert(spark: SparkSession, archive_path: str, counts: MergedTable, checkpoint: str,
                        archive_schema: T.StructType, window_ms: int = 30_000,
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a table of window hashtag counts current from the archive read as a stream.

    Copies of a record (same partition and offset) are dropped by the stream's own
    deduplication state; each batch's counts are then added to those of the hours they
    fall in. No record is dropped as late.
    """
    recs = (stream_files(spark, archive_path, archive_schema, max_files_per_trigger)
            .select("partition", "offset", "timestamp", "hashtags").dropDuplicates(["partition", "offset"]))
    keys = ["part", "window_start_ms", "hashtag"]

    def step(batch: DataFrame, batch_id: int) -> None:
        start = floor_to(epoch_ms(F.col("timestamp")), window_ms)
        tags = occurrences(batch.select(start.alias("window_start_ms"), "hashtags"), keep=["window_start_ms"])
        added = tags.withColumn("part", floor_to(F.col("window_start_ms"), HOUR_MS)).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("count"))
        counts.merge(added, lambda rows: rows.groupBy(*keys).agg(F.sum("count").alias("count")), batch_id)

    return _start(recs, "window_counts_upsert", checkpoint, step, trigger or {"availableNow": True})


# ------------------------------------------------------------ current statuses

STATUSES_SCHEMA = """part bigint, status_id bigint, deleted boolean, line_id bigint,
  content struct<user_id: bigint, created_ms: bigint, lang: string, text: string, hashtags: array<string>>"""


def start_current_statuses(lines: DataFrame, statuses: MergedTable, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of the feed's statuses without those that their authors deleted.

    ``lines`` is a stream of (line_id, line). A deletion notice removes a status's content
    and leaves its id behind, which keeps the status out if it arrives later or again. Of
    several lines with one status, the smallest line_id counts, in whatever order they
    come. Status ids rise with time, so their upper bits divide the table into parts of
    about an hour, of which a batch touches few.
    """
    def fold(rows: DataFrame) -> DataFrame:
        found = rows.groupBy("part", "status_id").agg(
            F.bool_or("deleted").alias("deleted"), F.min("line_id").alias("line_id"),
            F.min_by("content", "line_id").alias("content"))
        kept = {name: F.when(~F.col("deleted"), F.col(name)) for name in ("line_id", "content")}
        return found.withColumns(kept)

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch)
        arrived = parsed.where(F.col("kind") == "status").select(
            F.col("s.id").alias("status_id"), F.lit(False).alias("deleted"), "line_id", F.struct(
                F.col("s.user.id").alias("user_id"), status_time_ms(F.col("s.created_at")).alias("created_ms"),
                F.col("s.lang").alias("lang"), F.col("s.text").alias("text"),
                F.coalesce("s.entities.hashtags.text", F.array().cast("array<string>")).alias("hashtags"))
            .alias("content"))
        deleted = parsed.select(F.col("s.delete.status.id").alias("status_id"), F.lit(True).alias("deleted")).where(
            F.col("status_id").isNotNull())
        changes = arrived.unionByName(deleted, allowMissingColumns=True).withColumn(
            "part", F.shiftright("status_id", 44)).persist()
        statuses.merge(changes, fold, batch_id)
        changes.unpersist()

    return _start(lines, "current_statuses", checkpoint, step, trigger or {"processingTime": "5 seconds"})


def current_statuses(statuses: MergedTable) -> DataFrame:
    """The statuses of the table that are not deleted."""
    return statuses.read().where(~F.col("deleted")).select("status_id", "line_id", "content.*")
