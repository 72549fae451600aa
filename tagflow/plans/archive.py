"""Hashtag counts over the archive of typed tweets.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. They are the batch forms of what the count
jobs maintain on a stream: all-time counts, counts per partition, per
30-second window (with and without the late-data cut-off), the update
streams of those tables, snapshots, and rankings.

Records are archive rows distinct by (partition, offset); a tag is one
element of ``hashtags`` lower-cased; ``ts_ms`` is the record time in epoch
milliseconds.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.tags import floor_to
from tagflow.operators.hashtags import occurrences
from tagflow.operators.ordering import (TIME_RANGE_MS, carry_forward, prefix_max,
                                        running_count)
from tagflow.operators.ranking import top_n
from tagflow.session import checkpoint_root
from tagflow.sources.tables import archive_records, distinct_records, read_table

WINDOW_MS = 30_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
FLUSH_MS = 5_000
# Default grace of a windowed count: one day minus the 30-second window.
DEFAULT_GRACE_MS = 86_400_000 - WINDOW_MS
TOP_LIMIT = 10


def _tags(spark: SparkSession, sf_dir: str, *cols: str, **kw) -> DataFrame:
    recs = archive_records(spark, sf_dir, "hashtags", *cols)
    return occurrences(recs, **kw)


# ------------------------------------------------------------ extraction


def hashtags_by_lang(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per hashtag occurrence, language taken from the record key."""
    recs = archive_records(spark, sf_dir, "hashtags", F.col("key_lang").alias("lang"))
    return occurrences(recs, keep=["partition", "offset", "ts_ms", "lang"], with_position=True) \
        .select("partition", "offset", "position", "ts_ms", "lang", "hashtag")


# ------------------------------------------------------------ plain counts


def hashtag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All-time occurrences per lower-cased hashtag; language is discarded."""
    return _tags(spark, sf_dir, keep=[]).groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def partition_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Occurrences per topic partition and hashtag, as a store per input partition keeps them."""
    return (_tags(spark, sf_dir, keep=["partition"])
            .groupBy("partition", "hashtag").agg(F.count(F.lit(1)).alias("count")))


def hashtag_counts_by_lang(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Occurrences per status language and hashtag."""
    return (_tags(spark, sf_dir, "lang", keep=["lang"])
            .groupBy("lang", "hashtag").agg(F.count(F.lit(1)).alias("count")))


def hashtag_counts_by_key_lang(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Occurrences per language of the record key and hashtag; keyless records have none."""
    return (_tags(spark, sf_dir, "key_lang", keep=["key_lang"])
            .groupBy(F.col("key_lang").alias("lang"), "hashtag").agg(F.count(F.lit(1)).alias("count")))


def hashtag_author_dominance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hashtag, the author who used it most and their share of its occurrences.

    Uses are counted per author first, so the rows of a hot hashtag never meet.
    """
    per = author_hashtag_counts(spark, sf_dir)
    top = F.max(F.struct("count", (-F.col("user_id")).alias("smallest")))
    return per.groupBy("hashtag").agg(F.sum("count").alias("count"), top.alias("top")).select(
        "hashtag", "count", (-F.col("top.smallest")).alias("top_author"),
        F.col("top.count").alias("top_count"), (F.col("top.count") / F.col("count")).alias("top_share"))


def author_hashtag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Occurrences per author and hashtag."""
    recs = archive_records(spark, sf_dir, "hashtags", F.col("user.id").alias("user_id"))
    return (occurrences(recs, keep=["user_id"])
            .groupBy("user_id", "hashtag").agg(F.count(F.lit(1)).alias("count")))


def hashtag_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw spelling of each hashtag, with its count and the number of variants."""
    per = (_tags(spark, sf_dir, keep=[], with_raw=True)
           .groupBy("hashtag", F.col("raw_tag").alias("spelling"))
           .agg(F.count(F.lit(1)).alias("count")))
    variants = per.groupBy("hashtag").agg(F.count(F.lit(1)).alias("variants"))
    return per.join(variants, "hashtag")


def distinct_authors_per_hashtag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct authors and statuses per hashtag, with its occurrences.

    Distinct pairs are reduced first, so a hot hashtag is spread over tasks
    by author and by status before the final per-hashtag count.
    """
    occ = _tags(spark, sf_dir, "id", F.col("user.id").alias("user_id"), keep=["id", "user_id"])
    per_author = occ.groupBy("hashtag", "user_id").agg(F.count(F.lit(1)).alias("n"))
    authors = per_author.groupBy("hashtag").agg(F.count(F.lit(1)).alias("authors"),
                                                F.sum("n").alias("occurrences"))
    statuses = (occ.select("hashtag", "id").distinct()
                .groupBy("hashtag").agg(F.count(F.lit(1)).alias("statuses")))
    return authors.join(statuses, "hashtag").select(
        "hashtag", "authors", "statuses", F.col("occurrences").cast("bigint"))


def hashtag_engagement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retweet and favourite counters summed over the records using each hashtag."""
    recs = archive_records(spark, sf_dir, "hashtags", "retweetCount", "favoriteCount",
                           F.col("user.verified").alias("verified"))
    per_rec = recs.select("retweetCount", "favoriteCount", "verified",
                          F.explode(F.array_distinct(F.transform("hashtags", F.lower)))
                          .alias("hashtag")).where(F.col("hashtag").isNotNull())
    return per_rec.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("retweetCount").cast("bigint")).alias("retweets"),
        F.sum(F.col("favoriteCount").cast("bigint")).alias("favorites"),
        F.count(F.when(F.col("verified"), 1)).alias("verified_records"))


def hashtag_counts_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hashtag counts over one record per status id (the earliest delivery)."""
    kept = earliest_per_status(archive_records(spark, sf_dir, "timestamp", "id", "hashtags"))
    return occurrences(kept, keep=[]).groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def earliest_per_status(recs: DataFrame) -> DataFrame:
    """One record per status id: the smallest (timestamp, partition, offset), with ``copies``."""
    order = F.struct("timestamp", "partition", "offset")
    return recs.groupBy("id").agg(
        F.min_by("partition", order).alias("partition"),
        F.min_by("offset", order).alias("offset"),
        F.min("ts_ms").alias("ts_ms"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by("hashtags", order).alias("hashtags"))


# ------------------------------------------------------------ windows


def windowed_counts(spark: SparkSession, sf_dir: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Occurrences per epoch-aligned tumbling window of record time and hashtag."""
    return (_tags(spark, sf_dir, keep=["ts_ms"])
            .groupBy(floor_to(F.col("ts_ms"), window_ms).alias("window_start_ms"), "hashtag")
            .agg(F.count(F.lit(1)).alias("count")))


def windowed_counts_by_created_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """30-second window counts keyed on the status creation time."""
    return (_tags(spark, sf_dir, "createdAt", keep=["createdAt"])
            .groupBy(floor_to(F.col("createdAt"), WINDOW_MS).alias("window_start_ms"), "hashtag")
            .agg(F.count(F.lit(1)).alias("count")))


def with_stream_clock(recs: DataFrame, time_col: str = "ts_ms",
                      keys: tuple[str, ...] = ("partition",), order: str = "offset") -> DataFrame:
    """Add ``clock_ms``: the largest record time at or before each record in its
    partition's offset order (the per-partition stream time)."""
    return prefix_max(recs, list(keys), order, time_col, before="_prev_ts", through="clock_ms") \
        .drop("_prev_ts")


def accepted_by_grace(window_ms: int, grace_ms: int) -> F.Column:
    """Whether a record's window is still open at its partition's stream time."""
    return floor_to(F.col("ts_ms"), window_ms) + F.lit(window_ms) > \
        F.col("clock_ms") - F.lit(grace_ms)


def windowed_counts_grace(spark: SparkSession, sf_dir: str, window_ms: int = WINDOW_MS,
                          grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Window counts that drop occurrences arriving after the window's grace period."""
    recs = with_stream_clock(archive_records(spark, sf_dir, "hashtags"))
    kept = recs.where(accepted_by_grace(window_ms, grace_ms))
    return (occurrences(kept, keep=["ts_ms"])
            .groupBy(floor_to(F.col("ts_ms"), window_ms).alias("window_start_ms"), "hashtag")
            .agg(F.count(F.lit(1)).alias("count")))


def late_records(spark: SparkSession, sf_dir: str, window_ms: int = WINDOW_MS,
                 grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Records the default-grace windowed count drops, with how late they were."""
    recs = with_stream_clock(archive_records(spark, sf_dir, "hashtags"))
    return recs.where(~accepted_by_grace(window_ms, grace_ms)).select(
        "partition", "offset", "ts_ms", "clock_ms",
        (F.col("clock_ms") - F.col("ts_ms")).alias("lateness_ms"),
        F.size("hashtags").cast("int").alias("occurrences"))


def lateness_by_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Histogram of how far records run behind their partition's stream time."""
    recs = prefix_max(archive_records(spark, sf_dir), ["partition"], "offset", "ts_ms",
                      before="prev_max")
    lag = F.col("prev_max") - F.col("ts_ms")
    bucket = (F.when(F.col("prev_max").isNull() | (lag <= 0), "on_time")
              .when(lag < 60_000, "<1m").when(lag < 300_000, "1m-5m")
              .when(lag < 3_600_000, "5m-1h").when(lag < 86_400_000, "1h-24h")
              .otherwise(">=24h"))
    return (recs.select("partition", bucket.alias("bucket"),
                        F.when(lag > 0, lag).otherwise(F.lit(0)).alias("lag"))
            .groupBy("partition", "bucket")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.max("lag").cast("bigint").alias("max_lag_ms")))


def hashtag_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each hashtag's share of all occurrences in its 30-second window."""
    per = windowed_counts(spark, sf_dir)
    totals = per.groupBy("window_start_ms").agg(F.sum("count").alias("window_total"))
    return per.join(totals, "window_start_ms").select(
        "window_start_ms", "hashtag", "count", F.col("window_total").cast("bigint"),
        (F.col("count") / F.col("window_total")).alias("share"))


def window_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records, tagged records, occurrences, distinct hashtags and authors per 30-second window."""
    recs = archive_records(spark, sf_dir, "hashtags", F.col("user.id").alias("user_id")) \
        .withColumn("window_start_ms", floor_to(F.col("ts_ms"), WINDOW_MS))
    per_rec = recs.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.size("hashtags") > 0, 1)).alias("tagged_records"),
        F.sum(F.size("hashtags")).cast("bigint").alias("occurrences"),
        F.count_distinct("user_id").alias("distinct_authors"))
    tags = (occurrences(recs, keep=["window_start_ms"]).distinct()
            .groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("distinct_hashtags")))
    return per_rec.join(tags, "window_start_ms", "left").select(
        "window_start_ms", "records", "tagged_records", "occurrences",
        F.coalesce("distinct_hashtags", F.lit(0)).cast("bigint").alias("distinct_hashtags"),
        "distinct_authors")


def author_activity_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records and hashtag occurrences of each author per 30-second window."""
    recs = archive_records(spark, sf_dir, F.size("hashtags").alias("tags"), F.col("user.id").alias("user_id"))
    return recs.groupBy(floor_to(F.col("ts_ms"), WINDOW_MS).alias("window_start_ms"), "user_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("tags").cast("bigint").alias("occurrences"))


# ------------------------------------------------------------ update streams


def count_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each occurrence with its hashtag's new running total, in (time, partition, offset,
    position) order."""
    occ = _tags(spark, sf_dir, keep=["partition", "offset", "ts_ms"], with_position=True)
    ranked = running_count(occ, ["hashtag"], ["ts_ms", "partition", "offset", "position"],
                           F.floor(F.col("ts_ms") / TIME_RANGE_MS))
    return ranked.select("partition", "offset", "position", "hashtag", "count")


def coalesced_changelog(spark: SparkSession, sf_dir: str, flush_ms: int = FLUSH_MS) -> DataFrame:
    """One new total per hashtag per flush interval of event time in which it changed."""
    per = (_tags(spark, sf_dir, keep=["ts_ms"])
           .groupBy((floor_to(F.col("ts_ms"), flush_ms) + flush_ms).alias("flush_ms"), "hashtag")
           .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("hashtag").orderBy("flush_ms")
    return per.select("flush_ms", "hashtag", F.sum("n").over(w).cast("bigint").alias("count"))


def cumulative_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running total of each hashtag across its 30-second windows."""
    per = windowed_counts(spark, sf_dir)
    w = Window.partitionBy("hashtag").orderBy("window_start_ms")
    return per.select("window_start_ms", "hashtag",
                      F.sum("count").over(w).cast("bigint").alias("count"))


def accumulated_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of every emitted window count when each occurrence emits one: n(n+1)/2 per window."""
    per = windowed_counts(spark, sf_dir)
    return per.groupBy("hashtag").agg(
        F.sum(F.col("count") * (F.col("count") + 1) / 2).cast("bigint").alias("count"))


def count_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All hashtag counts as of the end of every minute that holds a record."""
    recs = archive_records(spark, sf_dir, "hashtags").withColumn(
        "as_of_ms", floor_to(F.col("ts_ms"), MINUTE_MS) + MINUTE_MS).withColumn("_g", F.lit(0))
    ticks = recs.select("_g", "as_of_ms").distinct()
    per_min = (occurrences(recs, keep=["_g", "as_of_ms"])
               .groupBy("_g", "as_of_ms", "hashtag").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("hashtag").orderBy("as_of_ms")
    # Both are small next to the archive and read several times below.
    checkpoint_root(spark)
    steps = per_min.withColumn("count", F.sum("n").over(w)).checkpoint()
    snap = carry_forward(steps, ticks.checkpoint(), ["_g"], "hashtag", "as_of_ms", "count")
    return snap.select("as_of_ms", "hashtag", F.col("count").cast("bigint"))


def partition_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per partition, every stored count each time its stream time enters a new minute."""
    return snapshots_by_partition(archive_records(spark, sf_dir, "hashtags"))


def snapshots_by_partition(recs: DataFrame, interval_ms: int = MINUTE_MS) -> DataFrame:
    """Snapshot rows (partition, tick_ms, hashtag, count) for records with
    (partition, offset, ts_ms, hashtags).

    A tick fires at the first record (in offset order) whose stream time
    reaches a new interval; the snapshot holds every hashtag counted in that
    partition up to and including the firing record.
    """
    clocked = with_stream_clock(recs).withColumn("tick_ms", floor_to(F.col("clock_ms"),
                                                                      interval_ms))
    occ = occurrences(clocked.select("partition", "offset", "tick_ms", "hashtags"),
                      keep=["partition", "offset", "tick_ms"]).withColumn("n", F.lit(1))
    return fire_snapshots(clocked.select("partition", "offset", "tick_ms"), occ)


def fire_snapshots(ticked: DataFrame, occ: DataFrame) -> DataFrame:
    """Snapshot rows (partition, tick_ms, hashtag, count) at every fired tick.

    ``ticked`` has one row per record: (partition, offset, tick_ms), tick_ms
    non-decreasing in offset. ``occ`` has weighted occurrences
    (partition, offset, tick_ms, hashtag, n). A tick fires at its first record; the
    snapshot counts every occurrence up to and including that record.
    """
    checkpoint_root(ticked.sparkSession)
    fires = ticked.groupBy("partition", "tick_ms").agg(F.min("offset").alias("fire_offset")).checkpoint()
    tagged = occ.join(fires, ["partition", "tick_ms"])
    per_tick = tagged.groupBy("partition", "tick_ms", "hashtag").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("offset") == F.col("fire_offset"), F.col("n"))),
                   F.lit(0)).alias("n_fire"))
    w = Window.partitionBy("partition", "hashtag").orderBy("tick_ms")
    steps = (per_tick.withColumn("count", F.sum("n").over(w))
             .withColumn("at_fire", F.col("count") - F.col("n") + F.col("n_fire")).checkpoint())
    snap = carry_forward(steps, fires, ["partition"], "hashtag", "tick_ms", "count",
                         first_value="at_fire")
    return snap.select("partition", "tick_ms", "hashtag", F.col("count").cast("bigint"))


# ------------------------------------------------------------ rankings


def top_hashtags(spark: SparkSession, sf_dir: str, limit: int = TOP_LIMIT) -> DataFrame:
    """The most used hashtags of each one-minute window of record time."""
    per = windowed_counts(spark, sf_dir, MINUTE_MS)
    return top_n(per, ["window_start_ms"], limit).select(
        "window_start_ms", "rank", "hashtag", "count")


def trend_episodes(spark: SparkSession, sf_dir: str, limit: int = TOP_LIMIT) -> DataFrame:
    """Every unbroken stay of a hashtag among the most used of each minute, and its best rank."""
    by_minute = Window.partitionBy("hashtag").orderBy("window_start_ms")
    # Through a stay, the minute and its number grow alike.
    stay = F.col("window_start_ms") - F.row_number().over(by_minute) * MINUTE_MS
    return top_hashtags(spark, sf_dir, limit).withColumn("stay", stay).groupBy("hashtag", "stay").agg(
        F.min("window_start_ms").alias("start_ms"), (F.max("window_start_ms") + MINUTE_MS).alias("end_ms"),
        F.min("rank").alias("best_rank"), F.sum("count").alias("count")).drop("stay")


def top_hashtags_by_lang(spark: SparkSession, sf_dir: str, limit: int = TOP_LIMIT) -> DataFrame:
    """The most used hashtags of each status language over the whole archive."""
    per = hashtag_counts_by_lang(spark, sf_dir)
    return top_n(per, ["lang"], limit).select("lang", "rank", "hashtag", "count")


def trending_now(spark: SparkSession, sf_dir: str, span_ms: int = 300_000,
                 limit: int = TOP_LIMIT) -> DataFrame:
    """The most used hashtags in the last five minutes before the newest record."""
    archive = read_table(spark, sf_dir, "tweet_archive")
    newest = archive.select(F.max("timestamp")).first()[0]
    if newest is not None:  # copies are alike, so old records can go before copies are looked for
        archive = archive.where(F.col("timestamp") > newest - timedelta(milliseconds=span_ms + 1))
    recs = distinct_records(archive, "hashtags")
    now = recs.select(F.max("ts_ms")).scalar()
    recent = recs.where((F.col("ts_ms") > now - F.lit(span_ms)) & (F.col("ts_ms") <= now))
    per = (occurrences(recent, keep=[]).groupBy("hashtag")
           .agg(F.count(F.lit(1)).alias("count")).withColumn("_g", F.lit(0)))
    return top_n(per, ["_g"], limit).select(
        "rank", "hashtag", "count", now.alias("now_ms"))


def rising_hashtags(spark: SparkSession, sf_dir: str, limit: int = TOP_LIMIT) -> DataFrame:
    """Per minute, the hashtags whose counts grew most over the previous minute."""
    per = windowed_counts(spark, sf_dir, MINUTE_MS)
    w = Window.partitionBy("hashtag").orderBy("window_start_ms")
    prev = F.lag("count").over(w)
    prev_start = F.lag("window_start_ms").over(w)
    grown = per.select(
        "window_start_ms", "hashtag", "count",
        F.when(prev_start == F.col("window_start_ms") - MINUTE_MS, prev)
        .otherwise(F.lit(0)).cast("bigint").alias("prev_count"))
    grown = grown.withColumn("growth", F.col("count") - F.col("prev_count")) \
        .where(F.col("growth") > 0)
    w_rank = Window.partitionBy("window_start_ms").orderBy(F.desc("growth"), "hashtag")
    return (grown.withColumn("rank", F.row_number().over(w_rank).cast("int"))
            .where(F.col("rank") <= limit)
            .select("window_start_ms", "rank", "hashtag", "count", "prev_count", "growth"))


def hashtag_burst_alerts(spark: SparkSession, sf_dir: str, history: int = 10,
                         min_count: int = 5, sigmas: int = 3) -> DataFrame:
    """Minutes where a hashtag's count is far above its previous ten minutes.

    The baseline counts idle minutes as zero. The test is done on exact
    integers: c > mean + k*sd  <=>  h*c - S > k*sqrt(h*Q - S^2), with S and Q
    the sum and sum of squares of the previous ``history`` minutes.
    """
    per = windowed_counts(spark, sf_dir, MINUTE_MS).withColumn(
        "minute", (F.col("window_start_ms") / MINUTE_MS).cast("bigint"))
    w = Window.partitionBy("hashtag").orderBy("minute").rangeBetween(-history, -1)
    s = F.coalesce(F.sum("count").over(w), F.lit(0)).cast("bigint")
    q = F.coalesce(F.sum(F.col("count") * F.col("count")).over(w), F.lit(0)).cast("bigint")
    base = per.select("window_start_ms", "hashtag", "count", s.alias("s"), q.alias("q"))
    spread = F.col("q") * history - F.col("s") * F.col("s")
    lead = F.col("count") * history - F.col("s")
    flagged = base.where((F.col("count") >= min_count) & (lead > 0)
                         & (lead * lead > F.lit(sigmas * sigmas) * spread))
    return flagged.select(
        "window_start_ms", "hashtag", "count",
        (F.col("s") / history).alias("baseline_mean"),
        (F.sqrt(spread.cast("double")) / history).alias("baseline_sd"))


# ------------------------------------------------------------ volumes


def lang_volume_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records per minute and status language, with the share carrying hashtags."""
    recs = archive_records(spark, sf_dir, "lang", "hashtags")
    return (recs.groupBy(floor_to(F.col("ts_ms"), MINUTE_MS).alias("minute_ms"), "lang")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.size("hashtags") > 0, 1)).alias("tagged_records"))
            .withColumn("tagged_share", F.col("tagged_records") / F.col("records")))


def hourly_volume_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly records and occurrences per status language, plus an all-language row ('*')."""
    recs = archive_records(spark, sf_dir, "lang", "hashtags").withColumn(
        "hour_ms", floor_to(F.col("ts_ms"), HOUR_MS))
    per_lang = recs.groupBy("hour_ms", "lang").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.size("hashtags") > 0, 1)).alias("tagged_records"),
        F.sum(F.size("hashtags")).cast("bigint").alias("occurrences"))
    all_lang = per_lang.groupBy("hour_ms").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("records", "tagged_records", "occurrences")]
    ).withColumn("lang", F.lit("*"))
    occ = occurrences(recs, keep=["hour_ms", "lang"]).distinct()
    tags_lang = occ.groupBy("hour_ms", "lang").agg(F.count(F.lit(1)).alias("distinct_hashtags"))
    tags_all = (occ.select("hour_ms", "hashtag").distinct().groupBy("hour_ms")
                .agg(F.count(F.lit(1)).alias("distinct_hashtags")).withColumn("lang", F.lit("*")))
    cols = ["hour_ms", "lang", "records", "tagged_records", "occurrences"]
    rows = per_lang.select(*cols).unionByName(all_lang.select(*cols))
    tags = tags_lang.unionByName(tags_all)
    return rows.join(tags, ["hour_ms", "lang"], "left").select(
        *cols, F.coalesce("distinct_hashtags", F.lit(0)).cast("bigint").alias("distinct_hashtags"))


def hashtag_first_last_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last use of each hashtag, who used it first, and its active minutes."""
    occ = _tags(spark, sf_dir, "id", F.col("user.id").alias("user_id"),
                keep=["partition", "offset", "ts_ms", "id", "user_id"])
    order = F.struct("ts_ms", "partition", "offset")
    return occ.groupBy("hashtag").agg(
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
        F.min_by("id", order).alias("first_status_id"),
        F.min_by("user_id", order).alias("first_author_id"),
        F.count_distinct(F.floor(F.col("ts_ms") / MINUTE_MS)).alias("active_minutes"))


def hashtag_pair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records using each unordered pair of different hashtags together.

    Pairs are formed inside one record's own tag set, which is bounded by the
    length of a status; nothing pairs rows across records.
    """
    recs = archive_records(spark, sf_dir, "hashtags")
    tags = F.array_sort(F.array_distinct(F.filter(F.transform("hashtags", F.lower),
                                                  lambda t: t.isNotNull())))
    sets = recs.select(tags.alias("tags")).where(F.size("tags") >= 2)
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "tags", lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")),
                                         lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))
    ))).alias("p"))
    return (pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("records")))
