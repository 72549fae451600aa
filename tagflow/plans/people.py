"""Authors, mentions, replies and repeated content in the tweet archive.

Records are archive rows distinct by (partition, offset); ``ts_ms`` is the
record time in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators.adoption import adoptions
from tagflow.operators.graph import chain_roots, pagerank
from tagflow.operators.hashtags import occurrences
from tagflow.operators.ranking import top_n_global
from tagflow.sources.tables import archive_records, distinct_records, read_table


def top_authors(spark: SparkSession, sf_dir: str, limit: int = 100) -> DataFrame:
    """The accounts that wrote the most records, with how many carried hashtags."""
    recs = archive_records(spark, sf_dir, F.col("user.id").alias("user_id"), "hashtags")
    per = recs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.size("hashtags") > 0, 1)).alias("tagged_records"))
    return top_n_global(per, limit, [F.desc("records"), F.asc("user_id")]).select(
        "rank", "user_id", "records", "tagged_records")


def tweet_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per mentioned account per record, in list order, with the author."""
    recs = archive_records(spark, sf_dir, "id", F.col("user.id").alias("author_id"), "mentions")
    return recs.select(
        "partition", "offset", F.col("id").alias("status_id"), "author_id",
        F.posexplode("mentions").alias("pos0", "m")).select(
        "partition", "offset", (F.col("pos0") + 1).cast("int").alias("position"), "status_id",
        "author_id", F.col("m.id").alias("mentioned_id"),
        F.col("m.screenName").alias("screen_name"), F.col("m.name").alias("name"))


def _mention_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(author_id, mentioned_id) per mention element, repeats kept."""
    recs = archive_records(spark, sf_dir, F.col("user.id").alias("author_id"),
                           F.col("mentions.id").alias("mentioned_ids"))
    return recs.select("author_id", F.explode("mentioned_ids").alias("mentioned_id"))


def mention_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each account is mentioned, by how many authors, and by itself."""
    per_pair = _mention_edges(spark, sf_dir).groupBy("mentioned_id", "author_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("mentioned_id").agg(
        F.sum("n").cast("bigint").alias("mentions"),
        F.count(F.lit(1)).alias("distinct_authors"),
        F.coalesce(F.sum(F.when(F.col("author_id") == F.col("mentioned_id"), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("self_mentions"))


def mention_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Directed mention links (src, dst, w) between different accounts."""
    return (_mention_edges(spark, sf_dir).where(F.col("author_id") != F.col("mentioned_id"))
            .groupBy(F.col("author_id").alias("src"), F.col("mentioned_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def mutual_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of accounts that mention each other, with the count in each direction."""
    w = mention_weights(spark, sf_dir)
    fwd = w.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("user_a"), F.col("dst").alias("user_b"), F.col("w").alias("a_to_b"))
    back = w.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("user_a"), F.col("src").alias("user_b"), F.col("w").alias("b_to_a"))
    return fwd.join(back, ["user_a", "user_b"])


def reply_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replies per replied-to status, distinct repliers, and whether the parent is archived."""
    archive = read_table(spark, sf_dir, "tweet_archive")
    recs = distinct_records(archive.where(F.col("inReplyToStatusId") != -1), "inReplyToStatusId",
                            F.col("user.id").alias("user_id"))
    replies = recs.groupBy(
        F.col("inReplyToStatusId").alias("status_id")).agg(
        F.count(F.lit(1)).alias("replies"), F.count_distinct("user_id").alias("distinct_repliers"))
    ids = archive.select(F.col("id").alias("status_id")).distinct().withColumn("present", F.lit(True))
    return replies.join(ids, "status_id", "left").select(
        "status_id", "replies", "distinct_repliers",
        F.coalesce("present", F.lit(False)).alias("parent_present"))


def key_lang_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records whose key language is missing or differs from the status language."""
    # Copies of a record are alike, so the few that matter are picked before copies are removed.
    bad = distinct_records(read_table(spark, sf_dir, "tweet_archive").where(
        F.col("key_lang").isNull() | (F.col("key_lang") != F.col("lang"))), "id", "lang", "key_lang")
    return bad.select("partition", "offset", "id", "lang", "key_lang",
                      F.when(F.col("key_lang").isNull(), "keyless").otherwise("mismatch")
                      .alias("issue"))


def follower_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each author's follower count in their first and last record, and the difference."""
    recs = read_table(spark, sf_dir, "tweet_archive").select(
        F.col("user.id").alias("user_id"), F.col("user.followersCount").alias("followers"),
        F.struct("timestamp", "partition", "offset").alias("at"))
    return recs.groupBy("user_id").agg(F.min_by("followers", "at").alias("first_followers"),
                                       F.max_by("followers", "at").alias("last_followers")).withColumn(
        "growth", F.col("last_followers").cast("bigint") - F.col("first_followers"))


def hashtag_spreaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts whose hashtags were taken over by authors who mention them.

    An author takes a hashtag over from everyone they ever mention who used it before them.
    Only first uses and distinct mentions are matched, so repeated posting costs nothing.
    """
    archive = read_table(spark, sf_dir, "tweet_archive")
    author = F.col("user.id").alias("user_id")
    first = (occurrences(archive.select(author, "timestamp", "hashtags")).where("user_id is not null")
             .groupBy("user_id", "hashtag").agg(F.min("timestamp").alias("at")))
    talks = (archive.select(author, F.explode("mentions.id").alias("source_id"))
             .where("user_id <> source_id").distinct())
    return adoptions(talks, first).groupBy(F.col("source_id").alias("user_id")).agg(
        F.sum("n").alias("adoptions"), F.count_distinct("user_id").alias("adopters"),
        F.count_distinct("hashtag").alias("hashtags"))


def repeated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Texts posted as at least two different statuses.

    A bot may post one text a great many times, so distinct statuses and
    authors are counted from reduced (text, status) and (text, author) pairs,
    never by gathering a text's rows together.
    """
    recs = archive_records(spark, sf_dir, "text", "id", F.col("user.id").alias("user_id"))
    statuses = (recs.groupBy("text", "id").agg(F.min("ts_ms").alias("first"),
                                               F.max("ts_ms").alias("last"))
                .groupBy("text").agg(F.count(F.lit(1)).alias("statuses"),
                                     F.min("first").alias("first_ts_ms"),
                                     F.max("last").alias("last_ts_ms"))
                .where(F.col("statuses") >= 2))
    authors = (recs.select("text", "user_id").distinct()
               .groupBy("text").agg(F.count(F.lit(1)).alias("authors")))
    return statuses.join(authors, "text").select(
        "text", "statuses", "authors", "first_ts_ms", "last_ts_ms")


def reply_chain_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reply hops from every status back to the status that starts its conversation.

    A status whose replied-to id is -1 or not in the archive starts a chain.
    """
    statuses = archive_records(spark, sf_dir, "id", "inReplyToStatusId") \
        .groupBy("id").agg(F.min("inReplyToStatusId").alias("reply_to"))
    known = statuses.select(F.col("id").alias("reply_to"), F.lit(True).alias("known"))
    parents = statuses.join(known, "reply_to", "left").select(
        "id", F.when(F.col("known") & (F.col("reply_to") != F.col("id")), F.col("reply_to"))
        .alias("parent"))
    return chain_roots(parents)


def mention_rank(spark: SparkSession, sf_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of accounts over the weighted author-to-mentioned graph."""
    recs = archive_records(spark, sf_dir, F.col("user.id").alias("author_id"),
                           F.col("mentions.id").alias("mentioned_ids"))
    nodes = (recs.select(F.col("author_id").alias("id"))
             .unionByName(recs.select(F.explode("mentioned_ids").alias("id")))
             .where(F.col("id").isNotNull()).distinct())
    edges = mention_weights(spark, sf_dir)
    return pagerank(nodes, edges, damping).select(F.col("id").alias("user_id"), "rank")
