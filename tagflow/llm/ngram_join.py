"""Documents that share most of their word shingles, by a grouped prefix join.

Two shingle sets of Jaccard similarity ``t`` or more have at least ``t`` of either set in
common. So, with all shingles in one order, each pair of similar sets meets within the first
few shingles of both: their prefixes. Rare shingles come first, which keeps prefixes from
meeting by chance; shingles that no other set has are left out.

Sets of equal prefix and size pass or fail every filter together and are joined as one group.
Jaccard distance is a metric, so most pairs of groups are settled by comparing one member of
each. Only the others are expanded, and their members verified. Every link between
different sets is found, or runs inside a group of sets already known to hang together.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagflow.llm.tables import small_batches, stored, utf8
from tagflow.operators.graph import components
from tagflow.sources.tables import read_table

TEXT_BUCKETS = 1 << 20  # rows of the filter that is broadcast to the scan of texts, at most
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier that spreads the bits of a product


def shingle_set(text: bytes, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A to Z taken as a to z."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    known = {w: xxh64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(words_each, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def shingles(text: Column, words_each: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), words_each) for t in texts], pa.list_(pa.int64()))

    return sets(text)


def outlines(text: Column, words_each: int) -> Column:
    """Size and hash of a text's shingle set, and the quarter of it with the lowest two bits clear."""
    kind = pa.struct([("size", pa.int64()), ("shingles", pa.int64()), ("quarter", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<size: bigint, shingles: bigint, quarter: array<bigint>>")
    def outline(texts: pa.Array) -> pa.Array:
        sets = (shingle_set(t.as_py(), words_each) for t in texts)
        return pa.array([{"size": len(s), "shingles": xxh64_intdigest(s.tobytes()) - (1 << 63),
                          "quarter": s[s & 3 == 0]} for s in sets], kind)

    return outline(text)


class Threshold:
    """Similarity of at least ``percent`` hundredths, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent

    def least_shared(self, size: str) -> Column:
        """How many of its shingles a set must share with any set similar to it."""
        return F.ceil(F.col(size) * self.percent / F.lit(100.0)).cast("long")

    def reachable(self, left: Column, sizes: Column) -> Column:
        """Whether ``left`` common shingles suffice for sets of these sizes in total."""
        return left * (100 + self.percent) >= sizes * self.percent

    def similar(self) -> Column:
        return F.col("common") * (100 + self.percent) >= F.col("sizes") * self.percent

    def similar_members(self) -> Column:
        """Whether sets at distances ``radius_a`` and ``radius_b`` of a pair may be similar."""
        apart = 1 - F.col("common") / (F.col("sizes") - F.col("common"))
        return apart <= 1 - self.percent / 100 + F.col("radius_a") + F.col("radius_b") + 1e-9


def candidates(outlined: DataFrame, threshold: Threshold) -> DataFrame:
    """One row (set, size, source) for each set that may be similar to another.

    A set with too many shingles of its own has no partner. A quarter of all shingles
    is enough to rule out most sets. ``source`` names a row of the input that has the set.
    """
    each = outlined.select("set", F.explode("quarter").alias("shingle"))
    own = (each.groupBy("shingle").agg(F.min("set").alias("set"), F.max("set").alias("other"))
           .where("set = other").groupBy("set").agg(F.count("*").alias("own")))
    sets = outlined.where("size > 0").groupBy("set").agg(
        F.min("size").alias("size"), F.min(F.struct("doc_id", "text_hash")).alias("source"))
    return (sets.join(own, "set", "left")
            .where(F.coalesce("own", F.lit(0)) <= F.col("size") - threshold.least_shared("size"))
            .select("set", "size", "source"))


def prefixes(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """(set, size, shared, prefix) of each set that shares enough shingles with others.

    ``shared`` counts its shingles that other sets have, and ``prefix`` lists the rarest.
    """
    each = sets.select("set", "size", F.explode("shingles").alias("shingle"))
    known = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (each.join(known, "shingle").groupBy("set", "size")
               .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("order"))
               .select("set", "size", F.size("order").cast("long").alias("shared"), "order.shingle"))
    spare = F.col("shared") - threshold.least_shared("size")
    return ordered.where(spare >= 0).select(
        "set", "size", "shared", F.slice("shingle", F.lit(1), (spare + 1).cast("int")).alias("prefix"))


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``common``, the number of common shingles, and ``sizes`` to distinct pairs (a, b)."""
    a = sets.select(F.col("set").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("set").alias("b"), F.col("shingles").alias("set_b"))
    return (pairs.join(b, "b").join(a, "a")
            .withColumn("common", F.size(F.array_intersect("set_a", "set_b")).cast("long"))
            .withColumn("sizes", (F.size("set_a") + F.size("set_b")).cast("long"))
            .drop("set_a", "set_b"))


def grouped(ordered: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Put sets of equal prefix and size under one of them: (set, head, distance).

    A member that is not similar to its head becomes the head of a group of its own.
    """
    keyed = ordered.select("set", F.xxhash64("size", "prefix").alias("key"))
    heads = keyed.groupBy("key").agg(F.min("set").alias("head"))
    members = keyed.join(heads, "key").select("set", "head")
    inside = compared(members.where("set <> head").select(F.col("head").alias("a"), F.col("set").alias("b")), sets)
    near = inside.where(threshold.similar()).select(
        F.col("b").alias("set"), F.col("a").alias("head"),
        (1 - F.col("common") / (F.col("sizes") - F.col("common"))).alias("distance"))
    return (ordered.select("set").join(near, "set", "left")
            .select("set", F.coalesce("head", "set").alias("head"), F.coalesce("distance", F.lit(0.0)).alias("distance")))


def side(table: DataFrame, name: str, *shared: str) -> DataFrame:
    """The table with its columns marked as one side of a pair, but for ``shared`` ones."""
    return table.select(*shared, *(F.col(c).alias(f"{c}_{name}") for c in table.columns if c not in shared))


def links(ordered: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Links (a, b) between similar sets that connect all sets which similar pairs connect."""
    members = stored(grouped(ordered, sets, threshold), "groups")
    radius = members.groupBy(F.col("head").alias("set")).agg(F.max("distance").alias("radius"))
    heads = ordered.join(radius, "set")
    filed = stored(heads.select("set", "size", "shared", "radius", F.posexplode("prefix").alias("at", "shingle"))
                   .select("shingle", "set", "size", "radius", (F.col("size") - F.col("shared")).alias("own"),
                           (F.col("shared") - F.col("at")).alias("left")), "filed")
    fits = threshold.reachable(F.least("left_a", "left_b"), F.col("size_a") + F.col("size_b"))

    # Heads that meet at a shingle are first compared with one of them, which has fewest
    # shingles of its own, as the common source of edited copies does. This joins large
    # groups of near copies in linear work, so that no pairs within them are needed.
    first = filed.groupBy("shingle").agg(F.min(F.struct("own", "set", "size", "left")).alias("first"))
    to_first = (side(filed, "b", "shingle").join(side(first.select("shingle", "first.*"), "a", "shingle"), "shingle")
                .where((F.col("set_a") != F.col("set_b")) & fits)
                .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")).distinct())
    near_first = stored(compared(to_first, sets).where(threshold.similar()).select("a", "b"), "near-first")
    known = components(heads.select(F.col("set").alias("id")), near_first)

    # What is left are pairs from different components.
    placed = stored(filed.join(known.withColumnRenamed("id", "set"), "set"), "placed")
    parts = placed.groupBy("shingle", "component").agg(F.max("left").alias("left"), F.min("size").alias("size"))
    apart = (side(parts, "a", "shingle").join(side(parts, "b", "shingle"), "shingle")
             .where((F.col("component_a") < F.col("component_b")) & fits)
             .select("shingle", "component_a", "component_b"))
    pairs = (apart.join(side(placed, "a", "shingle"), ["shingle", "component_a"])
             .join(side(placed, "b", "shingle"), ["shingle", "component_b"]).where(fits)
             .select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), "radius_a", "radius_b").distinct())
    checked = stored(compared(pairs, sets), "checked")
    unsettled = (checked.where(~threshold.similar() & threshold.similar_members()
                               & (F.col("radius_a") + F.col("radius_b") > 0))
                 .select(F.col("a").alias("head_a"), F.col("b").alias("head_b")))
    expanded = (unsettled.join(side(members.select("head", "set"), "a"), "head_a")
                .join(side(members.select("head", "set"), "b"), "head_b")
                .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")))
    inside = members.where("set <> head").select(F.col("head").alias("a"), F.col("set").alias("b"))
    return (inside.union(near_first).union(checked.where(threshold.similar()).select("a", "b"))
            .union(compared(expanded, sets).where(threshold.similar()).select("a", "b")))


def similar_documents(docs: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Returns (doc_id, n_shingles, component_id), one row per input row. ``n_shingles`` counts
    the text's distinct shingles, and ``component_id`` is the smallest doc_id reachable over
    links. A text of fewer words than a shingle counts as one shingle; null, empty and blank
    texts have none, are linked with nothing and keep their own id. Repeated rows stay, and
    rows of equal doc_id are grouped by their own texts. A row without doc_id takes its
    group's id, which is null only if no row of the group has one.
    """
    small_batches(docs.sparkSession)
    threshold = Threshold(percent)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    outlined = stored(keyed.select("doc_id", "text_hash", outlines(utf8(), shingle_words).alias("o"))
                      .select("doc_id", "text_hash", "o.size", F.col("o.shingles").alias("set"), "o.quarter"), "outlines")
    wanted = stored(candidates(outlined, threshold), "candidates")
    source = wanted.select("set", "size", F.col("source.doc_id").alias("source_id"),
                           F.col("source.text_hash").alias("source_hash"))
    # Few texts are wanted, so most are dropped by a coarse filter before any is shuffled.
    bucket = source.select(F.pmod("source_hash", F.lit(TEXT_BUCKETS)).alias("bucket")).distinct()
    likely = (keyed.withColumn("bucket", F.pmod("text_hash", F.lit(TEXT_BUCKETS)))
              .join(F.broadcast(bucket), "bucket", "left_semi"))
    texts = likely.join(source, F.col("text_hash").eqNullSafe(F.col("source_hash"))
                       & F.col("doc_id").eqNullSafe(F.col("source_id")))
    sets = stored(texts.select("set", "size", shingles(utf8(), shingle_words).alias("shingles"))
                  .dropDuplicates(["set"]), "sets")
    ordered = stored(prefixes(sets, threshold), "prefixes")
    linked = components(ordered.select(F.col("set").alias("id")), links(ordered, sets, threshold))
    named = (outlined.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("least"))
             .join(linked.withColumnRenamed("id", "set"), "set", "left")
             .select("set", "least", F.coalesce("component", "set").alias("component")))
    groups = named.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = named.join(groups, "component").select("set", "component_id")
    return (outlined.join(placed, "set", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of similar texts of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
