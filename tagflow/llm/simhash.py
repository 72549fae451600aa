"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint holds, for each of 64 bits, the majority vote of the
hashes of its word shingles. Two documents are linked when their fingerprints
differ in few bits. Comparing all pairs is avoided by cutting the fingerprint
into segments: if the whole differs in at most ``d`` bits, some segment differs
in at most ``d / segments``. Every fingerprint is filed under its segment values,
and looked up under every value in a small Hamming ball around each of them;
the complete distance of each match is then verified.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagflow.llm.tables import small_batches, utf8
from tagflow.operators.graph import components
from tagflow.session import checkpoint_root
from tagflow.sources.tables import read_table

HASH_SEED = 42
VOTES_AT_ONCE = 1 << 16
# Segment values shared by more fingerprints than this are linked through common
# neighbours instead of pair by pair; see ``_dense_links``.
DENSE_BUCKET = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 when it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = [xxh64_intdigest(joined[a:b - 1], HASH_SEED)
              for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTES_AT_ONCE):
        part = np.array(hashes[at:at + VOTES_AT_ONCE], ">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return prints(text)


def ball(width: int, radius: int, shift: int = 0) -> list[int]:
    """All masks of ``width`` bits from ``shift`` on with at most ``radius`` set, signed."""
    masks = [sum(1 << (b + shift) for b in bits)
             for r in range(radius + 1) for bits in combinations(range(width), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _shifted(masks: Column, value: Column, segments: int, segment: int) -> Column:
    return F.transform(masks, lambda m: value.bitwiseXOR(m) * segments + segment)


def hamming_links(prints: DataFrame, max_bits: int, segments: int,
                  dense_bucket: int = DENSE_BUCKET) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has (id, fp) with distinct ``fp``. Of two values one bit apart,
    exactly one has an even number of set bits, so only even values look up odd
    distances. Every pair in range is linked, directly or, inside very full
    buckets, through a chain of such pairs.
    """
    whole, rest = divmod(max_bits, segments)
    filed, probes, shift = [], [], 0
    for k in range(segments):
        width = 64 // segments + (k < 64 % segments)
        # The segments beyond the remainder need one bit less: were each of them at
        # its own limit plus one, the total would exceed ``max_bits``.
        radius = whole if k <= rest else whole - 1
        value = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))
        shift += width

        filed.append(value * segments + k)
        if radius >= 0:
            masks = ball(width, radius)
            even = [m for m in masks if m.bit_count() % 2 == 0]
            near = F.when(F.bit_count(value) % 2 == 0, _longs(masks)).otherwise(_longs(even))
            probes.append(_shifted(near, value, segments, k))
    table = prints.select(F.col("id").alias("b"), F.col("fp").alias("fp_b"),
                          F.explode(F.array(*filed)).alias("key"))
    lookup = prints.select(F.col("id").alias("a"), F.col("fp").alias("fp_a"),
                           F.explode(F.concat(*probes)).alias("key"))
    checkpoint_root(prints.sparkSession)
    dense = table.groupBy("key").count().where(F.col("count") > dense_bucket).select("key")
    dense = dense.checkpoint()
    distance = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b")))
    if dense.isEmpty():
        return (lookup.join(table, "key").where(distance.between(1, max_bits)).select("a", "b"))
    crowded = (lookup.join(dense, "key").select(F.col("a").alias("id"), F.col("fp_a").alias("fp"))
               .union(table.join(dense, "key").select("b", "fp_b")).distinct())
    sparse = (lookup.join(table.join(dense, "key", "left_anti"), "key")
              .where(distance.between(1, max_bits)).select("a", "b"))
    return sparse.union(_dense_links(crowded, max_bits))


def _dense_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link crowded fingerprints through the points between them, in linear work.

    Two fingerprints are in range exactly if some 64-bit point lies within half
    the distance (rounded up) of one and half (rounded down) of the other. Each
    emits the points around it; all that meet at a point link to the smallest id
    in its inner circle. A point gathers at most one ball of fingerprints.
    """
    inner = max_bits // 2
    outer = ball(64, max_bits - inner)
    met = (prints.select("id", "fp", F.explode(_longs(outer)).alias("mask"))
           .groupBy(F.col("fp").bitwiseXOR(F.col("mask")).alias("point"))
           .agg(F.min(F.when(F.bit_count("mask") <= inner, F.col("id"))).alias("a"),
                F.collect_list("id").alias("ids")))
    return (met.where(F.col("a").isNotNull() & (F.size("ids") > 1))
            .select("a", F.explode("ids").alias("b")).where("a <> b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    segments: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked within ``max_bits`` differing bits.

    Returns (doc_id, fp, component_id), one row per input row; ``component_id``
    is the smallest doc_id reachable over links. Texts of fewer words than a
    shingle hash as a whole; null, empty and blank texts have fingerprint 0 and
    form a group like any other. A row without doc_id takes its group's id,
    which is null only if no row of the group has one.
    """
    small_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint_column(utf8(), shingle_words).alias("fp"))
    prints = prints.checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("id")).checkpoint()
    named = distinct.where(F.col("id").isNotNull())
    links = hamming_links(named, max_bits, segments)
    groups = components(named.select("id"), links)
    member = distinct.join(groups, "id", "left").select("fp", F.col("component").alias("component_id"))
    return prints.join(member, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Drop every document that has a near duplicate with a smaller doc_id in its group.

    Rows without doc_id stay. All columns are kept as they are.
    """
    found = near_duplicates(docs)
    return docs.join(found.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id",
                     "left_anti").select(docs.columns)
