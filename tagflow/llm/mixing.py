"""Mixing document sources to target weights over the course of a training run.

Every source has a schedule: its weight at the start and at the end, linear between.
The integral of the schedule sets how many words the source gives in all; the inverse
of its cumulative demand sets when each of them is due. Documents are dealt in a
random but repeatable order, whole passes first, and sorted by the time they are due.
Everything is built from column expressions; no task ever ranks a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.session import checkpoint_root
from tagflow.sources.tables import read_table

# Weight at the start and end of training, dealt in turn to the sources in order of
# their names; the means are 1, 2 and 3.
SCHEDULES = [(1.5, 0.5), (2.0, 2.0), (2.0, 4.0)]
MAX_PASSES = 3
# Documents of a source that one task puts in order.
CHUNK_ROWS = 1_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, schedules: list[tuple[float, float]] = SCHEDULES,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Share all words among the sources by weight, at most ``max_passes`` times each.

    ``sources`` has (source, source_size, n_docs), a row for each. What a source
    cannot give is shared again by weight among the others. Sorted by how soon they
    fill up, sources are full as long as their limit lies below the fair level of all
    from them on; the first other source's level holds for the rest. Adds (first,
    final, target).
    """
    def dealt(values: list[float]) -> Column:
        turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(values)
        return F.element_at(F.array(*map(F.lit, values)), turn + 1)

    limit = max_passes * F.col("source_size")
    rows = sources.select("*", dealt([float(a) for a, _ in schedules]).alias("first"),
                          dealt([float(b) for _, b in schedules]).alias("final"))
    rows = rows.withColumn("weight", (F.col("first") + F.col("final")) / 2)
    rows = rows.withColumn("fills_at", limit / F.col("weight"))
    up = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    earlier = up.rowsBetween(Window.unboundedPreceding, -1)
    later = up.rowsBetween(0, Window.unboundedFollowing)
    every = up.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("level", (F.sum("source_size").over(every)
                                     - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
                           / F.sum("weight").over(later))
    fair = F.first(F.when(F.col("fills_at") > F.col("level"), F.col("level")),
                   ignorenulls=True).over(every)
    return (rows.withColumn("fair", fair)
            .withColumn("target", F.coalesce(F.least(limit, F.col("weight") * F.col("fair")), limit)
                        .cast("double"))
            .drop("weight", "fills_at", "level", "fair"))


def due(words: Column, target: Column, first: Column, final: Column) -> Column:
    """When a source has given ``words`` of its ``target``, as a share of the training run."""
    area = F.try_divide(words, target) * (first + final) / 2
    # Rounding must not take the root of a falling schedule below zero at its end.
    root = first + F.sqrt(F.greatest(first * first + 2 * (final - first) * area, F.lit(0.0)))
    return F.when(area > 0, F.try_divide(2 * area, root)).otherwise(0.0)


def plan_mix(docs: DataFrame, schedules: list[tuple[float, float]] = SCHEDULES,
             max_passes: int = MAX_PASSES) -> DataFrame:
    """How many words the mix takes of each document, and when.

    Returns (doc_id, source, size, source_size, target, taken, copies), one row per
    input row; ``copies`` is an array of (position, words), one for each time the
    document is due, with ``position`` from 0 to 1. Only the last document that a
    source gives may count with part of its words. Null and empty texts have size 0
    and are never due; a null source is a source of its own, the last one.
    """
    checkpoint_root(docs.sparkSession)
    luck = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / float(1 << 53)
    sized = docs.select(
        "doc_id", "source", luck.alias("luck"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.checkpoint()
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                    F.count("*").alias("n_docs")), schedules, max_passes)
    sources = sources.checkpoint()
    # The luck of the draw cuts each source into chunks of bounded size, in order.
    chunked = (sized.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
               .drop("s").withColumn("chunk", F.floor(
                   F.col("luck") * F.ceil(F.col("n_docs") / CHUNK_ROWS))))
    by_source = (Window.partitionBy("source").orderBy("chunk")
                 .rowsBetween(Window.unboundedPreceding, -1))
    before = (chunked.groupBy("source", "chunk").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("s"), F.col("chunk").alias("c"),
                      F.coalesce(F.sum("words").over(by_source), F.lit(0)).alias("earlier")))
    within = (Window.partitionBy("source", "chunk").orderBy("luck", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = chunked.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = (placed.join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
              .withColumn("start", F.col("earlier") + F.col("inside")))
    words = F.round("target").cast("long")
    # In pass p the source's stream of words stands at p times its size plus ``start``.
    passes = F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda p: F.struct(
        due(p * F.col("source_size") + F.col("start"), F.col("target"), F.col("first"),
            F.col("final")).alias("position"),
        F.greatest(F.lit(0), F.least(F.col("size"), words - p * F.col("source_size")
                                     - F.col("start"))).alias("words")))
    copies = F.filter(passes, lambda c: c["words"] > 0)
    return (placed.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["words"]).alias("taken"),
        "copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, in the order in which they are first due."""
    plan = plan_mix(read_table(spark, tables_dir, "documents"))
    first = F.try_element_at("copies", F.lit(1))["position"]
    return (plan.select("doc_id", "size", "source_size", "target", "taken", first.alias("first_due"))
            .orderBy(F.asc_nulls_last("first_due"), "doc_id"))


def mix(docs: DataFrame) -> DataFrame:
    """The documents as training meets them: a row for each time one is due, in order.

    Adds ``position`` and ``words``, the number of leading words that count. Documents
    that the mix does not take are left out. Other columns stay; input columns named
    ``position`` or ``words`` are replaced. Rows without doc_id cannot be dealt again
    and are left out too.
    """
    plan = (plan_mix(docs).where("doc_id is not null").dropDuplicates(["doc_id"])
            .select("doc_id", F.explode("copies").alias("copy"))
            .select("doc_id", "copy.position", "copy.words"))
    kept = docs.drop("position", "words")
    return kept.join(plan, "doc_id").select(*kept.columns, "position", "words").orderBy("position", "doc_id")
