"""Order-dependent computations without one task per key.

Stream time, running totals and arrival-order snapshots are prefix
computations over an order (offsets within a topic partition, or time). A
plain window partitioned by the key would put a whole topic partition, or a
hot hashtag, into one task. These helpers split the order into fixed ranges:
a small per-range summary is scanned per key, and the fine-grained window
only ever runs inside one range, so no task holds more than one range of one
key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the offset ranges used for per-partition stream time: a task sees
# at most this many records of one partition.
OFFSET_RANGE = 1 << 16
# Width of the time ranges used for running counts (one second).
TIME_RANGE_MS = 1000


def prefix_max(df: DataFrame, keys: list[str], order: str, value: str,
               before: str = "prev_max", through: str | None = None,
               range_width: int = OFFSET_RANGE) -> DataFrame:
    """Add the largest ``value`` among rows earlier in ``order`` within ``keys``.

    ``before`` excludes the row itself (null for the first row of a key);
    ``through``, when given, includes it. ``order`` must be an integral column,
    unique within ``keys``.
    """
    rng = F.floor(F.col(order) / F.lit(range_width)).cast("bigint")
    with_rng = df.withColumn("_rng", rng)
    summary = with_rng.groupBy(*keys, "_rng").agg(F.max(value).alias("_rng_max"))
    w_rng = Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_rng", F.max("_rng_max").over(w_rng).alias("_earlier_max"))
    w_in = (Window.partitionBy(*keys, "_rng").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1))
    out = (with_rng.join(summary, [*keys, "_rng"], "left")
           .withColumn(before, F.greatest(F.col("_earlier_max"), F.max(value).over(w_in))))
    if through:
        out = out.withColumn(through, F.greatest(F.col(before), F.col(value)))
    return out.drop("_rng", "_earlier_max")


def running_count(df: DataFrame, keys: list[str], order: list[str], range_col: Column,
                  out: str = "count") -> DataFrame:
    """Add the 1-based position of each row among rows of its ``keys`` in ``order``.

    ``range_col`` must be non-decreasing in ``order`` (for example the first
    order column cut into fixed ranges); it bounds what one task ranks.
    """
    with_rng = df.withColumn("_rng", range_col)
    per_rng = with_rng.groupBy(*keys, "_rng").agg(F.count(F.lit(1)).alias("_n"))
    w_rng = Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    per_rng = per_rng.select(*keys, "_rng",
                             F.coalesce(F.sum("_n").over(w_rng), F.lit(0)).alias("_before"))
    w_in = Window.partitionBy(*keys, "_rng").orderBy(*order)
    return (with_rng.join(per_rng, [*keys, "_rng"])
            .withColumn(out, (F.col("_before") + F.row_number().over(w_in)).cast("bigint"))
            .drop("_rng", "_before"))


def index_ticks(ticks: DataFrame, scope: list[str], tick: str) -> DataFrame:
    """Number the distinct ticks of each scope 1, 2, ... in ``tick`` order.

    The input is one row per (scope, tick); its size is bounded by the number
    of distinct minutes in the data, not by the number of records.
    """
    w = Window.partitionBy(*scope).orderBy(tick)
    return ticks.withColumn("_k", F.row_number().over(w))


def carry_forward(steps: DataFrame, ticks: DataFrame, scope: list[str], key: str,
                  tick: str, value: str, first_value: str | None = None) -> DataFrame:
    """Expand per-key step values onto every later tick of the same scope.

    ``steps`` holds one row per (scope, key, tick) at which the key's value
    changed, with the value valid from that tick on (``first_value`` may give
    a different value at exactly that tick; null or 0 there emits nothing).
    ``ticks`` holds every tick of the scope. The result has one row per
    (scope, tick, key) from the key's first step on. Ticks are matched by
    equality only, so the work is proportional to the output. ``scope`` must
    name at least one column; a global expansion uses a constant column.
    """
    idx = index_ticks(ticks.select(*scope, tick).distinct(), scope, tick)
    last = idx.groupBy(*scope).agg(F.max("_k").alias("_k_last"))
    w = Window.partitionBy(*scope, key).orderBy(tick)
    s = (steps.join(idx, [*scope, tick])
         .withColumn("_k_next", F.lead("_k").over(w))
         .join(last, scope))
    hi = F.coalesce(F.col("_k_next") - 1, F.col("_k_last"))
    at_step = F.col(first_value) if first_value else F.col(value)
    first = s.select(*scope, key, F.col("_k"), at_step.alias(value))
    later = s.where(F.col("_k") < hi).select(
        *scope, key, F.explode(F.sequence(F.col("_k") + 1, hi)).alias("_k"), F.col(value))
    rows = first.unionByName(later).where(F.col(value).isNotNull() & (F.col(value) > 0))
    return rows.join(idx, [*scope, "_k"]).drop("_k")
