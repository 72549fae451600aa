"""Top-k rankings.

Ranks are positions by count descending, ties broken by hashtag in code
point order (Spark compares strings by their UTF-8 bytes, which orders code
points the same way). A ``row_number`` filtered to the limit lets Spark keep
only the top rows of each group before the shuffle (a group-limit node).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, groups: list[str], limit: int, score: str = "count",
          tie: str = "hashtag") -> DataFrame:
    """Keep the ``limit`` best rows per group, adding a 1-based ``rank``."""
    w = Window.partitionBy(*groups).orderBy(F.desc(score), F.asc(tie))
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= limit))


def top_n_global(df: DataFrame, limit: int, order: list) -> DataFrame:
    """Keep the ``limit`` best rows overall by ``order``, adding a 1-based ``rank``.

    Each partition keeps its own best rows first, so only a few rows per
    partition reach the final single-partition ranking.
    """
    w = Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= limit)
