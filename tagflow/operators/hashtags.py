"""Hashtag occurrences: one row per element of a tweet's hashtag list.

This is the extraction step every count shares: drop tweets with no tags,
flatten the list keeping repeats and order, and lower-case each tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.tags import normalize_tag


def occurrences(df: DataFrame, tags_col: str = "hashtags", keep: list[str] | None = None,
                with_position: bool = False, with_raw: bool = False) -> DataFrame:
    """One row per hashtag element of ``tags_col`` with the lower-cased ``hashtag``.

    ``keep`` lists the columns carried along (default: all but the list).
    ``position`` is the 1-based index in the list; ``raw_tag`` the element as stored.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != tags_col]
    exploded = df.select(*keep, F.posexplode(F.col(tags_col)).alias("pos0", "raw_tag"))
    out = [*keep]
    if with_position:
        out.append((F.col("pos0") + 1).cast("int").alias("position"))
    if with_raw:
        out.append(F.col("raw_tag"))
    out.append(normalize_tag(F.col("raw_tag")).alias("hashtag"))
    return exploded.where(F.col("raw_tag").isNotNull()).select(*out)
