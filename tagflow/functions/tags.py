"""Column functions for hashtags and time.

A hashtag is compared after lower-casing only: no trimming and no Unicode
normalisation, so composed and decomposed accents stay different tags.
Times are handled as epoch milliseconds (BIGINT) so that results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_tag(tag: Column) -> Column:
    """The counting key of a raw hashtag: its lower-case form."""
    return F.lower(tag)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (sub-millisecond digits dropped)."""
    return F.unix_millis(ts)


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms``."""
    ms = ms.cast("bigint")
    return ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))
