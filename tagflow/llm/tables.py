"""Column conventions shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.session import checkpoint_root

PACKAGE_FOLDER = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def utf8(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty, ready for Arrow batches."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def small_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python workers a few megabytes at a time.

    The default of ten thousand rows suits numbers; of long texts, every worker and
    its executor would each hold a large copy. Workers also get the folder that this
    package was imported from, so that a session on one machine finds it from anywhere.
    """
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_FOLDER not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, PACKAGE_FOLDER]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def fold(modulus: int, column: str = "doc_id") -> Column:
    """A stable fold number of a row: the CRC-32 of its id's text, modulo ``modulus``."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def stable_sample(rows: DataFrame, limit: int, column: str = "doc_id") -> DataFrame:
    """At most ``limit`` rows, the same ones on every run, chosen by a hash of the id."""
    return rows.orderBy(F.xxhash64(F.col(column), F.lit("sample")), column).limit(limit)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new table in the shared folder and read them back.

    Later steps then read the table, whatever executors are lost, and only its columns
    that they need.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
