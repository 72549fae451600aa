"""Reading the landed tables.

Every reader takes the folder that holds the tables; nothing here names a
particular data set. The archive of typed tweets may hold exact copies of a
record (a sink redelivering a batch), so the readers for archive records drop
them by topic position before anything is counted, projecting the columns a
query needs first so that the shuffle carries only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.tags import epoch_ms

RECORD_KEY = ["partition", "offset"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def archive_records(spark: SparkSession, base: str, *cols: str | Column) -> DataFrame:
    """Distinct archive records by (partition, offset), with ``ts_ms`` and the given columns.

    Rows sharing a topic position are copies of one record and count once;
    a status sent twice at two positions stays two records.
    """
    df = read_table(spark, base, "tweet_archive")
    return distinct_records(df, *cols)


def distinct_records(df: DataFrame, *cols: str | Column) -> DataFrame:
    wanted = [F.col(c) if isinstance(c, str) else c for c in cols]
    projected = df.select(F.col("partition"), F.col("offset"),
                          epoch_ms(F.col("timestamp")).alias("ts_ms"), *wanted)
    return projected.dropDuplicates(RECORD_KEY)


def read_registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "schema_registry")
