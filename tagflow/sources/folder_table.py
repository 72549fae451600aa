"""Keyed tables kept as committed parquet versions in a shared folder.

Without a transactional table format, a table that must be merged into
repeatedly is stored as whole versions ``v=<n>``; a version counts once
Spark's job commit has written its ``_SUCCESS`` marker. A merge reads the
newest committed version below its own number and writes its own, so
replaying the same step (same number) after a failure rewrites the same
result: merges are idempotent. Versions are never modified in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        jvm, p, fs = self._fs()
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(),
                                                                                 "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def has(self, version: int) -> bool:
        return version in self.versions()

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (below ``before`` when given), or None."""
        vs = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(self.version_path(vs[-1])) if vs else None

    def commit(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.version_path(version))


class PartitionedLog:
    """An append log of per-step outputs, one folder per step number.

    Rewriting a step overwrites its own folder only, so replays do not
    duplicate rows. Readers see every committed step.
    """

    def __init__(self, spark: SparkSession, path: str, column: str = "batch_id"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = column

    def write(self, df: DataFrame, step: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{self.column}={step}")

    def read(self, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path)


class MergedTable:
    """A keyed table that changes are merged into, in parts so that each merge rewrites few of them.

    Rows have the column ``part``, which must follow from their key. A merge writes the
    changed parts aside before it replaces them. One that failed halfway is finished from
    there when its batch is repeated, so changes count once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._hadoop_path(path))

    def read(self) -> DataFrame:
        if not self._exists(f"{self.path}/parts"):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/parts").select(self.schema.names)

    def merge(self, changes: DataFrame, fold: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Replace the parts that ``changes`` has rows of by ``fold(stored rows and changes)``."""
        # Two folders take turns, so that the last merge stays whole while the next is written.
        aside = f"{self.path}/aside-{batch_id % 2}"
        ready = f"{aside}/batch={batch_id}"
        if not (self._exists(f"{aside}/_SUCCESS") and self._exists(ready)):
            parts = [r.part for r in changes.select("part").distinct().toLocalIterator()]
            if not parts:
                return
            stored = self.read().where(F.col("part").isin(parts))
            merged = fold(stored.unionByName(changes.select(self.schema.names))).select(self.schema.names)
            (merged.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy("batch").parquet(aside))
        self._replace_parts(ready)

    def _replace_parts(self, ready: str) -> None:
        (self.spark.read.schema(self.schema).parquet(ready).hint("rebalance", "part").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{self.path}/parts"))
