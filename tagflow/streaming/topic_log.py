"""Topics and logs that streaming jobs append to, kept as folders.

Each micro-batch is written aside and becomes visible by renaming its folder to
a name made of its batch number. A batch that is replayed after a failure finds
that name taken and changes nothing, so readers see every batch exactly once.
The rename is atomic on HDFS and local disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.sources.folder_table import VersionedTable
from tagflow.streaming.outcomes import OutcomeLog


class BatchLog:
    """Rows appended once for each batch; other streams may read them as they arrive."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.records = f"{self.path}/records"
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._hadoop_path(self.records))

    def _visible(self, batch_id: int):
        return self._hadoop_path(f"{self.records}/batch-{batch_id:012d}")

    def has(self, batch_id: int) -> bool:
        return self._fs.exists(self._visible(batch_id))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            return
        aside = f"{self.path}/unfinished/batch-{batch_id:012d}"
        rows.write.mode("overwrite").parquet(aside)
        if not self._fs.rename(self._hadoop_path(aside), self._visible(batch_id)):
            raise OSError(f"cannot publish batch {batch_id} of {self.path}")

    def read(self) -> DataFrame | None:
        """All batches so far, or None before the first."""
        if not self._fs.listStatus(self._hadoop_path(self.records)):
            return None
        return self.spark.read.option("recursiveFileLookup", "true").parquet(self.records)


class Topic(BatchLog):
    """A topic of envelope records: key, value, topic, partition, offset and timestamp.

    Equal keys share a partition. Offsets count up from 0 in each partition, without
    gaps. Columns beyond key, value and timestamp are kept beside the envelope, as
    record headers would be. With ``outcomes``, every write is reported there.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = 4, outcomes: OutcomeLog | None = None):
        super().__init__(spark, path)
        self.outcomes = outcomes
        self.name = self.path.rsplit("/", 1)[-1]
        self.partitions = partitions
        self.next_offsets = VersionedTable(spark, f"{self.path}/next_offsets")

    def publish(self, rows: DataFrame, batch_id: int, order: list[str]) -> None:
        """Append ``rows``, placed in each partition by the columns ``order``."""
        if not self.outcomes:
            return self._publish(rows, batch_id, order)
        try:
            self._publish(rows, batch_id, order)
        except Exception as error:
            self.outcomes.failed(self.name, batch_id, error)
            raise
        written = self.spark.read.schema("partition int, offset bigint").parquet(str(self._visible(batch_id)))
        self.outcomes.written(self.name, batch_id, written)

    def _publish(self, rows: DataFrame, batch_id: int, order: list[str]) -> None:
        """Number the rows of each partition and make them visible.

        Rows are sorted in ranges over many tasks, so that a partition with a hot key
        is never numbered by one task: only the sizes of the ranges are added up.
        """
        if self.has(batch_id):
            return
        if "timestamp" not in rows.columns:
            rows = rows.withColumn("timestamp", F.current_timestamp())
        aside = f"{self.path}/sorted/batch-{batch_id:012d}"
        rows.persist()  # finding the ranges reads the rows once more
        (rows.withColumn("topic", F.lit(self.name))
         .withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(self.partitions)).cast("int"))
         .repartitionByRange("partition", *order).sortWithinPartitions("partition", *order)
         .withColumn("_row", F.monotonically_increasing_id()).write.mode("overwrite").parquet(aside))
        rows.unpersist()
        # The upper bits of a row number name the task that wrote the row.
        placed = self.spark.read.parquet(aside).withColumn("_range", F.shiftright("_row", 33))
        earlier = Window.partitionBy("partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = placed.groupBy("partition", "_range").agg(F.min("_row").alias("_first"),
                                                           F.count(F.lit(1)).alias("_size"))
        before = self.next_offsets.read(before=batch_id)
        if before is None:
            before = self.spark.createDataFrame([], "partition int, next_offset bigint")
        starts = ranges.join(before, "partition", "left").select(
            "partition", "_range", "_first", "_size",
            (F.coalesce("next_offset", F.lit(0)) + F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
            .alias("_start"))
        ends = starts.select("partition", (F.col("_start") + F.col("_size")).alias("next_offset"))
        self.next_offsets.commit(before.unionByName(ends).groupBy("partition").agg(
            F.max("next_offset").alias("next_offset")).coalesce(1), batch_id)
        # There are at most as many ranges as tasks and partitions together.
        numbered = placed.join(F.broadcast(starts), ["partition", "_range"]).withColumn(
            "offset", F.col("_start") + F.col("_row") - F.col("_first"))
        self.append(numbered.drop("_row", "_range", "_first", "_size", "_start"), batch_id)
