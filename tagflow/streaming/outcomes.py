"""What became of every write, as a producer's callback would tell it."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

OUTCOME_SCHEMA = """topic string, batch_id bigint, partition int, records bigint, first_offset bigint,
  last_offset bigint, error string, at timestamp"""


class OutcomeLog:
    """One row for each topic partition that a batch was written to, or one with the error of a failed write.

    A batch that is written again after a failure is reported again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def written(self, topic: str, batch_id: int, records: DataFrame) -> None:
        places = records.groupBy("partition").agg(
            F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
        self._add(places.withColumns({"topic": F.lit(topic), "batch_id": F.lit(batch_id), "at": F.current_timestamp()}))

    def failed(self, topic: str, batch_id: int, error: Exception) -> None:
        row = {"topic": topic, "batch_id": batch_id, "records": 0, "error": f"{type(error).__name__}: {error}",
               "at": datetime.now(timezone.utc)}
        self._add(self.spark.createDataFrame([row], OUTCOME_SCHEMA))

    def _add(self, rows: DataFrame) -> None:
        empty = self.spark.createDataFrame([], OUTCOME_SCHEMA)
        empty.unionByName(rows, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(OUTCOME_SCHEMA).parquet(self.path)


class QueryReports(StreamingQueryListener):
    """Tells ``report`` about each finished batch of any query, and why a query failed.

    Register it with ``spark.streams.addListener``. A batch comes with its number of input
    rows and with the metrics that its stream observes.
    """

    def __init__(self, report: Callable[[dict], None]):
        self.report = report
        self.names: dict[str, str] = {}

    def onQueryStarted(self, event) -> None:
        self.names[str(event.id)] = event.name

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        observed = {name: row.asDict() for name, row in progress.observedMetrics.items()}
        self.report({"query": progress.name, "batch_id": progress.batchId, "rows": progress.numInputRows,
                     "observed": observed})

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.exception:
            self.report({"query": self.names.get(str(event.id)), "error": event.exception})
