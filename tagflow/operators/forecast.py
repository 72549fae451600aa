"""One-step forecasts of many short count series, with weights learned from the past only.

A count is predicted as a weighted sum of the counts before it. Weights are fitted by least
squares over all series together. Only the sums of products that this takes are
gathered, one row for each step in time, so any number of series can be fitted at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAGS = 10
# The counts before the predicted one are used as these means: first and last step back.
SPANS = [(1, 1), (2, 2), (3, 4), (5, 10)]
FEATURES = len(SPANS) + 1
RIDGE = 1e-3  # keeps the fit defined where a feature never varies


def lagged(counts: DataFrame, step: int) -> DataFrame:
    """(time, key, count, x) for each time at which ``key`` occurred in one of the steps before.

    ``counts`` has (time, key, n), with times that are multiples of ``step``; ``x`` holds
    the features that predict ``count``.
    """
    back = F.col("back")
    seen = counts.select("time", "key", "n", F.explode(F.sequence(F.lit(0), F.lit(LAGS))).alias("back")).withColumn(
        "time", F.col("time") + back * step)
    means = [F.sum(F.when(back.between(a, b), F.col("n")).otherwise(0)) / (b - a + 1) for a, b in SPANS]
    return (seen.groupBy("time", "key").agg(
        F.sum(F.when(back == 0, F.col("n")).otherwise(0)).alias("count"), F.max("back").alias("oldest"),
        F.array(*means, F.lit(1.0)).alias("x")).where("oldest > 0").drop("oldest"))


def _products(x: Column) -> list[Column]:
    return [F.sum(x[i] * x[j]) for i in range(FEATURES) for j in range(FEATURES)]


def learned_weights(rows: DataFrame, times: list[int], step: int, history: int) -> dict[int, list[float]]:
    """Weights for each of ``times``, fitted to the ``history`` steps before it."""
    x = F.col("x")
    sums = {r[0]: np.array(r[1:], float) for r in rows.groupBy("time").agg(
        *_products(x), *(F.sum(x[i] * F.col("count")) for i in range(FEATURES))).collect()}
    found = {}
    for time in times:
        past = [sums[t] for t in range(time - history * step, time, step) if t in sums]
        if not past:
            found[time] = [1 / len(SPANS)] * len(SPANS) + [0.0]
            continue
        total = np.sum(past, axis=0)
        square = total[:FEATURES ** 2].reshape(FEATURES, FEATURES)
        found[time] = np.linalg.solve(square + RIDGE * np.eye(FEATURES), total[FEATURES ** 2:]).tolist()
    return found


def forecast(counts: DataFrame, times: list[int], step: int, history: int = 60) -> DataFrame:
    """Predict the count of each key at each of ``times`` from what came before.

    Returns (time, key, predicted, count) for all keys that occurred in the last ten steps
    before the time, count being 0 where a key then stayed away. Predictions are never
    below 0, and those for the first time on record are plain means.
    """
    rows = lagged(counts, step)
    weights = learned_weights(rows, times, step, history)
    table = counts.sparkSession.createDataFrame(pa.table({
        "time": pa.array(weights, pa.int64()), "w": pa.array(weights.values(), pa.list_(pa.float64()))}))
    predicted = sum((F.col("x")[i] * F.col("w")[i] for i in range(FEATURES)), F.lit(0.0))
    return rows.join(F.broadcast(table), "time").select(
        "time", "key", F.greatest(predicted, F.lit(0.0)).alias("predicted"), "count")
