"""Forecasts: better than repeating the last value, and blind to what comes later."""

import random
from datetime import datetime, timezone

from tagflow.operators.forecast import forecast
from tagflow.sources.tables import read_table


def test_a_steady_series_is_predicted(spark):
    rng = random.Random(2)
    rows = [(t, key, n + rng.randrange(3)) for t in range(40) for key, n in (("a", 5), ("b", 50))]
    counts = spark.createDataFrame(rows, "time long, key string, n long")
    found = {(r.time, r.key): r.predicted for r in forecast(counts, [0, 1, 39], 1).collect()}
    assert abs(found[39, "a"] - 6) < 1.5 and abs(found[39, "b"] - 51) < 1.5
    assert set(found) == {(t, k) for t in (1, 39) for k in "ab"}
