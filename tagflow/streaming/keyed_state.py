"""Counts kept in Spark's state store, for jobs that a streaming aggregate cannot express.

Keys carry a bucket of the hashtag's hash, so that a busy window or topic partition is
spread over several tasks. Rows arrive already counted for each hashtag.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Executors may not have this package installed: ship the code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WindowCounts(StatefulProcessor):
    """Hashtag counts of one window and bucket, dropped once the window is final.

    A row without a hashtag says that the window is final. Without ``limit``, every
    changed count is emitted; with it, only the highest counts of final windows.
    """

    OUTPUT = "window_start_ms bigint, hashtag string, count bigint"

    def __init__(self, limit: int | None = None):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getListState("counts", "hashtag string, count bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        counts = dict(self.counts.get())
        changed, final = set(), False
        for frame in rows:
            for hashtag, n in zip(frame["hashtag"], frame["n"]):
                if pd.isna(hashtag):
                    final = True
                else:
                    counts[hashtag] = counts.get(hashtag, 0) + int(n)
                    changed.add(hashtag)
        if final:
            self.counts.clear()
        elif changed:
            self.counts.put(list(counts.items()))
        if self.limit is None:
            out = [(tag, counts[tag]) for tag in changed]
        else:
            out = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:self.limit] if final else []
        yield pd.DataFrame({"window_start_ms": pd.Series([key[0]] * len(out), dtype="int64"),
                            "hashtag": pd.Series([tag for tag, _ in out], dtype="object"),
                            "count": pd.Series([n for _, n in out], dtype="int64")})

    def close(self) -> None:
        pass


class WindowTotals(StatefulProcessor):
    """The sum of all counts that a hashtag's windows have ever shown.

    Every occurrence shows its window's new count, so a window that grows from c by m
    adds m*c + m*(m+1)/2. Windows that are final are forgotten, their sum stays.
    """

    OUTPUT = "hashtag string, count bigint"

    def __init__(self, window_ms: int):
        self.window_ms = window_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total bigint")
        self.windows = handle.getListState("windows", "window_start_ms bigint, count bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        stored = self.total.get()
        total = stored[0] if stored else 0
        windows = dict(self.windows.get()) if stored else {}
        final_ms = None
        for frame in rows:
            for start, m, final in zip(frame["window_start_ms"], frame["n"], frame["final_ms"]):
                start, m = int(start), int(m)
                c = windows.get(start, 0)
                total += m * c + m * (m + 1) // 2
                windows[start] = c + m
                if not pd.isna(final):
                    final_ms = int(final) if final_ms is None else max(final_ms, int(final))
        self.total.update((total,))
        still_open = [w for w in windows.items() if final_ms is None or w[0] + self.window_ms > final_ms]
        if still_open:
            self.windows.put(still_open)
        else:
            self.windows.clear()
        yield pd.DataFrame({"hashtag": [key[0]], "count": [total]})

    def close(self) -> None:
        pass


class PartitionCounts(StatefulProcessor):
    """All hashtag counts of one topic partition and bucket, emitted whole at every tick.

    Rows with a hashtag add ``n`` at ``tick_ms``, before its snapshot or after it; a row
    without one asks for the snapshot. Only changed counts are written back.
    """

    OUTPUT = "partition int, tick_ms bigint, hashtag string, count bigint"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getMapState("counts", "hashtag string", "count bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        steps = pd.concat(list(rows))
        asks = steps["hashtag"].isna()
        if asks.any():
            counts = {tag[0]: n[0] for tag, n in self.counts.iterator()}
        else:
            stored = {tag: self.counts.getValue((tag,)) for tag in steps["hashtag"].unique()}
            counts = {tag: n[0] for tag, n in stored.items() if n}
        fired = set(steps.loc[asks, "tick_ms"])
        added = steps[~asks]
        by_tick = {k: g for k, g in added.groupby(["tick_ms", "after"])}

        def add(tick: int, after: bool) -> None:
            if (tick, after) in by_tick:
                group = by_tick[tick, after]
                for tag, n in zip(group["hashtag"], group["n"]):
                    counts[tag] = counts.get(tag, 0) + int(n)

        for tick in sorted(steps["tick_ms"].unique()):
            add(tick, False)
            if tick in fired and counts:
                yield pd.DataFrame({"partition": key[0], "tick_ms": tick, "hashtag": list(counts),
                                    "count": list(counts.values())})
            add(tick, True)
        for tag in added["hashtag"].unique():
            self.counts.updateValue((tag,), (counts[tag],))

    def close(self) -> None:
        pass
