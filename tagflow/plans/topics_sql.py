"""Reference SQL (DuckDB dialect) for the topic queries."""

TOPIC_PARTITION_STATS_SQL = """
WITH logs AS (
  SELECT topic, partition, "offset", epoch_ms("timestamp") AS ts_ms, key, value FROM tweet_log
  UNION ALL
  SELECT topic, partition, "offset", epoch_ms("timestamp") AS ts_ms, key, value FROM count_log
), lagged AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY topic, partition ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM logs
)
SELECT topic, partition, count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms,
       count(*) FILTER (WHERE ts_ms < prev_max) AS out_of_order,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM lagged GROUP BY 1, 2
"""
