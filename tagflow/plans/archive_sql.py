"""Reference SQL (DuckDB dialect) for the archive counts, used to test them.

Each constant states one query's result over views named after the tables;
the tests run it next to the Spark version and compare every row.
"""

ARCHIVE_OCCURRENCES_CTE = """
WITH rec AS (
  SELECT *, epoch_ms("timestamp") AS ts_ms
  FROM (SELECT DISTINCT ON (partition, "offset") * FROM tweet_archive)
), occ AS (
  SELECT partition, "offset", ts_ms, key_lang, lang, id, "user".id AS user_id, createdAt,
         unnest(hashtags) AS raw_tag, generate_subscripts(hashtags, 1) AS position
  FROM rec
), tags AS (
  SELECT *, lower(raw_tag) AS hashtag FROM occ WHERE raw_tag IS NOT NULL
)
"""

HASHTAGS_BY_LANG_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT partition, "offset", CAST(position AS INTEGER) AS position, ts_ms, key_lang AS lang, hashtag
FROM tags
"""

HASHTAG_COUNTS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT hashtag, count(*) AS "count" FROM tags GROUP BY 1
"""

PARTITION_COUNTS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT partition, hashtag, count(*) AS "count" FROM tags GROUP BY 1, 2
"""

HASHTAG_COUNTS_BY_LANG_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT lang, hashtag, count(*) AS "count" FROM tags GROUP BY 1, 2
"""

AUTHOR_HASHTAG_COUNTS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT user_id, hashtag, count(*) AS "count" FROM tags GROUP BY 1, 2
"""

HASHTAG_SPELLINGS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT hashtag, raw_tag AS spelling, count(*) AS "count",
       count(*) OVER (PARTITION BY hashtag) AS variants
FROM tags GROUP BY 1, 2
"""

DISTINCT_AUTHORS_PER_HASHTAG_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT hashtag, count(DISTINCT user_id) AS authors, count(DISTINCT id) AS statuses,
       count(*) AS occurrences
FROM tags GROUP BY 1
"""

HASHTAG_ENGAGEMENT_SQL = ARCHIVE_OCCURRENCES_CTE + """
, used AS (SELECT DISTINCT partition, "offset", hashtag FROM tags)
SELECT u.hashtag, count(*) AS records, sum(r.retweetCount) AS retweets,
       sum(r.favoriteCount) AS favorites, count(*) FILTER (WHERE r."user".verified) AS verified_records
FROM used u JOIN rec r USING (partition, "offset") GROUP BY 1
"""

HASHTAG_COUNTS_DEDUP_SQL = ARCHIVE_OCCURRENCES_CTE + """
, kept AS (
  SELECT partition, "offset" FROM (
    SELECT partition, "offset", row_number() OVER (
      PARTITION BY id ORDER BY "timestamp", partition, "offset") AS rn FROM rec) WHERE rn = 1
)
SELECT hashtag, count(*) AS "count" FROM tags JOIN kept USING (partition, "offset") GROUP BY 1
"""

WINDOWED_COUNTS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT ts_ms // 30000 * 30000 AS window_start_ms, hashtag, count(*) AS "count"
FROM tags GROUP BY 1, 2
"""

WINDOWED_COUNTS_BY_CREATED_AT_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT createdAt // 30000 * 30000 AS window_start_ms, hashtag, count(*) AS "count"
FROM tags GROUP BY 1, 2
"""

_CLOCK_CTE = """
, clocked AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY partition ORDER BY "offset") AS clock_ms FROM rec
)
"""

WINDOWED_COUNTS_GRACE_SQL = ARCHIVE_OCCURRENCES_CTE + _CLOCK_CTE + """
SELECT t.ts_ms // 30000 * 30000 AS window_start_ms, t.hashtag, count(*) AS "count"
FROM tags t JOIN clocked c USING (partition, "offset")
WHERE t.ts_ms // 30000 * 30000 + 30000 > c.clock_ms - 86370000
GROUP BY 1, 2
"""

LATE_RECORDS_SQL = ARCHIVE_OCCURRENCES_CTE + _CLOCK_CTE + """
SELECT partition, "offset", ts_ms, clock_ms, clock_ms - ts_ms AS lateness_ms,
       CAST(len(hashtags) AS INTEGER) AS occurrences
FROM clocked WHERE ts_ms // 30000 * 30000 + 30000 <= clock_ms - 86370000
"""

LATENESS_BY_PARTITION_SQL = ARCHIVE_OCCURRENCES_CTE + """
, lagged AS (
  SELECT partition, max(ts_ms) OVER (PARTITION BY partition ORDER BY "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts_ms AS lag FROM rec
), bucketed AS (
  SELECT partition, CASE WHEN lag IS NULL OR lag <= 0 THEN 'on_time'
                         WHEN lag < 60000 THEN '<1m' WHEN lag < 300000 THEN '1m-5m'
                         WHEN lag < 3600000 THEN '5m-1h' WHEN lag < 86400000 THEN '1h-24h'
                         ELSE '>=24h' END AS bucket,
         CASE WHEN lag > 0 THEN lag ELSE 0 END AS lag
  FROM lagged
)
SELECT partition, bucket, count(*) AS records, max(lag) AS max_lag_ms FROM bucketed GROUP BY 1, 2
"""

HASHTAG_SHARE_SQL = ARCHIVE_OCCURRENCES_CTE + """
, w AS (SELECT ts_ms // 30000 * 30000 AS window_start_ms, hashtag, count(*) AS "count"
        FROM tags GROUP BY 1, 2)
SELECT window_start_ms, hashtag, "count",
       CAST(sum("count") OVER (PARTITION BY window_start_ms) AS BIGINT) AS window_total,
       "count" / sum("count") OVER (PARTITION BY window_start_ms) AS share
FROM w
"""

WINDOW_VOLUME_SQL = ARCHIVE_OCCURRENCES_CTE + """
, r AS (
  SELECT ts_ms // 30000 * 30000 AS window_start_ms, count(*) AS records,
         count(*) FILTER (WHERE len(hashtags) > 0) AS tagged_records,
         CAST(sum(len(hashtags)) AS BIGINT) AS occurrences,
         count(DISTINCT "user".id) AS distinct_authors
  FROM rec GROUP BY 1
), t AS (
  SELECT ts_ms // 30000 * 30000 AS window_start_ms, count(DISTINCT hashtag) AS distinct_hashtags
  FROM tags GROUP BY 1
)
SELECT r.window_start_ms, records, tagged_records, occurrences,
       coalesce(distinct_hashtags, 0) AS distinct_hashtags, distinct_authors
FROM r LEFT JOIN t USING (window_start_ms)
"""

COUNT_CHANGELOG_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT partition, "offset", CAST(position AS INTEGER) AS position, hashtag,
       row_number() OVER (PARTITION BY hashtag ORDER BY ts_ms, partition, "offset", position)
         AS "count"
FROM tags
"""

COALESCED_CHANGELOG_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT flush_ms, hashtag,
       CAST(sum(n) OVER (PARTITION BY hashtag ORDER BY flush_ms) AS BIGINT) AS "count"
FROM (SELECT (ts_ms // 5000 + 1) * 5000 AS flush_ms, hashtag, count(*) AS n
      FROM tags GROUP BY 1, 2)
"""

CUMULATIVE_COUNTS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT window_start_ms, hashtag,
       CAST(sum(n) OVER (PARTITION BY hashtag ORDER BY window_start_ms) AS BIGINT) AS "count"
FROM (SELECT ts_ms // 30000 * 30000 AS window_start_ms, hashtag, count(*) AS n
      FROM tags GROUP BY 1, 2)
"""

ACCUMULATED_UPDATES_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT hashtag, CAST(sum(n * (n + 1) // 2) AS BIGINT) AS "count"
FROM (SELECT ts_ms // 30000 AS w, hashtag, count(*) AS n FROM tags GROUP BY 1, 2)
GROUP BY 1
"""

COUNT_SNAPSHOTS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT as_of_ms, hashtag, count(*) AS "count"
FROM (SELECT DISTINCT (ts_ms // 60000 + 1) * 60000 AS as_of_ms FROM rec) ticks
JOIN tags ON tags.ts_ms < ticks.as_of_ms
GROUP BY 1, 2
"""

PARTITION_SNAPSHOTS_SQL = ARCHIVE_OCCURRENCES_CTE + _CLOCK_CTE + """
, fires AS (
  SELECT partition, clock_ms // 60000 * 60000 AS tick_ms, min("offset") AS fire_offset
  FROM clocked GROUP BY 1, 2
)
SELECT f.partition, f.tick_ms, t.hashtag, count(*) AS "count"
FROM fires f JOIN tags t ON t.partition = f.partition AND t."offset" <= f.fire_offset
GROUP BY 1, 2, 3
"""

TOP_HASHTAGS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT window_start_ms, "rank", hashtag, "count" FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start_ms
                                    ORDER BY "count" DESC, hashtag) AS INTEGER) AS "rank"
  FROM (SELECT ts_ms // 60000 * 60000 AS window_start_ms, hashtag, count(*) AS "count"
        FROM tags GROUP BY 1, 2)) WHERE "rank" <= 10
"""

TOP_HASHTAGS_BY_LANG_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT lang, "rank", hashtag, "count" FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY lang ORDER BY "count" DESC, hashtag)
                 AS INTEGER) AS "rank"
  FROM (SELECT lang, hashtag, count(*) AS "count" FROM tags GROUP BY 1, 2)) WHERE "rank" <= 10
"""

TRENDING_NOW_SQL = ARCHIVE_OCCURRENCES_CTE + """
, now AS (SELECT max(ts_ms) AS now_ms FROM rec)
SELECT "rank", hashtag, "count", now_ms FROM (
  SELECT hashtag, "count", now_ms, CAST(row_number() OVER (ORDER BY "count" DESC, hashtag)
                                        AS INTEGER) AS "rank"
  FROM (SELECT hashtag, count(*) AS "count", any_value(now_ms) AS now_ms
        FROM tags, now WHERE ts_ms > now_ms - 300000 AND ts_ms <= now_ms GROUP BY 1))
WHERE "rank" <= 10
"""

RISING_HASHTAGS_SQL = ARCHIVE_OCCURRENCES_CTE + """
, m AS (SELECT ts_ms // 60000 * 60000 AS window_start_ms, hashtag, count(*) AS "count"
        FROM tags GROUP BY 1, 2)
, g AS (
  SELECT a.window_start_ms, a.hashtag, a."count", coalesce(b."count", 0) AS prev_count,
         a."count" - coalesce(b."count", 0) AS growth
  FROM m a LEFT JOIN m b ON b.hashtag = a.hashtag AND b.window_start_ms = a.window_start_ms - 60000
)
SELECT window_start_ms, "rank", hashtag, "count", prev_count, growth FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start_ms
                                    ORDER BY growth DESC, hashtag) AS INTEGER) AS "rank"
  FROM g WHERE growth > 0) WHERE "rank" <= 10
"""

HASHTAG_BURST_ALERTS_SQL = ARCHIVE_OCCURRENCES_CTE + """
, m AS (SELECT ts_ms // 60000 AS minute, hashtag, count(*) AS c FROM tags GROUP BY 1, 2)
, b AS (
  SELECT a.minute, a.hashtag, a.c,
         coalesce(sum(p.c), 0) / 10.0 AS baseline_mean,
         sqrt(greatest(coalesce(sum(p.c * p.c), 0) / 10.0 - pow(coalesce(sum(p.c), 0) / 10.0, 2),
                       0)) AS baseline_sd
  FROM m a LEFT JOIN m p ON p.hashtag = a.hashtag AND p.minute BETWEEN a.minute - 10 AND a.minute - 1
  GROUP BY 1, 2, 3
)
SELECT minute * 60000 AS window_start_ms, hashtag, c AS "count", baseline_mean, baseline_sd
FROM b WHERE c >= 5 AND c > baseline_mean + 3 * baseline_sd
"""

LANG_VOLUME_PER_MINUTE_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT ts_ms // 60000 * 60000 AS minute_ms, lang, count(*) AS records,
       count(*) FILTER (WHERE len(hashtags) > 0) AS tagged_records,
       count(*) FILTER (WHERE len(hashtags) > 0) / count(*) AS tagged_share
FROM rec GROUP BY 1, 2
"""

HOURLY_VOLUME_ROLLUP_SQL = ARCHIVE_OCCURRENCES_CTE + """
, r AS (
  SELECT ts_ms // 3600000 * 3600000 AS hour_ms, lang, count(*) AS records,
         count(*) FILTER (WHERE len(hashtags) > 0) AS tagged_records,
         CAST(sum(len(hashtags)) AS BIGINT) AS occurrences
  FROM rec GROUP BY 1, 2
), t AS (
  SELECT ts_ms // 3600000 * 3600000 AS hour_ms, lang, count(DISTINCT hashtag) AS d
  FROM tags GROUP BY 1, 2
), ta AS (
  SELECT ts_ms // 3600000 * 3600000 AS hour_ms, count(DISTINCT hashtag) AS d FROM tags GROUP BY 1
)
SELECT r.hour_ms, r.lang, records, tagged_records, occurrences, coalesce(t.d, 0) AS distinct_hashtags
FROM r LEFT JOIN t USING (hour_ms, lang)
UNION ALL
SELECT hour_ms, '*', CAST(sum(records) AS BIGINT), CAST(sum(tagged_records) AS BIGINT),
       CAST(sum(occurrences) AS BIGINT), coalesce(any_value(ta.d), 0)
FROM r LEFT JOIN ta USING (hour_ms) GROUP BY hour_ms
"""

HASHTAG_FIRST_LAST_SEEN_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT hashtag, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       arg_min(id, (ts_ms, partition, "offset")) AS first_status_id,
       arg_min(user_id, (ts_ms, partition, "offset")) AS first_author_id,
       count(DISTINCT ts_ms // 60000) AS active_minutes
FROM tags GROUP BY 1
"""

HASHTAG_PAIR_COUNTS_SQL = ARCHIVE_OCCURRENCES_CTE + """
, s AS (SELECT DISTINCT partition, "offset", hashtag FROM tags)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS records
FROM s a JOIN s b ON a.partition = b.partition AND a."offset" = b."offset" AND a.hashtag < b.hashtag
GROUP BY 1, 2
"""

HASHTAG_COUNTS_BY_KEY_LANG_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT key_lang AS lang, hashtag, count(*) AS "count" FROM tags GROUP BY 1, 2
"""

AUTHOR_ACTIVITY_WINDOWS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT ts_ms // 30000 * 30000 AS window_start_ms, "user".id AS user_id, count(*) AS records,
       CAST(sum(len(hashtags)) AS BIGINT) AS occurrences
FROM rec GROUP BY 1, 2
"""

HASHTAG_AUTHOR_DOMINANCE_SQL = ARCHIVE_OCCURRENCES_CTE + """
, per AS (SELECT hashtag, user_id, count(*) AS n FROM tags GROUP BY 1, 2)
SELECT hashtag, CAST(sum(n) AS BIGINT) AS "count", first(user_id ORDER BY n DESC, user_id) AS top_author,
       max(n) AS top_count, max(n) / sum(n) AS top_share
FROM per GROUP BY 1
"""

TREND_EPISODES_SQL = ARCHIVE_OCCURRENCES_CTE + """
, per AS (SELECT hashtag, ts_ms // 60000 AS minute, count(*) AS n FROM tags GROUP BY 1, 2)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY minute ORDER BY n DESC, hashtag) AS place FROM per
), top AS (SELECT * FROM ranked WHERE place <= 10)
, entered AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM top b WHERE b.hashtag = a.hashtag AND b.minute = a.minute - 1) AS first
  FROM top a
), stays AS (
  SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY hashtag ORDER BY minute) AS stay FROM entered
)
SELECT hashtag, min(minute) * 60000 AS start_ms, (max(minute) + 1) * 60000 AS end_ms,
       CAST(min(place) AS INTEGER) AS best_rank, CAST(sum(n) AS BIGINT) AS "count"
FROM stays GROUP BY hashtag, stay
"""
