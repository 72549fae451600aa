"""Reference SQL (DuckDB dialect) for the merged tables' final contents."""

from tagflow.plans.archive_sql import ARCHIVE_OCCURRENCES_CTE

DEDUP_TWEETS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT id, arg_min(partition, ("timestamp", partition, "offset")) AS partition,
       arg_min("offset", ("timestamp", partition, "offset")) AS "offset",
       arg_min(ts_ms, ("timestamp", partition, "offset")) AS ts_ms,
       count(*) AS copies, arg_min(hashtags, ("timestamp", partition, "offset")) AS hashtags
FROM rec GROUP BY 1
"""

LATEST_AUTHOR_PROFILES_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT "user".id AS user_id,
       arg_max("user", ("timestamp", partition, "offset")).name AS name,
       arg_max("user", ("timestamp", partition, "offset")).screenName AS screenName,
       arg_max("user", ("timestamp", partition, "offset")).location AS location,
       arg_max("user", ("timestamp", partition, "offset")).protected AS protected,
       arg_max("user", ("timestamp", partition, "offset")).verified AS verified,
       arg_max("user", ("timestamp", partition, "offset")).followersCount AS followersCount,
       arg_max("user", ("timestamp", partition, "offset")).listedCount AS listedCount,
       arg_max("user", ("timestamp", partition, "offset")).favouritesCount AS favouritesCount,
       arg_max("user", ("timestamp", partition, "offset")).statusesCount AS statusesCount,
       arg_max("user", ("timestamp", partition, "offset")).createdAt AS createdAt,
       arg_max("user", ("timestamp", partition, "offset")).profileImageUrl AS profileImageUrl,
       count(*) AS tweets, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM rec GROUP BY 1
"""

HOURLY_INCREMENTAL_TOTALS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT hashtag, count(*) AS "count", max(ts_ms // 3600000 * 3600000) AS last_hour_ms
FROM tags GROUP BY 1
"""
