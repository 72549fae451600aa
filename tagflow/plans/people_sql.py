"""Reference SQL (DuckDB dialect) for the author, mention and reply queries."""

from tagflow.plans.archive_sql import ARCHIVE_OCCURRENCES_CTE

TOP_AUTHORS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT "rank", user_id, records, tagged_records FROM (
  SELECT "user".id AS user_id, count(*) AS records,
         count(*) FILTER (WHERE len(hashtags) > 0) AS tagged_records,
         CAST(row_number() OVER (ORDER BY count(*) DESC, "user".id) AS INTEGER) AS "rank"
  FROM rec GROUP BY 1) WHERE "rank" <= 100
"""

TWEET_MENTIONS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT partition, "offset", CAST(position AS INTEGER) AS position, id AS status_id,
       "user".id AS author_id, m.id AS mentioned_id, m.screenName AS screen_name, m.name AS name
FROM (SELECT *, unnest(mentions) AS m, generate_subscripts(mentions, 1) AS position FROM rec)
"""

_MENTIONS_CTE = """
, men AS (SELECT "user".id AS author_id, unnest(mentions).id AS mentioned_id FROM rec)
"""

MENTION_COUNTS_SQL = ARCHIVE_OCCURRENCES_CTE + _MENTIONS_CTE + """
SELECT mentioned_id, count(*) AS mentions, count(DISTINCT author_id) AS distinct_authors,
       count(*) FILTER (WHERE author_id = mentioned_id) AS self_mentions
FROM men GROUP BY 1
"""

MUTUAL_MENTIONS_SQL = ARCHIVE_OCCURRENCES_CTE + _MENTIONS_CTE + """
, w AS (SELECT author_id AS src, mentioned_id AS dst, count(*) AS n FROM men
        WHERE author_id <> mentioned_id GROUP BY 1, 2)
SELECT f.src AS user_a, f.dst AS user_b, f.n AS a_to_b, b.n AS b_to_a
FROM w f JOIN w b ON f.src = b.dst AND f.dst = b.src WHERE f.src < f.dst
"""

REPLY_COUNTS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT inReplyToStatusId AS status_id, count(*) AS replies,
       count(DISTINCT "user".id) AS distinct_repliers,
       inReplyToStatusId IN (SELECT id FROM rec) AS parent_present
FROM rec WHERE inReplyToStatusId <> -1 GROUP BY 1
"""

KEY_LANG_CHECK_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT partition, "offset", id, lang, key_lang,
       CASE WHEN key_lang IS NULL THEN 'keyless' ELSE 'mismatch' END AS issue
FROM rec WHERE key_lang IS NULL OR key_lang <> lang
"""

REPEATED_TEXTS_SQL = ARCHIVE_OCCURRENCES_CTE + """
SELECT text, count(DISTINCT id) AS statuses, count(DISTINCT "user".id) AS authors,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM rec GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

REPLY_CHAIN_DEPTH_SQL = """
WITH RECURSIVE s AS (
  SELECT id, min(inReplyToStatusId) AS reply_to FROM tweet_archive GROUP BY 1
), p AS (
  SELECT s.id, CASE WHEN s.reply_to IN (SELECT id FROM s) AND s.reply_to <> s.id
                    THEN s.reply_to END AS parent
  FROM s
), walk AS (
  SELECT id, id AS node, 0 AS depth FROM p
  UNION ALL
  SELECT w.id, p.parent, w.depth + 1 FROM walk w JOIN p ON p.id = w.node
  WHERE p.parent IS NOT NULL
)
SELECT id, CAST(max(depth) AS INTEGER) AS depth, arg_max(node, depth) AS root_id
FROM walk GROUP BY 1
"""

FOLLOWER_GROWTH_SQL = """
SELECT "user".id AS user_id,
       first("user".followersCount ORDER BY "timestamp", partition, "offset") AS first_followers,
       last("user".followersCount ORDER BY "timestamp", partition, "offset") AS last_followers,
       CAST(last_followers AS BIGINT) - first_followers AS growth
FROM tweet_archive GROUP BY 1
"""

HASHTAG_SPREADERS_SQL = """
WITH uses AS (
  SELECT "user".id AS author, "timestamp" AS used, unnest(hashtags) AS tag FROM tweet_archive
), first AS (
  SELECT author, lower(tag) AS tag, min(used) AS used FROM uses WHERE tag IS NOT NULL GROUP BY 1, 2
), talks AS (
  SELECT DISTINCT author, m.id AS source FROM (SELECT "user".id AS author, unnest(mentions) AS m FROM tweet_archive)
  WHERE m.id <> author
)
SELECT b.author AS user_id, count(*) AS adoptions, count(DISTINCT a.author) AS adopters,
       count(DISTINCT a.tag) AS hashtags
FROM first a JOIN talks t ON t.author = a.author JOIN first b ON b.author = t.source AND b.tag = a.tag AND b.used < a.used
GROUP BY 1
"""
