"""Reference SQL (DuckDB dialect) stating what some jobs return, over the tables as views.

The test suite runs these in DuckDB and compares them with the Spark jobs. Only jobs whose
result plain SQL can state exactly are listed; the character classes are the ones the Spark
expressions use.
"""

from __future__ import annotations

from postlens.functions.text import PIECE_PATTERN, TAG_PATTERN, URL_PATTERN, WS, _clean_keep_class

CURRENT_ROWS = """
  SELECT * FROM tweets
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY ingested_at DESC) = 1
"""

UTC_DAY = "CAST(timezone('UTC', created_at) AS DATE)"

RAW_LENGTH_PROFILE = """
SELECT count(length(tweet))::BIGINT AS texts,
       coalesce(sum(length(tweet)), 0)::BIGINT AS total_length,
       avg(length(tweet)) AS mean_length,
       stddev_pop(length(tweet)) AS stddev_length,
       max(length(tweet))::BIGINT AS max_length,
       min(length(tweet))::BIGINT AS min_length
FROM tweets
"""

STRIP_URLS = f"""
SELECT tweet_id, tweet, regexp_replace(tweet, 'http[^{WS}]+', '', 'g') AS text FROM ({CURRENT_ROWS})
"""

STRIP_HTML = f"""
SELECT tweet_id, tweet, regexp_replace(tweet, '<[^>\\n]*>', '', 'g') AS text FROM ({CURRENT_ROWS})
"""

STRIP_SPECIAL = f"""
SELECT tweet_id, tweet, regexp_replace(tweet, '[^A-Za-z0-9{WS}]', '', 'g') AS text FROM ({CURRENT_ROWS})
"""

TO_DAY_EXPR = (
    "CAST(try_strptime(nullif(regexp_extract(trim(date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:$|[ T])', 1), ''), "
    "'%Y-%m-%d') AS DATE)"
)

TO_DAY = f"""
SELECT tweet_id, date, {TO_DAY_EXPR} AS day
FROM ({CURRENT_ROWS})
"""

DAILY_POST_VOLUME = f"""
WITH cur AS ({CURRENT_ROWS}),
per AS (
  SELECT {UTC_DAY} AS day, account, count(*) AS n, count(retweet_of) AS reposts,
         count(*) FILTER (WHERE tweet IS NULL) AS null_texts
  FROM cur GROUP BY ALL)
SELECT day, sum(n)::BIGINT AS posts, count(*)::BIGINT AS accounts, sum(reposts)::BIGINT AS reposts,
       sum(null_texts)::BIGINT AS null_texts, max(n) / sum(n) AS hot_share
FROM per GROUP BY day
"""

LATE_ARRIVALS = f"""
WITH firsts AS (
  SELECT * FROM tweets
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY ingested_at) = 1),
d AS (
  SELECT {UTC_DAY} AS day, epoch_us(ingested_at) - epoch_us(created_at) AS us FROM firsts),
r AS (
  SELECT day, us, floor(us / 1000000)::BIGINT AS s,
         row_number() OVER (PARTITION BY day ORDER BY us) AS rn,
         count(*) OVER (PARTITION BY day) AS n
  FROM d)
SELECT day, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE us > 3600::BIGINT * 1000000)::BIGINT AS late_1h,
       count(*) FILTER (WHERE us > 48::BIGINT * 3600 * 1000000)::BIGINT AS late_48h,
       count(*) FILTER (WHERE us > 7::BIGINT * 24 * 3600 * 1000000)::BIGINT AS late_7d,
       max(s)::BIGINT AS max_delay_s,
       max(s) FILTER (WHERE rn = (99 * n + 99) // 100)::BIGINT AS p99_delay_s
FROM r GROUP BY day
"""

CONTRACTIONS = "(SELECT map(list(form), list(expansion)) AS cmap FROM contraction_map)"

# Lower-case, then replace each word piece found in the contraction map (curly apostrophe read as straight).
_SQL_PIECES = PIECE_PATTERN.replace("'", "''")
EXPANDED = (
    "CASE WHEN tweet IS NULL THEN NULL ELSE array_to_string(list_transform("
    f"regexp_extract_all(lower(tweet), '{_SQL_PIECES}'), "
    "lambda p: coalesce(m.cmap[replace(p, '’', '''')], p)), '') END"
)

# The seven cleaning steps: expansion, links, tags, then everything but ASCII letters, digits and
# the whitespace characters that survive decomposition.
CLEAN = (
    f"regexp_replace(regexp_replace(regexp_replace({EXPANDED}, '{URL_PATTERN}', '', 'g'), "
    f"'{TAG_PATTERN}', '', 'g'), '[^{_clean_keep_class()}]', '', 'g')"
)

EXPAND_CONTRACTIONS = f"""
SELECT tweet_id, tweet, {EXPANDED} AS text FROM ({CURRENT_ROWS}) AS cur, {CONTRACTIONS} AS m
"""

PREPARE_TEXT = f"""
SELECT tweet_id, lower(coalesce({CLEAN}, '')) AS doc FROM ({CURRENT_ROWS}) AS cur, {CONTRACTIONS} AS m
"""

DROP_EMPTY_TEXT = f"""
SELECT * FROM ({PREPARE_TEXT}) WHERE doc <> ''
"""

CLEAN_LENGTH_PROFILE = f"""
WITH c AS (SELECT length({CLEAN}) AS n FROM tweets, {CONTRACTIONS} AS m)
SELECT count(n)::BIGINT AS texts, coalesce(sum(n), 0)::BIGINT AS total_length, avg(n) AS mean_length,
       stddev_pop(n) AS stddev_length, max(n)::BIGINT AS max_length, min(n)::BIGINT AS min_length
FROM c
"""

LENGTH_PROFILE_BY_ACCOUNT = f"""
WITH c AS (SELECT account, tweet, {CLEAN} AS clean FROM ({CURRENT_ROWS}) AS cur, {CONTRACTIONS} AS m)
SELECT account, count(*)::BIGINT AS posts, count(*) FILTER (WHERE tweet IS NULL)::BIGINT AS null_texts,
       avg(length(tweet)) AS mean_raw_length, avg(length(clean)) AS mean_clean_length,
       stddev_pop(length(clean)) AS stddev_clean_length, max(length(tweet))::BIGINT AS max_raw_length
FROM c GROUP BY account
"""

CLEANING_SHRINKAGE = f"""
WITH c AS (SELECT account, tweet, {CLEAN} AS clean FROM ({CURRENT_ROWS}) AS cur, {CONTRACTIONS} AS m
           WHERE tweet IS NOT NULL),
a AS (SELECT account, count(*)::BIGINT AS posts, sum(length(tweet))::BIGINT AS raw_chars,
             sum(length(clean))::BIGINT AS clean_chars,
             count(*) FILTER (WHERE regexp_matches(tweet, '[^{WS}]')
                              AND NOT regexp_matches(clean, '[^{WS}]'))::BIGINT AS emptied
      FROM c GROUP BY account)
SELECT account, posts, raw_chars, clean_chars,
       CASE WHEN raw_chars = 0 THEN NULL ELSE 1 - clean_chars / raw_chars END AS removed_share, emptied
FROM a
"""

DUPLICATE_TEXT_GROUPS = f"""
WITH d AS (SELECT tweet_id, account, lower(coalesce({CLEAN}, '')) AS doc
           FROM ({CURRENT_ROWS}) AS cur, {CONTRACTIONS} AS m)
SELECT doc, count(*)::BIGINT AS posts, min(tweet_id) AS first_tweet_id,
       count(DISTINCT account)::BIGINT AS accounts
FROM d GROUP BY doc HAVING count(*) >= 2
"""

TOP_TOKENS = f"""
WITH d AS ({PREPARE_TEXT}),
t AS (SELECT tweet_id, unnest(regexp_split_to_array(doc, '[ \\t\\n\\x0B\\f\\r]')) AS token FROM d),
c AS (SELECT token, count(DISTINCT tweet_id)::BIGINT AS docs, count(*)::BIGINT AS occurrences
      FROM t WHERE token <> '' GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY docs DESC, token) AS INTEGER) AS rank, token, docs, occurrences
FROM c ORDER BY docs DESC, token LIMIT 100
"""

TWEET_QUALITY_CHECKS = f"""
WITH f AS (
  SELECT *, {TO_DAY_EXPR} AS day FROM tweets),
per_post AS (
  SELECT account, tweet_id, count(*) AS n, count(DISTINCT ingested_at) AS versions,
         count(*) FILTER (WHERE tweet IS NULL) AS null_text,
         count(*) FILTER (WHERE tweet IS NOT NULL AND regexp_matches(tweet, '^[{WS}]*$')) AS blank_text,
         count(*) FILTER (WHERE day IS NULL) AS bad_date,
         count(*) FILTER (WHERE day IS NOT NULL AND day <> {UTC_DAY}) AS date_mismatch,
         count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(created_at) > 48::BIGINT * 3600 * 1000000) AS late
  FROM f GROUP BY account, tweet_id),
orphans AS (
  SELECT account, count(*) AS orphan_retweets FROM tweets
  WHERE retweet_of IS NOT NULL AND retweet_of NOT IN (SELECT tweet_id FROM tweets)
  GROUP BY account)
SELECT p.account, sum(n)::BIGINT AS rows, sum(n - versions)::BIGINT AS repeat_rows,
       count(*) FILTER (WHERE versions >= 2)::BIGINT AS redeliveries,
       sum(null_text)::BIGINT AS null_text, sum(blank_text)::BIGINT AS blank_text,
       sum(bad_date)::BIGINT AS bad_date, sum(date_mismatch)::BIGINT AS date_mismatch,
       sum(late)::BIGINT AS late_rows, coalesce(max(o.orphan_retweets), 0)::BIGINT AS orphan_retweets
FROM per_post p LEFT JOIN orphans o ON p.account = o.account
GROUP BY p.account
"""

TRENDING_TERMS = f"""
WITH d AS (SELECT tweet_id, {UTC_DAY} AS day, lower(coalesce({CLEAN}, '')) AS doc FROM ({CURRENT_ROWS}) AS cur, {CONTRACTIONS} AS m),
t AS (SELECT DISTINCT tweet_id, day, unnest(regexp_split_to_array(doc, '[ \\t\\n\\x0B\\f\\r]')) AS term FROM d),
days AS (SELECT day, count(*) AS n FROM d GROUP BY day),
before AS (SELECT x.day, x.n, sum(y.n) AS m FROM days x JOIN days y ON y.day BETWEEN x.day - 28 AND x.day - 1 GROUP BY ALL),
terms AS (SELECT day, term, count(*) AS a FROM t WHERE term <> '' GROUP BY ALL),
counted AS (SELECT x.day, x.term, x.a, coalesce(sum(y.a), 0) AS b
         FROM terms x LEFT JOIN terms y ON y.term = x.term AND y.day BETWEEN x.day - 28 AND x.day - 1 GROUP BY ALL),
risen AS (SELECT *, (a + b) / (n + m) AS e FROM counted JOIN before USING (day) WHERE a * m > b * n),
scored AS (SELECT *, 2 * (a * ln(a / (n * e)) + CASE WHEN b > 0 THEN b * ln(b / (m * e)) ELSE 0 END) AS surge FROM risen)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY surge DESC, term) AS INTEGER) AS rank, term,
       a::BIGINT AS posts, b::BIGINT AS earlier_posts, surge
FROM scored QUALIFY rank <= 10
"""

# Chains of over a thousand reposts are taken for circles here.
RETWEET_CASCADES = f"""
WITH RECURSIVE cur AS ({CURRENT_ROWS}),
r AS (
  SELECT tweet_id, retweet_of AS up, 1 AS depth FROM cur WHERE retweet_of IS NOT NULL
  UNION ALL
  SELECT r.tweet_id, c.retweet_of, r.depth + 1 FROM r JOIN cur c ON c.tweet_id = r.up
  WHERE c.retweet_of IS NOT NULL AND r.depth < 1000)
SELECT r.up AS original_id, any_value(o.account) AS account, count(*)::BIGINT AS reposts,
       count(DISTINCT p.account)::BIGINT AS outlets, max(r.depth) AS depth,
       min(p.created_at) AS first_repost_at, max(p.created_at) AS last_repost_at
FROM r JOIN cur p USING (tweet_id) LEFT JOIN cur o ON o.tweet_id = r.up
WHERE o.retweet_of IS NULL GROUP BY r.up
"""

ALL: dict[str, str] = {
    "tweet_quality_checks": TWEET_QUALITY_CHECKS,
    "expand_contractions": EXPAND_CONTRACTIONS,
    "prepare_text": PREPARE_TEXT,
    "drop_empty_text": DROP_EMPTY_TEXT,
    "clean_length_profile": CLEAN_LENGTH_PROFILE,
    "length_profile_by_account": LENGTH_PROFILE_BY_ACCOUNT,
    "cleaning_shrinkage": CLEANING_SHRINKAGE,
    "raw_length_profile": RAW_LENGTH_PROFILE,
    "strip_urls": STRIP_URLS,
    "strip_html": STRIP_HTML,
    "strip_special": STRIP_SPECIAL,
    "to_day": TO_DAY,
    "daily_post_volume": DAILY_POST_VOLUME,
    "late_arrivals": LATE_ARRIVALS,
}
