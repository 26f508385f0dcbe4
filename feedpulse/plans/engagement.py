"""Whole-app engagement: feed and messenger audiences per day, and rolling feed audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import engagement as ops
from feedpulse.session import tasks_for
from feedpulse.sources import read_feed, read_messages

START = "2025-01-06"
END = "2025-03-10"


def app_audience_daily(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Users per day active only in the feed, only in the messenger, or in both."""
    return ops.app_audience_daily(read_feed(spark, data_dir), read_messages(spark, data_dir), start, end)


def feed_active_users_rolling(spark: SparkSession, data_dir: str, start=START, end=END, week: int = 7, month: int = 30) -> DataFrame:
    """Daily, weekly and monthly active feed users for every day, and DAU over MAU."""
    return ops.rolling_active_users(read_feed(spark, data_dir), start, end, week, month)


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's sessions across feed and messenger, split after 30 idle minutes and at midnight."""
    return ops.app_sessions(read_feed(spark, data_dir), read_messages(spark, data_dir))


def product_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dashboard's daily row: audience, newcomers and their return, sessions and their length."""
    tasks = tasks_for(read_feed(spark, data_dir), read_messages(spark, data_dir))
    return ops.product_metrics(app_sessions(spark, data_dir), tasks)


_DAY = "CAST(time AT TIME ZONE 'UTC' AS DATE)"

APP_AUDIENCE_DAILY_SQL = f"""
WITH a AS (
  SELECT {_DAY} AS event_date, user_id, true AS in_feed, false AS in_messenger FROM feed_actions
  WHERE {_DAY} BETWEEN DATE '{START}' AND DATE '{END}'
  UNION ALL
  SELECT {_DAY}, user_id, false, true FROM message_actions
  WHERE {_DAY} BETWEEN DATE '{START}' AND DATE '{END}'),
u AS (SELECT event_date, user_id, bool_or(in_feed) AS f, bool_or(in_messenger) AS m FROM a GROUP BY ALL)
SELECT event_date,
  CAST(count_if(f AND NOT m) AS BIGINT) AS feed_only,
  CAST(count_if(m AND NOT f) AS BIGINT) AS messenger_only,
  CAST(count_if(f AND m) AS BIGINT) AS both,
  CAST(count(*) AS BIGINT) AS total_users
FROM u GROUP BY event_date
"""

FEED_ACTIVE_USERS_ROLLING_SQL = f"""
WITH ud AS (
  SELECT DISTINCT {_DAY} AS d, user_id FROM feed_actions
  WHERE {_DAY} BETWEEN DATE '{START}' - INTERVAL 29 DAY AND DATE '{END}'),
cal AS (SELECT CAST(g AS DATE) AS event_date FROM generate_series(DATE '{START}', DATE '{END}', INTERVAL 1 DAY) t(g)),
c AS (
  SELECT event_date,
    CAST(count(DISTINCT CASE WHEN d = event_date THEN user_id END) AS BIGINT) AS dau,
    CAST(count(DISTINCT CASE WHEN d > event_date - INTERVAL 7 DAY THEN user_id END) AS BIGINT) AS wau,
    CAST(count(DISTINCT user_id) AS BIGINT) AS mau
  FROM cal LEFT JOIN ud ON ud.d BETWEEN event_date - INTERVAL 29 DAY AND event_date
  GROUP BY event_date)
SELECT event_date, dau, wau, mau, CASE WHEN mau > 0 THEN dau / mau END AS stickiness FROM c
"""

APP_SESSIONS_SQL = f"""
WITH a AS (
  SELECT user_id, time, {_DAY} AS d, 1 AS f, 0 AS m FROM feed_actions
  UNION ALL SELECT user_id, time, {_DAY}, 0, 1 FROM message_actions),
g AS (SELECT *, CASE WHEN time - lag(time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM a WINDOW w AS (PARTITION BY user_id, d ORDER BY time)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id, d ORDER BY time) AS n FROM g)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       CAST(epoch(max(time)) - epoch(min(time)) AS DOUBLE) AS seconds,
       CAST(sum(f) AS BIGINT) AS feed_events, CAST(sum(m) AS BIGINT) AS messages
FROM s GROUP BY user_id, d, n
"""

PRODUCT_METRICS_SQL = f"""
WITH s AS (SELECT *, CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS d FROM ({APP_SESSIONS_SQL})),
u AS (SELECT DISTINCT user_id, d FROM s),
f AS (SELECT user_id, min(d) AS first FROM u GROUP BY user_id),
l AS (SELECT max(d) AS last FROM u),
r AS (
  SELECT f.first AS d, count(DISTINCT f.user_id) AS new_users,
         count(DISTINCT CASE WHEN u.d = f.first + 1 THEN f.user_id END) AS back_1,
         count(DISTINCT CASE WHEN u.d = f.first + 7 THEN f.user_id END) AS back_7
  FROM f JOIN u USING (user_id) GROUP BY f.first),
t AS (SELECT d, count(DISTINCT user_id) AS active_users, count(*) AS sessions, avg(seconds) AS mean_session_seconds FROM s GROUP BY d)
SELECT t.d AS event_date, active_users, CAST(coalesce(new_users, 0) AS BIGINT) AS new_users,
       CASE WHEN t.d + 1 <= last THEN back_1 / new_users END AS retention_1,
       CASE WHEN t.d + 7 <= last THEN back_7 / new_users END AS retention_7,
       sessions, mean_session_seconds
FROM t LEFT JOIN r ON r.d = t.d CROSS JOIN l
"""
