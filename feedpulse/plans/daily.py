"""Nightly dimension metrics: per-user parts, slices and the table load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, date_lit
from feedpulse.operators import daily as ops
from feedpulse.session import job_dir, materialize
from feedpulse.sources import read_daily_metrics, read_feed, read_messages, replace_partitions, table_exists

PERIOD_START = "2025-01-06"
PERIOD_END = "2025-03-10"
DAY = "2025-02-10"


def _activity(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    feed, messages = read_feed(spark, data_dir), read_messages(spark, data_dir)
    return ops.user_activity_daily(
        ops.user_feed_daily(feed, start, end), ops.user_messages_daily(messages, start, end)
    )


def user_feed_daily(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Views and likes per user, day and stamped profile."""
    return ops.user_feed_daily(read_feed(spark, data_dir), start, end)


def user_messages_daily(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Per sender and day, both sides of the messenger counts."""
    return ops.user_messages_daily(read_messages(spark, data_dir), start, end)


def user_activity_daily(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """One wide row per feed group and day."""
    return _activity(spark, data_dir, start, end)


def dimension_slice(spark: SparkSession, data_dir: str, day=DAY, dimension: str = "os") -> DataFrame:
    """The six measures of one day summed by one dimension."""
    return ops.dimension_slice(_activity(spark, data_dir, day, day), dimension)


def daily_metrics_full(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """Dimension metrics that keep message-only users, inbound counts of silent
    senders and NULL profile values."""
    feed, messages = read_feed(spark, data_dir), read_messages(spark, data_dir)
    activity = ops.user_activity_full(
        ops.user_feed_daily(feed, day, day), ops.user_messages_daily(messages, day, day, how="full")
    )
    return ops.daily_metrics(activity, keep_null=True)


def daily_metrics_swapped_labels(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """Dimension metrics with sent/received named for what they count."""
    return ops.daily_metrics(_activity(spark, data_dir, day, day), swap_labels=True)


def metrics_table_path(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, data_dir, "daily_metrics")


def ensure_metrics_table(spark: SparkSession, data_dir: str, target: str) -> None:
    """Create the partitioned metric table from the existing one if it is absent."""
    if not table_exists(spark, target):
        existing = read_daily_metrics(spark, data_dir)
        (
            existing.repartition("event_date")
            .sortWithinPartitions("dimension", "dimension_value")
            .write.mode("errorifexists")
            .partitionBy("event_date")
            .parquet(target)
        )


def load_days(spark: SparkSession, data_dir: str, start, end, target: str | None = None) -> DataFrame:
    """Compute the metrics of every day in ``[start, end]`` and replace those days.

    Days are computed independently (every join key carries ``event_date``); only
    partitions with results are replaced, every other day is left untouched, and
    a rerun rewrites the same partitions. Returns the rows written.
    """
    target = target or metrics_table_path(spark, data_dir)
    ensure_metrics_table(spark, data_dir, target)
    # Materialised once: the same rows are written and returned.
    result = materialize(ops.daily_metrics(_activity(spark, data_dir, start, end)))
    replace_partitions(result, target, "event_date", sort_cols=["dimension", "dimension_value"])
    return result


def daily_metrics_job(spark: SparkSession, data_dir: str, day=DAY, target: str | None = None) -> DataFrame:
    """Nightly load of one day into the metric table; returns the rows written."""
    return load_days(spark, data_dir, day, day, target)


def daily_metrics_backfill(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END, target: str | None = None) -> DataFrame:
    """Recompute and replace every day of a range in one run."""
    return load_days(spark, data_dir, start, end, target)


def daily_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored metric table as dashboards should read it: every day and slice once.

    Days with feed rows are computed afresh, which replaces stale loads. Other days keep
    their stored rows; where a slice was loaded more than once, the fullest load counts.
    """
    feed, messages = read_feed(spark, data_dir), read_messages(spark, data_dir)
    span = feed.agg(F.to_date(F.min("time")).alias("start"), F.to_date(F.max("time")).alias("end")).first()
    stored = read_daily_metrics(spark, data_dir)
    keys = ["event_date", "dimension", "dimension_value"]
    measures = [c for c in stored.columns if c not in keys]
    fullest = F.max(F.struct("views", "likes", *[c for c in measures if c not in ("views", "likes")])).alias("m")
    if span.start is None:
        return stored.groupBy(*keys).agg(fullest).select(*keys, *[F.col(f"m.{c}") for c in measures])
    fresh = ops.daily_metrics(ops.user_activity_daily(ops.user_feed_daily(feed, span.start, span.end), ops.user_messages_daily(messages, span.start, span.end)))
    days = feed.select(F.to_date("time").alias("event_date")).distinct()
    old = stored.join(F.broadcast(days), "event_date", "left_anti").groupBy(*keys).agg(fullest)
    return fresh.select(*stored.columns).unionByName(old.select(*keys, *[F.col(f"m.{c}") for c in measures]))


def _utc_date(col: str = "time") -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS DATE)"


USER_FEED_DAILY_TEMPLATE = f"""
SELECT {_utc_date()} AS event_date, user_id, age,
       CASE WHEN gender = 1 THEN 'female' ELSE 'male' END AS gender, os,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes
FROM feed_actions
WHERE {_utc_date()} BETWEEN DATE '{{start}}' AND DATE '{{end}}'
GROUP BY ALL
"""

USER_MESSAGES_DAILY_TEMPLATE = f"""
WITH msg AS (
  SELECT {_utc_date()} AS event_date, user_id, receiver_id FROM message_actions
  WHERE {_utc_date()} BETWEEN DATE '{{start}}' AND DATE '{{end}}'),
sent AS (
  SELECT event_date, user_id, CAST(count(DISTINCT receiver_id) AS BIGINT) AS users_received,
         CAST(count(receiver_id) AS BIGINT) AS messages_received
  FROM msg GROUP BY ALL),
recv AS (
  SELECT event_date, receiver_id AS user_id, CAST(count(DISTINCT user_id) AS BIGINT) AS users_sent,
         CAST(count(*) AS BIGINT) AS messages_sent
  FROM msg WHERE receiver_id IS NOT NULL GROUP BY ALL)
SELECT s.event_date, s.user_id, s.users_received, s.messages_received,
       coalesce(r.users_sent, 0) AS users_sent, coalesce(r.messages_sent, 0) AS messages_sent
FROM sent s LEFT JOIN recv r ON s.event_date = r.event_date AND s.user_id = r.user_id
"""

USER_ACTIVITY_DAILY_TEMPLATE = f"""
WITH f AS ({USER_FEED_DAILY_TEMPLATE}), m AS ({USER_MESSAGES_DAILY_TEMPLATE})
SELECT f.event_date, f.user_id, f.age, f.gender, f.os, f.views, f.likes,
       coalesce(m.users_received, 0) AS users_received, coalesce(m.messages_received, 0) AS messages_received,
       coalesce(m.users_sent, 0) AS users_sent, coalesce(m.messages_sent, 0) AS messages_sent
FROM f LEFT JOIN m ON f.event_date = m.event_date AND f.user_id = m.user_id
"""

_SUMS = ", ".join(
    f"CAST(sum({m}) AS BIGINT) AS {m}"
    for m in ["views", "likes", "users_received", "messages_received", "users_sent", "messages_sent"]
)
_COLS = "views, likes, users_received, messages_received, users_sent, messages_sent"

DAILY_METRICS_TEMPLATE = f"""
WITH a AS ({USER_ACTIVITY_DAILY_TEMPLATE}),
long AS (
  SELECT event_date, 'gender' AS dimension, gender AS dimension_value, {_COLS} FROM a
  UNION ALL SELECT event_date, 'os', os, {_COLS} FROM a
  UNION ALL SELECT event_date, 'age', CAST(age AS VARCHAR), {_COLS} FROM a)
SELECT event_date, dimension, dimension_value, {_SUMS}
FROM long WHERE dimension_value IS NOT NULL GROUP BY ALL
"""

USER_FEED_DAILY_SQL = USER_FEED_DAILY_TEMPLATE.format(start=PERIOD_START, end=PERIOD_END)
USER_MESSAGES_DAILY_SQL = USER_MESSAGES_DAILY_TEMPLATE.format(start=PERIOD_START, end=PERIOD_END)
USER_ACTIVITY_DAILY_SQL = USER_ACTIVITY_DAILY_TEMPLATE.format(start=PERIOD_START, end=PERIOD_END)
DAILY_METRICS_DAY_SQL = DAILY_METRICS_TEMPLATE.format(start=DAY, end=DAY)
DAILY_METRICS_RANGE_SQL = DAILY_METRICS_TEMPLATE.format(start=PERIOD_START, end=PERIOD_END)
DAILY_METRICS_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT {_utc_date()} AS event_date FROM feed_actions),
fresh AS ({DAILY_METRICS_TEMPLATE.format(start="0001-01-01", end="9999-12-31")})
SELECT event_date, dimension, dimension_value, {_COLS} FROM fresh
UNION ALL
SELECT event_date, dimension, dimension_value, {_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_date, dimension, dimension_value
    ORDER BY views DESC, likes DESC, users_received DESC, messages_received DESC, users_sent DESC, messages_sent DESC) AS place
  FROM daily_metrics WHERE event_date NOT IN (SELECT event_date FROM days))
WHERE place = 1
"""
DIMENSION_SLICE_OS_SQL = f"SELECT * FROM ({DAILY_METRICS_DAY_SQL}) WHERE dimension = 'os'"
DAILY_METRICS_SWAPPED_LABELS_SQL = f"""
SELECT event_date, dimension, dimension_value, views, likes,
       users_sent AS users_received, messages_sent AS messages_received,
       users_received AS users_sent, messages_received AS messages_sent
FROM ({DAILY_METRICS_DAY_SQL})
"""

DAILY_METRICS_FULL_SQL = f"""
WITH f AS ({USER_FEED_DAILY_TEMPLATE.format(start=DAY, end=DAY)}),
msg AS (
  SELECT {_utc_date()} AS event_date, user_id, receiver_id FROM message_actions
  WHERE {_utc_date()} = DATE '{DAY}'),
sent AS (
  SELECT event_date, user_id, count(DISTINCT receiver_id) AS users_received, count(receiver_id) AS messages_received
  FROM msg GROUP BY ALL),
recv AS (
  SELECT event_date, receiver_id AS user_id, count(DISTINCT user_id) AS users_sent, count(*) AS messages_sent
  FROM msg WHERE receiver_id IS NOT NULL GROUP BY ALL),
m AS (
  SELECT coalesce(s.event_date, r.event_date) AS event_date, coalesce(s.user_id, r.user_id) AS user_id,
         coalesce(s.users_received, 0) AS users_received, coalesce(s.messages_received, 0) AS messages_received,
         coalesce(r.users_sent, 0) AS users_sent, coalesce(r.messages_sent, 0) AS messages_sent
  FROM sent s FULL JOIN recv r ON s.event_date = r.event_date AND s.user_id = r.user_id),
a AS (
  SELECT coalesce(f.event_date, m.event_date) AS event_date, f.age, f.gender, f.os,
         coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
         coalesce(m.users_received, 0) AS users_received, coalesce(m.messages_received, 0) AS messages_received,
         coalesce(m.users_sent, 0) AS users_sent, coalesce(m.messages_sent, 0) AS messages_sent
  FROM f FULL JOIN m ON f.event_date = m.event_date AND f.user_id = m.user_id),
long AS (
  SELECT event_date, 'gender' AS dimension, gender AS dimension_value, {_COLS} FROM a
  UNION ALL SELECT event_date, 'os', os, {_COLS} FROM a
  UNION ALL SELECT event_date, 'age', CAST(age AS VARCHAR), {_COLS} FROM a)
SELECT event_date, dimension, dimension_value, {_SUMS} FROM long GROUP BY ALL
"""
