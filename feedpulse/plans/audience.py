"""Daily audience report: lifecycle, cohorts, rankings and the team message."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, date_lit, ts_lit, up_to_day
from feedpulse.operators import audience as ops
from feedpulse.session import job_dir, materialize
from feedpulse.sources import append_new_rows, read_feed, read_messages, replace_partitions, table_exists, write_csv

AS_OF = "2025-03-06"


def weekly_lifecycle(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """New, retained and gone users per calendar week."""
    return ops.weekly_lifecycle(read_feed(spark, data_dir), as_of)


def approx_weekly_lifecycle(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The weekly lifecycle estimated from one Theta sketch per week."""
    return ops.approx_weekly_lifecycle(read_feed(spark, data_dir), as_of)


def lifecycle_matrix(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return ops.lifecycle_matrix(weekly_lifecycle(spark, data_dir, as_of))


def weekly_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return ops.weekly_summary(lifecycle_matrix(spark, data_dir, as_of))


def cohort_retention(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 15) -> DataFrame:
    return ops.cohort_retention(read_feed(spark, data_dir), as_of, days)


def retention_matrix(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 15) -> DataFrame:
    return ops.retention_matrix(cohort_retention(spark, data_dir, as_of, days), as_of, days)


def top_posts(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 100) -> DataFrame:
    return ops.top_posts(read_feed(spark, data_dir), read_messages(spark, data_dir), as_of, k)


def top_posts_once(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 100) -> DataFrame:
    return ops.top_posts(read_feed(spark, data_dir), read_messages(spark, data_dir), as_of, k, weight="once")


def top_senders(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 100) -> DataFrame:
    return ops.top_senders(read_messages(spark, data_dir), as_of, k)


def top_receivers(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 100) -> DataFrame:
    return ops.top_receivers(read_messages(spark, data_dir), as_of, k)


def stored_activity(spark: SparkSession, data_dir: str, as_of=AS_OF, late_days: int = 1, path: str | None = None) -> DataFrame:
    """``(user_id, time)`` with one row per user and day of feed activity up to ``as_of``.

    The rows are kept in a table partitioned by day. A run reads only the events since the last
    day stored, and the ``late_days`` up to it again, to which rows may have been added late. Where
    only users and days matter, the result stands for the whole history of events.
    """
    path = path or job_dir(spark, data_dir, "user_days")
    events = read_feed(spark, data_dir).where(up_to_day("time", as_of))
    last = spark.read.parquet(path).agg(F.max("day")).first()[0] if table_exists(spark, path) else None
    if last is not None:
        events = events.where(F.col("time") >= ts_lit(last - dt.timedelta(days=late_days - 1)))
    days = events.select("user_id", F.to_date("time").alias("day")).distinct()
    replace_partitions(days, path, "day", cluster=False)
    if not table_exists(spark, path):
        return events.select("user_id", "time")
    stored = spark.read.parquet(path).where(F.col("day") <= date_lit(as_of))
    return stored.select("user_id", F.col("day").cast("timestamp").alias("time"))


def audience_report_job(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 100, output_dir: str | None = None) -> DataFrame:
    """Compute the report for ``as_of``, write its parts and queue the summary.

    Written under ``output_dir``: three CSV rankings, the lifecycle and retention
    matrices as tables partitioned by ``as_of`` (a rerun replaces its partition),
    and an outbox table that receives the message once per ``as_of``. The lifecycle and the
    cohorts are computed from the stored activity, so a daily run reads one new day of it.
    """
    out = output_dir or job_dir(spark, data_dir, "audience_report")
    feed, messages = read_feed(spark, data_dir), read_messages(spark, data_dir)
    day = as_date(as_of).isoformat()
    activity = stored_activity(spark, data_dir, as_of)
    lifecycle = materialize(ops.weekly_lifecycle(activity, as_of))
    matrix = ops.lifecycle_matrix(lifecycle)
    retention = materialize(ops.cohort_retention(activity, as_of))
    for name, ranking in (
        ("top_posts", ops.top_posts(feed, messages, as_of, k)),
        ("top_senders", ops.top_senders(messages, as_of, k)),
        ("top_receivers", ops.top_receivers(messages, as_of, k)),
    ):
        write_csv(ranking.orderBy("rank"), f"{out}/{name}/as_of={day}")
    stamp = date_lit(as_of).alias("as_of")
    replace_partitions(matrix.select(stamp, "*"), f"{out}/lifecycle_matrix", "as_of")
    replace_partitions(
        ops.retention_matrix(retention, as_of).select(stamp, "*"), f"{out}/retention_matrix", "as_of"
    )
    message = ops.weekly_summary(matrix).select(stamp, "this_week", "wau", "gone", "retained", "new", "text")
    append_new_rows(spark, message, f"{out}/outbox", ["as_of"])
    return spark.read.parquet(f"{out}/outbox").where(F.col("as_of") == date_lit(as_of))


def _utc_date(col: str = "time") -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS DATE)"


WEEKLY_LIFECYCLE_SQL = f"""
WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', {_utc_date()}) AS DATE) AS week
  FROM feed_actions WHERE {_utc_date()} <= DATE '{AS_OF}'),
ev AS (
  SELECT cur.week AS this_week,
         CASE WHEN prev.user_id IS NULL THEN 'new' ELSE 'retained' END AS status, cur.user_id
  FROM uw cur LEFT JOIN uw prev ON prev.user_id = cur.user_id AND prev.week = cur.week - INTERVAL 7 DAY
  UNION ALL
  SELECT CAST(cur.week + INTERVAL 7 DAY AS DATE), 'gone', cur.user_id
  FROM uw cur LEFT JOIN uw nxt ON nxt.user_id = cur.user_id AND nxt.week = cur.week + INTERVAL 7 DAY
  WHERE nxt.user_id IS NULL AND cur.week + INTERVAL 7 DAY <= DATE '{AS_OF}')
SELECT CAST(this_week AS DATE) AS this_week, status,
       CAST(CASE WHEN status = 'gone' THEN -count(*) ELSE count(*) END AS BIGINT) AS count_users
FROM ev GROUP BY this_week, status
"""

LIFECYCLE_MATRIX_SQL = f"""
SELECT this_week,
       CAST(coalesce(sum(count_users) FILTER (WHERE status = 'gone'), 0) AS BIGINT) AS gone,
       CAST(coalesce(sum(count_users) FILTER (WHERE status = 'new'), 0) AS BIGINT) AS new,
       CAST(coalesce(sum(count_users) FILTER (WHERE status = 'retained'), 0) AS BIGINT) AS retained
FROM ({WEEKLY_LIFECYCLE_SQL}) GROUP BY this_week
"""

WEEKLY_SUMMARY_SQL = f"""
SELECT this_week, new + retained AS wau, gone, retained, new,
       printf('Week of %s: WAU %d, gone %d, retained %d, new %d', strftime(this_week, '%d.%m.%Y'),
              new + retained, gone, retained, new) AS text
FROM ({LIFECYCLE_MATRIX_SQL}) ORDER BY this_week DESC LIMIT 1
"""

COHORT_RETENTION_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, {_utc_date()} AS day FROM feed_actions WHERE {_utc_date()} <= DATE '{AS_OF}'),
st AS (SELECT user_id, min(day) AS start_day FROM ud GROUP BY user_id),
c AS (
  SELECT st.start_day, ud.day, CAST(count(*) AS BIGINT) AS users
  FROM st JOIN ud USING (user_id)
  WHERE st.start_day >= DATE '{AS_OF}' - INTERVAL 15 DAY
  GROUP BY st.start_day, ud.day)
SELECT c.start_day, c.day, c.users, c.users / s.users AS rate
FROM c JOIN c s ON s.start_day = c.start_day AND s.day = s.start_day
"""

RETENTION_MATRIX_SQL = f"""
WITH c AS ({COHORT_RETENTION_SQL}),
grid AS (
  SELECT s.start_day, CAST(d.day AS DATE) AS day
  FROM (SELECT DISTINCT start_day FROM c) s,
       (SELECT unnest(generate_series(DATE '{AS_OF}' - INTERVAL 15 DAY, DATE '{AS_OF}', INTERVAL 1 DAY)) AS day) d)
SELECT g.start_day, g.day, CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM grid g LEFT JOIN c ON c.start_day = g.start_day AND c.day = g.day
"""

_WEEK = f"{_utc_date()} BETWEEN CAST(date_trunc('week', DATE '{AS_OF}') AS DATE) AND DATE '{AS_OF}'"

TOP_POSTS_SQL = f"""
WITH m AS (SELECT user_id, count(*) AS m FROM message_actions WHERE {_utc_date()} <= DATE '{AS_OF}' GROUP BY user_id),
p AS (
  SELECT post_id, CAST(sum(CASE WHEN action = 'like' THEN m ELSE 0 END) AS BIGINT) AS likes,
         CAST(sum(CASE WHEN action = 'view' THEN m ELSE 0 END) AS BIGINT) AS views
  FROM feed_actions f JOIN m USING (user_id) WHERE {_WEEK} GROUP BY post_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY likes DESC, views DESC, post_id) AS INTEGER) AS rank, post_id, likes, views FROM p)
SELECT * FROM r WHERE rank <= 100
"""

TOP_POSTS_ONCE_SQL = f"""
WITH m AS (SELECT DISTINCT user_id FROM message_actions WHERE {_utc_date()} <= DATE '{AS_OF}'),
p AS (
  SELECT post_id, CAST(count_if(action = 'like') AS BIGINT) AS likes, CAST(count_if(action = 'view') AS BIGINT) AS views
  FROM feed_actions f WHERE {_WEEK} AND user_id IN (SELECT user_id FROM m) GROUP BY post_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY likes DESC, views DESC, post_id) AS INTEGER) AS rank, post_id, likes, views FROM p)
SELECT * FROM r WHERE rank <= 100
"""

TOP_SENDERS_SQL = f"""
WITH s AS (SELECT user_id, CAST(count(receiver_id) AS BIGINT) AS messages FROM message_actions WHERE {_WEEK} GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY messages DESC, user_id) AS INTEGER) AS rank, user_id, messages FROM s)
SELECT * FROM r WHERE rank <= 100
"""

TOP_RECEIVERS_SQL = f"""
WITH s AS (SELECT receiver_id, CAST(count(*) AS BIGINT) AS messages FROM message_actions
           WHERE {_WEEK} AND receiver_id IS NOT NULL GROUP BY receiver_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY messages DESC, receiver_id) AS INTEGER) AS rank, receiver_id, messages FROM s)
SELECT * FROM r WHERE rank <= 100
"""

AUDIENCE_REPORT_SQL = f"""
SELECT DATE '{AS_OF}' AS as_of, * FROM ({WEEKLY_SUMMARY_SQL})
"""
