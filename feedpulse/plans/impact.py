"""Impact of one incident: the feed outage of 18 February 2025."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import impact as ops
from feedpulse.sources import read_feed, read_messages

START = "2025-02-18 14:00:00"
END = "2025-02-18 14:45:00"


def event_impact_job(spark: SparkSession, data_dir: str, start=START, end=END, training_days: int = 28) -> DataFrame:
    """Feed users, views and likes of the event's buckets against what the messenger predicts."""
    return ops.event_impact(read_feed(spark, data_dir), read_messages(spark, data_dir), start, end, training_days)


_BUCKET = "time_bucket(INTERVAL 15 MINUTE, time)"

EVENT_IMPACT_SQL = f"""
WITH f AS (
  SELECT {_BUCKET} AS ts, count(DISTINCT user_id) AS active_users_feed, count_if(action = 'view') AS views, count_if(action = 'like') AS likes
  FROM feed_actions GROUP BY 1),
m AS (SELECT {_BUCKET} AS ts, count(*) AS x FROM message_actions GROUP BY 1),
b AS (
  SELECT coalesce(f.ts, m.ts) AS ts, coalesce(x, 0) AS x, coalesce(active_users_feed, 0) AS active_users_feed,
         coalesce(views, 0) AS views, coalesce(likes, 0) AS likes
  FROM f FULL JOIN m ON f.ts = m.ts),
long AS (UNPIVOT b ON active_users_feed, views, likes INTO NAME metric VALUE y),
t AS (SELECT * FROM long WHERE ts >= TIMESTAMPTZ '{START}+00' - INTERVAL 28 DAY AND ts < TIMESTAMPTZ '{START}+00'),
fit AS (
  SELECT metric, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
         sqrt((regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x)) / (count(*) - 2)) AS s
  FROM t GROUP BY metric),
grid AS (SELECT unnest(generate_series(TIMESTAMPTZ '{START}+00', TIMESTAMPTZ '{END}+00' - INTERVAL 15 MINUTE, INTERVAL 15 MINUTE)) AS ts),
e AS (
  SELECT fit.metric, grid.ts, CAST(coalesce(l.y, 0) AS BIGINT) AS actual, a + fit.b * coalesce(bb.x, 0) AS expected, s
  FROM fit CROSS JOIN grid LEFT JOIN long l ON l.ts = grid.ts AND l.metric = fit.metric LEFT JOIN b bb ON bb.ts = grid.ts)
SELECT metric, ts, actual, expected, actual - expected AS effect, actual - expected - 1.96 * s AS low, actual - expected + 1.96 * s AS high,
       sum(actual - expected) OVER (PARTITION BY metric ORDER BY ts) AS cumulative_effect
FROM e
"""
