"""A/B test of feed CTR: control arm 1 against treatment arm 2 over one week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import experiments as ops
from feedpulse.operators.hypothesis import mann_whitney_test, welch_test
from feedpulse.sources import read_feed, read_messages
from feedpulse.session import materialize

START = "2025-02-03"
END = "2025-02-09"
ARMS = (1, 2)
SEED = 20250203


def user_ctr(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS) -> DataFrame:
    return ops.user_ctr(read_feed(spark, data_dir), start, end, arms)


def group_sizes(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS) -> DataFrame:
    return ops.group_sizes(user_ctr(spark, data_dir, start, end, arms))


def pooled_ctr(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS) -> DataFrame:
    return ops.pooled_ctr(user_ctr(spark, data_dir, start, end, arms))


def smoothed_ctr(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS, alpha: float = 5.0) -> DataFrame:
    return ops.smoothed_ctr(user_ctr(spark, data_dir, start, end, arms), alpha)


def ctr_histogram(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS, value: str = "ctr", bins: int = 20) -> DataFrame:
    """Histogram of raw (``value='ctr'``) or smoothed (``'smoothed_ctr'``) CTR."""
    ctr = user_ctr(spark, data_dir, start, end, arms)
    source = ops.smoothed_ctr(ctr) if value == "smoothed_ctr" else ctr
    return ops.histogram(source, value, bins)


def welch_ctr_test(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS) -> DataFrame:
    return welch_test(user_ctr(spark, data_dir, start, end, arms), "ctr", "exp_group", arms[0], arms[1])


def mann_whitney_ctr_test(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS) -> DataFrame:
    return mann_whitney_test(user_ctr(spark, data_dir, start, end, arms), "ctr", "exp_group", arms[0], arms[1])


def welch_smoothed_ctr_test(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS, alpha: float = 5.0) -> DataFrame:
    return welch_test(smoothed_ctr(spark, data_dir, start, end, arms, alpha), "smoothed_ctr", "exp_group", arms[0], arms[1])


def bucket_ctr(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS, buckets: int = 50) -> DataFrame:
    return ops.bucket_ctr(user_ctr(spark, data_dir, start, end, arms), buckets)


def welch_bucket_ctr_test(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS, buckets: int = 50) -> DataFrame:
    return welch_test(bucket_ctr(spark, data_dir, start, end, arms, buckets), "bucket_ctr", "exp_group", arms[0], arms[1])


def mann_whitney_bucket_ctr_test(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS, buckets: int = 50) -> DataFrame:
    return mann_whitney_test(bucket_ctr(spark, data_dir, start, end, arms, buckets), "bucket_ctr", "exp_group", arms[0], arms[1])


def poisson_bootstrap(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    return ops.poisson_bootstrap(user_ctr(spark, data_dir, start, end, arms), replicates, seed)


def bootstrap_difference(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    return ops.bootstrap_difference(poisson_bootstrap(spark, data_dir, start, end, arms, replicates, seed), arms[0], arms[1])


def ab_test_job(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS, alpha: float = 0.05, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """One row per method with statistic, p-value or interval, and the verdict.

    Per-user CTR is checkpointed once; the six analyses all read it.
    """
    ctr = materialize(user_ctr(spark, data_dir, start, end, arms))
    return ops.experiment_report(ctr, arms[0], arms[1], alpha=alpha, replicates=replicates, seed=seed)


def experiment_segments(spark: SparkSession, data_dir: str, start=START, end=END, arms=ARMS, alpha: float = 0.05, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """The A/B report repeated for every OS and gender."""
    return ops.experiment_segments(read_feed(spark, data_dir), start, end, arms[0], arms[1], alpha=alpha, replicates=replicates, seed=seed)


def experiment_scorecard_job(spark: SparkSession, data_dir: str, start=START, end=END, control: int = 1, alpha: float = 0.05) -> DataFrame:
    """Views, likes, active days, messages and return of every experiment group against control."""
    return ops.scorecard(ops.scorecard_users(read_feed(spark, data_dir), read_messages(spark, data_dir), start, end), control, alpha)


_DAY = "CAST(time AT TIME ZONE 'UTC' AS DATE)"

USER_CTR_SQL = f"""
SELECT exp_group, user_id, CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CASE WHEN count_if(action = 'view') = 0 THEN NULL
            ELSE count_if(action = 'like') / count_if(action = 'view') END AS ctr
FROM feed_actions
WHERE {_DAY} BETWEEN DATE '{START}' AND DATE '{END}' AND exp_group IN (1, 2)
GROUP BY exp_group, user_id
"""

GROUP_SIZES_SQL = f"""
SELECT exp_group, CAST(count(*) AS BIGINT) AS users, CAST(count_if(views > 0) AS BIGINT) AS users_with_views
FROM ({USER_CTR_SQL}) GROUP BY exp_group
"""

POOLED_CTR_SQL = f"""
SELECT exp_group, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes) / sum(views) END AS ctr
FROM ({USER_CTR_SQL}) GROUP BY exp_group
"""

SMOOTHED_CTR_SQL = f"""
SELECT u.exp_group, u.user_id, u.likes, u.views, (u.likes + 5 * g.ctr) / (u.views + 5) AS smoothed_ctr
FROM ({USER_CTR_SQL}) u JOIN ({POOLED_CTR_SQL}) g USING (exp_group)
"""

CTR_HISTOGRAM_SQL = f"""
WITH v AS (SELECT exp_group, ctr FROM ({USER_CTR_SQL}) WHERE ctr IS NOT NULL),
r AS (SELECT min(ctr) AS lo, max(ctr) AS hi FROM v),
c AS (
  SELECT exp_group,
         CAST(CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((ctr - r.lo) / (r.hi - r.lo) * 20) + 1, 20) END AS INTEGER) AS bin,
         count(*) AS users
  FROM v, r GROUP BY ALL),
g AS (SELECT DISTINCT exp_group, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM v)
SELECT g.exp_group, g.bin, r.lo + (g.bin - 1) * (r.hi - r.lo) / 20 AS low, r.lo + g.bin * (r.hi - r.lo) / 20 AS high,
       CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM g CROSS JOIN r LEFT JOIN c ON c.exp_group = g.exp_group AND c.bin = g.bin
"""
