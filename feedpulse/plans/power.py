"""Power estimate for a planned views uplift, from one observed week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import power as ops
from feedpulse.sources import read_feed
from feedpulse.session import materialize

START = "2025-01-27"
END = "2025-02-02"
SEED = 20250127


def views_distribution(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    return ops.views_distribution(read_feed(spark, data_dir), start, end)


def ctr_distribution(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    return ops.ctr_distribution(read_feed(spark, data_dir), start, end)


def arm_size(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    return ops.arm_size(views_distribution(spark, data_dir, start, end))


def _distributions(spark: SparkSession, data_dir: str, start, end):
    feed = read_feed(spark, data_dir)
    views = materialize(ops.views_distribution(feed, start, end))
    ctr = materialize(ops.ctr_distribution(feed, start, end))
    return views, ctr


def resample_arms(spark: SparkSession, data_dir: str, start=START, end=END, replicates: int = 100, seed: int = SEED) -> DataFrame:
    views, ctr = _distributions(spark, data_dir, start, end)
    return ops.resample_arms(spark, views, ctr, replicates, seed)


def apply_uplift(spark: SparkSession, data_dir: str, start=START, end=END, replicates: int = 100, seed: int = SEED,
                 min_views: int = 50, reach: float = 0.9, p_second: float = 0.5) -> DataFrame:
    arms = resample_arms(spark, data_dir, start, end, replicates, seed)
    return ops.apply_uplift(arms, min_views, reach, p_second, seed)


def draw_likes(spark: SparkSession, data_dir: str, start=START, end=END, replicates: int = 100, seed: int = SEED) -> DataFrame:
    return ops.draw_likes(apply_uplift(spark, data_dir, start, end, replicates, seed), seed).select(
        "replicate", "arm", "unit", "views", "ctr", "likes"
    )


def power_job(spark: SparkSession, data_dir: str, start=START, end=END, replicates: int = 20000, alpha: float = 0.05,
              min_views: int = 50, reach: float = 0.9, p_second: float = 0.5, seed: int = SEED) -> DataFrame:
    """Percent of simulated experiments whose Welch test on likes detects the uplift."""
    views, ctr = _distributions(spark, data_dir, start, end)
    n = ops.arm_size(views).first()["arm_size"] or 0
    arms = ops.resample_arms(spark, views, ctr, replicates, seed, counted=True)
    likes = ops.draw_likes(ops.apply_uplift(arms, min_views, reach, p_second, seed), seed)
    return ops.estimate_power(likes, n, replicates, alpha)


def power_curve(spark: SparkSession, data_dir: str, start=START, end=END, uplifts=(1, 2, 5, 10, 20), multiples=(1, 2, 4, 8), alpha: float = 0.05,
                min_views: int = 50, reach: float = 0.9, p_second: float = 0.5) -> DataFrame:
    """Power for several uplifts and arm sizes (multiples of the observed week's), to choose a test length."""
    feed = read_feed(spark, data_dir)
    views, ctr = ops.views_distribution(feed, start, end), ops.ctr_distribution(feed, start, end)
    return ops.power_curve(views, ctr, uplifts, multiples, alpha, min_views, reach, p_second)


_DAY = "CAST(time AT TIME ZONE 'UTC' AS DATE)"
_WINDOW = f"{_DAY} BETWEEN DATE '{START}' AND DATE '{END}'"

VIEWS_DISTRIBUTION_SQL = f"""
WITH u AS (SELECT user_id, CAST(count_if(action = 'view') AS BIGINT) AS views FROM feed_actions WHERE {_WINDOW} GROUP BY user_id),
d AS (SELECT views, CAST(count(*) AS BIGINT) AS users FROM u GROUP BY views)
SELECT views, users, users / sum(users) OVER () AS p FROM d
"""

CTR_DISTRIBUTION_SQL = f"""
WITH u AS (
  SELECT {_DAY} AS d, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
  FROM feed_actions WHERE {_WINDOW} GROUP BY ALL),
c AS (SELECT ((likes * 100) // views) / 100.0 AS ctr, CAST(count(*) AS BIGINT) AS users FROM u WHERE views > 0 GROUP BY 1)
SELECT CAST(ctr AS DOUBLE) AS ctr, users, users / sum(users) OVER () AS p FROM c
"""

ARM_SIZE_SQL = f"""
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT user_id) // 2 AS BIGINT) AS arm_size
FROM feed_actions WHERE {_WINDOW}
"""
