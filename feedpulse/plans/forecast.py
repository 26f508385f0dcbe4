"""Hourly activity forecasting: series, fits, hold-out forecasts and backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, ts_lit
from feedpulse.operators import forecast as fc
from feedpulse.operators import series as ops
from feedpulse.session import job_dir, materialize
from feedpulse.sources import read_feed, replace_partitions

START = "2025-01-06"
END = "2025-03-10"
CUTOFF = "2025-03-03 00:00:00"
SEED = 20250303


def hourly_active_users(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    return ops.hourly_active_users(read_feed(spark, data_dir), start, end)


def approx_hourly_active_users(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    return ops.hourly_active_users(read_feed(spark, data_dir), start, end, approximate=True)


def hourly_features(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    return ops.hourly_features(read_feed(spark, data_dir), start, end)


def segment_hourly_features(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    return ops.segment_hourly_features(read_feed(spark, data_dir), start, end)


def seasonal_profile(spark: SparkSession, data_dir: str, start=START, end=END, period: int = 24) -> DataFrame:
    return ops.seasonal_profile(hourly_active_users(spark, data_dir, start, end), start, period)


def correlation_matrix(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    return ops.correlation_matrix(hourly_features(spark, data_dir, start, end), ["hau", "posts"])


def time_split(spark: SparkSession, data_dir: str, start=START, end=END, cutoff=CUTOFF) -> DataFrame:
    return ops.time_split(hourly_features(spark, data_dir, start, end), cutoff)


def future_frame(spark: SparkSession, data_dir: str, start=START, end=END, periods: int = 168) -> DataFrame:
    return ops.future_frame(hourly_active_users(spark, data_dir, start, end), periods)


def backtest_splits(spark: SparkSession, data_dir: str, start=START, end=END, min_train: int = 744, step: int = 24, horizon: int = 168,
                    window: str = "expanding") -> DataFrame:
    return ops.backtest_splits(hourly_features(spark, data_dir, start, end), min_train, step, horizon, window=window)


def _filled_features(spark: SparkSession, data_dir: str, start, end, cutoff) -> DataFrame:
    """Every hour of the period (missing hours 0), flagged train before ``cutoff``."""
    filled = ops.fill_hours(hourly_features(spark, data_dir, start, end), start, end)
    return filled.withColumn("is_train", F.col("hour_time") < ts_lit(cutoff))


def _fit(spark, data_dir, names, start=START, end=END, cutoff=CUTOFF) -> DataFrame:
    train = _filled_features(spark, data_dir, start, end, cutoff).where("is_train")
    return fc.fit_models(train, [fc.MODELS[n] for n in names])


_FIT_COLUMNS = ["model", "n", "damped_factor", "level_smoothing", "slope_smoothing", "seasonality_smoothing", "seasonality"]


def fit_dlt(spark: SparkSession, data_dir: str, start=START, end=END, cutoff=CUTOFF) -> DataFrame:
    """Damped local trend with 24-hour seasonality on the training hours."""
    return _fit(spark, data_dir, ["dlt"], start, end, cutoff).select(*_FIT_COLUMNS, "loglik")


def fit_dlt_regression(spark: SparkSession, data_dir: str, start=START, end=END, cutoff=CUTOFF) -> DataFrame:
    """The same model with hourly feed events as a ridge-shrunk linear regressor."""
    return _fit(spark, data_dir, ["dlt_posts"], start, end, cutoff).select(*_FIT_COLUMNS, "coefficient", "loglik")


def fit_dlt_signed_prior(spark: SparkSession, data_dir: str, start=START, end=END, cutoff=CUTOFF) -> DataFrame:
    """Regression coefficient constrained >= 0 under a N(0, 0.2) prior."""
    return _fit(spark, data_dir, ["dlt_posts_prior"], start, end, cutoff).select(*_FIT_COLUMNS, "coefficient", "loglik")


def fit_dlt_penalized(spark: SparkSession, data_dir: str, start=START, end=END, cutoff=CUTOFF) -> DataFrame:
    """Regression models under an automatically scaled ridge and under a lasso penalty."""
    return _fit(spark, data_dir, ["dlt_posts_auto_ridge", "dlt_posts_lasso"], start, end, cutoff).select(
        *_FIT_COLUMNS, "coefficient", "loglik", "penalty"
    )


def regression_coefficients(spark: SparkSession, data_dir: str, start=START, end=END, cutoff=CUTOFF) -> DataFrame:
    fits = _fit(spark, data_dir, ["dlt_posts", "dlt_posts_prior"], start, end, cutoff)
    return fits.select(
        "model",
        F.lit("posts").alias("regressor"),
        F.when(F.col("sign") == "+", "+").otherwise("free").alias("sign"),
        "coefficient",
    )


def model_bic(spark: SparkSession, data_dir: str, start=START, end=END, cutoff=CUTOFF) -> DataFrame:
    """``k ln(n) - 2 loglik`` per model, with ``n`` beside it (compare only equal n)."""
    fits = _fit(spark, data_dir, ["dlt", "dlt_posts", "dlt_posts_prior"], start, end, cutoff)
    return fits.select(
        "model", "n", "k", "loglik", (F.col("k") * F.log(F.col("n").cast("double")) - 2.0 * F.col("loglik")).alias("bic")
    )


def _holdout(spark, data_dir, start, end, cutoff, model="dlt_posts", seed=SEED) -> DataFrame:
    series = _filled_features(spark, data_dir, start, end, cutoff)
    out = fc.forecast_models(series, [fc.MODELS[model]], seed=seed)
    present = hourly_features(spark, data_dir, start, end).select("hour_time", F.col("hau").alias("_hau"))
    return out.join(present, "hour_time").withColumn("actual", F.col("_hau")).drop("_hau")


def activity_forecast_job(spark: SparkSession, data_dir: str, start=START, end=END, cutoff=CUTOFF, seed: int = SEED,
                          models_table: str | None = None) -> DataFrame:
    """Forecast the hours from ``cutoff`` with the events regressor; keep the fitted model.

    The fitted parameters are stored as one row per series and configuration in
    ``models_table`` (a rerun replaces the model's partition).
    """
    target = models_table or job_dir(spark, data_dir, "forecast_models")
    replace_partitions(_fit(spark, data_dir, ["dlt_posts"], start, end, cutoff), target, "model")
    out = _holdout(spark, data_dir, start, end, cutoff, seed=seed)
    return out.select("hour_time", "actual", "prediction", "lower", "upper")


def forecast_components(spark: SparkSession, data_dir: str, start=START, end=END, cutoff=CUTOFF, seed: int = SEED) -> DataFrame:
    out = _holdout(spark, data_dir, start, end, cutoff, seed=seed)
    return out.select("hour_time", "prediction", "trend", "seasonality", "regression")


def forecast_scores(spark: SparkSession, data_dir: str, start=START, end=END, cutoff=CUTOFF, seed: int = SEED) -> DataFrame:
    """Hold-out accuracy of the activity forecast, RMSSE scaled by training steps."""
    preds = materialize(_holdout(spark, data_dir, start, end, cutoff, seed=seed))
    train = hourly_features(spark, data_dir, start, end).where(F.col("hour_time") < ts_lit(cutoff))
    s = fc.scores(preds).withColumn("_one", F.lit(1))
    msd = fc.mean_squared_step(train).withColumn("_one", F.lit(1))
    # both sides are single-row aggregates
    return s.join(msd, "_one", "left").select(
        F.col("n").cast("long"), "smape", "wmape", "mape", "mse", "mae",
        F.sqrt(F.try_divide(F.col("mse"), F.col("msd"))).alias("rmsse"),
    )


def next_week_forecast(spark: SparkSession, data_dir: str, start=START, end=END, periods: int = 168, seed: int = SEED) -> DataFrame:
    """The 168 hours after the data ends, from a model fitted on all hours."""
    hau = hourly_active_users(spark, data_dir, start, end)
    bounds = hau.agg(F.min("hour_time").alias("lo"), F.max("hour_time").alias("hi")).first()
    if bounds.hi is None:
        return spark.createDataFrame([], "hour_time timestamp, prediction double, lower double, upper double")
    first = bounds.lo.date()
    last = bounds.hi
    filled = ops.fill_hours(hau, first, last.date(), values=("hau",)).where(F.col("hour_time") <= ts_lit(last))
    future = ops.future_frame(hau, periods).select("hour_time", F.lit(None).cast("long").alias("hau"))
    series = filled.withColumn("is_train", F.lit(True)).unionByName(future.withColumn("is_train", F.lit(False)))
    out = fc.forecast_models(series, [fc.MODELS["dlt"]], seed=seed)
    return out.select("hour_time", "prediction", "lower", "upper")


def segment_forecast(spark: SparkSession, data_dir: str, start=START, end=END, cutoff=CUTOFF, coverage: float = 0.9, seed: int = SEED) -> DataFrame:
    """Every OS x gender segment with rows in at least 90% of training hours,
    each fitted on its own training hours and forecast to the end of the period."""
    by = ("os", "gender")
    seg = segment_hourly_features(spark, data_dir, start, end)
    train_hours = int((ts_to_dt(cutoff) - dt.datetime.combine(as_date(start), dt.time())).total_seconds() // 3600)
    keep = (
        seg.where(F.col("hour_time") < ts_lit(cutoff))
        .groupBy(*by)
        .agg(F.count("*").alias("_h"))
        .where(F.col("_h") >= coverage * train_hours)
        .select(*by)
    )
    kept = seg.join(keep, [seg[k].eqNullSafe(keep[k]) for k in by], "left_semi")
    filled = ops.fill_hours(kept, start, end, by=by).withColumn("is_train", F.col("hour_time") < ts_lit(cutoff))
    out = fc.forecast_models(filled, [fc.MODELS["dlt"]], by=by, seed=seed)
    return out.select("os", "gender", "hour_time", "actual", "prediction", "lower", "upper")


def ts_to_dt(value) -> dt.datetime:
    from feedpulse.functions.columns import as_timestamp

    return as_timestamp(value)


BACKTEST_MODELS = ["dlt", "dlt_posts", "dlt_posts_prior", "dlt_posts_auto_ridge"]


def _pooled(preds: DataFrame) -> DataFrame:
    s = fc.scores(preds, by=("model",))
    per_fold = preds.groupBy("model").agg(
        F.count_distinct("fold").cast("int").alias("folds"), F.avg("train_msd").alias("_msd")
    )
    return s.join(per_fold, "model").select(
        "model",
        "folds",
        F.col("n").cast("long").alias("test_rows"),
        "smape",
        "wmape",
        "mape",
        "mse",
        "mae",
        F.sqrt(F.try_divide(F.col("mse"), F.col("_msd"))).alias("rmsse"),
    )


def forecast_backtest_job(spark: SparkSession, data_dir: str, start=START, end=END, min_train: int = 744, step: int = 24,
                          horizon: int = 168, predictions_table: str | None = None, window: str = "expanding") -> DataFrame:
    """Backtest four models over every fold; predictions are stored per model."""
    target = predictions_table or job_dir(spark, data_dir, "backtest_predictions" if window == "expanding" else f"backtest_predictions_{window}")
    series = hourly_features(spark, data_dir, start, end)
    preds = fc.backtest(series, [fc.MODELS[m] for m in BACKTEST_MODELS], min_train, step, horizon, window=window)
    replace_partitions(preds, target, "model", cluster=False)
    stored = spark.read.parquet(target).where(F.col("model").isin(BACKTEST_MODELS))
    return _pooled(stored)


def damping_grid_search_job(spark: SparkSession, data_dir: str, start=START, end=END, min_train: int = 744, step: int = 24,
                            horizon: int = 168, predictions_table: str | None = None) -> DataFrame:
    """Backtest the no-regressor model at damping 0.1 ... 0.9 and flag the best sMAPE."""
    target = predictions_table or job_dir(spark, data_dir, "damping_predictions")
    configs = fc.damping_configs()
    series = hourly_active_users(spark, data_dir, start, end)
    preds = fc.backtest(series, configs, min_train, step, horizon)
    replace_partitions(preds, target, "model", cluster=False)
    names = [c.name for c in configs]
    damping = F.create_map(*[x for c in configs for x in (F.lit(c.name), F.lit(c.damped_factor))])
    pooled = _pooled(spark.read.parquet(target).where(F.col("model").isin(names)))
    scored = pooled.select(damping[F.col("model")].alias("damped_factor"), "folds", "smape")
    best = scored.orderBy(F.col("smape").asc(), F.col("damped_factor").asc()).limit(1).select(
        F.col("damped_factor").alias("_best")
    )
    return scored.join(F.broadcast(best), F.col("damped_factor") == F.col("_best"), "left").select(
        "damped_factor", "folds", "smape", F.col("_best").isNotNull().alias("is_best")
    )


_DAY = "CAST(time AT TIME ZONE 'UTC' AS DATE)"
_HOUR = "date_trunc('hour', time AT TIME ZONE 'UTC')"
_PERIOD = f"{_DAY} BETWEEN DATE '{START}' AND DATE '{END}'"

HOURLY_ACTIVE_USERS_SQL = f"""
SELECT {_HOUR} AS hour_time, CAST(count(DISTINCT user_id) AS BIGINT) AS hau FROM feed_actions WHERE {_PERIOD} GROUP BY 1
"""

HOURLY_FEATURES_SQL = f"""
SELECT {_HOUR} AS hour_time, CAST(count(DISTINCT user_id) AS BIGINT) AS hau, CAST(count(*) AS BIGINT) AS posts
FROM feed_actions WHERE {_PERIOD} GROUP BY 1
"""

SEGMENT_HOURLY_FEATURES_SQL = f"""
SELECT os, CASE WHEN gender = 1 THEN 'female' ELSE 'male' END AS gender, {_HOUR} AS hour_time,
       CAST(count(DISTINCT user_id) AS BIGINT) AS hau, CAST(count(*) AS BIGINT) AS posts
FROM feed_actions WHERE {_PERIOD} GROUP BY 1, 2, 3
"""

SEASONAL_PROFILE_SQL = f"""
WITH h AS ({HOURLY_ACTIVE_USERS_SQL}),
i AS (SELECT CAST((epoch(hour_time) - epoch(TIMESTAMP '{START} 00:00:00')) // 3600 AS BIGINT) AS i, hau FROM h)
SELECT CAST(i // 24 AS INTEGER) AS cycle, CAST(i % 24 AS INTEGER) AS position, hau AS value FROM i
"""

CORRELATION_MATRIX_SQL = f"""
WITH h AS ({HOURLY_FEATURES_SQL}),
s AS (SELECT corr(hau, posts) AS r, count(*) AS n FROM h)
SELECT 'hau' AS column_a, 'hau' AS column_b, CASE WHEN n >= 2 THEN 1.0 END AS correlation FROM s
UNION ALL SELECT 'hau', 'posts', r FROM s
UNION ALL SELECT 'posts', 'hau', r FROM s
UNION ALL SELECT 'posts', 'posts', CASE WHEN n >= 2 THEN 1.0 END FROM s
"""

TIME_SPLIT_SQL = f"""
SELECT *, CASE WHEN hour_time < TIMESTAMP '{CUTOFF}' THEN 'train' ELSE 'test' END AS split FROM ({HOURLY_FEATURES_SQL})
"""

FUTURE_FRAME_SQL = f"""
WITH m AS (SELECT max(hour_time) AS last FROM ({HOURLY_ACTIVE_USERS_SQL}))
SELECT CAST(s AS INTEGER) AS step, last + s * INTERVAL 1 HOUR AS hour_time
FROM m, (SELECT unnest(range(1, 169)) AS s) WHERE last IS NOT NULL
"""

BACKTEST_SPLITS_SQL = f"""
WITH h AS (SELECT hour_time, row_number() OVER (ORDER BY hour_time) - 1 AS idx FROM ({HOURLY_FEATURES_SQL})),
n AS (SELECT count(*) AS n FROM h),
f AS (SELECT unnest(range(0, CAST((n - 744 - 168) // 24 + 1 AS BIGINT))) AS fold FROM n WHERE n >= 744 + 168)
SELECT CAST(fold AS INTEGER) AS fold,
       (SELECT hour_time FROM h WHERE idx = 0) AS train_start,
       (SELECT hour_time FROM h WHERE idx = 744 + 24 * fold - 1) AS train_end,
       (SELECT hour_time FROM h WHERE idx = 744 + 24 * fold) AS test_start,
       (SELECT hour_time FROM h WHERE idx = 744 + 24 * fold + 167) AS test_end,
       CAST(744 + 24 * fold AS INTEGER) AS train_hours, 168 AS test_hours
FROM f
"""
