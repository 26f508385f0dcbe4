"""Hourly activity series and the frames around a forecast.

``by`` names extra series keys (segments); every operator works on many series
at once, partitioned by those keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, gender_label, hour_start, in_days, ts_lit


def hourly_active_users(feed: DataFrame, start, end, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct users per UTC clock hour that has feed rows."""
    users = F.approx_count_distinct("user_id", rsd) if approximate else F.count_distinct("user_id")
    return (
        feed.where(in_days("time", start, end))
        .groupBy(hour_start("time").alias("hour_time"))
        .agg(users.cast("long").alias("hau"))
    )


def hourly_features(feed: DataFrame, start, end, by: tuple = ()) -> DataFrame:
    """``hau`` and ``posts`` (feed rows, the regressor) per hour, per series key."""
    return (
        feed.where(in_days("time", start, end))
        .groupBy(*by, hour_start("time").alias("hour_time"))
        .agg(F.count_distinct("user_id").cast("long").alias("hau"), F.count("*").alias("posts"))
    )


def segment_hourly_features(feed: DataFrame, start, end) -> DataFrame:
    """Per (os as stored, gender label) segment and hour."""
    seg = feed.withColumn("gender", gender_label("gender"))
    return hourly_features(seg, start, end, by=("os", "gender"))


def seasonal_profile(series: DataFrame, start, period: int = 24, value: str = "hau") -> DataFrame:
    """Value by cycle number and position in the cycle (hours since ``start``)."""
    i = ((F.unix_seconds("hour_time") - F.unix_seconds(ts_lit(as_date(start)))) / 3600).cast("long")
    return series.select(
        (F.floor(i / period)).cast("int").alias("cycle"), F.pmod(i, F.lit(period)).cast("int").alias("position"), F.col(value).alias("value")
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of ``columns`` (long form).

    One aggregation computes all covariances and deviations; a constant column
    or fewer than two rows gives NULL instead of an error.
    """
    aggs = []
    for a in columns:
        aggs.append(F.stddev_samp(a).alias(f"_sd_{a}"))
        for b in columns:
            aggs.append(F.covar_samp(a, b).alias(f"_cov_{a}_{b}"))
    stats = df.agg(F.count("*").alias("_n"), *aggs)
    pairs = []
    for a in columns:
        for b in columns:
            r = F.when(
                F.col("_n") >= 2,
                F.try_divide(F.col(f"_cov_{a}_{b}"), F.col(f"_sd_{a}") * F.col(f"_sd_{b}")),
            )
            pairs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("correlation")))
    return stats.select(F.inline(F.array(*pairs)))


def time_split(series: DataFrame, cutoff) -> DataFrame:
    """Label rows 'train' before ``cutoff`` and 'test' from it on."""
    return series.withColumn("split", F.when(F.col("hour_time") < ts_lit(cutoff), "train").otherwise("test"))


def future_frame(series: DataFrame, periods: int = 168, by: tuple = ()) -> DataFrame:
    """The next ``periods`` hourly timestamps after each series' last hour."""
    last = series.groupBy(*by).agg(F.max("hour_time").alias("_last")).where(F.col("_last").isNotNull())
    return last.select(
        *by,
        F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"),
        "_last",
    ).select(*by, F.col("step").cast("int"), (F.col("_last") + F.make_interval(hours=F.col("step"))).alias("hour_time"))


def fill_hours(series: DataFrame, start, end, by: tuple = (), values=("hau", "posts")) -> DataFrame:
    """Every hour from ``start`` 00:00 to ``end`` 23:00 per series, missing values 0."""
    lo = ts_lit(as_date(start))
    hi = ts_lit(dt.datetime.combine(as_date(end), dt.time(23)))
    if by:
        right = series.select(
            *[F.col(k).alias(f"_s_{k}") for k in by], F.col("hour_time").alias("_s_hour"), *[F.col(v).alias(f"_s_{v}") for v in values]
        )
        keys = series.select(*by).distinct()
        grid = keys.select(*by, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour_time"))
        cond = [grid[k].eqNullSafe(right[f"_s_{k}"]) for k in by] + [grid["hour_time"] == right["_s_hour"]]
        return grid.join(right, cond, "left").select(
            *by, "hour_time", *[F.coalesce(F.col(f"_s_{v}"), F.lit(0)).cast("long").alias(v) for v in values]
        )
    grid = series.sparkSession.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour_time"))
    return grid.join(series, "hour_time", "left").select(
        "hour_time", *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values]
    )


def positions(series: DataFrame, by: tuple = ()) -> DataFrame:
    """Index rows 0..n-1 by ``hour_time`` within each series.

    The window is partitioned by the series keys; one series (hours of history)
    is small however many events produced it.
    """
    w = Window.partitionBy(*by).orderBy("hour_time")
    return series.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


WINDOWS = ("expanding", "rolling")


def check_window(window: str) -> None:
    if window not in WINDOWS:
        raise ValueError(f"window must be one of {WINDOWS}")


def backtest_splits(series: DataFrame, min_train: int = 744, step: int = 24, horizon: int = 168, by: tuple = (),
                    window: str = "expanding") -> DataFrame:
    """Folds over row positions. With ``window='expanding'`` fold ``f`` trains on
    ``[0, min_train + step*f)``; with ``window='rolling'`` on the last
    ``min_train`` rows of that range, ``[step*f, min_train + step*f)``. Either way
    it tests on the next ``horizon`` rows."""
    check_window(window)
    idx = positions(series, by)
    n = idx.groupBy(*by).agg(F.count("*").alias("_n"))
    folds = n.where(F.col("_n") >= min_train + horizon).select(
        *by, F.explode(F.sequence(F.lit(0), ((F.col("_n") - min_train - horizon) / step).cast("int"))).alias("fold")
    )
    test_start = F.lit(min_train) + F.col("fold") * step
    first = F.col("fold") * step if window == "rolling" else F.lit(0)
    folds = folds.select(*by, "fold", first.alias("_first"), test_start.alias("_test")).withColumn(
        "train_hours", (F.col("_test") - F.col("_first")).cast("int")
    )
    marks = folds.select(
        *by,
        "fold",
        "train_hours",
        F.inline(
            F.array(
                F.struct(F.lit("train_start").alias("mark"), F.col("_first").alias("pos")),
                F.struct(F.lit("train_end").alias("mark"), (F.col("_test") - 1).alias("pos")),
                F.struct(F.lit("test_start").alias("mark"), F.col("_test").alias("pos")),
                F.struct(F.lit("test_end").alias("mark"), (F.col("_test") + horizon - 1).alias("pos")),
            )
        ),
    )
    cond = [marks[k].eqNullSafe(idx[k]) for k in by] + [marks["pos"] == idx["idx"]]
    located = marks.join(idx, cond).select(*[marks[k] for k in by], "fold", "train_hours", "mark", "hour_time")
    wide = located.groupBy(*by, "fold", "train_hours").pivot("mark", ["train_start", "train_end", "test_start", "test_end"]).agg(
        F.first("hour_time")
    )
    return wide.select(
        *by,
        F.col("fold").cast("int"),
        "train_start",
        "train_end",
        "test_start",
        "test_end",
        F.col("train_hours").cast("int"),
        F.lit(horizon).cast("int").alias("test_hours"),
    )
