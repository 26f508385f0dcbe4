"""Forecasting many hourly series at once on Spark.

Series are reduced from events by Spark (``operators.series``). Each fit is one
group of ``groupBy(series keys, model[, fold]).applyInPandas``: a group holds one
series' hours (bounded by the length of history, not by event volume), and the
groups -- series x model configurations x backtest folds -- spread over all
executors. Random draws are seeded from the group key, so results do not depend
on which worker runs a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.operators.dlt import DltConfig, fit_dlt, forecast, seasonality_by_hour, stable_seed
from feedpulse.operators.series import check_window, positions
from feedpulse.session import ship_package

MODELS = {
    "dlt": DltConfig("dlt"),
    "dlt_posts": DltConfig("dlt_posts", regressors=("posts",)),
    "dlt_posts_prior": DltConfig("dlt_posts_prior", regressors=("posts",), prior_sd=0.2, sign="+"),
    "dlt_posts_auto_ridge": DltConfig("dlt_posts_auto_ridge", regressors=("posts",), penalty="auto_ridge"),
    "dlt_posts_lasso": DltConfig("dlt_posts_lasso", regressors=("posts",), penalty="lasso"),
}


def damping_configs(values=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)) -> list[DltConfig]:
    return [DltConfig(f"dlt_damped_{v:.1f}", damped_factor=v) for v in values]


def _key_fields(df: DataFrame, by) -> list[T.StructField]:
    return [df.schema[k] for k in by]


def _with_models(series: DataFrame, configs: list[DltConfig]) -> DataFrame:
    return series.withColumn("model", F.explode(F.array(*[F.lit(c.name) for c in configs])))


def _spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition the fit groups over all task slots.

    Fit groups are few rows but much CPU each; adaptive execution would coalesce
    such a small shuffle into one or two tasks and run the fits one after another.
    An explicit repartition on the group keys is kept as it is, and the grouped
    map that follows reuses it without another shuffle.
    """
    sc = df.sparkSession.sparkContext
    parts = max(sc.defaultParallelism * 2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *keys)


FIT_FIELDS = [
    T.StructField("model", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("damped_factor", T.DoubleType()),
    T.StructField("level_smoothing", T.DoubleType()),
    T.StructField("slope_smoothing", T.DoubleType()),
    T.StructField("seasonality_smoothing", T.DoubleType()),
    T.StructField("seasonality", T.ArrayType(T.DoubleType())),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("penalty", T.StringType()),
    T.StructField("sign", T.StringType()),
]


def _x(pdf: pd.DataFrame, cfg: DltConfig):
    return pdf[list(cfg.regressors)].to_numpy(dtype=float) if cfg.regressors else None


def fit_models(series: DataFrame, configs: list[DltConfig], by: tuple = (), value: str = "hau") -> DataFrame:
    """One row of fitted parameters per series and configuration.

    ``series`` holds consecutive hours (gaps filled) with ``hour_time``, ``value``
    and the regressor columns.
    """
    cfgs = {c.name: c for c in configs}
    schema = T.StructType(_key_fields(series, by) + FIT_FIELDS)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_time")
        cfg = cfgs[pdf["model"].iloc[0]]
        fit = fit_dlt(pdf[value].to_numpy(dtype=float), _x(pdf, cfg), cfg)
        hour0 = int(pd.Timestamp(pdf["hour_time"].iloc[0]).hour)
        row = {k: pdf[k].iloc[0] for k in by}
        row.update(
            model=cfg.name,
            n=fit.n,
            damped_factor=cfg.damped_factor,
            level_smoothing=fit.level_smoothing,
            slope_smoothing=fit.slope_smoothing,
            seasonality_smoothing=fit.seasonality_smoothing,
            seasonality=seasonality_by_hour(fit, hour0),
            coefficient=float(fit.coefficients[0]) if len(fit.coefficients) else None,
            loglik=fit.loglik,
            k=fit.k,
            sigma=fit.sigma,
            penalty=(None if not cfg.regressors else ("normal_prior" if cfg.prior_sd is not None else cfg.penalty)),
            sign=cfg.sign,
        )
        return pd.DataFrame([row])

    rows = _spread(_with_models(series, configs), [*by, "model"])
    ship_package(rows.sparkSession)
    return rows.groupBy(*by, "model").applyInPandas(fit_group, schema)


FORECAST_FIELDS = [
    T.StructField("model", T.StringType()),
    T.StructField("hour_time", T.TimestampType()),
    T.StructField("actual", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("seasonality", T.DoubleType()),
    T.StructField("regression", T.DoubleType()),
]


def forecast_models(series: DataFrame, configs: list[DltConfig], cutoff_col: str = "is_train", by: tuple = (),
                    value: str = "hau", draws: int = 1000, seed: int = 0) -> DataFrame:
    """Fit on the rows flagged ``is_train`` and forecast the others in time order.

    Future rows carry the known regressor values; their ``value`` (if any) is
    returned as ``actual`` and never enters the fit.
    """
    cfgs = {c.name: c for c in configs}
    schema = T.StructType(_key_fields(series, by) + FORECAST_FIELDS)

    def run_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_time")
        cfg = cfgs[pdf["model"].iloc[0]]
        train = pdf[pdf[cutoff_col]]
        test = pdf[~pdf[cutoff_col]]
        fit = fit_dlt(train[value].to_numpy(dtype=float), _x(train, cfg), cfg)
        key = [pdf[k].iloc[0] for k in by]
        pred, lo, hi, trend, seas, reg = forecast(
            fit, _x(test, cfg), horizon=len(test), draws=draws, seed=stable_seed(seed, cfg.name, *key)
        )
        out = pd.DataFrame(
            {
                "model": cfg.name,
                "hour_time": test["hour_time"].to_numpy(),
                "actual": test[value].astype("Int64").to_numpy() if value in test else None,
                "prediction": pred,
                "lower": lo,
                "upper": hi,
                "trend": trend,
                "seasonality": seas,
                "regression": reg,
            }
        )
        for k, v in zip(by, key):
            out.insert(0, k, v)
        return out[[f.name for f in schema.fields]]

    rows = _spread(_with_models(series, configs), [*by, "model"])
    ship_package(rows.sparkSession)
    return rows.groupBy(*by, "model").applyInPandas(run_group, schema)


BACKTEST_FIELDS = [
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("hour_time", T.TimestampType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("train_msd", T.DoubleType()),
]


def backtest(series: DataFrame, configs: list[DltConfig], min_train: int = 744, step: int = 24, horizon: int = 168,
             by: tuple = (), value: str = "hau", window: str = "expanding") -> DataFrame:
    """Refit every configuration on every fold and predict its test rows.

    Folds are those of ``backtest_splits``: an ``expanding`` fold trains on the
    first ``min_train + step * fold`` rows, a ``rolling`` one on the last
    ``min_train`` of them; both predict the next ``horizon``. Each row is copied
    to exactly the folds whose train-plus-test span holds it (a generator, no
    join), then one group per (series, model, fold) fits and predicts.
    ``train_msd`` is the fold's mean squared one-step training difference, the
    RMSSE scale.
    """
    check_window(window)
    cfgs = {c.name: c for c in configs}
    schema = T.StructType(_key_fields(series, by) + BACKTEST_FIELDS)
    idx = positions(series, by).withColumn("_n", F.count("*").over(Window.partitionBy(*by)))
    last_fold = F.floor((F.col("_n") - min_train - horizon) / step).cast("int")
    if window == "rolling":
        last_fold = F.least(last_fold, F.floor(F.col("idx") / step).cast("int"))
    first_fold = F.greatest(F.lit(0), F.ceil((F.col("idx") - min_train - horizon + 1) / step).cast("int"))
    rows = idx.where(last_fold >= first_fold).withColumn("fold", F.explode(F.sequence(first_fold, last_fold)))

    def run_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        cfg = cfgs[pdf["model"].iloc[0]]
        fold = int(pdf["fold"].iloc[0])
        n_train = min_train + step * fold
        first = step * fold if window == "rolling" else 0
        train = pdf[(pdf["idx"] >= first) & (pdf["idx"] < n_train)]
        test = pdf[(pdf["idx"] >= n_train) & (pdf["idx"] < n_train + horizon)]
        y = train[value].to_numpy(dtype=float)
        fit = fit_dlt(y, _x(train, cfg), cfg)
        pred, *_ = forecast(fit, _x(test, cfg), horizon=len(test), draws=0)
        out = pd.DataFrame(
            {
                "model": cfg.name,
                "fold": fold,
                "hour_time": test["hour_time"].to_numpy(),
                "actual": test[value].to_numpy(dtype=float),
                "prediction": pred,
                "train_msd": float(np.mean(np.diff(y) ** 2)) if len(y) > 1 else np.nan,
            }
        )
        for k in by:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[f.name for f in schema.fields]]

    rows = _spread(_with_models(rows, configs), [*by, "model", "fold"])
    ship_package(rows.sparkSession)
    return rows.groupBy(*by, "model", "fold").applyInPandas(run_group, schema)


def scores(predictions: DataFrame, by: tuple = (), actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    """sMAPE, WMAPE, MAPE (fractions), MSE and MAE pooled over all rows.

    Rows with a zero denominator are skipped in the score that divides by it.
    """
    y = F.col(actual).cast("double")
    p = F.col(predicted).cast("double")
    e = y - p
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n"),
        (2.0 * F.avg(F.try_divide(F.abs(e), F.abs(y) + F.abs(p)))).alias("smape"),
        F.try_divide(F.sum(F.abs(e)), F.sum(F.abs(y))).alias("wmape"),
        F.avg(F.abs(F.try_divide(e, y))).alias("mape"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
    )


def mean_squared_step(series: DataFrame, value: str = "hau", by: tuple = ()) -> DataFrame:
    """``mean((y_t - y_(t-1))^2)`` over consecutive rows of each series."""
    w = Window.partitionBy(*by).orderBy("hour_time")
    d = series.select(*by, (F.col(value) - F.lag(value).over(w)).alias("_d"))
    return d.groupBy(*by).agg(F.avg(F.col("_d") * F.col("_d")).alias("msd"))
