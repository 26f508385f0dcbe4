import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from feedpulse.operators import forecast as fc
from feedpulse.operators import series as ops
from feedpulse.operators.dlt import DltConfig
from feedpulse.plans import forecast as plans
from tests.oracle import assert_same


def test_series_oracles(spark, sf001):
    for fn, sql in [
        (plans.hourly_active_users, plans.HOURLY_ACTIVE_USERS_SQL),
        (plans.hourly_features, plans.HOURLY_FEATURES_SQL),
        (plans.segment_hourly_features, plans.SEGMENT_HOURLY_FEATURES_SQL),
        (plans.seasonal_profile, plans.SEASONAL_PROFILE_SQL),
        (plans.correlation_matrix, plans.CORRELATION_MATRIX_SQL),
        (plans.time_split, plans.TIME_SPLIT_SQL),
        (plans.future_frame, plans.FUTURE_FRAME_SQL),
        (plans.backtest_splits, plans.BACKTEST_SPLITS_SQL),
    ]:
        assert assert_same(fn(spark, sf001), sf001, sql) > 0, fn.__name__


def test_scores_small_case(spark):
    t0 = dt.datetime(2025, 1, 1)
    hours = [t0 + dt.timedelta(hours=i) for i in range(6)]
    train = spark.createDataFrame([(hours[i], v) for i, v in enumerate([10, 12, 11, 15])], "hour_time timestamp, hau long")
    preds = spark.createDataFrame([(hours[4], 14, 13.0), (hours[5], 16, 18.0)], "hour_time timestamp, actual long, prediction double")
    s = fc.scores(preds).first()
    msd = fc.mean_squared_step(train).first().msd
    got = [round(x, 6) for x in (s.smape, s.wmape, s.mape, s.mse, s.mae, math.sqrt(s.mse / msd))]
    assert got == [0.095861, 0.1, 0.098214, 2.5, 1.5, 0.597614]


def planted(spark, keys=("a", "b", "c"), hours=1536):
    rows = []
    start = dt.datetime(2025, 1, 6)
    for j, key in enumerate(keys):
        rng = np.random.default_rng(j)
        t = np.arange(hours)
        posts = 800 + 300 * np.sin(2 * np.pi * t / 24) + rng.normal(0, 20, hours)
        hau = 150 + 20 * j + 0.01 * t + 25 * np.sin(2 * np.pi * (t + 3) / 24) + 0.2 * posts + rng.normal(0, 5, hours)
        rows += [(key, start + dt.timedelta(hours=int(i)), int(round(hau[i])), int(round(posts[i]))) for i in t]
    return spark.createDataFrame(rows, "key string, hour_time timestamp, hau long, posts long")


def test_many_series_recover_planted_coefficient(spark):
    series = planted(spark)
    fits = fc.fit_models(series.where(F.col("hour_time") < F.lit("2025-03-03").cast("timestamp")), [fc.MODELS["dlt_posts"]], by=("key",)).collect()
    assert len(fits) == 3
    for f in fits:
        assert abs(f.coefficient - 0.2) < 0.05 and len(f.seasonality) == 24
        assert all(0 <= w <= 1 for w in (f.level_smoothing, f.slope_smoothing, f.seasonality_smoothing))


def test_forecast_beats_seasonal_naive_and_is_layout_free(spark):
    series = planted(spark).withColumn("is_train", F.col("hour_time") < F.lit("2025-03-03").cast("timestamp"))
    cfgs = [fc.MODELS["dlt_posts"]]
    a = fc.forecast_models(series, cfgs, by=("key",), seed=3).toPandas()
    b = fc.forecast_models(series.repartition(5), cfgs, by=("key",), seed=3).toPandas()
    pd.testing.assert_frame_equal(
        a.sort_values(["key", "hour_time"]).reset_index(drop=True), b.sort_values(["key", "hour_time"]).reset_index(drop=True)
    )
    train = series.where("is_train").toPandas()
    for key, g in a.groupby("key"):
        last_day = train[train.key == key].sort_values("hour_time").hau.to_numpy()[-24:]
        naive = np.tile(last_day, len(g) // 24 + 1)[: len(g)]
        y, p = g.actual.to_numpy(float), g.prediction.to_numpy()
        smape = np.mean(2 * abs(y - p) / (abs(y) + abs(p)))
        smape_naive = np.mean(2 * abs(y - naive) / (abs(y) + abs(naive)))
        assert smape < smape_naive
        assert (g.lower <= g.prediction).all() and (g.prediction <= g.upper).all()
        assert np.mean((y >= g.lower) & (y <= g.upper)) >= 0.7
        assert np.allclose(g.trend + g.seasonality + g.regression, g.prediction)


def test_backtest_folds(spark):
    series = planted(spark, keys=("a",))
    preds = fc.backtest(series, [DltConfig("dlt")], by=("key",))
    summary = preds.groupBy("key").agg(F.count_distinct("fold").alias("folds"), F.count("*").alias("rows")).first()
    assert summary.folds == 27 and summary.rows == 27 * 168


def test_fit_and_bic_queries(spark, sf001):
    bic = {r.model: r for r in plans.model_bic(spark, sf001).collect()}
    assert set(bic) == {"dlt", "dlt_posts", "dlt_posts_prior"}
    assert bic["dlt_posts"].k > bic["dlt"].k and bic["dlt"].n == 1344
    for r in bic.values():
        assert abs(r.bic - (r.k * math.log(r.n) - 2 * r.loglik)) <= 1e-9 * abs(r.bic)
    coef = {r.model: r for r in plans.regression_coefficients(spark, sf001).collect()}
    assert coef["dlt_posts_prior"].coefficient >= 0 and coef["dlt_posts_prior"].sign == "+"


def test_rolling_and_expanding_splits(spark):
    hours = pd.date_range("2025-01-01", periods=60, freq="h")
    series = spark.createDataFrame(pd.DataFrame({"hour_time": hours, "hau": np.arange(60), "posts": np.arange(60)}))
    kw = dict(min_train=20, step=5, horizon=10)
    exp = {r.fold: r for r in ops.backtest_splits(series, **kw).collect()}
    rol = {r.fold: r for r in ops.backtest_splits(series, window="rolling", **kw).collect()}
    assert sorted(exp) == sorted(rol) == list(range(7))
    for f in range(7):
        assert exp[f].test_start == rol[f].test_start == hours[20 + 5 * f]
        assert exp[f].test_end == rol[f].test_end == hours[29 + 5 * f]
        assert exp[f].train_start == hours[0] and exp[f].train_hours == 20 + 5 * f
        assert rol[f].train_start == hours[5 * f] and rol[f].train_hours == 20
        assert exp[f].train_end == rol[f].train_end == hours[19 + 5 * f]


def test_rolling_backtest_fold_zero_matches_expanding(spark):
    series = planted(spark, keys=("a",))
    exp = fc.backtest(series, [DltConfig("dlt")], by=("key",)).toPandas()
    rol = fc.backtest(series, [DltConfig("dlt")], by=("key",), window="rolling").toPandas()
    assert len(rol) == len(exp) == 27 * 168
    pick = lambda d, f: d[d.fold == f].sort_values("hour_time").reset_index(drop=True)
    pd.testing.assert_frame_equal(pick(exp, 0), pick(rol, 0))
    assert not np.allclose(pick(exp, 10).prediction, pick(rol, 10).prediction)
    assert (pick(exp, 10).hour_time == pick(rol, 10).hour_time).all()


def test_multi_step_errors_are_affine_in_the_parameters():
    from feedpulse.operators import dlt

    rng = np.random.default_rng(5)
    n, m, theta = 24 * 10, 24, 0.8
    y = 100 + 30 * np.sin(np.arange(n) * 2 * np.pi / m) + rng.normal(0, 3, n)
    z, l0, b0, s0 = dlt._design(y, np.zeros((n, 0)), m)
    w = np.array([[0.2], [0.05], [0.1]]).reshape(3, 1, 1)[:, 0]
    origins, lead = [n - 2 * m, n - m], m
    errors, _, _, _, ahead = dlt._run(z, l0[None], b0[None], s0[None], theta, w[0:1], w[1:2], w[2:3], origins=origins, lead=lead)
    p = rng.normal(0, 1, z.shape[1] - 1)
    got = ahead[0][:, 0] + ahead[0][:, 1:] @ p
    rl, rb, rs = 0.2, 0.05, 0.1
    level, slope, season, g = p[0], p[1], p[2:2 + m].copy(), p[2 + m]
    want = []
    for t in range(n):
        if t in origins:
            lv, sl = level, slope
            for h in range(lead):
                want.append(y[t + h] - g * (t + h) - (lv + theta * sl + season[(t + h) % m]))
                lv, sl = lv + theta * sl, theta * sl
        j, carried, zt = t % m, level + theta * slope, y[t] - g * t
        new_level = rl * (zt - season[j]) + (1 - rl) * carried
        slope = rb * (new_level - level) + (1 - rb) * theta * slope
        season[j] = rs * (zt - new_level) + (1 - rs) * season[j]
        level = new_level
    assert np.allclose(got, want)


def test_no_regressor_forecast_tracks_seasonal_naive_with_a_weekly_bump():
    from feedpulse.operators import dlt

    # made up for the test: daily cycle, busier weekends, slow growth, noise
    rng = np.random.default_rng(11)
    t = np.arange(24 * 64)
    weekend = ((t // 24) % 7 >= 5).astype(float)
    y = 300 + 0.02 * t + 150 * np.sin(2 * np.pi * (t % 24) / 24) + 40 * weekend + rng.normal(0, 15, len(t))
    train, test = y[: 24 * 56], y[24 * 56:]
    fit = dlt.fit_dlt(train, None, DltConfig("dlt"))
    pred, *_ = dlt.forecast(fit, None, horizon=len(test), draws=0)
    naive = np.tile(train[-24:], len(test) // 24)
    smape = lambda a, b: np.mean(2 * np.abs(a - b) / (np.abs(a) + np.abs(b)))
    assert smape(test, pred) <= 1.25 * smape(test, naive)
    one_step = smape(train[24:], fit.fitted[24:])
    assert one_step < smape(train[24:], train[:-24])
