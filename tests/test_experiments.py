import datetime as dt
import math
import statistics
import struct

import xxhash
from pyspark.sql import functions as F

from feedpulse.operators import experiments as ops
from feedpulse.plans import experiments as plans
from feedpulse.sources import FEED_SCHEMA, MESSAGES_SCHEMA
from tests.oracle import assert_same

ARM_1 = [(1, 10), (2, 10), (3, 10), (8, 20)]
ARM_2 = [(2, 10), (5, 10), (6, 10), (14, 20), (4, 5)]


def small_ctr(spark):
    rows = [(1, i, l, v, l / v) for i, (l, v) in enumerate(ARM_1)] + [
        (2, 100 + i, l, v, l / v) for i, (l, v) in enumerate(ARM_2)
    ]
    return spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long, ctr double")


def test_pooled_and_smoothed(spark):
    pooled = {r.exp_group: r.ctr for r in ops.pooled_ctr(small_ctr(spark)).collect()}
    assert round(pooled[1], 6) == 0.28 and round(pooled[2], 6) == 0.563636
    sm = {(r.exp_group, r.user_id): r.smoothed_ctr for r in ops.smoothed_ctr(small_ctr(spark)).collect()}
    assert round(sm[(1, 0)], 6) == 0.16 and round(sm[(2, 100)], 6) == 0.321212


def test_bucket_matches_unsigned_xxh64_with_seed_zero(spark):
    ids = list(range(-5, 200)) + [2**62, -(2**62)]
    got = {r.id: r.b for r in spark.createDataFrame([(i,) for i in ids], "id long").select("id", ops.user_bucket("id").alias("b")).collect()}
    for i in ids:
        assert got[i] == xxhash.xxh64_intdigest(struct.pack("<q", i), seed=0) % 50


def test_bootstrap_is_partitioning_free_and_centered(spark, sf001):
    ctr = plans.user_ctr(spark, sf001)
    a = ops.poisson_bootstrap(ctr.repartition(3), 200, 11)
    b = ops.poisson_bootstrap(ctr.repartition(7), 200, 11)
    assert sorted(a.collect()) == sorted(b.collect())
    pooled = {r.exp_group: r for r in ops.pooled_ctr(ctr).collect()}
    stats = {r.exp_group: r for r in a.groupBy("exp_group").agg(F.avg("ctr").alias("m"), F.stddev("ctr").alias("s")).collect()}
    for g, p in pooled.items():
        se = math.sqrt(sum((r.likes - p.ctr * r.views) ** 2 for r in ctr.where(F.col("exp_group") == g).collect())) / p.views
        assert abs(stats[g].m - p.ctr) <= 0.1 * se + 0.001 * p.ctr + 3 * se / math.sqrt(200)
        assert abs(stats[g].s - se) <= 0.3 * se


def test_experiment_oracles(spark, sf001):
    for fn, sql in [
        (plans.user_ctr, plans.USER_CTR_SQL),
        (plans.group_sizes, plans.GROUP_SIZES_SQL),
        (plans.pooled_ctr, plans.POOLED_CTR_SQL),
        (plans.smoothed_ctr, plans.SMOOTHED_CTR_SQL),
        (plans.ctr_histogram, plans.CTR_HISTOGRAM_SQL),
    ]:
        assert assert_same(fn(spark, sf001), sf001, sql) > 0, fn.__name__


def test_report_rows(spark, sf001):
    rows = {r.method: r for r in plans.ab_test_job(spark, sf001, replicates=200).collect()}
    assert set(rows) == {"welch_raw", "mann_whitney_raw", "welch_smoothed", "welch_bucket", "mann_whitney_bucket", "bootstrap"}
    assert rows["bootstrap"].low <= rows["bootstrap"].statistic <= rows["bootstrap"].high
    raw = plans.welch_ctr_test(spark, sf001).first()
    assert rows["welch_raw"].statistic == raw.t and rows["welch_raw"].p_value == raw.p_value


def test_bootstrap_weighs_equal_users_as_if_drawn_one_by_one(spark):
    # Made up for the test: an arm of 900 users with three kinds of behaviour.
    kinds = [(0, 2), (1, 4), (6, 10)]
    rows = [(1, i, *kinds[i % 3], None) for i in range(900)]
    boot = ops.poisson_bootstrap(spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long, ctr double"), 4000, 3)
    got = boot.agg(F.count("*").alias("n"), F.avg("ctr").alias("m"), F.stddev("ctr").alias("s")).first()
    c = 7 / 16
    se = math.sqrt(sum(300 * (likes - c * views) ** 2 for likes, views in kinds)) / 4800
    assert got.n == 4000 and abs(got.m - c) < 0.1 * se and abs(got.s - se) < 0.05 * se


def test_scorecard_by_hand(spark):
    day = lambda d, h=12: dt.datetime(2024, 1, d, h)
    # Made up for the test: user 1 is in two groups, user 4 returns, user 5 writes but has no feed rows.
    feed = [(1, "view", 1, 1), (1, "view", 2, 1), (1, "like", 2, 1), (2, "view", 3, 1), (1, "view", 3, 2), (3, "LIKE", 3, 2), (4, "view", 3, 2), (4, "view", 8, 2), (3, "view", 15, 2), (6, "view", 9, 3)]
    events = spark.createDataFrame([(u, 1, a, day(d), g, 20, 1, "iOS") for u, a, d, g in feed], FEED_SCHEMA)
    messages = spark.createDataFrame([(u, 1, day(d)) for u, d in [(1, 1), (1, 7), (4, 8), (5, 2)]], MESSAGES_SCHEMA)
    users = ops.scorecard_users(events, messages, "2024-01-01", "2024-01-07")
    assert sorted(tuple(r) for r in users.collect()) == [(1, 1, 2, 1, 2, 2, 0), (1, 2, 1, 0, 1, 0, 0), (2, 1, 1, 0, 1, 2, 0), (2, 3, 0, 0, 1, 0, 0), (2, 4, 1, 0, 1, 0, 1)]
    got = {r.metric: r for r in ops.scorecard(users).collect()}
    assert set(got) == set(ops.SCORECARD_METRICS) and {r.exp_group for r in got.values()} == {2}
    welch = lambda a, b: (statistics.mean(a) - statistics.mean(b)) / math.sqrt(statistics.variance(a) / len(a) + statistics.variance(b) / len(b))
    assert math.isclose(got["views"].t, welch([2, 1], [1, 0, 1])) and math.isclose(got["views"].uplift, 2 / 3 / 1.5 - 1)
    assert (got["views"].users, got["views"].control_users, got["retained"].uplift) == (3, 2, None)


def test_scorecard_corrects_for_the_number_of_tests(spark):
    # Made up for the test: one clear and one weak difference in views, the rest constant.
    rows = [(g, u, u % 5 + shift, 0, 1, 0, 1) for g, shift in ((1, 0.0), (2, 3.0), (3, 0.72)) for u in range(60)]
    users = spark.createDataFrame(rows, "exp_group int, user_id long, views double, likes int, active_days int, messages int, retained int")
    got = {(r.exp_group, r.metric): r for r in ops.scorecard(users, alpha=0.01).collect()}
    weak = got[(3, "views")]
    assert 0.005 < weak.p_value < 0.01 and not weak.significant and got[(2, "views")].significant
    assert len(got) == 10 and sum(r.p_value is not None for r in got.values()) == 2


def test_every_segment_is_tested_like_an_experiment_of_its_own(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    feed = feed.withColumn("os", F.when(F.col("user_id") % 3 > 0, F.col("os")))  # a third of the users have no OS here
    rows = {(r.os, r.gender, r.method): r for r in ops.experiment_segments(feed, plans.START, plans.END, replicates=200).collect()}
    segments = {k[:2] for k in rows}
    assert len(rows) == 6 * len(segments) and any(os is None for os, _ in segments) and len(segments) > 4
    for os, gender in [("iOS", "female"), ("Android", "male"), next(k for k in segments if k[0] is None)]:
        own = feed.where(F.col("os").eqNullSafe(F.lit(os)) & (F.coalesce(F.col("gender") == 1, F.lit(False)) == (gender == "female")))
        ctr = ops.user_ctr(own, plans.START, plans.END)
        sizes = {r.exp_group: r.users for r in ops.group_sizes(ctr).collect()}
        for r in ops.experiment_report(ctr, replicates=200).collect():
            got = rows[os, gender, r.method]
            assert (got.users_a, got.users_b) == (sizes.get(1, 0), sizes.get(2, 0))
            if r.method == "bootstrap":
                assert got.statistic is None and (r.statistic is None or min(sizes.values()) < 20 or abs(got.mean_diff - r.statistic) < 0.02)
            elif r.p_value is not None:
                assert math.isclose(got.p_value, r.p_value) and math.isclose(got.statistic, r.statistic) and got.significant == r.significant
            else:
                assert got.p_value is None and got.significant is None
