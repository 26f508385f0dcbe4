import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators import audience as ops
from feedpulse.plans import audience as plans
from feedpulse.sources import FEED_SCHEMA, MESSAGES_SCHEMA
from tests.oracle import assert_same


def _feed(spark, rows):
    return spark.createDataFrame(
        [(u, p, a, t, 1, 20, 1, "iOS") for u, p, a, t in rows], FEED_SCHEMA
    )


def test_lifecycle_small_case(spark):
    t = lambda d: dt.datetime.fromisoformat(d + " 12:00:00")
    feed = _feed(spark, [(1, 1, "view", t("2024-01-02")), (1, 1, "view", t("2024-01-09")),
                         (2, 1, "view", t("2024-01-03")), (2, 1, "like", t("2024-01-16"))])
    got = {(r.this_week.isoformat(), r.status): r.count_users for r in ops.weekly_lifecycle(feed, "2024-01-17").collect()}
    assert got == {
        ("2024-01-01", "new"): 2,
        ("2024-01-08", "retained"): 1,
        ("2024-01-08", "gone"): -1,
        ("2024-01-15", "new"): 1,
        ("2024-01-15", "gone"): -1,
    }


def test_top_posts_weighting(spark):
    t = dt.datetime(2024, 1, 17, 9)
    feed = _feed(spark, [(1, 7, "like", t), (2, 7, "like", t)])
    messages = spark.createDataFrame([(1, 5, t), (1, 5, t), (1, 6, t)], MESSAGES_SCHEMA)
    weighted = ops.top_posts(feed, messages, "2024-01-17").collect()
    once = ops.top_posts(feed, messages, "2024-01-17", weight="once").collect()
    assert [(r.post_id, r.likes) for r in weighted] == [(7, 3)]
    assert [(r.post_id, r.likes) for r in once] == [(7, 1)]


def test_lifecycle_laws(spark, sf001):
    m = plans.lifecycle_matrix(spark, sf001).orderBy("this_week").collect()
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    wau = {
        r.w: r.n
        for r in feed.where(F.col("time") < F.lit("2025-03-07").cast("timestamp"))
        .groupBy(F.trunc(F.to_date("time"), "week").alias("w"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    for prev, cur in zip(m, m[1:]):
        assert cur.new + cur.retained == wau.get(cur.this_week, 0)
        assert cur.retained - cur.gone == wau[prev.this_week]


def test_audience_oracles(spark, sf001):
    cases = [
        (plans.weekly_lifecycle, plans.WEEKLY_LIFECYCLE_SQL),
        (plans.lifecycle_matrix, plans.LIFECYCLE_MATRIX_SQL),
        (plans.weekly_summary, plans.WEEKLY_SUMMARY_SQL),
        (plans.cohort_retention, plans.COHORT_RETENTION_SQL),
        (plans.retention_matrix, plans.RETENTION_MATRIX_SQL),
        (plans.top_posts, plans.TOP_POSTS_SQL),
        (plans.top_posts_once, plans.TOP_POSTS_ONCE_SQL),
        (plans.top_senders, plans.TOP_SENDERS_SQL),
        (plans.top_receivers, plans.TOP_RECEIVERS_SQL),
    ]
    for fn, sql in cases:
        assert assert_same(fn(spark, sf001), sf001, sql) > 0, fn.__name__


def test_approx_lifecycle_within_bound(spark, sf001):
    exact = {(r.this_week, r.status): r.count_users for r in plans.weekly_lifecycle(spark, sf001).collect()}
    approx = {(r.this_week, r.status): r.count_users for r in plans.approx_weekly_lifecycle(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(0.05 * abs(n), 2 if abs(n) < 40 else 0)


def test_report_job_is_idempotent(spark, sf001, scratch):
    first = plans.audience_report_job(spark, sf001, output_dir=scratch)
    assert assert_same(first, sf001, plans.AUDIENCE_REPORT_SQL) == 1
    plans.audience_report_job(spark, sf001, output_dir=scratch)
    assert spark.read.parquet(f"{scratch}/outbox").count() == 1
    senders = spark.read.option("header", True).csv(f"{scratch}/top_senders/as_of=2025-03-06")
    assert "user_id" in senders.columns and senders.count() > 0
    assert spark.read.parquet(f"{scratch}/retention_matrix").count() > 0


def test_a_daily_run_reads_new_days_only(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    new = f"{scratch}/new"
    feed.where(F.col("time") >= F.lit("2025-03-05").cast("timestamp")).write.parquet(f"{new}/feed_actions.parquet")
    path = f"{scratch}/days"
    plans.stored_activity(spark, sf001, "2025-03-05", path=path)
    for day in ("2025-03-06", "2025-03-06", "2025-03-02"):  # older events are no longer there to be read
        activity = plans.stored_activity(spark, new, day, path=path)
        for ours, whole in ((ops.weekly_lifecycle(activity, day), ops.weekly_lifecycle(feed, day)), (ops.cohort_retention(activity, day), ops.cohort_retention(feed, day))):
            assert sorted(ours.collect()) == sorted(whole.collect())
    assert plans.stored_activity(spark, new, "2020-01-01", path=f"{scratch}/none").isEmpty()


def test_large_weeks_are_estimated_from_small_sketches(spark):
    monday = lambda w: F.lit(f"2024-01-{w:02d} 12:00:00").cast("timestamp")
    users = lambda lo, hi, w: spark.range(lo, hi).select(F.col("id").alias("user_id"), monday(w).alias("time"))
    feed = users(0, 60_000, 1).unionByName(users(20_000, 90_000, 8)).unionByName(users(0, 5, 22))
    exact = {(r.this_week, r.status): r.count_users for r in ops.weekly_lifecycle(feed, "2024-01-25").collect()}
    got = {(r.this_week, r.status): r.count_users for r in ops.approx_weekly_lifecycle(feed, "2024-01-25", lg_entries=13).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * abs(n) for k, n in exact.items())
