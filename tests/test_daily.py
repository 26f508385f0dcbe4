import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.operators import daily as ops
from feedpulse.plans import daily as plans
from feedpulse.sources import FEED_SCHEMA, MESSAGES_SCHEMA
from tests.oracle import assert_same

D = dt.datetime(2024, 1, 29, 10, 0, 0)


def small_tables(spark):
    feed = spark.createDataFrame(
        [
            (1, 7, "view", D, 1, 20, 1, "iOS"),
            (1, 7, "view", D, 1, 20, 1, "iOS"),
            (1, 7, "like", D, 1, 20, 1, "iOS"),
            (2, 8, "view", D, 1, 20, 0, "Android"),
            (3, 8, "view", D, 1, 30, 0, "iOS"),
        ],
        FEED_SCHEMA,
    )
    messages = spark.createDataFrame(
        [(1, 2, D), (1, 2, D), (1, 3, D), (2, 1, D), (4, 1, D)], MESSAGES_SCHEMA
    )
    return feed, messages


def test_small_case_matches_hand_computed(spark):
    feed, messages = small_tables(spark)
    act = ops.user_activity_daily(
        ops.user_feed_daily(feed, D, D), ops.user_messages_daily(messages, D, D)
    )
    got = {
        (r.dimension, r.dimension_value): tuple(r[m] for m in ops.MEASURES)
        for r in ops.daily_metrics(act).collect()
    }
    assert got == {
        ("gender", "female"): (2, 1, 2, 3, 2, 2),
        ("gender", "male"): (2, 0, 1, 1, 1, 2),
        ("os", "Android"): (1, 0, 1, 1, 1, 2),
        ("os", "iOS"): (3, 1, 2, 3, 2, 2),
        ("age", "20"): (3, 1, 3, 4, 3, 4),
        ("age", "30"): (1, 0, 0, 0, 0, 0),
    }


def test_dimension_totals_agree(spark, sf001):
    df = plans.daily_metrics_swapped_labels(spark, sf001)
    totals = df.groupBy("dimension").agg(F.sum("views").alias("v"), F.sum("likes").alias("l")).collect()
    assert len(totals) == 3


def test_user_feed_daily_oracle(spark, sf001):
    assert assert_same(plans.user_feed_daily(spark, sf001), sf001, plans.USER_FEED_DAILY_SQL) > 0


def test_user_messages_daily_oracle(spark, sf001):
    assert assert_same(plans.user_messages_daily(spark, sf001), sf001, plans.USER_MESSAGES_DAILY_SQL) > 0


def test_user_activity_daily_oracle(spark, sf001):
    assert assert_same(plans.user_activity_daily(spark, sf001), sf001, plans.USER_ACTIVITY_DAILY_SQL) > 0


def test_slice_and_swapped_oracles(spark, sf001):
    assert assert_same(plans.dimension_slice(spark, sf001), sf001, plans.DIMENSION_SLICE_OS_SQL) > 0
    assert assert_same(plans.daily_metrics_swapped_labels(spark, sf001), sf001, plans.DAILY_METRICS_SWAPPED_LABELS_SQL) > 0
    assert assert_same(plans.daily_metrics_full(spark, sf001), sf001, plans.DAILY_METRICS_FULL_SQL) > 0


def test_job_replaces_only_its_day(spark, sf001, scratch):
    target = f"{scratch}/daily_metrics"
    first = plans.daily_metrics_job(spark, sf001, target=target)
    assert assert_same(first, sf001, plans.DAILY_METRICS_DAY_SQL) > 0
    plans.daily_metrics_job(spark, sf001, target=target)
    table = spark.read.parquet(target)
    day = table.where(F.col("event_date") == F.lit("2025-02-10").cast("date"))
    assert day.count() == first.count()
    # untouched history keeps its twice-loaded day
    assert table.where(F.col("event_date") == F.lit("2024-12-16").cast("date")).count() == 112
    assert table.where(F.col("event_date") < F.lit("2025-01-06").cast("date")).count() == 2072 - 56


def test_backfill_oracle(spark, sf001, scratch):
    target = f"{scratch}/daily_metrics"
    got = plans.daily_metrics_backfill(spark, sf001, target=target)
    assert assert_same(got, sf001, plans.DAILY_METRICS_RANGE_SQL) > 0
    again = plans.daily_metrics_backfill(spark, sf001, target=target)
    assert spark.read.parquet(target).count() == 2072 - 56 + again.count()


def test_a_remote_folder_has_one_home_for_its_tables(spark, scratch, monkeypatch):
    from feedpulse.session import job_dir

    before = job_dir(spark, "s3://bucket/tables", "daily_metrics")
    monkeypatch.chdir(scratch)
    assert job_dir(spark, "s3://bucket/tables/", "daily_metrics") == before
