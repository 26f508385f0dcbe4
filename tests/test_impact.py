import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators import impact as ops
from feedpulse.plans import impact as plans
from feedpulse.sources import FEED_SCHEMA, MESSAGES_SCHEMA
from tests.oracle import assert_same

START = dt.datetime(2024, 1, 20, 12)


def _events(spark, per_bucket, event_views):
    """Made up for the test: views are 3 + 2 x messages in every bucket before the event."""
    feed, sent = [], []
    for i, n in enumerate(per_bucket):
        ts = START - dt.timedelta(minutes=15 * (len(per_bucket) - i))
        sent += [(u, None, ts) for u in range(n)]
        feed += [(u, 1, "view", ts, 1, 20, 1, "iOS") for u in range(3 + 2 * n)]
    for i, n in enumerate(event_views):
        ts = START + dt.timedelta(minutes=15 * i)
        sent += [(u, None, ts) for u in range(4)]
        feed += [(u, 1, "view", ts, 1, 20, 1, "iOS") for u in range(n)]
    return spark.createDataFrame(feed, FEED_SCHEMA), spark.createDataFrame(sent, MESSAGES_SCHEMA)


def _impact(spark, per_bucket, event_views, buckets=3):
    df = ops.event_impact(*_events(spark, per_bucket, event_views), START, START + dt.timedelta(minutes=15 * buckets))
    return df.where(F.col("metric") == "views").orderBy("ts").collect()


def test_planted_effect_is_found(spark):
    rows = _impact(spark, [1, 2, 3, 5, 8, 2], [11, 1])
    assert [r.actual for r in rows] == [11, 1, 0]
    assert [round(r.expected, 9) for r in rows] == [11, 11, 3]
    assert [round(r.cumulative_effect, 9) for r in rows] == [0, -10, -13]
    assert all(abs(r.low - r.effect) < 1e-5 and r.low <= r.effect <= r.high for r in rows)


def test_nothing_is_expected_without_a_fit(spark):
    for training in ([1, 2], [4, 4, 4, 4]):
        rows = _impact(spark, training, [7], buckets=1)
        assert [tuple(r)[2:] for r in rows] == [(7, None, None, None, None, None)]


def test_impact_oracle(spark, sf001):
    assert assert_same(plans.event_impact_job(spark, sf001), sf001, plans.EVENT_IMPACT_SQL) == 9
