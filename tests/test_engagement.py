import datetime as dt
import re

from pyspark.sql import functions as F

from feedpulse.operators import engagement as ops
from feedpulse.plans import engagement as plans
from feedpulse.sources import FEED_SCHEMA, MESSAGES_SCHEMA
from tests.oracle import assert_same


def _t(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {hour:02d}:00:00")


def _feed(spark, rows):
    return spark.createDataFrame([(u, 1, "view", t, 1, 20, 1, "iOS") for u, t in rows], FEED_SCHEMA)


def test_rolling_counts_against_brute_force(spark):
    # user 1 is active with gaps, user 2 logs many repeated rows on one day,
    # user 3 appears once before the reported range only
    rows = [(1, _t("2024-01-01")), (1, _t("2024-01-03")), (1, _t("2024-01-12")),
            (3, _t("2023-12-20"))] + [(2, _t("2024-01-03", h)) for h in range(24)] * 3
    got = {r.event_date.isoformat(): (r.dau, r.wau, r.mau) for r in
           ops.rolling_active_users(_feed(spark, rows), "2024-01-01", "2024-01-20", week=7, month=30).collect()}
    days = {(u, t.date()) for u, t in rows}
    for i in range(20):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        want = tuple(
            len({u for u, x in days if d - dt.timedelta(days=w - 1) <= x <= d}) for w in (1, 7, 30)
        )
        assert got[d.isoformat()] == want, d
    assert len(got) == 20


def test_app_audience_small_case(spark):
    feed = _feed(spark, [(1, _t("2024-01-01")), (2, _t("2024-01-01")), (2, _t("2024-01-01"))])
    messages = spark.createDataFrame(
        [(2, 5, _t("2024-01-01")), (3, None, _t("2024-01-01")), (3, 1, _t("2024-01-02"))], MESSAGES_SCHEMA
    )
    got = {r.event_date.isoformat(): (r.feed_only, r.messenger_only, r.both, r.total_users)
           for r in ops.app_audience_daily(feed, messages, "2024-01-01", "2024-01-02").collect()}
    assert got == {"2024-01-01": (1, 1, 1, 3), "2024-01-02": (0, 1, 0, 1)}


def test_engagement_oracles(spark, sf001):
    assert assert_same(plans.app_audience_daily(spark, sf001), sf001, plans.APP_AUDIENCE_DAILY_SQL) > 0
    assert assert_same(plans.feed_active_users_rolling(spark, sf001), sf001, plans.FEED_ACTIVE_USERS_ROLLING_SQL) > 0


def _activity(spark):
    """Made up for the test: gaps of exactly and just over half an hour, midnight, repeats, one source only."""
    base = dt.datetime(2024, 1, 1, 22, 0)
    minutes = {1: [0, 0, 30, 61, 119, 121, 1500], 2: [5], 3: [-60, 10_000, 10_020, 11_520], 4: [0, 1440, 10_080]}
    rows = [(u, base + dt.timedelta(minutes=m, seconds=u)) for u, ms in minutes.items() for m in ms]
    feed, sent = [r for i, r in enumerate(rows) if i % 3], [r for i, r in enumerate(rows) if i % 3 == 0 or r[0] == 2]
    return feed, sent, _feed(spark, feed), spark.createDataFrame([(u, None, t) for u, t in sent], MESSAGES_SCHEMA)


def _sessions(feed, sent):
    out = []
    for user in {u for u, _ in feed + sent}:
        last = None
        for t, source in sorted([(t, 0) for u, t in feed if u == user] + [(t, 1) for u, t in sent if u == user]):
            if last is None or t - last > dt.timedelta(minutes=30) or t.date() != last.date():
                out.append([user, t, t, [0, 0]])
            out[-1][2] = last = t
            out[-1][3][source] += 1
    return out


def test_sessions_against_brute_force(spark):
    feed, sent, f, m = _activity(spark)
    got = {(r.user_id, r.session_start, r.session_end, r.seconds, r.feed_events, r.messages) for r in ops.app_sessions(f, m).collect()}
    assert got == {(u, a, b, (b - a).total_seconds(), *n) for u, a, b, n in _sessions(feed, sent)}
    assert ops.app_sessions(f.limit(0), m.limit(0)).isEmpty()


def test_product_metrics_against_brute_force(spark):
    feed, sent, f, m = _activity(spark)
    days = {(u, t.date()) for u, t in feed + sent}
    first = {u: min(d for x, d in days if x == u) for u, _ in days}
    last, want = max(d for _, d in days), {}
    for day in {d for _, d in days}:
        new = [u for u, d in first.items() if d == day]
        lengths = [(b - a).total_seconds() for _, a, b, _ in _sessions(feed, sent) if a.date() == day]
        back = [None if not new or day + dt.timedelta(days=n) > last else sum((u, day + dt.timedelta(days=n)) in days for u in new) / len(new) for n in (1, 7)]
        want[day] = (sum(d == day for _, d in days), len(new), *back, len(lengths), sum(lengths) / len(lengths))
    assert {r.event_date: tuple(r)[1:] for r in ops.product_metrics(ops.app_sessions(f, m)).collect()} == want
    assert any(v[2] for v in want.values()) and any(v[3] for v in want.values())


def test_sessions_are_found_in_more_tasks_the_more_events_there_are(spark, capsys):
    events = spark.range(100_000_000).select(F.col("id").alias("user_id"), F.timestamp_seconds("id").alias("time"))
    ops.app_sessions(events, events).explain()
    assert re.search(r"hashpartitioning\(user_id#\d+L?, day#\d+, 200\)", capsys.readouterr().out)


def test_users_are_dealt_once_to_the_given_tasks(spark, monkeypatch, capsys):
    *_, f, m = _activity(spark)
    stored = []
    monkeypatch.setattr(ops, "materialize", lambda df: stored.append(df) or df)
    ops.product_metrics(ops.app_sessions(f, m), 77)
    stored[0].explain()
    assert len(re.findall(r"hashpartitioning\(user_id#\d+L?, 77\)", capsys.readouterr().out)) == 1


def test_session_oracles(spark, sf001):
    assert assert_same(plans.app_sessions(spark, sf001), sf001, plans.APP_SESSIONS_SQL) > 0
    assert assert_same(plans.product_metrics_job(spark, sf001), sf001, plans.PRODUCT_METRICS_SQL) > 0
