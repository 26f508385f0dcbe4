"""Whole-app engagement: who uses the feed, the messenger or both, rolling audiences, sessions
and the daily product metrics.

The audience operators first reduce events to distinct (day, user) pairs with a partial
aggregation, so a heavy account costs one row per active day however many events
it logs. Everything after that is bounded by users x days, and the per-day tables
at the end by the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, date_lit, in_days, ratio
from feedpulse.session import materialize, tasks_for


def app_audience_daily(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Per day: users active only in the feed, only in the messenger (as senders),
    in both, and in total. Any feed row counts as feed activity."""
    f = feed.where(in_days("time", start, end)).select(
        F.to_date("time").alias("event_date"), "user_id", F.lit(True).alias("in_feed"), F.lit(False).alias("in_messenger")
    )
    m = messages.where(in_days("time", start, end)).select(
        F.to_date("time").alias("event_date"), "user_id", F.lit(False).alias("in_feed"), F.lit(True).alias("in_messenger")
    )
    per_user = f.unionByName(m).groupBy("event_date", "user_id").agg(
        F.bool_or("in_feed").alias("in_feed"), F.bool_or("in_messenger").alias("in_messenger")
    )
    return per_user.groupBy("event_date").agg(
        F.count_if(F.col("in_feed") & ~F.col("in_messenger")).cast("long").alias("feed_only"),
        F.count_if(~F.col("in_feed") & F.col("in_messenger")).cast("long").alias("messenger_only"),
        F.count_if(F.col("in_feed") & F.col("in_messenger")).cast("long").alias("both"),
        F.count("*").cast("long").alias("total_users"),
    )


def rolling_active_users(feed: DataFrame, start, end, week: int = 7, month: int = 30) -> DataFrame:
    """Per day from ``start`` to ``end``: distinct feed users that day (``dau``), in
    the trailing ``week`` days (``wau``) and ``month`` days (``mau``), the day
    included, and ``stickiness = dau / mau``.

    A user active on day ``d`` whose next active day is ``n`` counts for a window
    of ``w`` days on the days ``d .. min(d + w, n) - 1``; those intervals never
    overlap for one user, so the distinct count of a day is a running sum of +1
    at each interval start and -1 at its end. Events before ``start`` are read
    back to ``start - (month - 1)`` so the first windows are complete.
    """
    lo = as_date(start) - dt.timedelta(days=max(week, month) - 1)
    user_days = feed.where(in_days("time", lo, end)).select(F.to_date("time").alias("d"), "user_id").distinct()
    nxt = F.lead("d").over(Window.partitionBy("user_id").orderBy("d"))
    spans = user_days.select("d", nxt.alias("n"))

    def mark(days: int, sign: int, which: str):
        at = F.col("d") if sign > 0 else F.least(F.date_add("d", days), F.col("n"))
        vals = {k: F.lit(sign if k == which else 0) for k in ("dau", "wau", "mau")}
        return F.struct(at.alias("day"), *[v.alias(k) for k, v in vals.items()])

    marks = spans.select(
        F.explode(
            F.array(
                F.struct(F.col("d").alias("day"), F.lit(1).alias("dau"), F.lit(1).alias("wau"), F.lit(1).alias("mau")),
                mark(1, -1, "dau"),
                mark(week, -1, "wau"),
                mark(month, -1, "mau"),
            )
        ).alias("m")
    ).select("m.*")
    deltas = marks.groupBy("day").agg(*[F.sum(k).alias(k) for k in ("dau", "wau", "mau")])
    # one row per calendar day from the first day read: bounded by the date span
    calendar = feed.sparkSession.range(1).select(
        F.explode(F.sequence(date_lit(lo), date_lit(end))).alias("day")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = calendar.join(deltas, "day", "left").select(
        F.col("day").alias("event_date"),
        *[F.sum(F.coalesce(F.col(k), F.lit(0))).over(running).cast("long").alias(k) for k in ("dau", "wau", "mau")],
    )
    return counts.where(F.col("event_date") >= date_lit(start)).select(
        "event_date", "dau", "wau", "mau", ratio("dau", "mau").alias("stickiness")
    )


SESSION_GAP_SECONDS = 30 * 60


def app_sessions(feed: DataFrame, messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: user_id, session_start, session_end, seconds, feed_events, messages.

    Activity is any feed row and any message sent. A session ends after more than ``gap_seconds``
    without activity, and at midnight. So a user's days are independent of each other, and even an
    account that makes a third of all events is spread over as many groups as it has days. One
    shuffle serves all steps: moments with several events are merged, then gaps are found. It has more
    tasks the more events there are.
    """
    f = feed.select("user_id", "time", F.lit(1).alias("f"), F.lit(0).alias("m"))
    m = messages.select("user_id", "time", F.lit(0).alias("f"), F.lit(1).alias("m"))
    dealt = f.unionByName(m).withColumn("day", F.to_date("time")).repartition(tasks_for(feed, messages), "user_id", "day")
    moments = dealt.groupBy("user_id", "day", "time").agg(F.sum("f").alias("f"), F.sum("m").alias("m"))
    in_order = Window.partitionBy("user_id", "day").orderBy("time")
    idle = F.unix_micros("time") - F.unix_micros(F.lag("time").over(in_order))
    numbered = moments.withColumn("idle", idle).withColumn("session", F.count_if(F.col("idle") > gap_seconds * 1_000_000).over(in_order))
    start, end = F.min("time"), F.max("time")
    return numbered.groupBy("user_id", "day", "session").agg(
        start.alias("session_start"), end.alias("session_end"), ((F.unix_micros(end) - F.unix_micros(start)) / 1e6).alias("seconds"),
        F.sum("f").cast("long").alias("feed_events"), F.sum("m").cast("long").alias("messages"),
    ).drop("day", "session")


def product_metrics(sessions: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per day of :func:`app_sessions`: active and new users, the share of the new ones who are active
    exactly 1 and 7 days later, sessions and their mean length.

    A return is counted on the day it happens, as a user's activity 1 or 7 days after their first day.
    It then joins the newcomers of the earlier day, one row per day. Users are dealt to ``tasks`` tasks
    once (by default as many as the session shuffles to), for their days and their first day.
    """
    dealt = sessions.select("user_id", F.to_date("session_start").alias("event_date"), "seconds").repartition(*([tasks] if tasks else []), "user_id")
    user_days = dealt.groupBy("user_id", "event_date").agg(F.count("*").alias("sessions"), F.sum("seconds").alias("seconds"))
    age = F.date_diff("event_date", F.min("event_date").over(Window.partitionBy("user_id")))
    days = user_days.withColumn("age", age).groupBy("event_date").agg(
        F.count("*").alias("active_users"), F.count_if(F.col("age") == 0).alias("new_users"),
        *[F.count_if(F.col("age") == n).alias(f"back_{n}") for n in (1, 7)],
        F.sum("sessions").cast("long").alias("sessions"), F.sum("seconds").alias("seconds"),
    )
    days = materialize(days)  # one row per day, read several times below
    last, out = days.agg(F.max("event_date")).first()[0], days
    for n in (1, 7):
        later = days.select(F.date_sub("event_date", n).alias("event_date"), F.col(f"back_{n}").alias("returned"))
        share = ratio(F.coalesce("returned", F.lit(0)), F.col("new_users"))
        out = out.join(F.broadcast(later), "event_date", "left").withColumn(f"retention_{n}", F.when(F.date_add("event_date", n) <= F.lit(last), share)).drop("returned")
    return out.select("event_date", "active_users", "new_users", "retention_1", "retention_7", "sessions", ratio("seconds", "sessions").alias("mean_session_seconds"))
