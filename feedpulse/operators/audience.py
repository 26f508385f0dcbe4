"""Weekly audience flow, daily cohorts and week-to-date rankings.

Each user's active weeks (or recent active days) are gathered with one shuffle on
``user_id`` into a small per-user set; the set is bounded by the number of weeks
in the history (or the cohort window), however many events the user has, and the
partial aggregation collapses a heavy user's events before the shuffle. Statuses
are then set tests on that array, so no self join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, date_lit, in_days, is_like, is_view, up_to_day, week_monday

STATUSES = ["gone", "new", "retained"]


def user_weeks(feed: DataFrame, as_of) -> DataFrame:
    """``(user_id, weeks)``: the set of Mondays of weeks with any feed row up to ``as_of``."""
    return feed.where(up_to_day("time", as_of)).groupBy("user_id").agg(
        F.collect_set(week_monday(F.to_date("time"))).alias("weeks")
    )


def _lifecycle_rows(feed: DataFrame, as_of) -> DataFrame:
    """One row per (user, this_week, status) event of the lifecycle."""
    week = F.col("week")
    prev_active = F.array_contains("weeks", F.date_sub(week, 7))
    next_week = F.date_add(week, 7)
    gone = F.when(~F.array_contains("weeks", next_week) & (next_week <= date_lit(as_of)), F.lit("gone"))
    return (
        user_weeks(feed, as_of)
        .select("user_id", "weeks", F.explode("weeks").alias("week"))
        .select(
            "user_id",
            F.inline(
                F.array(
                    F.struct(week.alias("this_week"), F.when(prev_active, "retained").otherwise("new").alias("status")),
                    F.struct(next_week.alias("this_week"), gone.alias("status")),
                )
            ),
        )
        .where(F.col("status").isNotNull())
    )


def weekly_lifecycle(feed: DataFrame, as_of) -> DataFrame:
    """``(this_week, status, count_users)``; 'gone' counts are negative.

    'retained' = active in the week and the week before, 'new' = active but not
    the week before (returning users included), 'gone' = active the week before
    only, for weeks whose Monday is not after ``as_of``.
    """
    return (
        _lifecycle_rows(feed, as_of)
        .groupBy("this_week", "status")
        .agg(F.count("*").cast("long").alias("n"))
        .select(
            "this_week",
            "status",
            F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n")).alias("count_users"),
        )
    )


def approx_weekly_lifecycle(feed: DataFrame, as_of, lg_entries: int = 16) -> DataFrame:
    """:func:`weekly_lifecycle` from one sketch of each week's users.

    Theta sketches can be intersected and subtracted, so neighbouring weeks give all three
    statuses and no user's history is gathered. A sketch samples ``2 ** lg_entries`` users
    (512 KB at 16) and is exact below that; above, the error is about 0.4% of the users of
    both weeks.
    """
    week = week_monday(F.to_date("time")).alias("this_week")
    weeks = feed.where(up_to_day("time", as_of)).groupBy(week).agg(F.theta_sketch_agg("user_id", lg_entries).alias("now"))
    before = weeks.select(F.date_add("this_week", 7).alias("this_week"), F.col("now").alias("before"))
    size = F.theta_sketch_estimate
    only = lambda a, b: F.when(F.col(b).isNull(), size(a)).otherwise(size(F.theta_difference(a, b)))
    statuses = {"new": only("now", "before"), "retained": size(F.theta_intersection("now", "before")), "gone": -only("before", "now")}
    pair = weeks.join(before, "this_week", "full").where(F.col("this_week") <= date_lit(as_of))
    counts = F.inline(F.array(*[F.struct(F.lit(name).alias("status"), n.cast("long").alias("count_users")) for name, n in statuses.items()]))
    return pair.select("this_week", counts).where("count_users != 0")


def lifecycle_matrix(lifecycle: DataFrame) -> DataFrame:
    """One row per week with gone, new and retained columns (0 where absent)."""
    wide = lifecycle.groupBy("this_week").pivot("status", STATUSES).agg(F.sum("count_users"))
    return wide.select(
        "this_week", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in STATUSES]
    )


def weekly_summary(matrix: DataFrame) -> DataFrame:
    """The latest week's WAU (new + retained) and counts, with a text line."""
    latest = matrix.orderBy(F.col("this_week").desc()).limit(1)
    wau = (F.col("new") + F.col("retained")).alias("wau")
    return latest.select("this_week", wau, "gone", "retained", "new").withColumn(
        "text",
        F.format_string(
            "Week of %s: WAU %d, gone %d, retained %d, new %d",
            F.date_format("this_week", "dd.MM.yyyy"),
            "wau",
            "gone",
            "retained",
            "new",
        ),
    )


def cohort_retention(feed: DataFrame, as_of, days: int = 15) -> DataFrame:
    """Active users per (start_day, day) for cohorts that started in the last ``days`` days.

    A user's first day is taken over all history up to ``as_of``; only days in the
    window are kept per user, so the per-user set holds at most ``days + 1`` dates.
    """
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    day = F.to_date("time")
    per_user = feed.where(up_to_day("time", as_of)).groupBy("user_id").agg(
        F.min(day).alias("start_day"),
        F.collect_set(F.when(day >= date_lit(cutoff), day)).alias("recent"),
    )
    counts = (
        per_user.where(F.col("start_day") >= date_lit(cutoff))
        .select("start_day", F.explode("recent").alias("day"))
        .groupBy("start_day", "day")
        .agg(F.count("*").alias("users"))
    )
    sizes = counts.where(F.col("day") == F.col("start_day")).select("start_day", F.col("users").alias("_size"))
    return counts.join(F.broadcast(sizes), "start_day").select(
        "start_day", "day", "users", (F.col("users") / F.col("_size")).alias("rate")
    )


def retention_matrix(retention: DataFrame, as_of, days: int = 15) -> DataFrame:
    """Every (cohort, calendar day) cell of the window, 0 where nobody was active."""
    start = as_date(as_of) - dt.timedelta(days=days)
    grid = retention.select("start_day").distinct().select(
        "start_day", F.explode(F.sequence(date_lit(start), date_lit(as_of))).alias("day")
    )
    return grid.join(retention.select("start_day", "day", "users"), ["start_day", "day"], "left").select(
        "start_day", "day", F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )


def week_start(as_of) -> dt.date:
    d = as_date(as_of)
    return d - dt.timedelta(days=d.weekday())


def _ranked(df: DataFrame, order: list, k: int, cols: list[str]) -> DataFrame:
    """Top ``k`` rows by ``order`` (TakeOrderedAndProject), then their positions."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_posts(feed: DataFrame, messages: DataFrame, as_of, k: int = 100, weight: str = "messages") -> DataFrame:
    """Week-to-date posts ranked by likes, then views, among users who wrote messages.

    ``weight='messages'`` counts each feed row of a user as many times as the user
    has ever sent messages (up to ``as_of``), as the historic report did;
    ``weight='once'`` counts every such row once. Feed rows are first reduced to
    per (user, post) counts and message rows to per-user counts, so the join
    never fans out raw events.
    """
    window = feed.where(in_days("time", week_start(as_of), as_of))
    per_user_post = window.groupBy("user_id", "post_id").agg(
        F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")
    )
    senders = messages.where(up_to_day("time", as_of)).groupBy("user_id").agg(F.count("*").alias("m"))
    if weight == "messages":
        joined = per_user_post.join(senders, "user_id").select(
            "post_id", (F.col("likes") * F.col("m")).alias("likes"), (F.col("views") * F.col("m")).alias("views")
        )
    elif weight == "once":
        joined = per_user_post.join(senders, "user_id", "left_semi")
    else:
        raise ValueError("weight must be 'messages' or 'once'")
    posts = joined.groupBy("post_id").agg(
        F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views")
    )
    order = [F.col("likes").desc(), F.col("views").desc(), F.col("post_id").asc()]
    return _ranked(posts, order, k, ["post_id", "likes", "views"])


def top_senders(messages: DataFrame, as_of, k: int = 100) -> DataFrame:
    """Week-to-date senders by messages with a recipient."""
    per_user = (
        messages.where(in_days("time", week_start(as_of), as_of))
        .groupBy("user_id")
        .agg(F.count("receiver_id").alias("messages"))
    )
    return _ranked(per_user, [F.col("messages").desc(), F.col("user_id").asc()], k, ["user_id", "messages"])


def top_receivers(messages: DataFrame, as_of, k: int = 100) -> DataFrame:
    """Week-to-date recipients by messages received."""
    per_user = (
        messages.where(in_days("time", week_start(as_of), as_of) & F.col("receiver_id").isNotNull())
        .groupBy("receiver_id")
        .agg(F.count("*").alias("messages"))
    )
    return _ranked(per_user, [F.col("messages").desc(), F.col("receiver_id").asc()], k, ["receiver_id", "messages"])
