"""Daily feed and messenger totals by gender, OS and age.

The nightly metric table holds, per day and value of a dimension, the sums of six
per-user measures. The plan is: feed counts per user group, message counts per
user, one left join, then one aggregation over grouping sets. Everything is one
lazy plan; the two event scans are filtered to the requested days at the Parquet
reader.

Column meanings follow the historic table: ``users_received`` and
``messages_received`` are counted on the *sender* side (people a user wrote to,
messages the user wrote), ``users_sent`` and ``messages_sent`` on the *recipient*
side. ``swap_labels=True`` names them for what they count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import gender_label, in_days, is_like, is_view

MEASURES = ["views", "likes", "users_received", "messages_received", "users_sent", "messages_sent"]
MESSAGE_MEASURES = MEASURES[2:]
DIMENSIONS = ("gender", "os", "age")


def user_feed_daily(feed: DataFrame, start, end) -> DataFrame:
    """Views and likes per (event_date, user_id, age, gender label, os).

    NULL profile values form their own groups; other action spellings count in
    neither measure but still create the group. A user with two OS values on a
    day gets two rows.
    """
    return (
        feed.where(in_days("time", start, end))
        .groupBy(
            F.to_date("time").alias("event_date"),
            "user_id",
            "age",
            gender_label("gender").alias("gender"),
            "os",
        )
        .agg(
            F.count_if(is_view()).cast("long").alias("views"),
            F.count_if(is_like()).cast("long").alias("likes"),
        )
    )


def _sender_side(messages: DataFrame) -> DataFrame:
    return messages.groupBy(F.to_date("time").alias("event_date"), "user_id").agg(
        F.count_distinct("receiver_id").alias("users_received"),
        F.count("receiver_id").alias("messages_received"),
    )


def _recipient_side(messages: DataFrame) -> DataFrame:
    return (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy(F.to_date("time").alias("event_date"), F.col("receiver_id").alias("user_id"))
        .agg(
            F.count_distinct("user_id").alias("users_sent"),
            F.count("*").alias("messages_sent"),
        )
    )


def user_messages_daily(messages: DataFrame, start, end, how: str = "left") -> DataFrame:
    """Per sender and day: people written to and messages written (``*_received``),
    with people who wrote to them and messages they got (``*_sent``).

    ``how='left'`` keeps only users who sent that day, as the historic table does;
    ``how='full'`` also keeps users who only received.
    """
    day = messages.where(in_days("time", start, end))
    out = _sender_side(day).join(_recipient_side(day), ["event_date", "user_id"], how)
    return out.fillna(0, subset=MESSAGE_MEASURES).select("event_date", "user_id", *MESSAGE_MEASURES)


def user_activity_daily(feed_daily: DataFrame, messages_daily: DataFrame) -> DataFrame:
    """Feed groups widened with the user's message counts of the same day (0 if none)."""
    return (
        feed_daily.join(messages_daily, ["event_date", "user_id"], "left")
        .fillna(0, subset=MESSAGE_MEASURES)
        .select("event_date", "user_id", "age", "gender", "os", *MEASURES)
    )


def user_activity_full(feed_daily: DataFrame, messages_daily_full: DataFrame) -> DataFrame:
    """Like ``user_activity_daily`` but message-only users join as one group with
    NULL profile and zero feed counts, so no inbound or outbound count is lost."""
    return (
        feed_daily.join(messages_daily_full, ["event_date", "user_id"], "full")
        .fillna(0, subset=MEASURES)
        .select("event_date", "user_id", "age", "gender", "os", *MEASURES)
    )


def _dimension_value(dimension: str):
    if dimension == "age":
        return F.col("age").cast("string")
    if dimension in ("gender", "os"):
        return F.col(dimension)
    raise ValueError(f"unknown dimension {dimension!r}; expected one of {DIMENSIONS}")


def dimension_slice(activity: DataFrame, dimension: str, keep_null: bool = False) -> DataFrame:
    """Sum the six measures per (event_date, value of one dimension)."""
    value = _dimension_value(dimension)
    df = activity.select("event_date", value.alias("dimension_value"), *MEASURES)
    if not keep_null:
        df = df.where(F.col("dimension_value").isNotNull())
    return df.groupBy("event_date", "dimension_value").agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES]
    ).select("event_date", F.lit(dimension).alias("dimension"), "dimension_value", *MEASURES)


def daily_metrics(activity: DataFrame, dimensions=DIMENSIONS, keep_null: bool = False, swap_labels: bool = False) -> DataFrame:
    """All dimension slices in one long table, computed in one aggregation.

    ``groupingSets`` plans a single Expand + partial aggregation, so the activity
    rows are read and shuffled once for all dimensions. ``grouping_id`` tells the
    slices apart, which keeps NULL values of a dimension distinct from the rows of
    other slices; ``keep_null`` decides whether such a NULL value is a row.
    """
    dims = list(dimensions)
    base = activity.select(
        "event_date",
        *[_dimension_value(d).alias(f"_v_{d}") for d in dims],
        *MEASURES,
    )
    sets = [[F.col("event_date"), F.col(f"_v_{d}")] for d in dims]
    grouped = base.groupingSets(sets, "event_date", *[f"_v_{d}" for d in dims]).agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES],
        F.grouping_id("event_date", *[f"_v_{d}" for d in dims]).alias("_gid"),
    )
    n = len(dims)
    dim_name = None
    dim_value = None
    for i, d in enumerate(dims):
        # grouping_id sets a bit for every column *not* in the set; the set of
        # dimension i leaves only its own bit clear.
        gid = (2**n - 1) ^ (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        dim_name = F.when(cond, F.lit(d)) if dim_name is None else dim_name.when(cond, F.lit(d))
        dim_value = F.when(cond, F.col(f"_v_{d}")) if dim_value is None else dim_value.when(cond, F.col(f"_v_{d}"))
    out = grouped.select(
        "event_date",
        dim_name.alias("dimension"),
        dim_value.alias("dimension_value"),
        *MEASURES,
    )
    if not keep_null:
        out = out.where(F.col("dimension_value").isNotNull())
    if swap_labels:
        out = swap_message_labels(out)
    return out


def swap_message_labels(df: DataFrame) -> DataFrame:
    """Exchange the sender-side and recipient-side measure names."""
    return df.select(
        "event_date",
        "dimension",
        "dimension_value",
        "views",
        "likes",
        F.col("users_sent").alias("users_received"),
        F.col("messages_sent").alias("messages_received"),
        F.col("users_received").alias("users_sent"),
        F.col("messages_received").alias("messages_sent"),
    )
