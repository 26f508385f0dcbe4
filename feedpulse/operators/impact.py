"""What an incident or a launch did to the feed, measured against the messenger.

Messages of the same minutes tell how busy the app would have been. For each feed metric, a line
through the buckets of the weeks before gives the value expected for a number of messages; the rest
is the event's effect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import BUCKET_SECONDS, as_timestamp, ts_lit
from feedpulse.operators.alerts import feed_buckets, message_buckets

IMPACT_METRICS = ["active_users_feed", "views", "likes"]


def event_impact(feed: DataFrame, messages: DataFrame, start, end, training_days: int = 28, width: float = 1.96) -> DataFrame:
    """Per metric and 15-minute bucket from ``start`` to ``end`` (excluded): actual and expected value,
    effect with its bounds, and the effect summed up to this bucket.

    Only the training weeks and the event are read. The fits are least squares from sums over the
    buckets, one per metric, with the residual standard error (divisor n - 2) for the bounds. With fewer
    than three training buckets, or if messages never varied, only ``actual`` is known. Silent sources
    count as 0.
    """
    begin = as_timestamp(start) - dt.timedelta(days=training_days)
    read = lambda df: df.where((F.col("time") >= ts_lit(begin)) & (F.col("time") < ts_lit(end)))
    buckets = feed_buckets(read(feed)).join(message_buckets(read(messages)), "ts", "full").fillna(0)
    buckets = buckets.select("ts", F.col("sent_messages").cast("double").alias("x"), *[F.col(c).cast("long").alias(c) for c in IMPACT_METRICS])
    known = buckets.where(F.col("ts") < ts_lit(start)).unpivot(["ts", "x"], IMPACT_METRICS, "metric", "y")
    fits = known.groupBy("metric").agg(
        F.count("*").alias("n"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"))
    slope = F.when((F.col("n") >= 3) & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx"))
    error = F.sqrt(F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0)) / (F.col("n") - 2))
    fits = fits.select("metric", slope.alias("b"), (F.col("mean_y") - slope * F.col("mean_x")).alias("a"), F.when(slope.isNotNull(), error).alias("s"))

    step = F.expr(f"INTERVAL {BUCKET_SECONDS} SECONDS")
    grid = feed.sparkSession.range(1).select(F.explode(F.sequence(ts_lit(start), ts_lit(end) - step, step)).alias("ts"))
    during = grid.join(buckets.where(F.col("ts") >= ts_lit(start)), "ts", "left").fillna(0).unpivot(["ts", "x"], IMPACT_METRICS, "metric", "actual")
    expected = F.col("a") + F.col("b") * F.col("x")
    out = during.join(F.broadcast(fits), "metric", "left").withColumn("expected", expected).withColumn("effect", F.col("actual") - F.col("expected"))
    so_far = Window.partitionBy("metric").orderBy("ts")
    return out.select(
        "metric", "ts", "actual", "expected", "effect", (F.col("effect") - width * F.col("s")).alias("low"), (F.col("effect") + width * F.col("s")).alias("high"),
        F.sum("effect").over(so_far).alias("cumulative_effect"))
