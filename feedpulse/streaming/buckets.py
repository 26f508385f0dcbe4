"""Streaming fifteen-minute metrics and alerts that stay exact under late rows.

Distinct users per bucket cannot be merged from per-batch counts, and a watermark
would drop rows that arrive hours late. Each micro-batch therefore

1. reduces its rows to partials per (source, bucket, user), written once under
   ``date=<day>/batch_id=<n>`` and sorted by time, so later reads skip what they
   don't need;
2. finds the buckets that are due. The events themselves tell the time: a bucket is
   finished when a row from a later one has arrived, plus a ``delay`` if sources lag.
   Due are the buckets finished since the last batch, and those already published
   to which late rows were added. They are computed from the partials and replaced in
   the published table; a bucket still being filled is neither published nor scored;
3. scores the due buckets, and those up to four weeks later that have them as a
   baseline, and appends new alerts to an outbox keyed by ``(ts, metric)``.

The outbox records what was sent and is never revised; the job's result is scored anew
from the buckets as they are now, so late rows correct it. A batch that fails is
repeated with the same outcome: the progress it starts from is that of the batches
before it. When the caller says that the input has ended, the last buckets are
finished too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import BUCKET_SECONDS, bucket_start, is_like, is_view, ratio, ts_lit
from feedpulse.operators.alerts import METRICS, alert_messages, score
from feedpulse.session import job_dir, materialize, tasks_for
from feedpulse.sources import FEED_SCHEMA, MESSAGES_SCHEMA, append_new_rows, read_table_stream, replace_partitions, table_exists

STREAM_COLUMNS = ["ts", "active_users_feed", "views", "likes", "ctr", "active_users_messages", "sent_messages"]
WEEKS_BACK = (7, 14, 21, 28)
PUBLISHED = "ts timestamp, active_users_feed long, views long, likes long, ctr double, active_users_messages long, sent_messages long"
PROGRESS = "batch_id long, newest timestamp, published timestamp"


def event_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Both event tables as one stream of ``(source, user_id, time, view, like)``."""
    feed = read_table_stream(spark, data_dir, "feed_actions", FEED_SCHEMA, max_files)
    messages = read_table_stream(spark, data_dir, "message_actions", MESSAGES_SCHEMA, max_files)
    f = feed.select(
        F.lit("feed").alias("source"), "user_id", "time",
        is_view().cast("long").alias("view"), is_like().cast("long").alias("like"),
    )
    m = messages.select(F.lit("messages").alias("source"), "user_id", "time", F.lit(0).cast("long").alias("view"), F.lit(0).cast("long").alias("like"))
    return f.unionByName(m)


def metrics_from_partials(partials: DataFrame) -> DataFrame:
    """Bucket metrics from (source, ts, user_id, rows, views, likes) partials."""
    per_user = partials.groupBy("source", "ts", "user_id").agg(
        F.sum("rows").alias("rows"), F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )
    feed = F.col("source") == "feed"
    msgs = F.col("source") == "messages"
    return per_user.groupBy("ts").agg(
        F.count_if(feed).cast("long").alias("active_users_feed"),
        F.coalesce(F.sum(F.when(feed, F.col("views"))), F.lit(0)).cast("long").alias("views"),
        F.coalesce(F.sum(F.when(feed, F.col("likes"))), F.lit(0)).cast("long").alias("likes"),
        F.count_if(msgs).cast("long").alias("active_users_messages"),
        F.coalesce(F.sum(F.when(msgs, F.col("rows"))), F.lit(0)).cast("long").alias("sent_messages"),
    ).withColumn("ctr", ratio("likes", "views")).withColumn("date", F.to_date("ts"))


def weekly_scores(published: DataFrame, candidates: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Score candidate buckets against the same slot 7, 14, 21 and 28 days earlier."""
    long = published.select(
        "ts", F.date_format("ts", "HH:mm").alias("hm"), *[F.col(c).cast("double").alias(c) for c in METRICS]
    ).unpivot(["ts", "hm"], METRICS, "metric", "value")
    current = long.join(candidates, "ts", "left_semi").select("ts", "hm", "metric", F.col("value").alias("current_value"))
    shifted = long.select(
        F.explode(F.array(*[F.col("ts") + F.expr(f"INTERVAL {d} DAYS") for d in WEEKS_BACK])).alias("ts"),
        "metric",
        "value",
    ).join(candidates, "ts", "left_semi")
    return score(current, shifted, ["ts", "metric"], threshold).select(
        "ts", "hm", "metric", "current_value", "baseline", "diff", "is_alert"
    )


class BucketSink:
    """The ``foreachBatch`` function and the folders it maintains."""

    def __init__(self, root: str, threshold: float = 0.15, delay_buckets: int = 0):
        self.root = root
        self.partials = f"{root}/partials"
        self.published = f"{root}/buckets"
        self.outbox = f"{root}/alert_outbox"
        self.progress = f"{root}/progress"
        self.threshold = threshold
        self.delay = dt.timedelta(seconds=delay_buckets * BUCKET_SECONDS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A task gets a stretch of time, so that it writes into few folders however many tasks there are.
        dealt = batch.withColumn("ts", bucket_start("time")).repartitionByRange(tasks_for(batch), "ts", "user_id")
        partial = (
            dealt.groupBy("source", "ts", "user_id")
            .agg(F.count("*").alias("rows"), F.sum("view").alias("views"), F.sum("like").alias("likes"))
            .withColumn("date", F.to_date("ts"))
            .withColumn("batch_id", F.lit(int(batch_id)))
        )
        replace_partitions(partial, self.partials, "date", sort_cols=["date", "ts"], extra_partition="batch_id", cluster=False)
        if table_exists(spark, self.partials):
            own = spark.read.parquet(self.partials).where(F.col("batch_id") == int(batch_id))
            self.publish(spark, int(batch_id), own.select("ts").distinct())

    def publish(self, spark: SparkSession, batch_id: int, touched: DataFrame | None, ended: bool = False) -> None:
        """Publish and score what is due after ``touched`` buckets got new rows."""
        known, published = self._progress(spark, batch_id)
        # One row per 15 minutes of the time that the batch covers, whatever the data volume.
        touched = materialize(touched) if touched is not None else None
        newest = max(filter(None, [known, touched.agg(F.max("ts")).first()[0] if touched is not None else None]), default=None)
        if newest is None:
            return
        finished = newest if ended else newest - dt.timedelta(seconds=BUCKET_SECONDS) - self.delay
        upto = max(filter(None, [published, finished]))
        partials = spark.read.parquet(self.partials)
        since = F.lit(True) if published is None else (F.col("ts") > ts_lit(published)) & (F.col("date") >= F.lit(published.date()))
        due = partials.where(since & (F.col("ts") <= ts_lit(upto))).select("ts")
        if touched is not None:
            due = due.unionByName(touched.where(F.col("ts") <= ts_lit(upto)))
        due = materialize(due.distinct())
        span = due.agg(F.min("ts"), F.max("ts"), F.collect_set(F.to_date("ts"))).first()
        if span[0] is not None:
            self._replace(spark, partials, due, *span)
            later = due.select(F.explode(F.array(F.col("ts"), *[F.col("ts") + F.expr(f"INTERVAL {d} DAYS") for d in WEEKS_BACK])).alias("ts")).distinct()
            alerts = alert_messages(weekly_scores(spark.read.parquet(self.published), later, self.threshold))
            append_new_rows(spark, alerts, self.outbox, ["ts", "metric"])
        spark.createDataFrame([(batch_id, newest, upto)], PROGRESS).coalesce(1).write.mode("append").parquet(self.progress)

    def _replace(self, spark: SparkSession, partials: DataFrame, due: DataFrame, first, last, days: list) -> None:
        """Compute the ``due`` buckets and put them in the place of their published versions."""
        read = partials.where(F.col("date").isin(days) & F.col("ts").between(ts_lit(first), ts_lit(last)))
        fresh = metrics_from_partials(read.join(F.broadcast(due), "ts", "left_semi").repartition(tasks_for(read), "ts", "user_id"))
        if table_exists(spark, self.published):
            kept = spark.read.parquet(self.published).where(F.col("date").isin(days)).join(F.broadcast(due), "ts", "left_anti")
            # Materialised first: the days read here are about to be replaced.
            fresh = materialize(fresh.unionByName(kept.select(*fresh.columns)))
        replace_partitions(fresh, self.published, "date", sort_cols=["ts"])

    def _progress(self, spark: SparkSession, batch_id: int) -> tuple[dt.datetime | None, dt.datetime | None]:
        """The newest bucket seen and the last one published before this batch."""
        if not table_exists(spark, self.progress):
            return None, None
        return tuple(spark.read.parquet(self.progress).where(F.col("batch_id") < batch_id).agg(F.max("newest"), F.max("published")).first())


def run_stream(spark: SparkSession, data_dir: str, root: str | None = None, threshold: float = 0.15,
               max_files: int | None = None, ended: bool = True, delay_buckets: int = 0) -> BucketSink:
    """Process all input that is there (``availableNow``), from where the last run stopped.

    With ``ended=False``, for runs while events still arrive, the buckets that are not
    finished wait for the next run.
    """
    root = root or job_dir(spark, data_dir, "stream")
    sink = BucketSink(root, threshold, delay_buckets)
    query = (
        event_stream(spark, data_dir, max_files)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if ended and table_exists(spark, sink.partials):
        last = spark.read.parquet(sink.progress).agg(F.max("batch_id")).first()[0]
        sink.publish(spark, last + 1, None, ended=True)
    return sink


def published_buckets(spark: SparkSession, sink: BucketSink) -> DataFrame:
    """The published table, which has no files before the first bucket is finished."""
    if table_exists(spark, sink.published):
        return spark.read.parquet(sink.published).select(*STREAM_COLUMNS)
    return spark.createDataFrame([], PUBLISHED)


def stream_bucket_metrics(spark: SparkSession, data_dir: str, root: str | None = None, ended: bool = True, delay_buckets: int = 0) -> DataFrame:
    """Every finished bucket with feed or message rows, from the streamed tables."""
    return published_buckets(spark, run_stream(spark, data_dir, root, ended=ended, delay_buckets=delay_buckets))


def alert_stream_job(spark: SparkSession, data_dir: str, root: str | None = None, threshold: float = 0.15, ended: bool = True, delay_buckets: int = 0) -> DataFrame:
    """Alerts of every finished bucket against up to four earlier weeks; each is queued once.

    Returns the alerts of the buckets as they are now, which late rows may have changed
    since an alert was queued.
    """
    published = published_buckets(spark, run_stream(spark, data_dir, root, threshold, ended=ended, delay_buckets=delay_buckets))
    return weekly_scores(published, published.select("ts"), threshold).where("is_alert").select("ts", "hm", "metric", "current_value", "baseline", "diff")
