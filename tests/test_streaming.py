import os

from pyspark.sql import functions as F
from feedpulse.session import tasks_for
from feedpulse.streaming import buckets as stream


def _rows(df):
    return sorted(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r) for r in df.collect())


def test_stream_alerts_are_queued_once(spark, sf0001, scratch):
    root = f"{scratch}/stream"
    alerts = stream.alert_stream_job(spark, sf0001, root=root)
    n = alerts.count()
    keys = alerts.select("ts", "metric").distinct().count()
    assert n == keys
    again = stream.alert_stream_job(spark, sf0001, root=root)
    assert again.count() == n
    published = spark.read.parquet(f"{root}/buckets")
    expected = stream.weekly_scores(published, published.select("ts")).where("is_alert")
    assert expected.count() == n


def test_alerts_follow_rows_that_arrive_after_a_stop_inside_a_bucket(spark, sf0001, scratch):
    src, root = f"{scratch}/input", f"{scratch}/stream"
    stop = F.lit("2025-02-20 10:07:00").cast("timestamp")
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("feed_actions", "message_actions")}
    for name, df in tables.items():
        df.where(F.col("time") < stop).write.parquet(f"{src}/{name}.parquet/part=1")
    stream.alert_stream_job(spark, src, root=root).count()
    for name, df in tables.items():
        df.where(F.col("time") >= stop).write.parquet(f"{src}/{name}.parquet/part=2")
    continued = stream.alert_stream_job(spark, src, root=root)
    assert _rows(continued) == _rows(stream.alert_stream_job(spark, sf0001, root=f"{scratch}/whole"))


def stop_bucket(spark, column):
    return spark.range(1).select(column).first()[0]


def test_tables_stay_where_the_checkpoint_folder_was_named(spark, sf0001):
    from feedpulse.session import job_dir, output_dir

    if not spark.conf.get("spark.checkpoint.dir", None):
        assert spark.sparkContext.getCheckpointDir().startswith(output_dir(spark) + "/")
        assert job_dir(spark, sf0001, "x").startswith(output_dir(spark))


def test_a_batch_is_dealt_to_more_tasks_the_more_events_it_has(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(stream, "tasks_for", lambda *tables: tasks_for(*tables, rows=200))
    sink = stream.run_stream(spark, sf0001, root=f"{scratch}/stream")
    partials = spark.read.parquet(sink.partials)
    files = [os.path.basename(f) for f in partials.inputFiles()]
    tasks = {f.split("-")[1] for f in files}
    assert len(tasks) > 2 * spark.sparkContext.defaultParallelism
    assert len(files) < len(tasks) + partials.select("date").distinct().count()  # a task has a stretch of time
