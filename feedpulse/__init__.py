"""feedpulse: product analytics for a social feed and messenger, written as Spark jobs.

The package turns raw event tables (``feed_actions``, ``message_actions``) into the
reports an analytics team runs every day: dimension metrics, audience flow and
retention, fifteen-minute anomaly alerts (batch and Structured Streaming), A/B test
statistics, test-power simulation and hourly activity forecasts.

Layout:

* ``sources``   -- typed readers for the event tables and the writers (partitioned
  tables, CSV exports, idempotent outbox tables).
* ``functions`` -- column-level helpers: time buckets, labels, hash-based random
  draws and p-values.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks of every workload.
* ``plans``     -- the runnable jobs: each takes ``(spark, data_dir)`` and returns
  the result ``DataFrame``.
* ``streaming`` -- Structured Streaming versions of the bucket metrics and alerts.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
