"""Readers of the event tables and writers of the jobs' outputs."""

from feedpulse.sources.tables import (
    DAILY_METRICS_SCHEMA,
    FEED_SCHEMA,
    MESSAGES_SCHEMA,
    read_feed,
    read_messages,
    read_daily_metrics,
    read_table,
    read_table_stream,
    load_tables,
)
from feedpulse.sources.sinks import append_new_rows, replace_partitions, write_csv, table_exists

__all__ = [
    "DAILY_METRICS_SCHEMA",
    "FEED_SCHEMA",
    "MESSAGES_SCHEMA",
    "read_feed",
    "read_messages",
    "read_daily_metrics",
    "read_table",
    "read_table_stream",
    "load_tables",
    "append_new_rows",
    "replace_partitions",
    "write_csv",
    "table_exists",
]
