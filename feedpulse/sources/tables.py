"""Typed access to the event tables.

Every reader checks the stored schema against the expected one when the plan is
built, so a missing or mistyped column fails fast instead of producing wrong
numbers. Tables are Parquet, either a single file ``<dir>/<name>.parquet`` or a
folder of files; readers only declare what they need and Catalyst prunes columns
and pushes the time filters of each job into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse.session import use_utc

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("os", T.StringType()),
    ]
)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
    ]
)

DAILY_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("users_received", T.LongType()),
        T.StructField("messages_received", T.LongType()),
        T.StructField("users_sent", T.LongType()),
        T.StructField("messages_sent", T.LongType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a file or a folder)."""
    base = data_dir.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if candidate.startswith(("file:", "hdfs:", "s3", "gs:", "abfs")) or os.path.exists(candidate):
            return candidate
    return f"{base}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Select the expected columns, failing on a missing or mistyped one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in actual:
            raise ValueError(f"table {name}: missing column {field.name!r}")
        got = actual[field.name]
        if got != field.dataType and not (
            isinstance(field.dataType, T.TimestampType) and isinstance(got, T.TimestampNTZType)
        ):
            raise ValueError(f"table {name}: column {field.name!r} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in expected.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the columns are validated and selected."""
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return check_schema(df, schema, name) if schema is not None else df


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions", FEED_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_actions", MESSAGES_SCHEMA)


def read_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_metrics", DAILY_METRICS_SCHEMA)


def load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two event tables, ``(feed_actions, message_actions)``."""
    return read_feed(spark, data_dir), read_messages(spark, data_dir)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Read a table as a file stream with a fixed schema.

    A folder is streamed as it is; a single ``name.parquet`` file is streamed from
    its parent folder with a file-name filter, so new files dropped beside it with
    the same name pattern (``name*.parquet``) are picked up as new input.
    """
    use_utc(spark)
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        parent, base = os.path.split(path)
        stem = base[: -len(".parquet")] if base.endswith(".parquet") else base
        return reader.option("pathGlobFilter", f"{stem}*.parquet").parquet(parent)
    return reader.parquet(path)
