"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import shared_dir

#: Rows of a few numbers that are sent to every executor at most; larger sides are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A table of the corpus, read by Spark from wherever ``data_dir`` lies."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run below the shared one."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps and lost executors don't repeat it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if a count proves it small enough; else as it is, for a shuffled join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in runs whose ``text`` holds about ``max_bytes``; a longer text comes alone."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        sizes = pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False)
        first, total = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if i > first and total + size > max_bytes:
                yield batch.slice(first, i - first)
                first, total = i, 0
            total += size
        if first < batch.num_rows:
            yield batch.slice(first)
