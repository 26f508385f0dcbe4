"""Writers: partition replacement, idempotent appends and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from feedpulse.session import materialize


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def replace_partitions(df: DataFrame, path: str, partition_col: str, sort_cols: list[str] | None = None,
                       extra_partition: str | None = None, cluster: bool = True) -> None:
    """Overwrite only the partitions present in ``df``; all others stay as written.

    Uses dynamic partition overwrite, so a rerun of the same day replaces that
    day's files and an empty ``df`` writes nothing. ``extra_partition`` adds a
    second partition level under the first.

    ``cluster=True`` gathers each partition value into one task, giving one file
    per partition: meant for small outputs such as per-day metrics.
    ``cluster=False`` keeps the existing distribution and every task writes its
    own files, so a large partition value is never funnelled through one task.
    """
    cols = [partition_col] + ([extra_partition] if extra_partition else [])
    writer_df = df.repartition(*cols) if cluster else df
    if sort_cols:
        writer_df = writer_df.sortWithinPartitions(*sort_cols)
    (
        writer_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def append_new_rows(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not yet in the table at ``path``.

    This makes an outbox idempotent: rerunning a job queues nothing twice. The new
    rows are checkpointed before the append. Returns the rows that were appended.
    """
    if table_exists(spark, path):
        existing = spark.read.parquet(path).select(*keys).distinct()
        fresh = df.join(existing, keys, "left_anti")
    else:
        fresh = df
    # Materialise the new rows in the checkpoint folder first: the anti join must
    # not see the files this append is about to add.
    fresh = materialize(fresh)
    fresh.write.mode("append").parquet(path)
    return fresh


def write_csv(df: DataFrame, path: str) -> None:
    """Export a (small, ranked) result as one CSV dataset with a header row."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
