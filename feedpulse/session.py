"""Session helpers: a ready-made local session and the shared output folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession


#: Event rows that one task groups or sorts, about 200 MB.
TASK_ROWS = 1_000_000


def build_session(master: str = "local[*]", app_name: str = "feedpulse", shuffle_partitions: int = 8) -> SparkSession:
    """Create (or reuse) a session configured for the jobs: UTC clock, AQE, Arrow."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All jobs define days, hours and buckets in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder,
    registered as the checkpoint folder so later calls return the same place; on
    a cluster a machine-local folder would not be shared, so the setting is
    required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """The folder under which jobs keep their tables from run to run.

    It is ``spark.feedpulse.output.dir`` if set, else the shared folder. A folder given to the
    context by ``setCheckpointDir`` counts as it was given: Spark puts each application's checkpoints
    in a new folder below it, where the next run would not find the tables.
    """
    named = spark.conf.get("spark.feedpulse.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return named.rstrip("/") if named else shared_dir(spark).rpartition("/")[0]


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder now, with its lineage cut.

    Used where a result is read by several later steps, or where a job reads a
    table it is about to replace; a lost executor then recomputes nothing before
    this point.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tasks_for(*tables: DataFrame, rows: int = TASK_ROWS) -> int:
    """How many tasks to deal the rows of ``tables`` to, so that what one task holds doesn't grow with them.

    For stored Parquet tables the count comes from the files' footers.
    """
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-sum(t.count() for t in tables) // rows))


def job_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable folder for one job's tables over one input folder.

    The folder is keyed by the input path so that reruns over the same input reuse
    (and idempotently replace) their own tables, and different inputs never mix. Only
    a local path is made absolute: one with a scheme, such as ``s3://``, means the same
    from every working directory.
    """
    place = data_dir.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:", data_dir) else os.path.abspath(data_dir)
    key = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{output_dir(spark)}/feedpulse/{key}/{name}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``feedpulse`` importable by the Python workers of this application.

    Pandas UDFs and ``applyInPandas`` functions are pickled by reference to their
    module, so every executor must be able to import the package. It is zipped
    once per application on the driver and handed to ``addPyFile``, which copies it
    to every executor, including ones that join or are replaced later; executors
    never read the driver's folder.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="feedpulse-lib-"), "feedpulse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
