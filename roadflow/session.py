"""Session construction and shared working folders.

Jobs that must materialize intermediate results (lineage cuts, staging
tables, streaming checkpoints) write below the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster points at shared storage.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task of a large table sorts or groups at a time, as a rule.
TASK_ROWS = 500_000


def build_session(app_name: str = "roadflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive query execution re-plans joins and coalesces small shuffle
    partitions at run time, and splits skewed join partitions (a chattering
    detector or a hot-spot road cell can hold a large share of all rows).
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Checkpoint files of frames that are no longer referenced are removed
        # by Spark's cleaner, so long-running sessions do not accumulate them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running this job"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/roadflow/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where a job reads the same intermediate result several times: the
    branches then share one computation instead of each re-running it from
    the scans, and the lineage is cut. The checkpoint keeps the frame's
    partitioning, so grouping on the same keys needs no new shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_out(rows: DataFrame, n_rows: int, *keys: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal ``rows`` by ``keys`` over as many tasks as ``n_rows`` need.

    A session has a fixed number of shuffle partitions, so the memory of a task would
    otherwise grow with the table. Small tables are left to adaptive execution.
    """
    spark = rows.sparkSession
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    tasks = math.ceil(n_rows / task_rows)
    return rows.repartition(tasks, *keys) if tasks > usual else rows
