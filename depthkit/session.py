"""A SparkSession configured for this library's jobs.

Jobs only need a session; this helper exists for command-line runs and
benchmarks. Settings that are already present in the active session (for
example a cluster's `spark.checkpoint.dir`) are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "depthkit", driver_memory: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, registered with the SparkContext; fails when unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        value = spark.conf.get("spark.checkpoint.dir", None)
        if not value:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(value)
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Like `require_checkpoint_dir`, but a local-mode session without the setting gets
    a fresh temporary folder of its own (as in tests). Cluster sessions must name one."""
    if checkpoint_root(spark) is None and spark.sparkContext.master.startswith("local"):
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return require_checkpoint_dir(spark)


def kept(df: DataFrame) -> DataFrame:
    """The rows of `df`, computed once and written to the checkpoint folder.

    Later uses read the files, also when an executor is lost. Spark removes them when nothing
    refers to them any more, if `spark.cleaner.referenceTracking.cleanCheckpoints` is set.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
