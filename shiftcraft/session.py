"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins and coalesces
# small shuffle partitions at runtime, and skewed join partitions are split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "shiftcraft", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach, and it
    is only read here. When it is unset on a local master (tests, a laptop) a
    fresh temporary folder is set instead.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running shiftcraft jobs")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isEmpty():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shiftcraft-"))
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get()


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where a result feeds several later jobs (a model fit and its scoring):
    the second use reads the files instead of recomputing the lineage, and no
    executor memory stays pinned after the job.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, by: str | None = None):
    """Write ``df`` as Parquet to the shared folder and continue from the files.

    Used for large rows that are read many times, such as those a model is fitted on. Files take a fraction
    of the space of a checkpoint or of cached rows, and later passes get tasks by the size of the files.
    A pass over one value of ``by``, a column of few values, reads only that value's files.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/shiftcraft/stored/{uuid.uuid4().hex}"
    df.write.partitionBy(*([by] if by else [])).parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    return rows.select(*df.columns) if by else rows


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes into the shared folder."""
    folder = checkpoint_dir(spark)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(folder)
    return folder
