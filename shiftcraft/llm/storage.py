"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shiftcraft.session import checkpoint_dir

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1_000   # whole texts handed to a Python worker at once


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries run inside hand texts to Python in small batches.

    Spark and its worker both hold a batch, and Spark's usual size is meant for rows of a few numbers. The
    session's own setting comes back afterwards; a smaller one stays as it is.
    """
    before = int(spark.conf.get(ARROW_ROWS))
    spark.conf.set(ARROW_ROWS, str(min(before, BATCH_ROWS) if before > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, str(before))


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as compressed Parquet to the shared folder and continue from the files.

    Like a checkpoint it cuts the lineage and survives lost executors. Files take a fraction of a
    checkpoint's space, and a later read takes only the columns it needs.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/stored-{uuid.uuid4().hex}"
    with small_batches(rows.sparkSession):
        rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
