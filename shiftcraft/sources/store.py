"""Versioned table store in a shared folder.

Each write goes to a new version folder ``<root>/<name>/<key>/v<millis>-<id>``.
Spark's output committer writes ``_SUCCESS`` only after the whole job commits,
so a version is complete exactly when that marker exists. Readers take the
newest complete version, which makes every replace a single atomic step for
them: they see the old table or the new one, never half a folder. Nothing is
deleted; old versions can be expired by a retention job.

``key`` separates results made from different inputs or parameters (for
instance a planning stage for another latest day), so a saved stage is only
reused for the inputs it was made from.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import checkpoint_dir

SUCCESS = "_SUCCESS"


def fingerprint(**params) -> str:
    """A short stable key for a set of parameters."""
    text = json.dumps({k: str(v) for k, v in sorted(params.items())}, sort_keys=True)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


class HadoopFiles:
    """Small file-system helper over the Hadoop API Spark already uses."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs(path).getFileStatus(self._path(path)).isDirectory())

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(status.getPath().getName() for status in self._fs(path).listStatus(self._path(path))
                      if status.isDirectory())


class TableStore:
    """Named, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_dir(spark)}/shiftcraft/tables").rstrip("/")
        self.files = HadoopFiles(spark)

    def table_dir(self, name: str, key: str = "default") -> str:
        return f"{self.root}/{name}/{key}"

    def _new_version(self, name: str, key: str) -> str:
        return f"{self.table_dir(name, key)}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"

    def latest_path(self, name: str, key: str = "default") -> str | None:
        folder = self.table_dir(name, key)
        for version in reversed(self.files.list_dirs(folder)):
            if version.startswith("v") and self.files.exists(f"{folder}/{version}/{SUCCESS}"):
                return f"{folder}/{version}"
        return None

    def is_complete(self, name: str, key: str = "default") -> bool:
        return self.latest_path(name, key) is not None

    def write(self, df: DataFrame, name: str, key: str = "default", fmt: str = "parquet",
              partition_by: list[str] | None = None, **options) -> str:
        path = self._new_version(name, key)
        writer = df.write.format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def read(self, name: str, key: str = "default", fmt: str = "parquet",
             schema: StructType | None = None, **options) -> DataFrame:
        path = self.latest_path(name, key)
        if path is None:
            raise FileNotFoundError(f"no complete version of table {name!r} ({key})")
        reader = self.spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def write_and_read(self, df: DataFrame, name: str, key: str = "default", **kwargs) -> DataFrame:
        """Write a table and return it read back, which also cuts the lineage."""
        self.write(df, name, key, **kwargs)
        return self.read(name, key, fmt=kwargs.get("fmt", "parquet"))

    def reuse_or_build(self, name: str, key: str, build, **kwargs) -> DataFrame:
        """Return the saved table for ``key`` when complete, else build, write and return it."""
        if not self.is_complete(name, key):
            self.write(build(), name, key, **kwargs)
        return self.read(name, key, fmt=kwargs.get("fmt", "parquet"))
