"""Reader for a folder that holds one Parquet file (or directory) per table."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources.schemas import SCHEMAS


class Tables:
    """Lazy access to the tables under ``path``.

    ``tables["shop_orders"]`` (or ``tables.shop_orders``) returns a DataFrame
    over ``<path>/shop_orders.parquet``.  Nothing is read until an action runs,
    so column pruning and filter pushdown reach the Parquet scan.

    Calendar buckets (days, weeks, months) are UTC in every job, so opening a
    folder pins the session time zone to UTC.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def records(self, name: str) -> Callable[[str], DataFrame]:
        """Reader of a table that mixes records of many kinds, one struct column each:
        ``records("service_records")("carts")`` has the fields of the carts alone."""
        return lambda kind: self[name].filter(F.col(kind).isNotNull()).select(f"{kind}.*")

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a file stream with its declared schema.

        A table stored as a folder is streamed file by file; a table that is a
        single file is streamed from its folder through a file-name filter.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        loc = self.location(name)
        if self._is_dir(loc):
            return reader.parquet(loc)
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.path)

    def _is_dir(self, loc: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(loc)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write snapshots, stream state "
            "or cut lineage need a shared folder for it"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under the shared
    checkpoint folder.

    Its parent is created through the Hadoop file system that serves the path,
    so it exists where every executor looks for it.
    """
    parent = f"{checkpoint_root(spark)}/martflow/{job}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return f"{parent}/{uuid.uuid4().hex}"
