"""Intermediate tables of one run, on storage that every executor and the driver share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderno.sources.lake import default_root, ensure_checkpoint_dir


class Scratch:
    """A new folder below ``spark.checkpoint.dir`` for the tables of one run.

    Written tables cut the lineage: when an executor is lost, Spark reads them again
    instead of repeating the steps before. The folder is removed when the session's
    file system closes; :meth:`drop` removes single tables earlier.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        shared = ensure_checkpoint_dir(spark, f"{default_root(spark)}/_checkpoints")
        self.root = f"{shared.rstrip('/')}/tables-{uuid.uuid4().hex}"
        self.tables: dict[str, str] = {}
        path = self._path(self.root)
        self.files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.files.deleteOnExit(path)

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read from the written files."""
        where = f"{self.root}/{name}"
        df.write.parquet(where)
        self.tables[name] = where
        return self.spark.read.schema(df.schema).parquet(where)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no longer reads."""
        for name in names:
            self.files.delete(self._path(self.tables.pop(name)), True)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_columns(df: DataFrame, *names: str) -> list[Column]:
    """Columns of ``df`` but for those called like one of ``names``, which a result replaces."""
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in {n.lower() for n in names}]
