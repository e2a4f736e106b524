"""Layered tables (bronze, silver, gold, control) stored as Parquet snapshots behind catalog tables.

Each write goes to a fresh version directory; the catalog table is pointed at
it only after Spark's job commit has finished. A reader therefore sees either
the previous snapshot or the new one, never part of a run, and a stopped job
leaves at most an unreferenced directory. A small pointer beside each table names
its current version and is written last. Any later session finds the tables
through these pointers, so jobs and streams go on after a restart without a
shared catalog service. Because the new version never
overwrites the directory being read, a job may read a table and replace it in
the same plan (the upsert and incremental patterns need exactly that).
Appends write to a folder of their own first and then move the finished files into the
current version, so that several jobs can append at once.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold", "control")


def default_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where layered tables live by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's ``spark.checkpoint.dir``; set ``fallback`` only when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(configured or fallback)
    return spark.sparkContext.getCheckpointDir()


class Lake:
    """Versioned layered tables under ``root``, registered as ``<prefix><layer>.<name>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._known: dict[tuple[str, str], str] = {}
        for layer in LAYERS:
            db = self.database(layer)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{layer}'")

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def exists(self, layer: str, table: str) -> bool:
        self._follow_pointer(layer, table)
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        self._follow_pointer(layer, table)
        return self.spark.table(self.name(layer, table))

    def _pointers(self, layer: str, table: str):
        """The file system, the folder of the table's pointers, and their names in order."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(f"{self.root}/{layer}/{table}/_pointers")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        return files, folder, sorted(n for n in names if n.isdigit())

    def _follow_pointer(self, layer: str, table: str) -> None:
        """Register the version that the newest pointer names, if this session does not know it yet."""
        files, folder, names = self._pointers(layer, table)
        if not names or self._known.get((layer, table)) == names[-1]:
            return
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        stream = files.open(hadoop.Path(folder, names[-1]))
        try:
            pointer = json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()
        self._register(layer, table, pointer)
        self._known[layer, table] = names[-1]

    def _write_pointer(self, layer: str, table: str, pointer: dict) -> None:
        """Make ``pointer`` the newest; the rename shows it to readers whole or not at all."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        files, folder, _ = self._pointers(layer, table)
        draft = hadoop.Path(folder, f"draft-{uuid.uuid4().hex}")
        stream = files.create(draft)
        try:
            stream.write(bytearray(json.dumps(pointer).encode()))
        finally:
            stream.close()
        while True:
            names = self._pointers(layer, table)[2]
            number = f"{int(names[-1]) + 1 if names else 1:012d}"
            # Another job may have taken the number; the later of two snapshots is the current one.
            if not files.exists(hadoop.Path(folder, number)) and files.rename(draft, hadoop.Path(folder, number)):
                break
        self._known[layer, table] = number

    def _new_location(self, layer: str, table: str) -> str:
        version = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
        return f"{self.root}/{layer}/{table}/v={version}"

    def commit(
        self, df: DataFrame, layer: str, table: str, skip_empty: bool = False, partition_by: str | None = None
    ) -> int:
        """Write ``df`` as the table's new snapshot and return its row count.

        With ``skip_empty`` an empty result is not published and the previous
        snapshot stays; the count returned is then 0. ``partition_by`` names a
        column to partition the files by (for pruning on later reads).
        """
        location = self._new_location(layer, table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(location)
        rows = self.spark.read.schema(df.schema).parquet(location).count()
        if rows == 0 and skip_empty:
            return 0
        self._point(layer, table, location, df, partition_by)
        return rows

    def _point(
        self, layer: str, table: str, location: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        # Declared from the DataFrame, so an empty first snapshot still has its schema.
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        pointer = {"location": location, "columns": columns, "partition_by": partition_by}
        self._register(layer, table, pointer)
        self._write_pointer(layer, table, pointer)

    def _register(self, layer: str, table: str, pointer: dict) -> None:
        """Point the session's catalog at a stored version."""
        full, location, partition_by = self.name(layer, table), pointer["location"], pointer["partition_by"]
        # Another job of this session may create the table at the same time.
        partitioned = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({pointer['columns']}) USING parquet{partitioned} LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
        if partition_by:
            # Partition folders are tracked by the catalog: register what the write created.
            self.spark.catalog.recoverPartitions(full)
        self.spark.catalog.refreshTable(full)

    def location(self, layer: str, table: str) -> str:
        """Folder the table currently points at."""
        self._follow_pointer(layer, table)
        info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}")
        return info.filter(info.col_name == "Location").first()["data_type"]

    def append(self, df: DataFrame, layer: str, table: str, partition_by: str | None = None) -> None:
        """Add rows to the table (creating it on first use); stored rows are not rewritten.

        Other jobs may append at the same time. Readers see each file whole or not at all.
        """
        if not self.exists(layer, table):
            # Jobs that create the table together name the same folder, so that none loses rows.
            files = self._pointers(layer, table)[0]
            first = f"{self.root}/{layer}/{table}/v=first"
            files.mkdirs(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(first))
            self._point(layer, table, first, df, partition_by)
        columns = self.read(layer, table).columns
        incoming = f"{self.root}/{layer}/{table}/_incoming/{uuid.uuid4().hex}"
        writer = df.select(*columns).write
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(incoming)
        self._move_files(incoming, self.location(layer, table))
        self._refresh(layer, table, partition_by)

    def _move_files(self, source: str, target: str) -> None:
        """Move the data files of a finished write, in their partition folders, and drop the folder it made."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        files = hadoop.Path(source).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folder = files.makeQualified(hadoop.Path(source))
        found = files.listFiles(folder, True)
        while found.hasNext():
            path = found.next().getPath()
            if path.getName().startswith("_"):
                continue
            moved = hadoop.Path(f"{target}/{folder.toUri().relativize(path.toUri()).getPath()}")
            files.mkdirs(moved.getParent())
            if not files.rename(path, moved):
                raise RuntimeError(f"could not move {path} to {moved}")
        files.delete(folder, True)

    def _refresh(self, layer: str, table: str, partition_by: str | None) -> None:
        if partition_by:
            self.spark.catalog.recoverPartitions(self.name(layer, table))
        self.spark.catalog.refreshTable(self.name(layer, table))

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition_by: str, values: list) -> None:
        """Put ``df`` in place of the partitions ``values``; the files of all others stay as they are.

        ``df`` may read the table itself and holds rows of these partitions alone. Partitions
        without rows in it end up empty.
        """
        full, columns = self.name(layer, table), self.read(layer, table).columns
        stored = {r[0] for r in self.read(layer, table).select(partition_by).distinct().collect()}
        filled = {r[0] for r in df.select(partition_by).distinct().collect()}
        writer = df.select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_by).parquet(self.location(layer, table))
        nothing = self.spark.createDataFrame([], df.select(*columns).drop(partition_by).schema)
        for value in stored.intersection(values) - filled:
            chosen = "null" if value is None else f"'{value}'"
            self.spark.sql(f"INSERT OVERWRITE {full} PARTITION ({partition_by} = {chosen}) SELECT * FROM {{nothing}}", nothing=nothing)
        self._refresh(layer, table, partition_by)

    def count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count() if self.exists(layer, table) else 0
