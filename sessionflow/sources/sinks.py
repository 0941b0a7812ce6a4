"""Result-table writers.

Tables are folders of immutable versions, ``<root>/v=<version>/``. Replacing a
table writes a new version that readers then take as current; appending writes
a new version that readers add to the others. No write ever deletes files, so a
job that dies halfway leaves the previous current version readable, and a
re-run replaces results instead of duplicating them. Versions sort by their
name (commit time in milliseconds, then a random suffix).

JDBC helpers write and read the same frames to a relational database for
dashboards; they need a database reachable from every executor.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.runtime import work_path

VERSION_PREFIX = "v="


def new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def committed_versions(spark: SparkSession, root: str, ending: str = "") -> list[str]:
    """Names of the committed versions of a table, oldest first; only those with this ending are looked into."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name.endswith(ending):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def write_version(df: DataFrame, root: str, compression: str = "zstd",
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{new_version()}"
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, root: str, compression: str = "zstd",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the current content of the table and return it read back."""
    path = write_version(df, root, compression, partition_by)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, root: str, compression: str = "zstd") -> DataFrame:
    """Add ``df`` to an append-only table and return the rows just added, read back."""
    path = write_version(df, root, compression)
    return df.sparkSession.read.parquet(path)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current (newest committed) version of a replaced table, or None."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{versions[-1]}")


def read_all(spark: SparkSession, root: str) -> DataFrame | None:
    """All committed versions of an append-only table, unioned."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(*[f"{root.rstrip('/')}/{v}" for v in versions])


def append_once(root: str):
    """``foreachBatch`` sink appending each batch once: the version name carries the batch id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        if committed_versions(batch.sparkSession, root, f"-b{batch_id}"):
            return
        version = f"{int(time.time() * 1000):015d}-b{batch_id}"
        batch.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{VERSION_PREFIX}{version}")

    return sink


def read_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The rows that ``append_once`` has stored for one batch."""
    return spark.read.parquet(f"{root.rstrip('/')}/{committed_versions(spark, root, f'-b{batch_id}')[-1]}")


def upsert_once(root: str):
    """``foreachBatch`` sink for updates: rows are appended once with their ``batch_id``.

    No batch rewrites earlier ones; ``latest_per_key`` reads the current rows.
    """
    append = append_once(root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    return sink


def latest_per_key(log: DataFrame, *keys: str, order: str = "batch_id") -> DataFrame:
    """Read view of an upsert log: the row with the largest ``order`` for each key, without ``order``."""
    columns = [c for c in log.columns if c != order]
    values = F.struct(*[c for c in columns if c not in keys])
    return log.groupBy(*keys).agg(F.max_by(values, F.col(order)).alias("r")).select(*keys, "r.*").select(*columns)


def table_root(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a named result table lives: under ``out_dir`` or the shared folder."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return work_path(spark, "tables", name)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Write a result frame to a database table (``append`` or ``overwrite``)."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a result or log table back; filters on the frame are pushed to the database.

    With ``column``/``lower``/``upper``/``partitions`` the read is split into
    parallel range queries instead of one connection.
    """
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
