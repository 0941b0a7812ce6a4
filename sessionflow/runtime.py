"""Session settings and the shared working folder.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; executors on every node can reach
it, so a written table there is a safe way to cut lineage and to survive the
loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffles start with many partitions and small ones are merged: a task's share does not grow with the tables.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators rely on (UTC session zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def configure_stream(spark: SparkSession) -> SparkSession:
    """``configure`` for a stream: its micro-batches are small and do not merge all of their shuffle partitions."""
    configure(spark)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session.

    A session in local mode without the setting gets a new folder of its own
    under the system temporary folder; on a cluster the setting is required,
    since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach (SparkContext.setCheckpointDir)"
            )
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared folder, ``<checkpoint dir>/sessionflow/...``."""
    return "/".join([shared_dir(spark), "sessionflow", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique path inside the shared folder for one run's output."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Operators that run Python on executors call this. When the package is
    already installed on the executors it does no harm; otherwise it zips the
    package into the shared folder and adds it with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = work_path(spark, "pyfiles", app, "sessionflow.zip")
    jvm = sc._jvm
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = dst.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(dst, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
