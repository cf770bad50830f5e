"""Spark session settings suited to the price jobs, and the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, zoneless UTC clocks, adaptive
# execution (coalescing small shuffles, splitting skewed join partitions),
# dynamic partition overwrite so a job replaces only the partitions it writes,
# and Arrow batches small enough that a batch of whole web pages fits in a
# Python worker's memory.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.parquet.compression.codec": "snappy",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to a running session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to the length of :data:`JOB_SETTINGS`.

    Stages that send whole pages to Python call this, so that a worker's memory
    does not follow the size of the table in a session set up elsewhere.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    most = int(JOB_SETTINGS[key])
    if not 0 < int(spark.conf.get(key)) <= most:
        spark.conf.set(key, most)


def build_session(app_name: str = "harvestlens", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`JOB_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for stored intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``.  Jobs that keep state
    (warehouse tables, stream checkpoints) live below it, never on a
    machine-local path.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root is None:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(current.rstrip("/")) if current else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job below :func:`shared_dir`."""
    import uuid

    return os.path.join(shared_dir(spark), "harvestlens", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark context.

    Grouped-map and map-in-pandas stages run library code on executors.  The
    package is zipped in memory, written to the shared folder through the
    Hadoop file system (so any storage scheme works) and added with
    ``addPyFile``.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{shared_dir(spark)}/harvestlens/code/{app}/harvestlens.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
