"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import io
import pathlib
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# aggregations from runtime sizes (broadcasting a side only when its measured
# size is under the threshold, splitting skewed partitions otherwise), and
# timestamps are handled in UTC as the landing area records them.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "souqstar",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    On a cluster ``master`` is left to spark-submit and ``spark.checkpoint.dir``
    must name a folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, taken from ``spark.checkpoint.dir``.

    Jobs write staging tables and streaming checkpoints below it, so it must be
    reachable from every executor (a distributed file system on a cluster).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the shared work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Jobs that run Python on executors refer to functions of this package. Once
    per application the package is zipped into the shared work folder, whatever
    file system that is on, and added with ``addPyFile``."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = pathlib.Path(__file__).resolve().parent
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package.rglob("*.py")):
            archive.write(file, file.relative_to(package.parent))
    target = scratch_path(spark, "pyfiles") + "/souqstar.zip"
    path = sc._jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(content.getvalue())
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark jobs from separate driver threads and return
    their results by name.

    Spark schedules jobs submitted from different threads side by side, so
    independent table loads or dimension builds share the cluster instead
    of waiting for each other. The first failure is raised after all
    submitted jobs have finished."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
