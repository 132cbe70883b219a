"""Session helpers: where jobs may write, and how tables are read.

Intermediate results and job outputs go to shared storage named by the session's
``spark.checkpoint.dir``; a local session without it gets a private temporary folder
(never a cluster: machine-local folders are invisible to other executors).
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("datasets", "blocks", "voxels", "slices")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executors' Python workers (once per context)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    # Spark serves files from here to its executors and removes the folder at the end.
    target = os.path.join(SparkFiles.getRootDirectory(), f"voxelframe-{uuid.uuid4().hex[:8]}")
    os.makedirs(target)
    archive = os.path.join(target, "voxelframe.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("voxelframe", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet`` (and make sure executors
    can import this package, which the jobs' Arrow functions need)."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _local_path(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if unset."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return _local_path(current.get())
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return _local_path(sc._jsc.sc().getCheckpointDir().get())
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage visible to all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voxelframe-ckpt-"))
    return _local_path(sc._jsc.sc().getCheckpointDir().get())


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), "voxelframe", f"{name}-{uuid.uuid4().hex[:12]}")
    os.makedirs(path, exist_ok=False)
    return path


def shared_uri(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder, for Spark's own writers; it may
    lie in any store that Spark can write."""
    checkpoint_root(spark)
    base = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return f"{base}/voxelframe/{name}-{uuid.uuid4().hex[:12]}"


#: Paths of tables written in each open ``scratch``, the innermost last.
_SCRATCH: list[list[str]] = []


def written(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` written once to shared storage and read back: its lineage is cut, it
    outlives lost executors, and its true size is known to later joins. An open ``scratch``
    deletes it at its end; ``keep`` leaves it to the next one around it, if there is one."""
    path = shared_uri(df.sparkSession, name)
    if len(_SCRATCH) > keep:
        _SCRATCH[-1 - keep].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that are ``written`` within, once the block ends. What is still needed
    then must have been written with ``keep``."""
    _SCRATCH.append([])
    try:
        yield
    finally:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for uri in _SCRATCH.pop():
            path = jvm.org.apache.hadoop.fs.Path(uri)
            path.getFileSystem(conf).delete(path, True)
        # Spark deletes the shuffle files of plans that nothing refers to any more.
        gc.collect()
        jvm.System.gc()


def small(df: DataFrame, max_rows: int = 500_000, max_bytes: int = 1 << 26) -> DataFrame:
    """``df`` for the narrow side of a join: sent to every task when its files and its rows are
    few enough, and joined by a shuffle beyond that. Counts ``df``, so pass a table that is read,
    not computed."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(df) if size <= max_bytes and df.limit(max_rows + 1).count() <= max_rows else df
