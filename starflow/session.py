"""Session set-up and shared storage helpers.

Every job that stores something (warehouse tables, stream checkpoints, landed
stand-in files) writes below a *work root*.  The work root lives in the shared
folder the cluster names in ``spark.checkpoint.dir``; a machine-local temporary
folder is only chosen when that setting is absent, as in a local session.

File-system calls go through Hadoop's ``FileSystem`` API so that they work the
same on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library relies on: UTC times, adaptive query
# execution (coalescing, skew-join splitting), no web UI, file listings of a
# few tasks rather than one task per file, and stream state kept in RocksDB
# (on local disk, not in executor heap, so per-person counts can grow large).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "starflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context, then from ``spark.checkpoint.dir``.  Only when
    neither is set (a local session) a fresh local folder is made and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    local = tempfile.mkdtemp(prefix="starflow-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


_RUN_TOKEN = uuid.uuid4().hex[:12]


def new_work_root(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder below the checkpoint root for one job run."""
    root = f"{checkpoint_root(spark)}/starflow-{_RUN_TOKEN}/{purpose}-{uuid.uuid4().hex[:8]}"
    make_dirs(spark, root)
    return root


def is_own_path(path: str) -> bool:
    """True for paths below a work root made by this process."""
    return f"/starflow-{_RUN_TOKEN}/" in path


# --------------------------------------------------------------------------- #
# Hadoop file-system helpers
# --------------------------------------------------------------------------- #

def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def delete_own_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path``; refuses anything outside this process's work roots."""
    if not is_own_path(path):
        raise PermissionError(f"refusing to delete a path this job did not create: {path}")
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.delete(hpath, True))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a saved schema, a marker) through Hadoop."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file as a whole or not at all; False if ``path`` exists."""
    if path_exists(spark, path):
        return False
    folder, name = path.rsplit("/", 1)
    unfinished = f"{folder}/.{name}-{uuid.uuid4().hex[:8]}"
    write_text(spark, unfinished, text)
    fs, source = _fs_and_path(spark, unfinished)
    return bool(fs.rename(source, _fs_and_path(spark, path)[1]))


def move_finished(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its lasting place, in one step; raises if that is taken."""
    fs, hpath = _fs_and_path(spark, source)
    if path_exists(spark, target) or not fs.rename(hpath, _fs_and_path(spark, target)[1]):
        raise FileExistsError(f"{source} can't be moved to {target}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    fs, hpath = _fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def local_path(path: str) -> str | None:
    """The POSIX path of a ``file:`` URI or plain path; None for remote stores."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in path:
        return None
    return os.path.abspath(path)
