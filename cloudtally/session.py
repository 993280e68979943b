"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# skew handling and partition coalescing, static partition overwrite, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Lets a small write still use every core; large shuffles are sized by the advisory size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4KB",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cloudtally", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for staging and job-owned tables: the session's checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh private folder, so a cluster job never
    writes to one machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for staging and job tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cloudtally-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unique path under the work folder for this run."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{kind}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless it exists; false if it does."""
    fs, hpath = _fs(spark, path)
    return bool(fs.createNewFile(hpath))


def age_hours(spark: SparkSession, path: str) -> float | None:
    """Hours since a file was last written; none if it is gone."""
    fs, hpath = _fs(spark, path)
    found = fs.globStatus(hpath)
    return (time.time() - found[0].getModificationTime() / 1000) / 3600 if found else None


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging output), through the cluster's file system."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, creating the target's parent; raises if the file system refuses."""
    fs, source_path = _fs(spark, source)
    _, target_path = _fs(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def list_folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Folders below ``path`` that match a glob pattern; none if there are none."""
    fs, hpath = _fs(spark, f"{path.rstrip('/')}/{pattern}")
    return [str(s.getPath().toString()) for s in fs.globStatus(hpath) or [] if s.isDirectory()]


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


__all__ = ["build_session", "work_dir", "scratch_path", "path_exists", "is_dir", "touch", "create_new", "age_hours", "delete_path", "move_path", "list_folders", "unique_name", "DEFAULT_CONF"]
