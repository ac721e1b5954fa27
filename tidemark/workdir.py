"""Shared work folders for checkpoints, ledgers and job outputs.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system, so lost executors and restarted drivers see it).
Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions only."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging only)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing what it held."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()
