"""Spark session defaults and shared scratch locations.

The settings favour large inputs: adaptive execution re-plans joins from
runtime sizes (so a per-plan table is broadcast only when it is actually
small), splits skewed shuffle partitions, and coalesces small ones.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "planloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``master`` is left to the cluster manager unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and cut lineage there, so the folder must
    be visible to every executor. Where it is unset, a local session gets a
    temporary folder of its own; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="planloom-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that plain file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    if is_local(path):
        os.makedirs(local_path(path), exist_ok=True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where a job reads one intermediate result several times (the
    classified sheet): later stages scan the stored copy (with real size
    statistics for join planning) instead of re-running its lineage, and a
    lost executor costs a re-read, not a recomputation from the raw rows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


class Scratch:
    """Intermediate tables of one job run, in a fresh folder under the checkpoint root.

    ``store`` writes a table once and reads it back, so later steps neither
    recompute it nor depend on executors that may be lost. ``drop`` deletes a
    stored table that no later step reads. ``finish`` stores the result and
    deletes every other table of the run; the result's folder belongs to the
    caller.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self._paths: list[str] = []

    def new_path(self, name: str) -> str:
        """A path for output of this run, deleted with its other tables."""
        self._paths.append(f"{self.root}/{len(self._paths)}-{name}")
        return self._paths[-1]

    def store(self, df: DataFrame, name: str = "table") -> DataFrame:
        path = self.new_path(name)
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored._scratch_path = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            self._delete(table._scratch_path)

    def finish(self, df: DataFrame) -> DataFrame:
        result = self.store(df, "result")
        for path in self._paths[:-1]:
            self._delete(path)
        return result

    def clear(self) -> None:
        """Delete all tables of the run."""
        for path in self._paths:
            self._delete(path)

    def _delete(self, path: str) -> None:
        fs, p = _fs_path(self.spark, path)
        fs.delete(p, True)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def run_concurrently(steps, max_workers: int = 4) -> list:
    """Run independent Spark actions (callables) at the same time and return their results.

    Spark schedules jobs submitted from several driver threads side by side,
    so small independent writes overlap instead of leaving cores idle.
    Exceptions are re-raised after every step has finished.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = []
        results = []
        for f in futures:
            try:
                results.append(f.result())
            except Exception as exc:
                errors.append(exc)
                results.append(None)
    if errors:
        raise errors[0]
    return results
