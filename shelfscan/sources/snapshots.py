"""Versioned outputs: every write goes to a fresh folder, readers take the newest finished one.

A table (or any job output) at ``<root>`` is a set of folders named
``<version>-<attempt>``.  A version is finished when one of its attempts has
its completion marker (Spark's ``_SUCCESS`` by default).  Writers never
overwrite or delete anything: a rerun publishes the next version, and a retry
of a version whose earlier attempt failed writes a new attempt beside it, so an
unfinished write is never visible and never in the way.  Paths go through
Hadoop's FileSystem, so they may live on any store the cluster mounts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"


def _jvm_path(spark: SparkSession, *parts: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(parts[0])
    for part in parts[1:]:
        path = jvm.org.apache.hadoop.fs.Path(path, part)
    return path


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def files_digest(spark: SparkSession, path: str) -> str:
    """A short digest of the names, sizes and modification times of all files at ``path``."""
    fs, jpath = _fs(spark, path)
    found, state = fs.listFiles(jpath, True), []
    while found.hasNext():
        status = found.next()
        state.append((status.getPath().getName(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(state)).encode()).hexdigest()[:12]


def _attempts(spark: SparkSession, root: str, marker: str = MARKER) -> list[tuple[int, int, bool]]:
    """(version, attempt, finished) for every attempt folder under ``root``."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        version, _, attempt = name.partition("-")
        if status.isDirectory() and version.isdigit() and attempt.isdigit():
            done = fs.exists(_jvm_path(spark, status.getPath().toString(), marker))
            out.append((int(version), int(attempt), bool(done)))
    return sorted(out)


def _name(version: int, attempt: int) -> str:
    return f"{version:010d}-{attempt:03d}"


def committed(spark: SparkSession, root: str, marker: str = MARKER) -> list[int]:
    """Finished versions, ascending."""
    return list(committed_paths(spark, root, marker))


def committed_paths(spark: SparkSession, root: str, marker: str = MARKER) -> dict[int, str]:
    """The folder of each finished version, ascending, from one listing."""
    paths: dict[int, str] = {}
    for version, attempt, done in _attempts(spark, root, marker):
        if done:
            paths.setdefault(version, f"{root.rstrip('/')}/{_name(version, attempt)}")
    return paths


def latest(spark: SparkSession, root: str, before: int | None = None, marker: str = MARKER) -> int | None:
    """The newest finished version (below ``before`` when given)."""
    found = [v for v in committed(spark, root, marker) if before is None or v < before]
    return found[-1] if found else None


def next_version(spark: SparkSession, root: str) -> int:
    """One above every version that exists, finished or not."""
    return max((v for v, _a, _d in _attempts(spark, root)), default=0) + 1


def version_path(spark: SparkSession, root: str, version: int, marker: str = MARKER) -> str:
    """The folder of a finished version."""
    for v, attempt, done in _attempts(spark, root, marker):
        if v == version and done:
            return f"{root.rstrip('/')}/{_name(v, attempt)}"
    raise FileNotFoundError(f"no finished version {version} under {root}")


def write_attempt(spark: SparkSession, root: str, version: int, write: Callable[[str], None],
                  marker: str = MARKER) -> str:
    """Run ``write(path)`` into a fresh attempt folder of ``version``; skip if it is finished.

    Returns the folder of the finished version.
    """
    attempts = [(a, done) for v, a, done in _attempts(spark, root, marker) if v == version]
    if any(done for _a, done in attempts):
        return version_path(spark, root, version, marker)
    attempt = max((a for a, _d in attempts), default=-1) + 1
    path = f"{root.rstrip('/')}/{_name(version, attempt)}"
    write(path)
    return path


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as parquet version ``version`` of the table at ``root`` (idempotent)."""
    return write_attempt(df.sparkSession, root, version, lambda path: df.write.parquet(path))


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version of the parquet table at ``root`` and return it."""
    spark = df.sparkSession
    return spark.read.parquet(write_version(df, root, next_version(spark, root)))


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(spark, root, version))


def read_latest(spark: SparkSession, root: str, schema: str | None = None,
                marker: str = MARKER) -> DataFrame:
    """The newest finished version of a parquet table (empty with ``schema`` when there is none)."""
    version = latest(spark, root, marker=marker)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no finished version under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(spark, root, version, marker))


def latest_path(spark: SparkSession, root: str, marker: str = MARKER) -> str:
    version = latest(spark, root, marker=marker)
    if version is None:
        raise FileNotFoundError(f"no finished version under {root}")
    return version_path(spark, root, version, marker)
