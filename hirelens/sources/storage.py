"""Small file-system helpers over Hadoop's FileSystem API (works for local
paths, HDFS and object stores alike)."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import work_path

# Marker written into a version folder once all of it is written and checked.
PUBLISHED = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def stream_glob(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single file as a
    one-file glob (file streams need a folder or a pattern)."""
    if is_dir(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def version_name() -> str:
    """A new, time-ordered folder name: ``v<epoch ms>-<random>``."""
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def new_version(base: str) -> str:
    """A fresh folder below ``base`` for one run's output. Jobs never delete
    earlier output; a new version replaces it for readers once published."""
    return f"{base}/{version_name()}"


def publish(spark: SparkSession, version_dir: str) -> None:
    touch(spark, f"{version_dir}/{PUBLISHED}")


@contextmanager
def output(spark: SparkSession, base: str) -> Iterator[str]:
    """A fresh folder below ``base`` for all of one run's output.

    It is published when the block ends, and from then on stands for everything
    written below ``base`` before. If the block fails, the unfinished folder is
    removed, so that only whole copies remain.
    """
    made = new_version(base)
    try:
        yield made
    except BaseException:
        fs, p = _fs(spark, made)
        fs.delete(p, True)
        raise
    publish(spark, made)


def latest_published(spark: SparkSession, base: str) -> str | None:
    """The newest published version folder below ``base``, if any."""
    for name in reversed(child_dirs(spark, base)):
        if exists(spark, f"{base}/{name}/{PUBLISHED}"):
            return f"{base}/{name}"
    return None


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result below the shared working folder and read it
    back, so that later steps neither repeat nor lose the work behind it."""
    path = new_version(work_path(df.sparkSession, "steps", name))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FILES_SCHEMA = "path string, length long, modificationTime timestamp"


def input_files(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per data file at or below ``paths``: path, length and time of its
    last change. The files' content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.select("path", "length", "modificationTime")


def input_identity(spark: SparkSession, *paths: str) -> str:
    """A short token for the files at or below ``paths``. It changes when a file
    is added, replaced or removed."""
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = input_files(spark, *paths).agg(F.count(F.lit(1)), F.sum(each)).first()
    return hashlib.sha1(f"{n} {total}".encode()).hexdigest()[:12]
