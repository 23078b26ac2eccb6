"""Exactly-once micro-batch output for ``foreachBatch`` sinks, without
deleting anything.

Each run of a micro-batch writes its rows into a new attempt folder
``<batch id>-<attempt>`` and, last, one commit row ``(batch, attempt, rows)``
into ``counts/<batch id>-<attempt>``. A batch replayed after a stop writes a
new attempt; for every batch the newest committed attempt is the one that
counts, and attempts without a commit row are ignored. Offsets for gap-free
numbering across batches are sums over the small commit table, so no state
is kept on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources import storage

# Version of this on-disk layout; part of the output folder name of a stream,
# so a stream never resumes from folders written in another layout.
LAYOUT = 3

# Folder names written by ``attempt_dir``: batch id, then a version name.
_ATTEMPT = re.compile(r"^(\d{12})-v\d{13}-[0-9a-f]+$")


def attempt_dir(root: str, batch_id: int, attempt: str) -> str:
    return f"{root}/{batch_id:012d}-{attempt}"


def attempt_batch(name: str) -> int | None:
    """The batch id of an attempt folder name, or None for any other name."""
    m = _ATTEMPT.match(name)
    return int(m.group(1)) if m else None


def attempt_names(spark: SparkSession, root: str) -> list[str]:
    return [n for n in storage.child_dirs(spark, root) if attempt_batch(n) is not None]


def _committed(spark: SparkSession, counts_root: str) -> DataFrame | None:
    names = attempt_names(spark, counts_root)
    if not names:
        return None
    commits = spark.read.parquet(*[f"{counts_root}/{n}" for n in names])
    return commits.groupBy("batch").agg(F.max_by(F.struct("attempt", "rows"), "attempt").alias("c")).select(
        "batch", F.col("c.attempt").alias("attempt"), F.col("c.rows").alias("rows")
    )


def rows_before(spark: SparkSession, counts_root: str, batch_id: int) -> int:
    """Rows of the committed batches with a smaller id."""
    commits = _committed(spark, counts_root)
    if commits is None:
        return 0
    total = commits.where(F.col("batch") < batch_id).agg(F.coalesce(F.sum("rows"), F.lit(0))).collect()[0][0]
    return int(total)


def committed_dirs(spark: SparkSession, root: str, counts_root: str, before: int | None = None) -> list[str]:
    """Folders below ``root`` of the newest committed attempt of each batch
    (only batches with a smaller id than ``before``, when given)."""
    commits = _committed(spark, counts_root)
    if commits is None:
        return []
    if before is not None:
        commits = commits.where(F.col("batch") < before)
    return [attempt_dir(root, r["batch"], r["attempt"]) for r in commits.orderBy("batch").collect()]


def write_batch(df: DataFrame, data_root: str, attempt: str, batch_id: int) -> int:
    """Write one batch attempt's rows; returns their number (read back)."""
    spark = df.sparkSession
    path = attempt_dir(data_root, batch_id, attempt)
    df.write.parquet(path)
    return spark.read.parquet(path).count()


def commit_batch(spark: SparkSession, counts_root: str, batch_id: int, attempt: str, rows: int) -> None:
    """Record the attempt as the batch's output (the last write of a batch)."""
    spark.createDataFrame([(batch_id, attempt, rows)], "batch long, attempt string, rows long").write.parquet(
        attempt_dir(counts_root, batch_id, attempt)
    )


def read_batches(spark: SparkSession, data_root: str, counts_root: str, columns: list[str]) -> DataFrame | None:
    """The rows of every committed batch."""
    paths = committed_dirs(spark, data_root, counts_root)
    if not paths:
        return None
    return spark.read.parquet(*paths).select(*columns)


def output_root(spark: SparkSession, base: str, source: str, static: list[str]) -> str:
    """The output folder below ``base`` for a stream over the files of ``source``.

    A stream goes on in its last folder as long as ``source`` only gains files.
    When a file that it may have read was replaced or removed, or a file of the
    ``static`` inputs changed, rows written so far no longer hold, and the
    stream starts afresh in a new folder.
    """
    base = f"{base}/{storage.input_identity(spark, *static)}"
    root = storage.latest_published(spark, base)
    if root:
        noted = spark.read.schema(storage.FILES_SCHEMA).parquet(f"{root}/inputs/*")
        now = storage.input_files(spark, source)
        if not noted.join(now, now.columns, "left_anti").isEmpty():
            root = None
    if not root:
        root = storage.new_version(base)
        note_inputs(spark, root, source)
        storage.publish(spark, root)
    return root


def note_inputs(spark: SparkSession, root: str, source: str) -> None:
    """Record the files of ``source`` that the stream writing to ``root`` may have read."""
    storage.input_files(spark, source).write.parquet(f"{root}/inputs/{storage.version_name()}")
