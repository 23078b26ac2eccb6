"""Cleaning raw postings that arrive as a stream.

Each micro-batch is prepared exactly as the batch cleaning prepares rows
(missing-value tokens, white space), reduced to the first row per dedup key
within the batch, and then anti-joined (NULL-safe) against the keys of all
survivors of earlier batches, which are the job's state, kept as a table per
batch in the output folder. New survivors are numbered after the survivors of
earlier batches, so a later row with a known key never replaces the first
one, and a ``job_id`` once given never changes. When rows arrive in
``src_seq`` order the result equals the batch cleaning of the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import rules as R
from hirelens.functions.ids import number_rows
from hirelens.operators import clean
from hirelens.sources import storage, tables
from hirelens.streaming import batches


# Batches between snapshots of the dedup state.
COMPACT_EVERY = 32


def _latest_snapshot(spark: SparkSession, snap_root: str, before: int) -> tuple[int, str] | None:
    """(last batch covered, folder) of the newest published snapshot that
    covers only batches before ``before``."""
    best = None
    for name in batches.attempt_names(spark, snap_root):
        upto = batches.attempt_batch(name)
        if upto < before and storage.exists(spark, f"{snap_root}/{name}/{storage.PUBLISHED}"):
            if best is None or upto >= best[0]:
                best = (upto, f"{snap_root}/{name}")
    return best


def _seen_keys(
    spark: SparkSession, state_root: str, snap_root: str, counts_root: str, batch_id: int
) -> DataFrame | None:
    """Keys of all survivors of committed batches before ``batch_id``: the
    newest snapshot plus the key folders of the batches after it."""
    snap = _latest_snapshot(spark, snap_root, batch_id)
    earlier = batches.committed_dirs(spark, state_root, counts_root, before=batch_id)
    if snap is not None:
        earlier = [d for d in earlier if int(d.rsplit("/", 1)[1].split("-", 1)[0]) > snap[0]]
    parts = ([snap[1]] if snap else []) + earlier
    if not parts:
        return None
    return spark.read.parquet(*parts).select(*clean.DEDUP_KEYS)


def run_clean_stream(
    spark: SparkSession,
    raw_path: str,
    rules: dict[str, list[R.Rule]],
    out_root: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Clean every raw file available now; return all cleaned postings so far.

    Every ``compact_every`` batches the dedup state is written as one
    published snapshot, so a batch reads at most one snapshot and
    ``compact_every`` small key folders."""
    data_root, counts_root, state_root = f"{out_root}/rows", f"{out_root}/counts", f"{out_root}/keys"
    snap_root = f"{out_root}/key_snapshots"
    keys = list(clean.DEDUP_KEYS)
    reader = spark.readStream.schema(schemas.RAW_POSTINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(storage.stream_glob(spark, raw_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        offset = batches.rows_before(spark, counts_root, batch_id)
        prepared = clean.prepare_raw(batch)
        first = prepared.groupBy(*keys).agg(F.min("src_seq").alias("src_seq"))
        seen = _seen_keys(spark, state_root, snap_root, counts_root, batch_id)
        if seen is not None:
            same = reduce(lambda a, b: a & b, [first[k].eqNullSafe(seen[k]) for k in keys])
            first = first.join(seen, same, "left_anti")
        ids = number_rows(first.select("src_seq"), "src_seq", "_n").select(
            "src_seq", (F.col("_n") + F.lit(offset)).cast("long").alias("job_id")
        )
        out = clean.finish_postings(prepared.join(ids, "src_seq"), rules)
        attempt = storage.version_name()
        n = batches.write_batch(out, data_root, attempt, batch_id)
        # state: the new survivors' keys as compared (stripped, '' not NULL)
        new_keys = first.join(ids, "src_seq").select(*keys)
        new_keys.write.parquet(batches.attempt_dir(state_root, batch_id, attempt))
        batches.commit_batch(spark, counts_root, batch_id, attempt, n)
        if (batch_id + 1) % compact_every == 0:
            snapshot = batches.attempt_dir(snap_root, batch_id, attempt)
            everything = new_keys if seen is None else seen.unionByName(new_keys)
            everything.write.parquet(snapshot)
            storage.publish(spark, snapshot)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    done = batches.read_batches(spark, data_root, counts_root, schemas.CLEAN_COLUMNS)
    if done is None:
        return spark.createDataFrame([], schemas.CLEAN_POSTINGS)
    return done


def stream_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``data_dir``'s raw postings through cleaning below the shared folder."""
    from hirelens.plans.ingest import output_path

    source = tables.table_path(data_dir, "raw_postings")
    base = output_path(spark, data_dir, f"clean_stream.layout{batches.LAYOUT}")
    root = batches.output_root(spark, base, source, [tables.table_path(data_dir, "match_rules")])
    rows = run_clean_stream(spark, source, R.load_rules(tables.match_rules(spark, data_dir)), root)
    batches.note_inputs(spark, root, source)
    return rows
