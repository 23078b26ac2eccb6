"""The postings feed as an unbounded stream of raw postings.

Feed files are read as a file stream in arrival order; the salary side table
is a static lookup joined to each micro-batch. Every batch applies the same
role filter, base-salary join, annualizing, date, description cut, pay label,
url and source as the batch ingest, and numbers its rows after those of the
earlier batches, so the result equals the feed rows of the batch ingest when
files arrive in ``src_seq`` order. Late postings (listed long before their
neighbours) are kept and dated by their own ``listed_time``: nothing is dropped
for lateness, so no watermark is needed.

Progress lives in the checkpoint folder; each batch run writes a new attempt
and commits it last (see ``streaming.batches``), so a restart after a stop
loses and repeats no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import rules as R
from hirelens.functions.ids import number_rows
from hirelens.sources import feed as feed_ops
from hirelens.sources import storage, tables
from hirelens.streaming import batches


def run_feed_stream(
    spark: SparkSession,
    feed_path: str,
    side: DataFrame,
    rules: dict[str, list[R.Rule]],
    out_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every feed file available now, then return all raw postings
    written so far (earlier runs included)."""
    data_root, counts_root = f"{out_root}/rows", f"{out_root}/counts"
    reader = spark.readStream.schema(schemas.FEED_POSTINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(storage.stream_glob(spark, feed_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        offset = batches.rows_before(spark, counts_root, batch_id)
        rows = feed_ops.feed_rows(batch, side, rules)
        numbered = number_rows(rows, ["feed_seq", "side_seq"], "_n", bucket_col="feed_seq")
        out = numbered.withColumn("src_seq", (F.col("_n") + F.lit(offset)).cast("long")).select(
            *feed_ops.RAW_COLUMNS
        )
        attempt = storage.version_name()
        n = batches.write_batch(out, data_root, attempt, batch_id)
        batches.commit_batch(spark, counts_root, batch_id, attempt, n)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    done = batches.read_batches(spark, data_root, counts_root, feed_ops.RAW_COLUMNS)
    if done is None:
        return spark.createDataFrame([], schemas.INGESTED_POSTINGS)
    return done


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``data_dir``'s feed into raw postings below the shared folder."""
    from hirelens.plans.ingest import output_path

    source = tables.table_path(data_dir, "feed_postings")
    static = [tables.table_path(data_dir, name) for name in ("match_rules", "salary_records")]
    root = batches.output_root(spark, output_path(spark, data_dir, f"feed_stream.layout{batches.LAYOUT}"), source, static)
    rules = R.load_rules(tables.match_rules(spark, data_dir))
    rows = run_feed_stream(spark, source, tables.salary_records(spark, data_dir), rules, root)
    batches.note_inputs(spark, root, source)
    return rows
