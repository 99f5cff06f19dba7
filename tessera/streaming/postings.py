"""Streaming jobs over arriving job postings.

Both jobs read postings as a file stream with the declared schema and keep their progress in a
checkpoint folder, so a stopped job restarts where it left off: the parquet file sink commits
each micro-batch's files exactly once, and windowed counts are kept as per-batch partial counts.
``trigger(availableNow=True)`` processes everything that has arrived and stops; a long-running
deployment passes a processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import city_of
from tessera.plans.postings import required_keep
from tessera.sources.tables import SCHEMAS, table_path
from tessera.sources.workspace import job_dir


def read_stream(spark: SparkSession, path: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream with a declared schema; files are picked up as they arrive.

    ``path`` is a folder of parquet files. A table stored as one local file is streamed from its
    folder with a file-name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(query) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_postings_stream(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends arriving postings that have location, education and benefits to a parquet table
    at ``out_dir/table``; progress lives in ``out_dir/_checkpoint``. Returns the table."""
    stream = read_stream(spark, source, SCHEMAS["job_posts"], max_files_per_trigger)
    query = (stream.where(required_keep()).writeStream.format("parquet")
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .outputMode("append").trigger(availableNow=True)
             .start(f"{out_dir}/table"))
    run_available(query)
    return spark.read.schema(SCHEMAS["job_posts"]).parquet(f"{out_dir}/table")


def stream_clean_job_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously cleans arriving postings into a table that survives restarts exactly once."""
    root = out_dir or job_dir(spark, "stream_clean_job_posts", data_dir)
    return clean_postings_stream(spark, table_path(data_dir, "job_posts"), root)


def hourly_counts_stream(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts postings per city and UTC hour of crawl time from a stream, late rows included.

    Each micro-batch is reduced to ``(city, hour, post_id, rows)`` and written under
    ``out_dir/counts/batch=<id>``; a replayed batch overwrites its own folder, so nothing is
    counted twice. The result sums those partial counts per window, so a late row simply adds
    to the window it falls into: no watermark and no state store is needed, and the kept
    state is the partial-count files rather than executor memory.
    """
    stream = read_stream(spark, source, SCHEMAS["job_posts"], max_files_per_trigger)
    keyed = (stream.select(city_of("location").alias("city"),
                           F.window("crawled_at", "1 hour").alias("w"), "post_id")
             .where(F.col("city").isNotNull()))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("city", F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"), "post_id")
         .agg(F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}"))

    query = (keyed.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    partial = spark.read.parquet(f"{out_dir}/counts")
    per_post = partial.groupBy("city", "window_start", "window_end", "post_id").agg(
        F.sum("rows").alias("rows"))
    return per_post.groupBy("city", "window_start", "window_end").agg(
        F.sum("rows").alias("postings"), F.count(F.lit(1)).alias("distinct_posts"))


def hourly_posting_counts_stream(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Streaming count of postings per city and crawl hour, restartable from saved progress."""
    root = out_dir or job_dir(spark, "hourly_posting_counts_stream", data_dir)
    return hourly_counts_stream(spark, table_path(data_dir, "job_posts"), root)
