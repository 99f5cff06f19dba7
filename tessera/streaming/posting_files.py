"""The current posting table, kept up to date from raw crawler exports as they arrive.

Every micro-batch of files is parsed, its malformed records are set aside, and its postings are merged
into the table: of each posting the latest crawl stays. That is the same whatever order files come in, and
merging a batch again changes nothing, so the table is right after any number of restarts. A
batch costs as much as the table and the new files, not as all files so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import strip_cr
from tessera.plans.job_exports import parse_job_exports
from tessera.sources.files import number_lines
from tessera.sources.snapshots import SnapshotStore
from tessera.sources.tables import JOB_COLUMNS, SCHEMAS
from tessera.streaming.hotel_files import FILE_SCHEMA, relative_name
from tessera.streaming.postings import run_available


def latest_postings(posts: DataFrame) -> DataFrame:
    """Of each ``post_id`` the row crawled last; of equal times the smallest row, NULL first."""
    row = F.struct(*JOB_COLUMNS)
    best = F.min(F.struct(F.col("crawled_at").isNull(), -F.unix_micros("crawled_at"), row.alias("row")))
    return posts.groupBy("post_id").agg(best.alias("best")).select("best.row.*")


def maintain_postings(spark: SparkSession, landing: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merges the export files that arrived under ``landing`` into the posting table, and returns it.

    ``out_dir`` holds the table's snapshots, the malformed records with their file names (``quarantine``)
    and the progress.
    """
    store = SnapshotStore(spark, f"{out_dir}/table")
    reader = spark.readStream.format("text").schema(FILE_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).select(relative_name(F.col("file_path"), landing).alias("file_name"), "line_no", strip_cr("value").alias("line"))
        parsed = parse_job_exports(lines).checkpoint()
        aside = parsed.where(~F.col("ok")).select("file_name", "line_no", "record")
        aside.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        posts, head = parsed.where("ok").select(*JOB_COLUMNS), store.latest()
        store.commit(latest_postings(posts.unionByName(store.read(head["version"])) if head else posts), {"batch": batch_id})

    query = (reader.load(landing).select("value", "_metadata").writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    run_available(query)
    head = store.latest()
    return store.read(head["version"]) if head else spark.createDataFrame([], SCHEMAS["job_posts"])
