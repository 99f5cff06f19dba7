"""Incremental load of hotel export files as they land in a folder.

Arriving CSV files are read as lines, each numbered within its file, and parsed exactly like the batch
parser does. A long file is read in pieces by several tasks. The file source records every file it has
processed in the checkpoint, and each micro-batch writes a folder of its own, which a repeated batch
replaces; so after any number of stops and restarts every file is loaded exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.hotel_export import parse_export_lines
from tessera.sources.files import number_lines
from tessera.streaming.postings import run_available

FILE_SCHEMA = "value STRING"


def relative_name(path, root: str):
    """A file's path below the folder ``root``."""
    local = root.split(":", 1)[-1] if ":" in root.split("/", 1)[0] else root
    anchor = "/" + local.strip("/") + "/"
    pos = F.locate(anchor, path)
    return F.when(pos > 0, F.substr(path, pos + F.lit(len(anchor)), F.lit(1 << 30))).otherwise(path)


def load_hotel_files(spark: SparkSession, landing: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Loads the export files under ``landing`` (any depth) into ``out_dir/table``, parsed into
    ``file_name``, ``line_no`` and the 26 text columns; progress is kept in
    ``out_dir/_checkpoint``. Returns the table."""
    reader = spark.readStream.format("text").schema(FILE_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).select(relative_name(F.col("file_path"), landing).alias("file_name"), "line_no", F.col("value").alias("line"))
        parse_export_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/table/batch={batch_id}")

    query = (reader.load(landing).select("value", "_metadata").writeStream.foreachBatch(load)
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    run_available(query)
    return spark.read.parquet(f"{out_dir}/table").drop("batch")


__all__ = ["FILE_SCHEMA", "load_hotel_files", "relative_name"]
