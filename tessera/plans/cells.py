"""Jobs over the versioned wide-column cell table and its mutation log.

``cell_versions`` has one row per cell version ``(row_key, family, qualifier, version, value)``;
row keys are unpadded decimal text compared as bytes, and one row key may hold a large share of
all versions. ``cell_mutations`` is the log of puts and deletes in ``mutation_id`` order, and
``cell_lookups`` a batch of reads. New tables are written as snapshots sorted by row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells as ops
from tessera.operators.aggregates import running_totals
from tessera.sources.files import write_and_reload
from tessera.sources.tables import load_table
from tessera.sources.workspace import job_dir

SORT = ops.VERSION_KEY
# The relational columns kept in the wide layout, as (family, qualifier).
WIDE_COLUMNS = [
    ("info", "name"), ("info", "age"), ("info", "sex"), ("info", "email"), ("info", "city"),
    ("info", "level"), ("contact", "phone"), ("contact", "address"), ("contact", "wechat"),
]
SCAN_START, SCAN_STOP = "1000", "2500"


def cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cell_versions")


def mutations(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    df = load_table(spark, data_dir, "cell_mutations")
    return df if kind is None else df.where(F.col("kind") == kind)


def _snapshot(spark: SparkSession, df: DataFrame, job: str, data_dir: str, out_dir: str | None):
    out = out_dir or job_dir(spark, job, data_dir) + "/snapshot"
    return write_and_reload(spark, df.select(*ops.CELL_COLUMNS), out, sort_by=SORT)


def put_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cell table after all puts of the log (a put to an existing version replaces it)."""
    table = ops.put_cells(cell_versions(spark, data_dir), mutations(spark, data_dir, "put"))
    return _snapshot(spark, table, "put_cells", data_dir, out_dir)


def get_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers the lookup batch with the newest version of each matching cell."""
    return ops.get_cells(cell_versions(spark, data_dir), load_table(spark, data_dir, "cell_lookups"))


def scan_cells(spark: SparkSession, data_dir: str, start: str = SCAN_START,
               stop: str = SCAN_STOP) -> DataFrame:
    """Newest version of every cell of the rows in ``[start, stop)`` by byte order."""
    return ops.scan_cells(cell_versions(spark, data_dir), start, stop)


def filter_rows_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose newest ``info:level`` is exactly ``gold``, or that have no such cell."""
    return ops.filter_rows_by_cell(cell_versions(spark, data_dir), "info", "level", "gold")


def delete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after the log's column deletes (every version of each named cell removed)."""
    return ops.delete_cells(cell_versions(spark, data_dir), mutations(spark, data_dir, "delete_column"))


def delete_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after the log's latest-version deletes (k deletes remove the k newest)."""
    return ops.delete_latest_cells(cell_versions(spark, data_dir),
                                   mutations(spark, data_dir, "delete_latest"))


def apply_cell_mutations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The table after the whole mutation log, applied in ``mutation_id`` order."""
    table = ops.apply_mutations(cell_versions(spark, data_dir), mutations(spark, data_dir))
    return _snapshot(spark, table, "apply_cell_mutations", data_dir, out_dir)


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest value of every cell, with its number of versions and first version."""
    return ops.latest_cells(cell_versions(spark, data_dir), with_stats=True)


def cell_rows_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One relational row per row key with the newest value of each known column."""
    return ops.cells_wide(cell_versions(spark, data_dir), WIDE_COLUMNS)


def cell_mutation_lateness(spark: SparkSession, data_dir: str,
                           late_after_ms: int = 3_600_000) -> DataFrame:
    """Per UTC arrival day: puts, puts arriving more than an hour after their version time,
    and the largest lag in milliseconds."""
    puts = mutations(spark, data_dir, "put").where(F.col("version").isNotNull())
    lag = F.unix_millis("arrived_at") - F.col("version")
    micros = F.unix_micros("arrived_at")
    day_micros = F.lit(86_400_000_000)
    day = F.date_from_unix_date(((micros - F.pmod(micros, day_micros)) / day_micros).cast("int"))
    return (puts.select(day.alias("arrival_date"), lag.alias("lag_ms"))
            .groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias("puts"),
                 F.count_if(F.col("lag_ms") > late_after_ms).alias("late"),
                 F.max("lag_ms").alias("max_lag_ms")))


def hot_row_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` row keys holding the most cell versions, with their share of the table."""
    from pyspark.sql import Window

    cells = cell_versions(spark, data_dir)
    total = cells.select(F.count(F.lit(1))).scalar()
    per_key = cells.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("family", "qualifier").alias("cells"))
    top = per_key.orderBy(F.col("versions").desc(), F.col("row_key").asc()).limit(k)
    w = Window.orderBy(F.col("versions").desc(), F.col("row_key").asc())
    return top.select(F.row_number().over(w).alias("rank"), "row_key", "versions", "cells",
                      (F.col("versions") / total).alias("share"))


def split_cell_regions(spark: SparkSession, data_dir: str, out_dir: str | None = None, regions: int = 16) -> DataFrame:
    """Cuts the cell table at row keys into regions of about equally many versions, for bulk loading.

    Each region's cells are written to a folder of their own, in byte order of the row keys. Returns
    the regions with their limits, versions and row keys.
    """
    table = cell_versions(spark, data_dir)
    keys = running_totals(table.groupBy("row_key").agg(F.count("*").alias("versions")), "row_key", "versions")
    total = table.count()
    cut = keys.groupBy(F.floor(F.col("before") * regions / max(total, 1)).alias("cut")).agg(
        F.min("row_key").alias("first"), F.sum("versions").alias("versions"), F.count("*").alias("row_keys")).orderBy("cut").collect()
    starts = [None, *(r["first"] for r in cut[1:])]
    rows = [(i + 1, start, stop, r["versions"], r["row_keys"]) for i, (r, start, stop) in enumerate(zip(cut, starts, [*starts[1:], None], strict=True))] if cut else []

    region = F.lit(1)
    for i, start in enumerate(starts[1:], 2):
        region = F.when(F.col("row_key") >= start, i).otherwise(region)
    order = ["region", *SORT]
    out = out_dir or job_dir(spark, "split_cell_regions", data_dir) + "/regions"
    placed = table.withColumn("region", region).repartitionByRange(*order).sortWithinPartitions(*order)
    placed.write.mode("overwrite").partitionBy("region").parquet(out)
    return spark.createDataFrame(rows, "region int, start_key string, stop_key string, versions bigint, row_keys bigint")
