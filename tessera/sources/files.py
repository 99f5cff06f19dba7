"""File sources and sinks: text lines, header CSV, parquet snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.workspace import checkpoint_root

# CSV dialect of the exports: ',' separated, '"' quoted with doubled quotes inside, no trimming,
# an empty field read as NULL; timestamps keep their microseconds and UTC offset.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def all_text_schema(columns) -> str:
    return ", ".join(f"`{c}` STRING" for c in columns)


def number_lines(lines: DataFrame, name: str = "line_no") -> DataFrame:
    """Numbers the rows of text files from 1 within each file, in however many pieces it is read.

    ``lines`` comes from the text source and still has its ``_metadata``, which becomes the column ``file_path``.
    A piece is read by one task and in order, so a line's number is its place in its piece plus
    the lines of the file's earlier pieces. Only one row a piece is brought together for that.
    """
    checkpoint_root(lines.sparkSession)
    columns = [c for c in lines.columns if c != "_metadata"]
    read = lines.select(*columns, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_piece"),
                        F.monotonically_increasing_id().alias("_at")).checkpoint()
    pieces = read.groupBy("file_path", "_piece").agg(F.count(F.lit(1)).alias("_lines"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("file_path", "_piece", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    placed = read.join(offsets, ["file_path", "_piece"])
    return placed.select("file_path", (F.col("_at") + F.col("_offset")).alias(name), *columns)


def read_lines(spark: SparkSession, path: str, schema: str = "value STRING") -> DataFrame:
    """One row per text line, header lines included: ``file_path, line_no, value``.

    Lines end at a line feed, a carriage return or both. ``schema`` may name partition columns besides ``value``.
    """
    return number_lines(spark.read.schema(schema).text(path).select("*", "_metadata"))


def read_csv(spark: SparkSession, path: str, schema: str | None = None,
             header: bool = True) -> DataFrame:
    """Reads header CSV files. With ``schema`` every column is declared (no inference); without
    one all columns are text named from the header."""
    reader = spark.read.options(**CSV_OPTIONS).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def parse_csv_column(line, columns) -> "F.Column":
    """Parses one CSV record held in a string column into a struct of text fields.

    Missing trailing fields are NULL and fields past ``len(columns)`` are dropped, exactly as
    the CSV file reader does with a declared schema.
    """
    return F.from_csv(line, all_text_schema(columns), CSV_OPTIONS)


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Writes header CSV into ``path``, replacing it. Values are written unchanged (no trimming).

    ``single_file`` funnels the write through one task and is meant for small outputs only.
    """
    out = df.coalesce(1) if single_file else df
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    options["sep"] = sep
    out.write.mode("overwrite").options(**options).option("header", True).csv(path)


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Writes one text line per row, replacing ``path``."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_parquet(df: DataFrame, path: str, sort_by=None, mode: str = "overwrite") -> None:
    """Writes a parquet snapshot; with ``sort_by`` the files hold one global order.

    The global sort range-partitions on all the sort keys, so one hot leading key is still split
    over several files.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode(mode).parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, sort_by=None) -> DataFrame:
    """Writes ``df`` as a parquet snapshot and returns the snapshot, cutting the lineage."""
    write_parquet(df, path, sort_by=sort_by)
    return spark.read.parquet(path)
