"""Records of text exports: numbered lines put together where quotes hold line breaks, and split into fields.

A record is open while it holds an odd number of double quotes. Since every finished record holds an
even number, a line begins a record exactly when the file holds an even number before it. The
numbers are summed in blocks of lines, and only the sums of whole blocks are brought together for
a file, so no task has to read one from its beginning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions._col import as_col

#: Stands for a comma outside quotes while fields are split.
_SEPARATOR = "\0"


def assemble_records(lines: DataFrame, block_lines: int = 4096) -> DataFrame:
    """``file_name, line_no, record`` from ``file_name, line_no, line``, one row for every record.

    ``line_no`` is that of the record's first line. Lines of one record are joined by line feeds. A file
    that ends inside quotes ends with an open record.
    """
    block = ["file_name", "block"]
    inside = Window.partitionBy(*block).orderBy("line_no")
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    numbered = lines.select("file_name", "line_no", "line", F.floor((F.col("line_no") - 1) / block_lines).alias("block"), quotes.alias("quotes"))
    earlier = F.coalesce(F.sum("quotes").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    local = numbered.withColumn("odd", earlier)

    # a block's last beginning of a record, for an even and for an odd number of quotes before the block
    last = [F.max(F.when(F.col("odd") == odd, F.col("line_no"))) for odd in (0, 1)]
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = (local.groupBy(*block).agg(F.sum("quotes").alias("n"), last[0].alias("last0"), last[1].alias("last1"))
            .withColumn("odd_before", F.coalesce(F.sum("n").over(before), F.lit(0)) % 2)
            .withColumn("open", F.max(F.when(F.col("odd_before") == 0, F.col("last0")).otherwise(F.col("last1"))).over(before)))
    begins = F.when(F.col("odd") == F.col("odd_before"), F.col("line_no"))
    first = F.coalesce(F.max(begins).over(inside), F.col("open"))
    placed = local.join(sums.select(*block, "odd_before", "open"), block).select("file_name", "line_no", "line", first.alias("first"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = placed.groupBy("file_name", "first").agg(parts.alias("parts"))
    return joined.select("file_name", F.col("first").alias("line_no"), F.array_join("parts.line", "\n").alias("record"))


def record_fields(record) -> Column:
    """The fields of a record as written, quotes included: commas inside quotes separate nothing."""
    outside = F.transform(F.split(as_col(record), '"'), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(_SEPARATOR))).otherwise(part))
    return F.split(F.array_join(outside, '"'), _SEPARATOR)


def _inner(field: Column) -> Column:
    """A quoted field without its outer quotes and with quotes in place of doubled ones."""
    return F.substring(field, F.lit(2), F.length(field) - 2)


def well_quoted(field: Column) -> Column:
    """True for a field without quotes, or in quotes with only doubled ones between."""
    return ~F.contains(field, F.lit('"')) | (
        (F.length(field) > 1) & F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"'))
        & ~F.contains(F.replace(_inner(field), F.lit('""'), F.lit("")), F.lit('"')))


def field_text(field: Column) -> Column:
    """A field's text; NULL where it is empty, quoted or not."""
    text = F.when(F.startswith(field, F.lit('"')), F.replace(_inner(field), F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(text != "", text)
