"""Aggregations, partition totals, sorting, top-k and distributed row numbering.

Everything here is expressed with ``groupBy``/``agg`` so that Spark runs a partial aggregation
before the shuffle: a hot key is reduced to one row per map task before it reaches the reducer.
Per-row group totals are computed as a group-by joined back to the rows rather than as window
functions, which would need a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.workspace import checkpoint_root


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``count``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def global_mean(df: DataFrame, col, name: str = "mean") -> DataFrame:
    """One row with the mean of the present values (NULL when there are none)."""
    return df.agg(F.avg(col).alias(name))


def group_mean(df: DataFrame, keys: Sequence[str], col, name: str = "mean") -> DataFrame:
    """Mean per group (partial and final aggregation)."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name))


def group_sum(df: DataFrame, keys: Sequence[str], col, name: str = "sum") -> DataFrame:
    """Sum per group; NULL when every input of the group is NULL."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct projected rows."""
    return df.select(*cols).distinct()


def first_per_group(df: DataFrame, keys: Sequence[str], col: str, order_by: Column | str,
                    name: str | None = None) -> DataFrame:
    """One value per group: ``col`` of the row with the smallest ``order_by``.

    ``min_by`` is an ordinary aggregate, so it is computed partially before the shuffle.
    """
    return df.groupBy(*keys).agg(F.min_by(col, order_by).alias(name or col))


def with_group_totals(df: DataFrame, keys: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Adds group-level aggregates to every row (a window over the whole group).

    Computed as a group-by joined back on the keys: the aggregation runs partially before the
    shuffle and no task has to hold a whole group. NULL keys form groups too.
    """
    agg = df.groupBy(*keys).agg(*[v.alias(k) for k, v in totals.items()])
    cond = [df[k].eqNullSafe(agg[k]) for k in keys]
    return df.join(agg, cond, "left").select(df["*"], *[agg[k] for k in totals])


def partition_count(df: DataFrame, keys: Sequence[str], col: str, name: str = "partition_count") -> DataFrame:
    """Adds the group's count of non-NULL ``col`` values to each row."""
    return with_group_totals(df, keys, {name: F.count(col)})


def partition_sum(df: DataFrame, keys: Sequence[str], col, name: str = "partition_sum") -> DataFrame:
    """Adds the group's total of ``col`` to each row."""
    return with_group_totals(df, keys, {name: F.sum(col)})


def partition_distinct_count(df: DataFrame, keys: Sequence[str], col: str,
                             name: str = "partition_distinct") -> DataFrame:
    """Adds the group's exact number of distinct non-NULL ``col`` values to each row."""
    return with_group_totals(df, keys, {name: F.count_distinct(col)})


def sort_rows(df: DataFrame, *keys) -> DataFrame:
    """Global sort (range partitioning on all keys, so a hot leading key still spreads)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans this as a per-partition top-k merge
    (``TakeOrderedAndProject``), never a full sort. Include tie-breakers in ``order``."""
    return df.orderBy(*order).limit(k)


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_number",
                num_partitions: int | None = None) -> DataFrame:
    """Numbers rows 1, 2, … in ``order_by`` order without sending them through one task.

    Rows are range-partitioned and sorted within partitions; each row's number is its position
    in its partition plus the number of rows in all earlier partitions. Only the per-partition
    counts (one row per partition) are combined in one place; that small table is broadcast.
    Ties get distinct numbers in an unspecified order, so make ``order_by`` unique for
    deterministic results.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    # The partitioned rows are checkpointed so that the counts and the rows come from the very
    # same partitions: range bounds are sampled, and a recomputation could draw other bounds.
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
              .checkpoint())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
            .drop("_part", "_local", "_offset"))


def running_totals(df: DataFrame, order_by: str, amount: str, name: str = "before") -> DataFrame:
    """Adds to each row the total of ``amount`` over all rows before it in ``order_by`` order.

    Like :func:`number_rows`, it sums within range partitions and brings only their totals together.
    """
    checkpoint_root(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.sum(amount).alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_offset") + F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return ranged.join(F.broadcast(offsets), "_part").withColumn(name, total).drop("_part", "_offset")
