"""Keyed row changes: update, insert and delete whole DataFrames of changes against a table.

Every operator returns a new table; the caller writes it as a new snapshot. Changes are ordered
by a pair of columns (``batch_no``, ``change_id`` by default), and "last change wins" is computed
with ``max_by`` over that order, an aggregate Spark combines partially before the shuffle, so a
key changed very often does not end up as one large group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import number_rows

# Sorts before every real change: the order position of rows already in the table.
_BEFORE_ALL = -(2 ** 31)


def _order(batch: str, change: str) -> Column:
    return F.struct(F.col(batch).alias("b"), F.col(change).alias("c"))


def _after(b1: Column, c1: Column, b2: Column, c2: Column) -> Column:
    """(b1, c1) comes after (b2, c2) in lexicographic order."""
    return (b1 > b2) | ((b1 == b2) & (c1 > c2))


def last_assignments(updates: DataFrame, key: str, columns: Sequence[str],
                     batch: str = "batch_no", change: str = "change_id",
                     set_col: str = "set_columns") -> DataFrame:
    """Per key, the last assigned value of each column, NULL assignments included.

    Returns ``key`` plus one ``struct<v>`` column per listed column: NULL when no update names
    the column, else a struct holding the assigned value (which may itself be NULL).
    """
    order = _order(batch, change)
    aggs = [
        F.max_by(F.struct(F.col(c).alias("v")),
                 F.when(F.array_contains(F.col(set_col), c), order)).alias(f"_set_{c}")
        for c in columns
    ]
    return updates.groupBy(key).agg(*aggs)


def update_rows(df: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
                batch: str = "batch_no", change: str = "change_id",
                set_col: str = "set_columns") -> DataFrame:
    """Applies updates in order: each sets the columns named in ``set_col`` to its values.

    A later update overrides an earlier one column by column; NULL can be assigned; unnamed
    columns keep their value; updates of absent keys change nothing.
    """
    assigned = last_assignments(updates, key, columns, batch, change, set_col)
    joined = df.join(assigned, key, "left")
    return joined.select(*[
        F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c)
        for c in df.columns
    ])


def insert_rows(df: DataFrame, inserts: DataFrame, key: str, order_by: Sequence[str],
                start_key: Column | int | None = None) -> DataFrame:
    """Appends ``inserts`` with keys ``start_key + 1, start_key + 2, …`` in ``order_by`` order.

    ``start_key`` defaults to the highest key in ``df``. Numbering is distributed (see
    :func:`number_rows`); the highest key is a scalar subquery.
    """
    if start_key is None:
        start_key = F.coalesce(df.select(F.max(key)).scalar(), F.lit(0))
    elif isinstance(start_key, int):
        start_key = F.lit(start_key)
    numbered = number_rows(inserts, order_by, name="_rank")
    new_rows = numbered.withColumn(key, start_key + F.col("_rank"))
    return df.unionByName(new_rows.select(*df.columns))


def delete_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Removes rows matching ``condition``; a NULL condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Removes rows whose key appears in ``keys``.

    The keys are deduplicated first (a partial aggregation), so a key deleted many times does
    not become a skewed side of the join.
    """
    return df.join(keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def merge_change_log(table: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                     created_col: str, changed_col: str = "changed_at",
                     batch: str = "batch_no", change: str = "change_id",
                     op_col: str = "op", set_col: str = "set_columns",
                     start_key: Column | int | None = None) -> DataFrame:
    """Applies a change log of inserts, updates and deletes, one change at a time in
    ``(batch, change)`` order, each to the table as left by the earlier ones.

    * insert: new row with key ``start_key + rank`` (rank among all inserts in order; keys are
      never reused), values from the change and ``created_col`` from ``changed_col``.
    * update: sets the columns named in ``set_col`` (NULL included) on the row holding the key
      at that moment; nothing when absent.
    * delete: removes the row holding the key at that moment, if any.

    Each key is created once (an existing row, or one insert), so a change only matters when it
    comes after its key's creation: the final row is its creation values with the last
    assignment of every column after it, unless a delete came after it.
    Duplicate deliveries of a change are applied once.
    """
    log = changes.dropDuplicates([change])
    if start_key is None:
        start_key = F.coalesce(table.select(F.max(key)).scalar(), F.lit(0))
    elif isinstance(start_key, int):
        start_key = F.lit(start_key)

    inserts = number_rows(log.where(F.col(op_col) == "insert"), [batch, change], name="_rank")
    inserted = inserts.select(
        (start_key + F.col("_rank")).alias(key), *[F.col(c) for c in columns],
        F.col(changed_col).alias(created_col),
        F.col(batch).alias("_cb"), F.col(change).alias("_cc"))
    existing = table.select(key, *columns, created_col,
                            F.lit(_BEFORE_ALL).alias("_cb"),
                            F.lit(_BEFORE_ALL).cast("bigint").alias("_cc"))
    created = existing.unionByName(inserted)

    # Updates and deletes count only after their key was created. Keys up to ``start_key``
    # existed before the log, so their changes all count and need no join (frequently changed
    # keys are among them); only changes of inserted keys are joined to their creation point.
    changed = log.where(F.col(op_col).isin("update", "delete") & F.col(key).isNotNull())
    of_new_keys = (changed.where(F.col(key) > start_key)
                   .join(inserted.select(key, "_cb", "_cc"), key, "inner")
                   .where(_after(F.col(batch), F.col(change), F.col("_cb"), F.col("_cc")))
                   .drop("_cb", "_cc"))
    events = changed.where(F.col(key) <= start_key).unionByName(of_new_keys)
    order = _order(batch, change)
    per_key = events.groupBy(key).agg(
        F.max(F.col(op_col) == "delete").alias("_deleted"),
        *[F.max_by(F.struct(F.col(c).alias("v")),
                   F.when((F.col(op_col) == "update") & F.array_contains(F.col(set_col), c),
                          order)).alias(f"_set_{c}")
          for c in columns])
    merged = created.join(per_key, key, "left").where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    return merged.select(
        key,
        *[F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v")).otherwise(F.col(c)).alias(c)
          for c in columns],
        created_col)


def change_log_cells(table: DataFrame, changes: DataFrame, key: str, qualifiers: dict[str, str],
                     created_col: str, family: str = "info", changed_col: str = "changed_at") -> DataFrame:
    """Replays a table and its change log into versioned cells, keeping every version written.

    ``qualifiers`` names each column's cell. A row writes its non-NULL columns when it is created, an update
    those in ``set_columns``, each at the change's time in milliseconds; a later change replaces a value of
    the same version. An update to NULL removes all versions of the cell that are there by then, a delete the
    whole row for good, since keys are never used again. Duplicate deliveries count once.

    So of a living row's writes, those after the cell's last NULL remain, and of each version the last.
    Both are found by aggregation, which combines a hot key's changes before the shuffle.
    """
    columns = list(qualifiers)
    log = changes.dropDuplicates(["change_id"])
    start_key = F.coalesce(table.select(F.max(key)).scalar(), F.lit(0))
    existing = table.select(key, *columns, F.col(created_col).alias("at"), F.lit(_BEFORE_ALL).alias("batch_no"),
                            F.lit(_BEFORE_ALL).cast("bigint").alias("change_id"))
    ranked = number_rows(log.where(F.col("op") == "insert"), ["batch_no", "change_id"], name="_rank")
    inserted = ranked.select((start_key + F.col("_rank")).alias(key), *columns, F.col(changed_col).alias("at"), "batch_no", "change_id")
    changed = log.where(F.col("op").isin("update", "delete") & F.col(key).isNotNull())
    born = inserted.select(F.col(key), F.col("batch_no").alias("_cb"), F.col("change_id").alias("_cc"))
    of_new = (changed.where(F.col(key) > start_key).join(born, key)
              .where(_after(F.col("batch_no"), F.col("change_id"), F.col("_cb"), F.col("_cc"))).drop("_cb", "_cc"))
    effective = changed.where(F.col(key) <= start_key).unionByName(of_new)

    created = existing.unionByName(inserted).withColumn("set_columns", F.array_compact(F.array(
        *(F.when(F.col(c).isNotNull(), F.lit(c)) for c in columns))))
    updates = effective.where(F.col("op") == "update").select(*columns, key, F.col(changed_col).alias("at"), "batch_no", "change_id", "set_columns")
    alive = created.select(key).join(effective.where(F.col("op") == "delete").select(key).distinct(), key, "left_anti")
    written = created.unionByName(updates).select(
        key, F.unix_millis("at").alias("version"), _order("batch_no", "change_id").alias("order"),
        F.explode(F.filter(F.array(*(F.struct(F.lit(c).alias("column"), F.lit(q).alias("qualifier"), F.col(c).alias("value"))
                                     for c, q in qualifiers.items())), lambda cell: F.array_contains("set_columns", cell["column"]))).alias("cell"))
    last = (written.groupBy(key, "cell.qualifier", "version").agg(
        F.max_by(F.struct("cell.value"), "order").alias("last"), F.max("order").alias("order"),
        F.max(F.when(F.col("cell.value").isNull(), F.col("order"))).alias("cleared")))
    cell = Window.partitionBy(key, "qualifier")
    kept = last.withColumn("cleared", F.max("cleared").over(cell)).where(F.col("cleared").isNull() | (F.col("order") > F.col("cleared")))
    return kept.join(alive, key, "left_semi").select(
        F.col(key).cast("string").alias("row_key"), F.lit(family).alias("family"), "qualifier", "version", F.col("last.value").alias("value"))
