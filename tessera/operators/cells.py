"""A versioned wide-column cell store kept as a long table.

The table has one row per cell version: ``(row_key, family, qualifier, version, value)``.
Reads return the newest version of each cell; keys compare as bytes (Spark string order), so
``'100' < '2'``. Every operator takes whole DataFrames of changes or lookups and returns a new
table; nothing is changed in place and deletes leave no tombstones.

Newest-version reads are ``groupBy(cell).agg(max_by(value, version))``: the partial aggregation
collapses a hot row key to one row per cell and map task before anything is shuffled.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.workspace import checkpoint_root

# The per-cell replay runs in Python workers; ship this module's code with the function so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL = ["row_key", "family", "qualifier"]
VERSION_KEY = CELL + ["version"]
CELL_COLUMNS = CELL + ["version", "value"]
CELL_SCHEMA = "row_key string, family string, qualifier string, version bigint, value string"


def latest_cells(cells: DataFrame, with_stats: bool = False) -> DataFrame:
    """Newest version of every cell: ``(row_key, family, qualifier, version, value)``.

    ``with_stats`` adds ``versions`` (number of versions) and ``first_version`` (the smallest).
    """
    aggs = [F.max("version").alias("version"), F.max_by("value", "version").alias("value")]
    if with_stats:
        aggs += [F.count(F.lit(1)).alias("versions"), F.min("version").alias("first_version")]
    return cells.groupBy(*CELL).agg(*aggs)


def put_cells(cells: DataFrame, puts: DataFrame, order_col: str = "mutation_id") -> DataFrame:
    """Writes each put's value at its cell and version, replacing an existing value there.

    Among several puts to one cell version the greatest ``order_col`` wins; puts with a NULL
    version are ignored.
    """
    winners = (puts.where(F.col("version").isNotNull())
               .groupBy(*VERSION_KEY).agg(F.max_by("value", order_col).alias("value")))
    kept = cells.select(*CELL_COLUMNS).join(winners.select(*VERSION_KEY), VERSION_KEY, "left_anti")
    return kept.unionByName(winners.select(*CELL_COLUMNS))


def get_cells(cells: DataFrame, lookups: DataFrame) -> DataFrame:
    """Answers a batch of reads with the newest version of each matching cell.

    A lookup names a row key and optionally a family and a qualifier: with both, one cell; with
    a NULL qualifier, the whole family; with a NULL family, the whole row. Returns
    ``(lookup_id, row_key, family, qualifier, version, value)``; unmatched lookups give no rows.

    Only cells of requested row keys are aggregated. The salt spreads a hot row key over several
    tasks and makes the aggregation combine its versions before they are shuffled again.
    """
    salts = 16
    wanted = lookups.select("row_key").distinct().select(
        "row_key", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    salted = cells.withColumn("_salt", F.pmod(F.xxhash64("version"), F.lit(salts)).cast("int"))
    latest = latest_cells(salted.join(wanted, ["row_key", "_salt"], "left_semi")).alias("c")
    lk = lookups.alias("l")
    cond = (F.col("c.row_key") == F.col("l.row_key")) & (
        F.col("l.family").isNull()
        | ((F.col("c.family") == F.col("l.family"))
           & (F.col("l.qualifier").isNull() | (F.col("c.qualifier") == F.col("l.qualifier")))))
    return lk.join(latest, cond, "inner").select(
        "l.lookup_id", "c.row_key", "c.family", "c.qualifier", "c.version", "c.value")


def scan_cells(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Newest version of every cell of the rows with ``start <= row_key < stop`` (byte order).

    The range predicate is applied before the aggregation and reaches the parquet scan, where
    row-group statistics skip data outside the range.
    """
    in_range = cells.where((F.col("row_key") >= F.lit(start)) & (F.col("row_key") < F.lit(stop)))
    return latest_cells(in_range)


def filter_rows_by_cell(cells: DataFrame, family: str, qualifier: str, value: str,
                        keep_missing: bool = True) -> DataFrame:
    """Keeps whole rows whose newest ``family:qualifier`` value equals ``value`` exactly.

    Rows without that cell pass when ``keep_missing`` (a single-column value filter's default).
    Returns the newest version of every cell of the kept rows.

    The verdict is a window over the newest cells of each row key — a handful of rows per key
    even for a hot row key, since the newest-version aggregation has already combined it — so
    no join on the raw table is needed.
    """
    latest = latest_cells(cells)
    is_target = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    row = Window.partitionBy("row_key")
    has_cell = F.max(is_target).over(row)
    passes = F.max(is_target & (F.col("value") == F.lit(value))).over(row)
    keep = passes | (~has_cell if keep_missing else F.lit(False))
    return latest.withColumn("_keep", keep).where(F.col("_keep")).drop("_keep")


def delete_cells(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Removes every version of each cell named in ``deletes``."""
    return cells.join(deletes.select(*CELL).distinct(), CELL, "left_anti")


def top_versions(rows: DataFrame, k_col: str = "_k", salt_buckets: int = 32) -> DataFrame:
    """Of each cell's rows, the ``k_col`` newest versions (``k_col`` is constant per cell).

    Ranking runs in two salted stages so that no task ranks a whole hot cell: versions are first
    spread over ``salt_buckets`` sub-groups, each keeps its own ``k`` newest, and only those
    survivors (at most ``salt_buckets * k`` per cell) are ranked together. The rows are dealt out
    anew by cell and salt, since rows that come from a join on the cell would else stay together.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("version"), F.lit(salt_buckets)))
    salted = salted.repartition(*CELL, "_salt")
    w1 = Window.partitionBy(*CELL, "_salt").orderBy(F.col("version").desc())
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= F.col(k_col))
    w2 = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    stage2 = stage1.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= F.col(k_col))
    return stage2.drop("_salt", "_r")


def newest_versions_to_remove(cells: DataFrame, counts: DataFrame, k_col: str = "_k",
                              salt_buckets: int = 32) -> DataFrame:
    """The ``k`` newest versions of each cell listed in ``counts`` (``cell + [k_col]``)."""
    affected = cells.select(*VERSION_KEY).join(counts.select(*CELL, k_col), CELL)
    return top_versions(affected, k_col, salt_buckets).select(*VERSION_KEY)


def delete_latest_cells(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Each delete removes the newest remaining version of its cell: ``k`` deletes on one cell
    remove its ``k`` newest versions, exposing the one before."""
    counts = deletes.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_k"))
    removed = newest_versions_to_remove(cells, counts)
    return cells.join(removed, VERSION_KEY, "left_anti")


def _replay_sorted(batches):
    """Replays the events of many cells, streamed sorted by cell and then by order.

    One cell is held at a time: a dict of present versions and a max-heap over them. Event kinds:
    'initial' and 'put' write a version, 'delete_latest' removes the newest present one.
    """
    key, present, heap = None, {}, []
    out = {c: [] for c in CELL_COLUMNS}

    def flush():
        for version, value in present.items():
            out["row_key"].append(key[0])
            out["family"].append(key[1])
            out["qualifier"].append(key[2])
            out["version"].append(version)
            out["value"].append(value)

    for pdf in batches:
        for row in zip(pdf["row_key"], pdf["family"], pdf["qualifier"], pdf["kind"],
                       pdf["version"], pdf["value"]):
            if row[:3] != key:
                if key is not None:
                    flush()
                key, present, heap = row[:3], {}, []
            if row[3] == "delete_latest":
                while heap and -heap[0] not in present:
                    heapq.heappop(heap)
                if heap:
                    present.pop(-heapq.heappop(heap))
            else:
                version = int(row[4])
                if version not in present:
                    heapq.heappush(heap, -version)
                present[version] = row[5]
        if out["row_key"]:
            yield pd.DataFrame({c: pd.Series(v, dtype="int64" if c == "version" else "object")
                                for c, v in out.items()})
            out = {c: [] for c in CELL_COLUMNS}
    if key is not None:
        flush()
    if out["row_key"]:
        yield pd.DataFrame({c: pd.Series(v, dtype="int64" if c == "version" else "object")
                            for c, v in out.items()})


def apply_mutations(cells: DataFrame, mutations: DataFrame, salt_buckets: int = 32) -> DataFrame:
    """Applies a mutation log to the cell table, one mutation at a time in ``mutation_id`` order.

    * ``put`` (non-NULL version) writes its value at that version, replacing any value there.
    * ``delete_column`` removes every version present at that moment.
    * ``delete_latest`` removes the newest version present at that moment, if any.

    Only the mutations after a cell's last ``delete_column`` matter, only a cell's ``k`` newest
    starting versions can be reached by its ``k`` latest-version deletes, and puts after its last
    latest-version delete can no longer be removed. Cells without such deletes are resolved with
    joins and ``max_by``; the others are replayed over just their ``k`` newest versions and the
    mutations up to their last latest-version delete (hash-partitioned by cell, sorted, and
    streamed through one Python fold per partition with ``mapInPandas``, holding one cell at a
    time); their later puts are then applied like any other puts.
    """
    muts = mutations.where(F.col("kind").isin("put", "delete_column", "delete_latest")
                           & ~((F.col("kind") == "put") & F.col("version").isNull()))
    cleared = (muts.where(F.col("kind") == "delete_column")
               .groupBy(*CELL).agg(F.max("mutation_id").alias("_cleared_at")))
    live = (muts.where(F.col("kind") != "delete_column")
            .join(cleared, CELL, "left")
            .where(F.col("_cleared_at").isNull() | (F.col("mutation_id") > F.col("_cleared_at")))
            .drop("_cleared_at"))
    pops = (live.where(F.col("kind") == "delete_latest")
            .groupBy(*CELL).agg(F.count(F.lit(1)).alias("_k"),
                                F.max("mutation_id").alias("_last_pop")))
    # One row per mutated cell: when it was last cleared, and how many newest versions it pops.
    # Both tables are the size of the mutation log; they are checkpointed once so the branches
    # below read them instead of re-deriving them from the log.
    checkpoint_root(mutations.sparkSession)
    flags = cleared.join(pops.drop("_last_pop"), CELL, "full").checkpoint()
    events = live.join(pops, CELL, "left").checkpoint()
    tagged = (cells.select(*CELL_COLUMNS).join(flags, CELL, "left")
              .where(F.col("_cleared_at").isNull()).drop("_cleared_at"))
    hot_events = events.where(F.col("_k").isNotNull())
    popped_until = F.col("mutation_id") <= F.col("_last_pop")

    # Cells without latest-version deletes: the last put per version wins over the base.
    simple = put_cells(tagged.where(F.col("_k").isNull()).drop("_k"),
                       events.where((F.col("kind") == "put") & F.col("_k").isNull()))

    # Cells with latest-version deletes: replay their events over their k newest base versions.
    hot_base = tagged.where(F.col("_k").isNotNull())
    reachable = top_versions(hot_base, "_k", salt_buckets)
    initial = reachable.select(*CELL, F.lit("initial").alias("kind"), "version", "value",
                               F.lit(-1).cast("bigint").alias("_order"))
    replayed = (initial.unionByName(
                    hot_events.where(popped_until)
                    .select(*CELL, "kind", "version", "value", F.col("mutation_id").alias("_order")))
                .repartition(*CELL).sortWithinPartitions(*CELL, "_order")
                .mapInPandas(_replay_sorted, CELL_SCHEMA))
    settled = reachable.select(*VERSION_KEY).unionByName(replayed.select(*VERSION_KEY))
    untouched = hot_base.drop("_k").join(settled, VERSION_KEY, "left_anti")
    late_puts = hot_events.where(~popped_until & (F.col("kind") == "put"))
    hot = put_cells(untouched.unionByName(replayed), late_puts)
    return simple.unionByName(hot)


def cells_wide(cells: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per row key with the newest value of each listed ``(family, qualifier)`` cell as a
    ``family_qualifier`` column (NULL when absent), plus ``cells``, the row's distinct cells.

    A single aggregation: conditional ``max_by`` per listed cell, so a hot row key is combined
    partially before the shuffle.
    """
    cols = list(columns)
    latest = latest_cells(cells)
    aggs = []
    for fam, qual in cols:
        is_cell = (F.col("family") == fam) & (F.col("qualifier") == qual)
        aggs.append(F.max_by(F.col("value"), F.when(is_cell, F.col("version")))
                    .alias(f"{fam}_{qual}"))
    aggs.append(F.count(F.lit(1)).alias("cells"))
    return latest.groupBy("row_key").agg(*aggs)
