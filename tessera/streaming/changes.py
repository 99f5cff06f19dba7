"""Streaming merges: a change log into the person table, mutations into the cell table.

Arriving rows are appended to a log by Spark's file sink, each exactly once. The maintained table
is the starting table with the whole log applied in its own order, committed as a new snapshot in
a :class:`~tessera.sources.snapshots.SnapshotStore`. So rows that arrive late, or twice, or in
parts give the same table as rows that arrive in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import CELL_COLUMNS, VERSION_KEY, apply_mutations
from tessera.plans.persons import PERSON_COLUMNS, merge_person_changes
from tessera.sources.snapshots import SnapshotStore
from tessera.sources.tables import SCHEMAS, load_table, table_path
from tessera.sources.workspace import job_dir
from tessera.streaming.postings import read_stream, run_available


def _arrived(spark: SparkSession, source: str, table: str, out_dir: str,
             max_files_per_trigger: int | None) -> DataFrame:
    """Appends the newly arrived rows of a file stream to a log and returns the whole log.

    The file sink records every micro-batch once, also when one is repeated after a failure. What
    depends on the order of the changes is computed from the log, so late files lose nothing.
    """
    log = f"{out_dir}/log"
    stream = read_stream(spark, source, SCHEMAS[table], max_files_per_trigger)
    query = (stream.writeStream.format("parquet").option("path", log)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    return spark.read.schema(SCHEMAS[table]).parquet(log)


def person_changes_stream(spark: SparkSession, start: DataFrame, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Applies change-log rows arriving on a file stream to the person table ``start``.

    Files may arrive in any order and may split a batch. Returns the new committed table.
    """
    log = _arrived(spark, source, "person_changes", out_dir, max_files_per_trigger)
    store = SnapshotStore(spark, f"{out_dir}/table")
    start_key = start.agg(F.max("pid")).first()[0] or 0
    table = merge_person_changes(start, log, start_key=start_key)
    return store.read(store.commit(table.select(*PERSON_COLUMNS), {}))


def stream_person_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintains the person table from the change log read as a stream."""
    root = out_dir or job_dir(spark, "stream_person_changes", data_dir)
    return person_changes_stream(spark, load_table(spark, data_dir, "persons"),
                                 table_path(data_dir, "person_changes"), root)


def cell_mutations_stream(spark: SparkSession, start: DataFrame, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Applies mutations arriving on a file stream to the cell table ``start``, each once and in
    ``mutation_id`` order, whatever order they arrive in. Returns the new committed table."""
    log = _arrived(spark, source, "cell_mutations", out_dir, max_files_per_trigger)
    store = SnapshotStore(spark, f"{out_dir}/table")
    table = apply_mutations(start, log.dropDuplicates(["mutation_id"]))
    return store.read(store.commit(table.select(*CELL_COLUMNS), {}, sort_by=VERSION_KEY))


def stream_cell_mutations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintains the versioned cell table from the mutation log read as a stream."""
    root = out_dir or job_dir(spark, "stream_cell_mutations", data_dir)
    return cell_mutations_stream(spark, load_table(spark, data_dir, "cell_versions"),
                                 table_path(data_dir, "cell_mutations"), root)
