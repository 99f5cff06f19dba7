"""Intermediate tables of a job, written as Parquet below the session's checkpoint folder.

A written table cuts the lineage like a checkpoint does, but its rows are computed once only, it is
compressed, and its size is known to the joins that read it.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.workspace import checkpoint_root

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete the shuffle files of each query in the block as soon as the query ends.

    Otherwise they stay until the driver collects garbage, which a large heap puts off: a job of many
    queries would keep the files of all of them.
    """
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


class Scratch:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/tables-{uuid.uuid4().hex}"
        self.paths: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Writes a table and returns it as written."""
        self.paths.append(f"{self.root}/{len(self.paths)}")
        with brief_shuffles(self.spark):
            df.write.parquet(self.paths[-1])
        return self.spark.read.schema(df.schema).parquet(self.paths[-1])

    def finish(self, df: DataFrame) -> DataFrame:
        """Saves the result and removes the tables that this object wrote before."""
        done = self.save(df)
        jvm = self.spark.sparkContext._jvm
        for path in self.paths[:-1]:
            place = jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        return done
