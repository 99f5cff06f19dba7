"""A folder of numbered table snapshots with commit markers.

Each snapshot ``v=<n>`` is a complete parquet table; it counts only once its marker
``_commits/<n>`` exists, written after the data. A job that dies mid-write leaves an uncommitted
folder that the next attempt for the same number overwrites, so readers only ever see whole
snapshots and a rerun of the same step is idempotent. Markers carry a small JSON record (for
example the last applied batch) for resuming.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def data_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def marker_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version}"

    def latest(self) -> dict | None:
        """The newest committed marker as a dict with ``version``, or None."""
        try:
            markers = self.spark.read.text(f"{self.root}/_commits/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        rows = markers.agg(F.max_by("value", F.get_json_object("value", "$.version")
                                    .cast("bigint"))).first()
        return json.loads(rows[0]) if rows and rows[0] else None

    def meta(self, version: int) -> dict | None:
        try:
            row = self.spark.read.text(self.marker_path(version)).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return json.loads(row[0]) if row else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.data_path(version))

    def commit(self, df: DataFrame, meta: dict, version: int | None = None,
               sort_by=None) -> int:
        """Writes ``df`` as snapshot ``version`` (default: one after the latest) and commits it."""
        if version is None:
            head = self.latest()
            version = 0 if head is None else head["version"] + 1
        out = df.orderBy(*sort_by) if sort_by else df
        out.write.mode("overwrite").parquet(self.data_path(version))
        record = json.dumps(dict(meta, version=version), sort_keys=True)
        (self.spark.createDataFrame([(record,)], "value string").coalesce(1)
         .write.mode("overwrite").text(self.marker_path(version)))
        return version
