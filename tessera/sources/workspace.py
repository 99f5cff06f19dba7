"""Where jobs write their outputs, snapshots and streaming progress.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), which on a cluster is a shared file system every executor
can reach. Only a local-mode session without one gets a fresh temporary folder, so that a job
run from a notebook or a test still has somewhere to write.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that have none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_root = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; the jobs write their outputs there")
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """A folder for one job's outputs; distinct per input folder so runs never mix."""
    tag = ""
    if data_dir is not None:
        tag = "/" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tessera/{job}{tag}"
