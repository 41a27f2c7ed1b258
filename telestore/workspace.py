"""Where jobs keep their outputs when the caller gives no path.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
Only when the session has none (a local run or a test) is a private
temporary folder made and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The session's shared work folder, creating a local one only if unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="telestore-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_made_here: set[str] = set()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    _made_here.add(path)
    return path


def made_in_this_run(path: str) -> bool:
    """Whether ``path`` lies in a folder that :func:`new_run_dir` made in this process.

    Jobs delete files only there; a store handed in from elsewhere is never
    deleted from.
    """
    path = path.rstrip("/")
    return any(path == root or path.startswith(root + "/") for root in _made_here)


def stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` written once to a fresh run folder and read back, and that folder."""
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table"), folder


def remove_run_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`new_run_dir` made in this process, once nothing reads it."""
    if folder not in _made_here:
        raise ValueError(f"not a run folder of this process: {folder}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
