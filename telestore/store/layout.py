"""Physical layout of a store folder and the reads and writes on it.

A store is one folder holding four Parquet datasets:

``points``
    every stored point of every metric table, partitioned by ``db``,
    ``ts_date`` and ``batch_id``, sorted within files by metric, bucket and
    time, so reads filtered on a database, a day or a table prune whole
    folders and row groups;
``registry``
    the columns of every metric table, one row per (db, metric, key, role):
    those known before the store, by batch, and in ``registry_added`` those
    that batches added, as far as ``registry_log`` lists them;
``rejects``
    what a batch could not store, with a reason, partitioned by batch;
``counts``
    rows each batch added to each table, partitioned by batch.

Every write replaces exactly the ``batch_id`` partitions it produces
(dynamic partition overwrite), so re-running a batch, also after it failed
half-way, leaves the same rows as one clean run.  Reads always use the
declared schemas, so partition values such as ``007`` stay text.  Rewrites
and snapshots of the points are kept by :mod:`telestore.store.versions`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telestore.schemas import POINT_PARTITIONS, POINTS, REGISTRY, REJECTS, TABLE_COUNTS
from telestore.store import commits, versions

POINTS_DIR = "points"
REGISTRY_DIR = "registry"
REGISTRY_ADDED_DIR = "registry_added"
REGISTRY_LOG_DIR = "registry_log"
REJECTS_DIR = "rejects"
COUNTS_DIR = "counts"

# Rows per Parquet file; keeps files of a hot table from growing unbounded.
MAX_RECORDS_PER_FILE = 5_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_dataset(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_batches(df: DataFrame, path: str, partitions: list[str], options: dict[str, str] | None = None) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .options(**(options or {}))
        .partitionBy(*partitions)
        .parquet(path)
    )


def _conform(df: DataFrame, schema: str, batch_id: str | Column) -> DataFrame:
    """Columns of ``schema`` in order; missing lineage columns become NULL.

    ``batch_id`` is one batch name, or a column naming each row's batch.
    """
    struct = StructType.fromDDL(schema)
    batch = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    cols = []
    for f in struct.fields:
        if f.name == "batch_id":
            cols.append(batch.alias("batch_id"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def utc_date(ts_col) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(86_400_000_000)).cast("int"))


def points_path(root: str) -> str:
    return f"{root}/{POINTS_DIR}"


def write_points(points: DataFrame, root: str, batch_id: str | Column) -> None:
    """Append one batch of points (replacing an earlier attempt of the same batch).

    ``points`` needs db, metric, metric_type, ts, val, tags, fields and
    bucket plus whatever lineage it has; ts_date is derived from ts.

    One exchange groups rows by (db, day) with the ``rebalance`` hint:
    adaptive execution splits a hot (db, day) over several tasks and packs
    small ones together, so files stay near the advisory partition size
    instead of every task writing a small file into every folder it
    touches.  Within a task rows are sorted by metric, bucket and time, so
    a table's series are clustered in row groups that filters can skip.
    """
    df = points.withColumn("ts_date", utc_date(F.col("ts")))
    df = _conform(df, POINTS, batch_id).hint("rebalance", *POINT_PARTITIONS[:2])
    df = df.sortWithinPartitions(*POINT_PARTITIONS[:2], "metric", "bucket", "ts")
    write_batches(df, points_path(root), POINT_PARTITIONS)


def batch_points(spark: SparkSession, root: str) -> DataFrame:
    """The points as batches wrote them, also those that a rewrite has replaced."""
    return read_dataset(spark, points_path(root), POINTS)


def read_points(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """All stored points now, or in one version (filter on db, ts_date or batch_id to prune folders)."""
    return versions.visible_points(spark, root, batch_points(spark, root), version)


def write_registry_rows(rows: DataFrame, root: str, batch_id: str) -> None:
    """Store the registry rows one batch added, replacing those it wrote before."""
    write_batches(_conform(rows, REGISTRY, batch_id).hint("rebalance"), f"{root}/{REGISTRY_DIR}", ["batch_id"])


def add_registry_rows(spark: SparkSession, root: str, batch_id: str, additions: Callable[[DataFrame], DataFrame]) -> None:
    """Add the rows that ``additions(registry rows so far)`` gives; rows are never taken away again.

    Writers may run at once.  A writer that finds the registry changed since
    it read it works out its rows anew, so a table new to several writers is
    set up by one of them and the others only add columns to it.
    """
    log = f"{root}/{REGISTRY_LOG_DIR}"
    while True:
        folders = _registry_folders(spark, root)
        folder = f"commit={uuid.uuid4().hex}"
        added = _conform(additions(_registry_rows(spark, root, folders)), REGISTRY, batch_id).coalesce(1)
        added.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(f"{root}/{REGISTRY_ADDED_DIR}/{folder}")
        if spark.read.schema(REGISTRY).parquet(f"{root}/{REGISTRY_ADDED_DIR}/{folder}").isEmpty():
            return
        if commits.publish(spark, log, len(folders) + 1, {"folders": [*folders, folder]}):
            return


def _registry_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of the published additions, oldest first: one for each batch that brought new columns."""
    log = f"{root}/{REGISTRY_LOG_DIR}"
    known = commits.published(spark, log)
    return commits.read(spark, log, known[-1])["folders"] if known else []


def _registry_rows(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    seeded = read_dataset(spark, f"{root}/{REGISTRY_DIR}", REGISTRY)
    if not folders:
        return seeded
    added = spark.read.schema(REGISTRY).parquet(*[f"{root}/{REGISTRY_ADDED_DIR}/{f}" for f in folders])
    return seeded.unionByName(added)


def read_registry_rows(spark: SparkSession, root: str) -> DataFrame:
    return _registry_rows(spark, root, _registry_folders(spark, root))


def write_rejects(rejects: DataFrame, root: str, batch_id: str) -> None:
    write_batches(_conform(rejects, REJECTS, batch_id), f"{root}/{REJECTS_DIR}", ["batch_id"])


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return read_dataset(spark, f"{root}/{REJECTS_DIR}", REJECTS)


def write_counts(counts: DataFrame, root: str, batch_id: str) -> None:
    write_batches(_conform(counts, TABLE_COUNTS, batch_id).hint("rebalance"), f"{root}/{COUNTS_DIR}", ["batch_id"])


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_dataset(spark, f"{root}/{COUNTS_DIR}", TABLE_COUNTS)
