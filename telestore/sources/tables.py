"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telestore.schemas import INPUT_TABLES, NARROW_METRIC_REQUESTS

# Tables whose rows carry enough work each (nested requests, spans, logs,
# landing lines) that a scan yielding fewer tasks than cores is spread out.
SMALL_SCAN_TASKS = 8
_SPREAD = {"metric_requests", "metric_payloads", "span_records", "log_records", "histogram_records"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan of a few tasks over the cores.

    Only a scan of fewer than SMALL_SCAN_TASKS tasks is spread, so no more
    than a gigabyte or so is ever moved, however many cores there are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SCAN_TASKS):
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table (``<data_dir>/<name>.parquet``), read with its declared schema."""
    df = spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))
    return spread_small_scan(df) if name in _SPREAD else df


def read_metric_requests(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Decoded metric export requests, one per row.

    By default only the members the jobs use are read; ``full`` reads every
    member, for jobs that compare or keep whole request bodies.
    """
    if full:
        return read_table(spark, data_dir, "metric_requests")
    df = spark.read.schema(NARROW_METRIC_REQUESTS).parquet(table_path(data_dir, "metric_requests"))
    return spread_small_scan(df)
