"""Log tables: log records with chosen attributes as tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telestore.functions.attributes import attribute_map

SERVICE_KEY = "service.name"
LOG_DB_PREFIX = "logs_"


def log_table(logs: DataFrame, dimensions: list[str]) -> DataFrame:
    """ts (event time, else observed time), observed_ts, severity, body and tags.

    A tag's text comes from the record's attribute, else its resource's
    attribute, else ''.  Body and severity text are kept exactly.
    """
    keys = F.array(*[F.lit(k) for k in dict.fromkeys(dimensions)]).cast("array<string>")
    df = logs.withColumn("_attrs", attribute_map(F.col("attributes"))).withColumn(
        "_res", attribute_map(F.col("resource_attributes"))
    )
    tags = F.map_from_arrays(keys, F.transform(keys, lambda k: F.coalesce(F.col("_attrs")[k], F.col("_res")[k], F.lit(""))))
    return df.select(
        F.coalesce("ts", "observed_ts").alias("ts"), "observed_ts", "severity_text", "body", tags.alias("tags")
    )


def with_log_db(table: DataFrame) -> DataFrame:
    """Add ``db``: 'logs_' followed by the service.name tag ('' when absent)."""
    return table.withColumn("db", F.concat(F.lit(LOG_DB_PREFIX), F.coalesce(F.col("tags")[SERVICE_KEY], F.lit(""))))
