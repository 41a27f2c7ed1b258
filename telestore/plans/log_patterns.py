"""Log messages grouped by pattern, to see which faults are new."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestore.plans.log_context import log_services
from telestore.sources.tables import read_table
from telestore.store.layout import utc_date


def message_pattern(body: Column) -> Column:
    """The message with '#' for each number and one space for each run of ASCII white space, trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(body, "[0-9]+", "#"), "[ \t\n\r]+", " "))


def daily_patterns(records: DataFrame) -> DataFrame:
    """Per service, pattern and UTC day: n_records, max_severity, is_new (the service's first day with it) and an example.

    ``records`` has service, ts, severity_number and body; records without a
    body are left out.  A missing service is a group of its own.
    """
    rows = records.where("body is not null").select("service", message_pattern(F.col("body")).alias("pattern"), utc_date(F.col("ts")).alias("day"), "severity_number", "body")
    days = rows.groupBy("service", "pattern", "day").agg(
        F.count("*").alias("n_records"), F.max("severity_number").alias("max_severity"), F.any_value("body").alias("example"))
    first = F.min("day").over(Window.partitionBy("service", "pattern"))
    return days.select("service", "pattern", "day", "n_records", "max_severity", F.col("day").eqNullSafe(first).alias("is_new"), "example")


def log_patterns_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message patterns per service and day, marking those a service shows for the first time."""
    return daily_patterns(log_services(read_table(spark, data_dir, "log_records")))
