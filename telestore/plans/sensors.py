"""Typed sensor batches: schema-checked appends and bound-parameter lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telestore.operators.registry import broadcast_if_small
from telestore.sources.tables import read_table
from telestore.workspace import new_run_dir

SENSOR_TABLE_DDL = "ts TIMESTAMP NOT NULL, sid INT, value FLOAT, flag TINYINT"


class SchemaMismatch(ValueError):
    """A batch's columns or types differ from its target table's."""


def create_sensor_table(spark: SparkSession, name: str, location: str) -> None:
    """Create an empty Parquet table with the sensor schema (no-op if it exists)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({SENSOR_TABLE_DDL}) USING parquet LOCATION '{location}'")


def bulk_append_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Append a typed batch to an existing table after checking its columns and types.

    Nothing is written when a column is missing, extra or of another type.
    """
    target = spark.table(table).schema
    have = {f.name: f.dataType for f in batch.schema.fields}
    want = {f.name: f.dataType for f in target.fields}
    if have != want:
        raise SchemaMismatch(f"batch columns {batch.schema.simpleString()} do not match table {table} {target.simpleString()}")
    batch.select(*[F.col(f.name) for f in target.fields]).write.insertInto(table)


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every sensor reading to a new empty sensor table; returns the table read back."""
    location = new_run_dir(spark, "sensor-table")
    name = "sensor_readings_" + location.rsplit("-", 1)[-1]
    create_sensor_table(spark, name, location)
    bulk_append_batch(spark, read_table(spark, data_dir, "sensor_readings"), name)
    return spark.table(name)


def readings_for_sid(spark: SparkSession, readings: DataFrame, sid: int) -> DataFrame:
    """Readings of one sensor, with the id bound as a SQL parameter."""
    return spark.sql("SELECT ts, sid, value, flag FROM {readings} WHERE sid = :sid", args={"sid": sid}, readings=readings)


def parameterized_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the sensors bound in each named set, for every set at once.

    The bindings are de-duplicated per set and joined by sid, broadcast
    when their measured size allows; a NULL sid matches nothing.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    bindings = read_table(spark, data_dir, "sensor_bindings").where(F.col("sid").isNotNull()).distinct()
    joined = readings.join(broadcast_if_small(spark, bindings), "sid")
    return joined.select("set_name", "ts", "sid", "value", "flag")
