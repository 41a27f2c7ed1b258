"""Typed sensor batches: schema-checked appends and bound-parameter lookups."""

from __future__ import annotations

import datetime as dt

import pytest

from telestore.plans.sensors import SchemaMismatch, bulk_append_batch, create_sensor_table, readings_for_sid
from telestore.schemas import SENSOR_READINGS
from telestore.workspace import new_run_dir

# made-up readings: repeated sensor, missing and not-a-number values, millisecond times
ROWS = [
    (dt.datetime(2031, 3, 1, 23, 59, 59, 125000), 3, 9.75, 2),
    (dt.datetime(2031, 3, 2, 0, 0, 0, 1000), 41, None, 0),
    (dt.datetime(2031, 3, 2, 0, 0, 0, 1000), None, 7.5, None),
    (dt.datetime(2031, 3, 2, 4, 30), 41, float("nan"), 1),
    (dt.datetime(2031, 3, 2, 4, 30), 8, -0.25, 1),
]


def test_append_checks_schema_and_adds_rows(spark):
    location = new_run_dir(spark, "sensor-test")
    name = "sensor_test_" + location.rsplit("-", 1)[-1]
    create_sensor_table(spark, name, location)
    batch = spark.createDataFrame(ROWS, SENSOR_READINGS)
    bulk_append_batch(spark, batch, name)
    bulk_append_batch(spark, batch, name)
    assert spark.table(name).count() == 10
    wrong = batch.withColumn("sid", batch["sid"].cast("bigint"))
    with pytest.raises(SchemaMismatch):
        bulk_append_batch(spark, wrong, name)
    with pytest.raises(SchemaMismatch):
        bulk_append_batch(spark, batch.drop("flag"), name)
    assert spark.table(name).count() == 10


def test_bound_sid_lookup(spark):
    readings = spark.createDataFrame(ROWS, SENSOR_READINGS)
    rows = readings_for_sid(spark, readings, 3).collect()
    assert [(r.sid, r.value) for r in rows] == [(3, 9.75)]
