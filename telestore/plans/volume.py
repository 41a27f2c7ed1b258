"""Each service's hourly intake against its usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.plans.metric_store import shared_store, stored_points

#: Distance from the usual level, in median deviations, from which an hour is low or high.
FAR = 5
_HOUR = 3_600_000_000


def hourly_volume(points: DataFrame, far: int = FAR) -> DataFrame:
    """Per db and UTC hour of the whole time span: n_points, ``usual`` (median), ``spread`` (median deviation) and ``state``.

    ``state`` is 'rare' for a db usually without points, then 'silent',
    'low', 'high' or 'normal'.  Points are counted before anything else, so
    all later steps work on one row per db and hour.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(_HOUR))
    counts = points.groupBy("db", hour.alias("hour")).agg(F.count("*").alias("n_points")).checkpoint(eager=True)
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    hours = F.explode(F.sequence(F.lit(first or 0), F.lit(last or 0)))
    grid = counts.select("db").distinct().select("db", hours.alias("hour")).join(counts, ["db", "hour"], "left").fillna(0, ["n_points"])
    usual = grid.join(grid.groupBy("db").agg(F.median("n_points").alias("usual")), "db")
    spread = usual.groupBy("db").agg(F.median(F.abs(F.col("n_points") - F.col("usual"))).alias("spread"))
    distance = F.col("n_points") - F.col("usual")
    state = (F.when(F.col("usual") == 0, "rare").when(F.col("n_points") == 0, "silent")
             .when(distance < -far * F.col("spread"), "low").when(distance > far * F.col("spread"), "high").otherwise("normal"))
    return usual.join(spread, "db").select("db", F.timestamp_micros(F.col("hour") * _HOUR).alias("hour"), "n_points", "usual", "spread", state.alias("state"))


def volume_anomalies_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages, silent services and floods, hour by hour."""
    return hourly_volume(stored_points(spark, shared_store(spark, data_dir)))
