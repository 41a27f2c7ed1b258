"""Hourly increase of cumulative counters, restarts included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestore.operators.routing import points_of_metrics, routable_metrics
from telestore.sources.tables import read_metric_requests

CUMULATIVE = 2
TABLE = ["db", "metric"]
SERIES = [*TABLE, "series"]


def counter_points(requests: DataFrame) -> DataFrame:
    """db, metric, series, point_time and val of every usable point of a cumulative, monotonic sum.

    ``series`` is a digest of the point's tags.  Points without a time and
    values no counter can have (NaN, infinite, negative) are left out.
    """
    counters = routable_metrics(requests).where(F.col("m.sum.isMonotonic") & (F.col("m.sum.aggregationTemporality") == CUMULATIVE) & (F.col("metric_type") == "sum"))
    tags = F.to_json(F.map_from_entries(F.array_sort(F.map_entries("tags"))))
    usable = F.col("point_time").isNotNull() & ~F.isnan("val") & (F.col("val") >= 0) & (F.col("val") < float("inf"))
    return points_of_metrics(counters).where(usable).select(*TABLE, F.md5(tags).alias("series"), "point_time", "val")


def increase_per_hour(points: DataFrame) -> DataFrame:
    """Per (db, metric, hour): increase, n_steps, n_restarts and n_series of its counters.

    A step is a point with an earlier one in its series; it adds the growth,
    or its whole value if the counter fell, which is a restart.  Points of one
    series and time count as their largest.  A series is worked through hour
    by hour, each in a task of its own; the step into an hour is added from
    one row an hour, so no task sees the whole of a long series.
    """
    def grown(now: str, before: str) -> F.Column:
        return F.when(F.col(now) < F.col(before), F.col(now)).otherwise(F.col(now) - F.col(before))

    hour = F.timestamp_micros(F.unix_micros("point_time") - F.pmod(F.unix_micros("point_time"), F.lit(3_600_000_000)))
    single = points.groupBy(*SERIES, hour.alias("hour"), "point_time").agg(F.max("val").alias("val"))
    inside = single.withColumn("before", F.lag("val").over(Window.partitionBy(*SERIES, "hour").orderBy("point_time")))
    hours = inside.groupBy(*SERIES, "hour").agg(
        F.sum(F.when(F.col("before").isNotNull(), grown("val", "before"))).alias("increase"),
        F.count("before").alias("n_steps"),
        F.count_if(F.col("val") < F.col("before")).alias("n_restarts"),
        F.min_by("val", "point_time").alias("first"),
        F.max_by("val", "point_time").alias("last"),
    )
    entered = hours.withColumn("before", F.lag("last").over(Window.partitionBy(*SERIES).orderBy("hour"))).select(
        *TABLE, "hour",
        (F.coalesce("increase", F.lit(0.0)) + F.coalesce(F.when(F.col("before").isNotNull(), grown("first", "before")), F.lit(0.0))).alias("increase"),
        (F.col("n_steps") + F.col("before").isNotNull().cast("int")).alias("n_steps"),
        (F.col("n_restarts") + F.coalesce((F.col("first") < F.col("before")).cast("int"), F.lit(0))).alias("n_restarts"),
    )
    return entered.where("n_steps > 0").groupBy(*TABLE, "hour").agg(
        F.sum("increase").alias("increase"), F.sum("n_steps").alias("n_steps"),
        F.sum("n_restarts").alias("n_restarts"), F.count("*").alias("n_series"))


def counter_increase_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly increase of every counter table, for rate charts."""
    return increase_per_hour(counter_points(read_metric_requests(spark, data_dir, full=True)))
