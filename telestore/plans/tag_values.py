"""Tag values that make up much of a service's points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.plans.metric_store import shared_store, stored_points

#: Least share of a key's points that makes a value frequent.
LEAST_SHARE = 0.01
#: Values a sketch keeps track of; its counts are off by at most 3.5 / 4096 of the points it has seen.
TRACKED = 3_072


def frequent_values(points: DataFrame, least_share: float = LEAST_SHARE, tracked: int = TRACKED) -> DataFrame:
    """db, key, value, n_key and n_points of every tag value on at least ``least_share`` of the points that carry its key.

    n_key is exact.  n_points comes from a frequent-items sketch that tasks
    fill and merge, so neither memory nor shuffle grows with the number of
    distinct values.  With the default size it is at most 0.1% of n_key too
    high, never too low, and exact for keys on fewer than 1,000 points: no
    frequent value is missed, and none below 0.9% is listed.
    """
    most = int(1 / least_share * 1.2) + 1
    tags = points.select("db", F.explode("tags").alias("key", "value"))
    keys = tags.groupBy("db", "key").agg(F.count("*").alias("n_key"), F.expr(f"approx_top_k(value, {most}, {tracked})").alias("top"))
    values = keys.select("db", "key", "n_key", F.explode("top").alias("v")).select("db", "key", "v.item", "n_key", "v.count")
    return values.where(F.col("count") >= F.col("n_key") * least_share).toDF("db", "key", "value", "n_key", "n_points")


def frequent_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hosts, customers and routes that drive each service's volume."""
    return frequent_values(stored_points(spark, shared_store(spark, data_dir)))
