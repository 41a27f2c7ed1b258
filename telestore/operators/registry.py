"""Table schemas: infer them from points, find drift, evolve, name and hash.

The registry has one row per (db, metric, key, role): a tag or field column
of one metric table, whether it is one of the table's hash keys, and the
table's partition count and retention.  A table's hash keys are the tag
keys of its first point and never change afterwards; later keys only add
plain columns.

All functions are DataFrame to DataFrame.  The registry is small next to
the points (one row per column of each table), but nothing here collects
it: the one place it meets the points, :func:`with_bucket`, broadcasts the
per-table keys only when their measured size allows it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_PARTITION_NUM = 8
DEFAULT_TTL_HOURS = 24

REGISTRY_COLUMNS = [
    "db", "metric", "key", "role", "is_partition_key", "partition_num", "ttl_hours", "first_seen",
]

# Largest per-table key list, in bytes, that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class TableSettings:
    """Settings a new metric table is created with."""

    partition_num: int = DEFAULT_PARTITION_NUM
    ttl_hours: int = DEFAULT_TTL_HOURS
    payload_max_lines: int = 10_000
    payload_max_bytes: int = 10_000_000

    @staticmethod
    def checked(partition_num, ttl_hours, payload_max_lines=10_000, payload_max_bytes=10_000_000) -> "TableSettings":
        """Apply the defaults (NULL partitions -> 8, NULL or 0 ttl -> 24) and reject bad values."""
        parts = DEFAULT_PARTITION_NUM if partition_num is None else int(partition_num)
        if parts < 1:
            raise ValueError(f"partition_num must be at least 1, got {parts}")
        ttl = DEFAULT_TTL_HOURS if not ttl_hours else int(ttl_hours)
        if ttl < 0:
            raise ValueError(f"ttl_hours must not be negative, got {ttl}")
        return TableSettings(parts, ttl, int(payload_max_lines or 10_000), int(payload_max_bytes or 10_000_000))


def settings_from_config(configs: DataFrame, name: str) -> TableSettings:
    """Table settings of the exporter configuration ``name`` (one small config row)."""
    rows = configs.where(F.col("config_name") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one exporter configuration named {name!r}, found {len(rows)}")
    r = rows[0]
    return TableSettings.checked(r["partition_num"], r["ttl_hours"], r["payload_max_lines"], r["payload_max_bytes"])


def order_key(points: DataFrame, order_cols: list[str]) -> Column:
    """The order in which points of one batch count as first."""
    return F.struct(*[F.col(c) for c in order_cols + ["resource_pos", "metric_pos", "point_pos"]])


def observed_columns(points: DataFrame, order_cols: list[str], arrival_col: str = "received_at") -> DataFrame:
    """Every (db, metric, key, role) the points carry, as :func:`listed_columns` gives them."""
    tags = F.map_keys("tags")
    return listed_columns(points.withColumns({"tag_keys": tags, "first_keys": tags, "field_keys": F.map_keys("fields")}), order_cols, arrival_col)


def listed_columns(points: DataFrame, order_cols: list[str], arrival_col: str = "received_at") -> DataFrame:
    """Every (db, metric, key, role) listed for points or whole metrics, with first_seen and first-point flag.

    ``first_key`` is true for the tag keys of the table's first point.
    Each task reduces its points to the keys of each table before the
    exchange, however many sets of keys they form.  A hot table costs no more
    there than a cold one.  The first point of a table is also the first of
    its metric entry, so only those are put in order.
    """
    order = order_key(points, order_cols)
    keys = [points.select("db", "metric", F.col(arrival_col).alias("seen"), F.explode(held).alias("key"), F.lit(role).alias("role"))
            for held, role in (("tag_keys", "tag"), ("field_keys", "field"))]
    seen = keys[0].unionByName(keys[1]).groupBy("db", "metric", "key", "role").agg(F.min("seen").alias("first_seen"))
    first = points.where("point_pos = 0").groupBy("db", "metric").agg(F.min_by("first_keys", order).alias("first_keys"))
    out = seen.join(first, ["db", "metric"], "left")
    return out.select(
        "db", "metric", "key", "role", "first_seen",
        ((F.col("role") == "tag") & F.coalesce(F.array_contains("first_keys", F.col("key")), F.lit(False))).alias("first_key"),
    )


def infer_schema(points: DataFrame, settings: TableSettings, order_cols: list[str], arrival_col: str = "received_at") -> DataFrame:
    """Registry rows for tables seen for the first time, from their points alone."""
    obs = observed_columns(points, order_cols, arrival_col)
    return obs.select(
        "db", "metric", "key", "role",
        F.col("first_key").alias("is_partition_key"),
        F.lit(settings.partition_num).alias("partition_num"),
        F.lit(settings.ttl_hours).alias("ttl_hours"),
        "first_seen",
    )


def registry_from_table_columns(table_columns: DataFrame) -> DataFrame:
    """The registry form of a table_columns table (table_name -> metric, column_name -> key)."""
    return table_columns.select(
        "db", F.col("table_name").alias("metric"), F.col("column_name").alias("key"), "role",
        "is_partition_key", "partition_num", "ttl_hours", "first_seen",
    )


def current_registry(rows: DataFrame) -> DataFrame:
    """One row per (db, metric, key, role); repeated rows keep their earliest first_seen."""
    keep = F.struct("is_partition_key", "partition_num", "ttl_hours", "first_seen")
    agg = rows.groupBy("db", "metric", "key", "role").agg(F.min_by(keep, F.col("first_seen")).alias("r"))
    return agg.select("db", "metric", "key", "role", "r.is_partition_key", "r.partition_num", "r.ttl_hours", "r.first_seen")


def schema_drift(observed: DataFrame, registry: DataFrame) -> DataFrame:
    """Observed (db, metric, key, role) rows the registry lacks, with ``new_table``.

    Comparison is exact.  Both sides are aggregates of modest size; the
    anti join and the table lookup shuffle only those.
    """
    known = registry.select("db", "metric", "key", "role").distinct()
    tables = registry.select("db", "metric").distinct().withColumn("known_table", F.lit(True))
    drift = observed.join(known, ["db", "metric", "key", "role"], "left_anti")
    drift = drift.join(tables, ["db", "metric"], "left")
    return drift.withColumn("new_table", F.col("known_table").isNull()).drop("known_table")


def registry_additions(observed: DataFrame, registry: DataFrame, settings: TableSettings) -> DataFrame:
    """The registry rows one batch adds.

    A new table takes the batch's settings and its first point's tag keys as
    hash keys; a new column of an existing table is never a hash key and
    takes that table's own partition count and retention.
    """
    drift = schema_drift(observed, registry)
    own = registry.groupBy("db", "metric").agg(
        F.max("partition_num").alias("own_parts"), F.max("ttl_hours").alias("own_ttl")
    )
    drift = drift.join(own, ["db", "metric"], "left")
    return drift.select(
        "db", "metric", "key", "role",
        (F.col("new_table") & F.col("first_key")).alias("is_partition_key"),
        F.when(F.col("new_table"), F.lit(settings.partition_num)).otherwise(F.col("own_parts")).cast("int").alias("partition_num"),
        F.when(F.col("new_table"), F.lit(settings.ttl_hours)).otherwise(F.col("own_ttl")).cast("int").alias("ttl_hours"),
        "first_seen",
    )


def update_registry(prior: DataFrame, observed: DataFrame, settings: TableSettings) -> DataFrame:
    """Registry after a batch: the prior rows once each plus the batch's additions."""
    base = current_registry(prior)
    return base.unionByName(registry_additions(observed, base, settings).select(*REGISTRY_COLUMNS))


# --- column names -----------------------------------------------------------

_PLAIN_KEY = r"^[a-z0-9]+(_[a-z0-9]+)*\z"
ROLE_PREFIX = {"tag": "tag_", "field": "field_"}


def column_name(key: Column, role: Column) -> Column:
    """A stable, catalog-safe column name for one (key, role).

    Plain lower-case keys keep their text (``host`` -> ``tag_host``); any
    other key is reduced to lower-case letters, digits and single
    underscores and suffixed with ``__`` and a hash of the exact key
    (``Host`` -> ``tag_host__<hash>``).  Plain names never contain ``__``,
    so they cannot meet a hashed one, the role prefix keeps a tag apart from
    a field of the same key, and no name can be ``ts`` or ``val``.  The name
    depends on the key alone, so a column keeps it as tables evolve.
    """
    prefix = F.when(role == "tag", F.lit(ROLE_PREFIX["tag"])).otherwise(F.lit(ROLE_PREFIX["field"]))
    k = F.coalesce(key, F.lit(""))
    base = F.regexp_replace(F.regexp_replace(F.lower(k), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    digest = F.substring(F.sha2(k, 256), 1, 12)
    hashed = F.concat(base, F.lit("__"), digest)
    return F.concat(prefix, F.when(k.rlike(_PLAIN_KEY), k).otherwise(hashed))


def safe_identifier(name: Column) -> Column:
    """A catalog-safe database or table name for a raw name, in the same scheme."""
    k = F.coalesce(name, F.lit(""))
    base = F.regexp_replace(F.regexp_replace(F.lower(k), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    hashed = F.concat(F.when(base == "", F.lit("x")).otherwise(base), F.lit("__"), F.substring(F.sha2(k, 256), 1, 12))
    return F.when(k.rlike(r"^[a-z][a-z0-9]*(_[a-z0-9]+)*\z"), k).otherwise(hashed)


def with_column_names(registry: DataFrame) -> DataFrame:
    return registry.withColumn("column_name", column_name(F.col("key"), F.col("role")))


def describe_tables(registry: DataFrame) -> DataFrame:
    """Every column of every table: ts, val, then one STRING column per registry row."""
    tables = registry.select("db", "metric").distinct()
    fixed = tables.select(
        "db", "metric",
        F.explode(F.array(
            F.struct(F.lit("ts").alias("key"), F.lit("time").alias("role"), F.lit("ts").alias("column_name"), F.lit("TIMESTAMP").alias("data_type")),
            F.struct(F.lit("val").alias("key"), F.lit("value").alias("role"), F.lit("val").alias("column_name"), F.lit("DOUBLE").alias("data_type")),
        )).alias("c"),
    ).select("db", "metric", "c.*")
    cols = with_column_names(registry).select("db", "metric", "key", "role", "column_name", F.lit("STRING").alias("data_type"))
    return fixed.unionByName(cols)


def table_columns_of(registry: DataFrame, db: str, metric: str) -> list[tuple[str, str, str]]:
    """(key, role, column_name) of one table, in a stable order.

    Collects one table's column list to the driver, which is needed to lay
    the table out wide; its size is that of the table's schema.
    """
    rows = (
        with_column_names(registry)
        .where((F.col("db") == db) & (F.col("metric") == metric))
        .select("key", "role", "column_name")
        .distinct()
        .orderBy("role", "column_name")
        .collect()
    )
    return [(r["key"], r["role"], r["column_name"]) for r in rows]


def wide_table(points: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """ts, val and one text column per (key, role, column_name); '' when absent.

    A projection of the long points: no pivot and no shuffle.
    """
    cols = [F.col("ts"), F.col("val")]
    for key, role, name in columns:
        source = "tags" if role == "tag" else "fields"
        cols.append(F.coalesce(F.col(source)[F.lit(key)], F.lit("")).alias(name))
    return points.select(*cols)


# --- hash partitions ----------------------------------------------------------


def table_keys(registry: DataFrame) -> DataFrame:
    """Per table: its hash keys in sorted order and its partition count."""
    return registry.groupBy("db", "metric").agg(
        F.array_sort(
            F.collect_set(F.when((F.col("role") == "tag") & F.col("is_partition_key"), F.col("key")))
        ).alias("hash_keys"),
        F.coalesce(F.max("partition_num"), F.lit(DEFAULT_PARTITION_NUM)).alias("partition_num"),
        F.coalesce(F.max(F.when(F.col("ttl_hours") > 0, F.col("ttl_hours"))), F.lit(DEFAULT_TTL_HOURS)).alias("ttl_hours"),
    )


def bucket_of(db: Column, metric: Column, tags: Column, hash_keys: Column, partition_num: Column) -> Column:
    """Hash partition of a series: its table and the values of the table's hash keys."""
    values = F.transform(F.coalesce(hash_keys, F.array().cast("array<string>")), lambda k: F.coalesce(tags[k], F.lit("")))
    return F.pmod(F.xxhash64(db, metric, values), partition_num.cast("long")).cast("int")


def broadcast_if_small(spark: SparkSession, df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is within the limit, else ``df``.

    The size is measured by materializing ``df`` in the checkpoint folder,
    which also keeps it from being recomputed by every task that reads it.
    """
    df = df.checkpoint(eager=True)
    size = df.select(F.sum(F.length(F.to_json(F.struct(*df.columns)))).alias("b")).first()["b"] or 0
    return F.broadcast(df) if size <= limit_bytes else df


def with_bucket(spark: SparkSession, points: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``bucket`` to every point from its table's hash keys in the registry."""
    keys = broadcast_if_small(spark, table_keys(registry))
    joined = points.join(keys, ["db", "metric"], "left")
    return joined.withColumn(
        "bucket", bucket_of(F.col("db"), F.col("metric"), F.col("tags"), F.col("hash_keys"), F.coalesce(F.col("partition_num"), F.lit(DEFAULT_PARTITION_NUM)))
    ).drop("hash_keys", "partition_num", "ttl_hours")
