"""Publish metric tables in the Spark catalog.

The store's long points are registered once as a partitioned catalog
table with its declared schema.  Each service database then becomes a
catalog database and each metric table a view in it that lays that table's
points out wide (``ts``, ``val`` and one text column per registered tag and
field), pruned to its database partition.  Publishing copies no data: it
costs one catalog call per new or widened table, made from a small thread
pool, and a table whose columns did not change is left alone.
"""

from __future__ import annotations

import hashlib
from itertools import islice
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.operators.registry import safe_identifier, with_column_names
from telestore.plans.ingest import registry_now
from telestore.plans.metric_store import shared_store
from telestore.schemas import POINT_PARTITIONS, POINTS
from telestore.store import layout
from telestore.store.versions import version_numbers

CATALOG_THREADS = 8
# Tables whose catalog calls are in flight at once.
CATALOG_CHUNK = 256
# (catalog_db, catalog_table) -> fingerprint of the columns last published in this session
_published: dict[tuple[str, str], str] = {}


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_store(spark: SparkSession, root: str) -> str:
    """Register the store's points as a catalog table; returns its qualified name.

    The table reads the folder that batches write, so a store whose points
    were rewritten since cannot be published.
    """
    if version_numbers(spark, root):
        raise ValueError(f"the points of {root} are kept in versions, which a catalog table cannot follow")
    digest = hashlib.sha256(root.encode()).hexdigest()[:12]
    db = f"telestore_store_{digest}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION {_quote(root + '/catalog/' + db + '.db')}")
    name = f"`{db}`.`points`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({POINTS}) USING parquet "
        f"PARTITIONED BY ({', '.join(POINT_PARTITIONS)}) LOCATION {_quote(layout.points_path(root))}"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def view_sql(points_table: str, db: str, metric: str, columns: list[tuple[str, str, str]]) -> str:
    cols = ["ts", "val"]
    for key, role, name in columns:
        source = "tags" if role == "tag" else "fields"
        cols.append(f"coalesce({source}[{_quote(key)}], '') AS `{name}`")
    return f"SELECT {', '.join(cols)} FROM {points_table} WHERE db = {_quote(db)} AND metric = {_quote(metric)}"


def publish_store(spark: SparkSession, root: str) -> DataFrame:
    """Create or widen the catalog database and view of every table with points.

    Returns one row per table: its catalog names, column count and rows.
    """
    points_table = register_store(spark, root)
    registry = with_column_names(registry_now(spark, root))
    counts = layout.read_points(spark, root).groupBy("db", "metric").agg(F.count(F.lit(1)).alias("n_rows"))
    tables = counts.join(registry, ["db", "metric"], "left").groupBy("db", "metric", "n_rows").agg(
        F.sort_array(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("role", "column_name", "key")))).alias("cols")
    ).select(
        "db", "metric", "n_rows", "cols",
        safe_identifier(F.col("db")).alias("catalog_db"),
        safe_identifier(F.col("metric")).alias("catalog_table"),
    ).checkpoint(eager=True)
    # catalog calls are made from the driver, so each table's column list
    # (never its points) reaches it, one partition at a time
    existing_dbs = {d.name for d in spark.catalog.listDatabases()}
    for r in tables.select("catalog_db").distinct().toLocalIterator():
        cdb = r["catalog_db"]
        if cdb not in existing_dbs:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{cdb}` LOCATION {_quote(root + '/catalog/' + cdb + '.db')}")

    def publish_one(r) -> None:
        columns = [(c["key"], c["role"], c["column_name"]) for c in r["cols"]]
        sql = view_sql(points_table, r["db"], r["metric"], columns)
        key = (r["catalog_db"], r["catalog_table"])
        fingerprint = hashlib.sha256(sql.encode()).hexdigest()
        if _published.get(key) == fingerprint and spark.catalog.tableExists(f"{key[0]}.{key[1]}"):
            return
        spark.sql(f"CREATE OR REPLACE VIEW `{key[0]}`.`{key[1]}` AS {sql}")
        _published[key] = fingerprint

    rows = tables.select("db", "metric", "cols", "catalog_db", "catalog_table").toLocalIterator()
    with ThreadPoolExecutor(CATALOG_THREADS) as pool:
        while chunk := list(islice(rows, CATALOG_CHUNK)):
            for _ in pool.map(publish_one, chunk):
                pass
    return tables.select(
        "db", "metric", "catalog_db", "catalog_table", (F.size("cols") + 2).cast("int").alias("n_columns"), "n_rows"
    )


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every table of the batch store in the catalog."""
    return publish_store(spark, shared_store(spark, data_dir))
