"""Versions of a store's points: rewrites and snapshots that readers see whole or not at all.

Batches write to the ``points`` folder.  A commit writes its rows to a new
folder under ``merged`` and then publishes a small version file that names
the folders which count and, for a rewrite, the batch rows they replace.
A version exists completely or not at all (:mod:`telestore.store.commits`); a commit that fails half-way leaves a folder nobody reads.  Earlier
versions stay readable until their files are removed.

Batches that arrive after a rewrite are seen at once.  A batch that was
rewritten and runs again changes nothing in what was rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.schemas import POINT_PARTITIONS, POINTS
from telestore.store import commits

VERSIONS_DIR = "versions"
MERGED_DIR = "merged"
MERGED_BATCH = "merged"
ALWAYS = "9999-12-31"


class VersionConflict(RuntimeError):
    """Another writer has published the version this commit was to become."""


@dataclass(frozen=True)
class Version:
    """What one version of the points consists of.

    ``folders`` count in full.  Of the batches in ``points``, those known at
    the commit (``batches``) count too, but for days that a rewrite replaced:
    ``replaced`` has, by batch, the first day it left alone.
    """

    number: int
    kind: str
    folders: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    replaced: dict[str, str] = field(default_factory=dict)

    def is_replaced(self) -> Column:
        """Whether a row of ``points`` no longer counts."""
        hidden = F.lit(False)
        for day in sorted(set(self.replaced.values())):
            names = [b for b, d in self.replaced.items() if d == day]
            hidden = hidden | (F.col("batch_id").isin(names) & (F.col("ts_date") < F.lit(day).cast("date")))
        return hidden


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    """Published versions in order; none if the store was only written by batches."""
    return commits.published(spark, f"{root}/{VERSIONS_DIR}")


def load_version(spark: SparkSession, root: str, number: int | None = None) -> Version | None:
    """One version, the latest by default; None if there is none."""
    known = version_numbers(spark, root)
    if number is None:
        if not known:
            return None
        number = known[-1]
    elif number not in known:
        raise ValueError(f"the store has no version {number}")
    return Version(**commits.read(spark, f"{root}/{VERSIONS_DIR}", number))


def _publish(spark: SparkSession, root: str, version: Version) -> None:
    if not commits.publish(spark, f"{root}/{VERSIONS_DIR}", version.number, asdict(version)):
        raise VersionConflict(f"version {version.number} exists already")


def visible_points(spark: SparkSession, root: str, batch_points: DataFrame, number: int | None = None) -> DataFrame:
    """The points of a version; without a number the latest, with all batches that came since."""
    version = load_version(spark, root, number)
    if version is None:
        return batch_points
    live = batch_points
    if number is not None:
        live = live.where(F.col("batch_id").isin(version.batches))
    live = live.where(~version.is_replaced())
    if not version.folders:
        return live
    base = f"{root}/{MERGED_DIR}"
    merged = spark.read.schema(POINTS).option("basePath", base).parquet(*[f"{base}/{f}" for f in version.folders])
    return live.unionByName(merged.select(*live.columns))


def _write_folder(points: DataFrame, root: str) -> str:
    folder = f"commit={uuid.uuid4().hex}"
    rows = points.withColumn("batch_id", F.lit(MERGED_BATCH)).hint("rebalance", *POINT_PARTITIONS[:2])
    rows.sortWithinPartitions(*POINT_PARTITIONS[:2], "metric", "bucket", "ts").write.partitionBy(*POINT_PARTITIONS).parquet(f"{root}/{MERGED_DIR}/{folder}")
    return folder


def _batches(batch_points: DataFrame) -> list[str]:
    return sorted(r[0] for r in batch_points.select("batch_id").distinct().collect())


def commit_append(spark: SparkSession, root: str, points: DataFrame, batch_points: DataFrame) -> Version:
    """Publish a version that holds ``points`` (stored points without a batch) beside all that the last one held."""
    last = load_version(spark, root) or Version(0, "none")
    new = Version(last.number + 1, "append", [*last.folders, _write_folder(points, root)], _batches(batch_points), last.replaced)
    _publish(spark, root, new)
    return new


def commit_rewrite(spark: SparkSession, root: str, change: Callable[[DataFrame], DataFrame], batch_points: DataFrame,
                   before: dt.date | None = None) -> Version:
    """Publish a version in which ``change(points)`` stands for all points, or for those of days before ``before``.

    Batches are listed first, so one that is stored meanwhile stays beside
    the rewritten points.  Later days are left where batches wrote them.
    """
    last = load_version(spark, root) or Version(0, "none")
    batches, day = _batches(batch_points), before.isoformat() if before else ALWAYS
    points = visible_points(spark, root, batch_points.where(F.col("batch_id").isin(batches)))
    closed = F.col("ts_date") < F.lit(day).cast("date")
    rewritten = change(points.where(closed))
    if before is not None:
        rewritten = rewritten.unionByName(points.where(~closed & (F.col("batch_id") == MERGED_BATCH)))
    replaced = last.replaced | {b: max(day, last.replaced.get(b, day)) for b in batches}
    new = Version(last.number + 1, "rewrite", [_write_folder(rewritten, root)], batches, replaced)
    _publish(spark, root, new)
    return new
