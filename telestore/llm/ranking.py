"""Ranks and running totals within groups of any size.

A plain window sorts a whole group in one task.  Here each group is cut into
chunks by the leading bits of its order key; a window works inside a chunk
only, and the totals of earlier chunks, a small table, are added on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 50_000


def order_key(seed: str, *cols: str) -> Column:
    """A uniformly spread, repeatable 64-bit order of rows."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def chunk_bits(n_rows: int) -> int:
    """Leading bits to cut by, so that a group holding every row still gives chunks of CHUNK_ROWS or so."""
    return max(4, min(24, (max(n_rows, 1) // CHUNK_ROWS).bit_length()))


def running_total(df: DataFrame, group: list[str], key: str, ties: list[str], weight: str | None, out: str, bits: int) -> DataFrame:
    """Adds ``out``: the summed ``weight`` (or the count, if None) of the rows before this one in its group.

    Rows are ordered by ``key``, a spread 64-bit number, then by ``ties``,
    which must make the order total.  A null group is a group of its own.
    The columns ``_chunk``, ``_within`` and ``_before`` must not be taken.
    """
    amount = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    cut = df.withColumn("_chunk", F.shiftright(F.col(key), 64 - bits))
    totals = cut.groupBy(*group, "_chunk").agg(F.sum(amount).alias("_within"))
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_chunk").alias("_c"),
                            F.coalesce(F.sum("_within").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, "_chunk").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)] + [F.col("_chunk") == F.col("_c")]
    condition = same[0]
    for c in same[1:]:
        condition = condition & c
    return (
        cut.withColumn("_within", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(offsets, condition)
        .withColumn(out, F.col("_before") + F.col("_within"))
        .drop("_chunk", "_within", "_before", "_c", *[f"_g{i}" for i in range(len(group))])
    )
