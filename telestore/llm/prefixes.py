"""Prefix trie of conversations: which openings are shared, and how much text sharing them saves.

Turns are numbered, and each run of BLOCK turns becomes one row with a column
a place.  ``GROUP BY key, ROLLUP`` over these columns counts every prefix of a
block at once.  A longer conversation goes on in further rows, each keyed by
the node at which the row before it ended, so all depths take one pass.

A node is owned by its smallest member.  If a conversation owns a node it
owns all deeper ones on its way too, so what it shares with smaller ones is
one number, and sums over subtrees are plain sums over members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telestore.llm.storing import stored

BLOCK = 8
#: Conversation ids that one piece of a list of endings covers.
ENDS_SPAN = 4096
#: A turn is known by four 32-bit parts of a digest over its place, role and text.
#: The sums of the parts over a prefix identify the prefix and cannot overflow.
_PARTS = ("a", "b", "c", "d")
_MEASURES = (*_PARTS, "chars")


def _running(turns: DataFrame, order: list[Column], names: tuple[str, ...]) -> DataFrame:
    """Replaces each named column by its sum over the conversation up to this row.

    ``_part`` says which sorted stretch a row lies in: sums are taken inside
    stretches and those of earlier stretches added, so that one very long
    conversation is not summed in one task.
    """
    totals = turns.groupBy("conv_id", "_part").agg(*[F.sum(n).alias(n) for n in names])
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "_part", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in names])
    inside = Window.partitionBy("conv_id", "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = turns.withColumns({n: F.sum(n).over(inside) for n in names}).join(before, ["conv_id", "_part"])
    return summed.withColumns({n: F.col(n) + F.col(f"_{n}") for n in names}).drop(*[f"_{n}" for n in names])


def number_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place, role, text of each turn; ``place`` counts from 1 by turn (null first), then role and text.

    A null role or text becomes empty.  Turns without a conv_id are left out.
    """
    plain = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(1).cast("long").alias("place"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    spread = plain.repartitionByRange("conv_id", *order, F.xxhash64("text")).withColumn("_part", F.spark_partition_id())
    return _running(stored(spread, "turns"), order, ("place",))


def _blocks(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and BLOCK turns: ``key`` (the node before them) and the turns t1, t2, ..."""
    digest = F.md5(F.concat_ws(":", "place", F.length("role"), "role", "text"))
    parts = {n: F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i, n in enumerate(_PARTS)}
    turns = numbered.withColumns(parts | {"chars": F.length("text").cast("long")}).select(
        "conv_id", "_part", "place", *_MEASURES, F.struct(*_MEASURES).alias("turn"))
    summed = _running(stored(turns, "turn-digests"), [F.col("place")], _MEASURES)
    before = F.struct(*[(F.col(n) - F.col(f"turn.{n}")).alias(n) for n in _MEASURES])
    rows = summed.groupBy("conv_id", F.expr(f"(place - 1) div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "turn", before.alias("before")))).alias("run"))
    start = F.struct(*[F.lit(0).cast("long").alias(n) for n in _MEASURES])
    return conversations.join(rows, "conv_id", "left").select(
        "conv_id", F.coalesce("block", F.lit(0)).alias("block"), F.coalesce(F.col("run")[0]["before"], start).alias("key"),
        *[F.get(F.col("run"), F.lit(i))["turn"].alias(f"t{i + 1}") for i in range(BLOCK)])


def _rolled(blocks: DataFrame, totals: str) -> DataFrame:
    """All nodes with ``totals`` over their members; ``path`` and ``parent`` name a node and the one above it."""
    places = ", ".join(f"t{i + 1}" for i in range(BLOCK))
    rolled = blocks.sparkSession.sql(
        f"select block, key, array({places}) as turns, {BLOCK} - bit_count(grouping_id()) as level, {totals} "
        f"from {{blocks}} group by block, key, rollup ({places})", blocks=blocks)
    nodes = rolled.withColumn("last", F.get("turns", F.col("level") - 1)).where("last is not null or (level = 0 and block = 0)")

    def upto(name: str) -> Column:
        return F.col("key")[name] + F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + F.coalesce(t[name], F.lit(0)))

    def above(name: str) -> Column:
        return upto(name) - F.coalesce(F.col("last")[name], F.lit(0))

    return nodes.withColumns({
        "depth": F.col("block") * BLOCK + F.col("level"),
        "path": F.struct(*[upto(n).alias(n) for n in _PARTS]),
        "parent": F.when(F.expr("level > 0"), F.struct(*[above(n).alias(n) for n in _PARTS])),
        "chars_above": above("chars"),
    }).drop("block", "key", "turns", "level", "last")


def _ends(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids that end at each ``path``.

    A digest reads its text in order, so a node's ids pass through one task,
    as short pieces of text and never all at once.
    """
    pieces = members.groupBy("path", F.expr(f"conv_id div {ENDS_SPAN}").alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for now, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if now != path:
                    if path is not None:
                        done.append((path, digest.hexdigest()))
                    path, digest = now, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield rows(done)
        if path is not None:
            yield rows([(path, digest.hexdigest())])

    def rows(done: list[tuple[dict, str]]) -> pa.RecordBatch:
        kind = pa.struct([(n, pa.int64()) for n in _PARTS])
        return pa.record_batch({"path": pa.array([p for p, _ in done], kind), "ends_sha256": pa.array([d for _, d in done], pa.string())})

    kind = ", ".join(f"{n}: bigint" for n in _PARTS)
    return pieces.repartition("path").sortWithinPartitions("path", "piece").mapInArrow(read, f"path struct<{kind}>, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text): one row for each distinct sequence of first turns.

    Two turns are equal if role and text are.  The root, depth 0, stands for
    no turns.  ``conversations`` may list further conv_ids, which have none.
    Columns: conv_id, the smallest member, which with depth names the node;
    parent_conv_id (null for the root); n_convs, its members; n_children;
    n_leaves, childless nodes at or below it; saved_tokens, the characters
    that members need not hold again if each node below and here is stored
    once; ends_sha256, a digest of the members that end here.  Order and
    nulls are as in :func:`number_turns`; repeated turns stay separate turns.
    Without any conversation there is no node.  Other columns are ignored.
    """
    numbered = number_turns(turns)
    ids = numbered.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    blocks = stored(_blocks(numbered, ids.distinct()), "turn-blocks")
    nodes = stored(_rolled(blocks, "min(conv_id) as conv_id, count(*) as n_convs"), "prefix-nodes")
    families = nodes.where("parent is not null").groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("n_children"))
    linked = (
        nodes.join(families, "path", "left").fillna(0, ["n_children"])
        .join(nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    )
    linked = stored(linked, "linked-nodes")
    owners = linked.groupBy("conv_id").agg(F.min("chars_above").alias("owned_after"), F.max(F.expr("if(n_children = 0, 1, 0)")).alias("leaf"))
    steps = ["key", *[f"t{i + 1}" for i in range(BLOCK)]]
    inner = blocks.select("conv_id", "block", *[sum(F.coalesce(F.col(s)[n], F.lit(0)) for s in steps).alias(n) for n in _MEASURES])
    whole = inner.groupBy("conv_id").agg(F.max(F.struct("block", *_MEASURES)).alias("end")).select(
        "conv_id", F.struct(*[F.col(f"end.{n}").alias(n) for n in _PARTS]).alias("path"), F.col("end.chars").alias("chars"))
    shared = whole.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("owned_after", "chars").alias("shared_chars"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = _rolled(blocks.join(shared, "conv_id"), "sum(shared_chars) as shared_chars, sum(leaf) as n_leaves").select("path", "shared_chars", "n_leaves")
    return (
        linked.join(sums, "path").join(owners.select("conv_id", "owned_after"), "conv_id").join(_ends(whole), "path", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("shared_chars") - F.col("owned_after") - F.col("chars_above") * (F.col("n_convs") - 1)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
