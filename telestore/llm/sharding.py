"""Sharding by a hierarchical weighted hash tree.

A document descends from the root through regions and racks to a shard.  At
each node every child draws ``-ln(u) / weight`` with ``u`` hashed from the
document and the child's path, and the smallest draw wins, so children are
chosen in proportion to their weight and a child's draw never depends on its
siblings.  Changing a weight therefore moves documents only into or out of
the subtrees on the path to it; adding a region moves documents only into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telestore.llm.ranking import chunk_bits, order_key, running_total
from telestore.sources.tables import table_path


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  A shard has a number and no children; an inner node weighs what its children do."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def even_tree(regions: int = 4, racks: int = 2, shards: int = 2) -> Node:
    """Equal shards, numbered from 0 in tree order."""
    number = iter(range(regions * racks * shards))
    return Node("root", tuple(
        Node(f"region{r}", tuple(
            Node(f"rack{r}.{k}", tuple(Node(f"shard{r}.{k}.{s}", shard=next(number)) for s in range(shards)))
            for k in range(racks)))
        for r in range(regions)))


def with_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own so that no other subtree changes."""
    new = Node(f"region+{shard}", (Node(f"rack+{shard}", (Node(f"shard+{shard}", shard=shard, own_weight=weight),)),))
    return Node(tree.name, (*tree.children, new))


def _draw(key: Column, child: Node) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11)
    uniform = (bits.cast("double") + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.lit(float(child.weight))


def shard_of(key: Column, node: Node) -> Column:
    """The shard that ``key`` reaches from ``node``; children without weight are never chosen."""
    if not node.children:
        return F.lit(node.shard)
    children = [c for c in node.children if c.weight > 0]
    if not children:
        raise ValueError(f"{node.name} has no child with a weight above 0")
    if len(children) == 1:
        return shard_of(key, children[0])
    winner = F.array_min(F.array(*[F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("i")) for i, c in enumerate(children)]))["i"]
    below = F.when(winner == 0, shard_of(key, children[0]))
    for i, child in enumerate(children[1:], 1):
        below = below.when(winner == i, shard_of(key, child))
    return below


def assign_shards(docs: DataFrame, tree: Node, key: str = "doc_id", out: str = "shard") -> DataFrame:
    """``docs`` with its shard in ``out``, replacing a column of that name.  A null key is hashed like a value."""
    return docs.withColumn(out, shard_of(F.col(key), tree))


def shard_documents(docs: DataFrame, tree: Node | None = None) -> DataFrame:
    """Where each document goes: its shard, and a slot numbered without gaps from 0 in each shard.

    Columns: doc_id, size (UTF-8 bytes plus one), text_crc32, law, shard,
    slot and grown_shard, the shard after one more is added.  The law is
    ``key``: only doc_id and the tree decide, so copies of a text may part.
    A null text counts as an empty one; a repeated doc_id gets the same shard
    and its own slot; an empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """
    tree = tree or even_tree()
    n_shards = max(_shards(tree)) + 1
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).cast("int").alias("shard"),
        shard_of(F.col("doc_id"), with_region(tree, n_shards)).cast("int").alias("grown_shard"),
    ).withColumn("_order", order_key("slot", "doc_id"))
    bits = chunk_bits(docs.count())
    ranked = running_total(placed, ["shard"], "_order", ["doc_id", "text_crc32", "size"], None, "slot", bits)
    return ranked.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def _shards(node: Node) -> list[int]:
    return [s for c in node.children for s in _shards(c)] if node.children else [node.shard]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16, so that loaders can stream shards of equal size on their own."""
    return shard_documents(spark.read.parquet(table_path(data_dir, "documents")))
