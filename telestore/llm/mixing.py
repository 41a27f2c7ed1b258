"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Documents are cut into blocks of words.  Each source gets an exact quota of
words: whole passes over its blocks, then a further pass in a random order
that stops at the quota.  The drawn blocks are dealt to output shards by a
splitting tree: a random order of all draws is halved again and again, so
the number of blocks of each source in every node follows the multivariate
hypergeometric law while the quotas stay exact.  Inside a shard the blocks
lie in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestore.llm.ranking import chunk_bits, order_key, running_total
from telestore.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
WHOLE_DOCUMENT = 2**31 - 1
WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MAX_EPOCHS = 2.0
TREE_LEVELS = 4


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target``, the words each source gives, to one row per (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``budget`` times all words.  No source gives more than
    ``max_epochs`` times its size; what it cannot give is shared among the
    rest by weight.  With sources ordered by the budget at which they fill
    up, the filled ones are a prefix, so one pass of running sums finds them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumns({
        "_weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1),
        "_most": F.col("source_size") * F.lit(float(max_epochs)),
        "_budget": F.sum("source_size").over(everything) * F.lit(float(budget)),
    })
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = weighed.withColumn(
        "_level", (F.col("_budget") - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(onwards))
    open_level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))).over(everything)
    return level.withColumn("_open", open_level).select(
        "source", "source_size",
        F.coalesce(F.least("_most", F.col("_open") * F.col("_weight")), F.col("_most")).alias("target"))


def draw_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS, levels: int = TREE_LEVELS, seed: str = "mix", **shares) -> DataFrame:
    """The mix, one row per drawn block: doc_id, block, epoch, words, source data, output ``shard`` and ``position``.

    Blocks of one pass are disjoint; the block at which a source's quota ends
    is cut there.  ``shard`` is one of ``2 ** levels``.  Documents without
    words give no block.  doc_id must be unique.  The draw depends on the rows and ``seed`` alone.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    last = F.ceil(F.col("size") / block_words).cast("int") - 1
    blocks = (
        sized.where("size > 0")
        .select("doc_id", "source", "size", F.explode(F.sequence(F.lit(0), last)).alias("block"))
        .withColumn("words", F.least(F.lit(block_words), F.col("size") - F.col("block") * block_words))
        .withColumn("_order", order_key(seed, "doc_id", "block"))
    )
    bits = chunk_bits(int(docs.count() * 1.5))
    placed = running_total(blocks, ["source"], "_order", ["doc_id", "block"], "words", "_before_words", bits)
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    drawn = (
        placed.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("_quota", F.round("target").cast("long"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("_quota") / F.col("source_size")).cast("int") - 1))))
        .withColumn("words", F.least(F.col("words"), F.col("_quota") - F.col("epoch") * F.col("source_size") - F.col("_before_words")))
        .where("words > 0")
        .withColumn("_deal", order_key(seed + "-deal", "doc_id", "block", "epoch"))
    )
    return deal(drawn, levels, bits)


def deal(drawn: DataFrame, levels: int, bits: int) -> DataFrame:
    """Deals blocks to ``2 ** levels`` shards whose block counts differ by one at most.

    Going down one level halves each node's stretch of the random order, so
    the leaf of a block follows from its rank and the number of blocks.
    """
    ranked = running_total(drawn.withColumn("_root", F.lit(0)), ["_root"], "_deal", ["doc_id", "block", "epoch"], None, "_rank", bits)
    counted = drawn.agg(F.count("*").alias("_all"))
    leaves = 1 << levels
    return (
        ranked.join(F.broadcast(counted))
        .withColumn("shard", F.expr(f"(_rank * {leaves}) div _all").cast("int"))
        .withColumn("position", F.col("_rank") - F.expr(f"(shard * _all + {leaves - 1}) div {leaves}"))
        .drop("_root", "_rank", "_all", "_deal", "_order", "_quota", "_before_words")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """How much of each document the mix takes.

    Columns: doc_id, size (words), source_size, target (both of its source),
    taken (words drawn, repeats counted) and shards, the output shards that
    hold some of it.  Documents without words, null texts included, stay in
    the result with nothing taken.  A null source is a source of its own.
    """
    drawn = draw_blocks(docs, **options)
    taken = drawn.groupBy("doc_id").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    shares = {k: v for k, v in options.items() if k in ("weights", "budget", "max_epochs")}
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        sized.join(named, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each document in a training mix of one and a half times the corpus."""
    return mix_documents(spark.read.parquet(table_path(data_dir, "documents")))
